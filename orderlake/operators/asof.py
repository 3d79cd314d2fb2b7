"""State of a merged table as of each run, computed for all runs at once.

A merged table holds one current row per key; each run may replace some of
them. Rather than replaying the runs, every stored version becomes an
interval of runs [valid_from, valid_to) during which it is current, and a
per-run measure over the table becomes a running sum of +1 / -1 events in run
order. Events are summed per run (or per run and group) before any window,
so the windows see at most one row per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_intervals(rows: DataFrame, key: str, run: str, ordered: Sequence[str],
                      columns: Sequence[str]) -> DataFrame:
    """The current row of each key after every run in which the key had a row.

    ``rows`` holds at most one row per (key, run). After run r the current
    row is the greatest by ``ordered`` (nulls lowest) among the key's rows of
    runs <= r. Output: key, valid_from, valid_to (next run with a row for the
    key, null when none) and ``columns`` of the current row.
    """
    by_run = Window.partitionBy(key).orderBy(run)
    upto = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = list(dict.fromkeys([*ordered, *columns]))
    best = F.max(F.struct(*[F.col(c) for c in names])).over(upto)
    return rows.select(
        key,
        F.col(run).alias("valid_from"),
        F.lead(run).over(by_run).alias("valid_to"),
        best.alias("_state"),
    ).select(key, "valid_from", "valid_to", *[F.col(f"_state.{c}").alias(c) for c in columns])


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return F.expr("true") if not cols else _and([left[c].eqNullSafe(right[c]) for c in cols])


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def holders_as_of(intervals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Intervals with ``holders``: keys in the same ``group`` current at valid_from.

    Groups compare nulls as equal. Counted by summing +1 at valid_from and -1
    at valid_to per (group, run), then a running sum per group in run order.
    """
    g = list(group)
    starts = intervals.select(*g, F.col("valid_from").alias("at"), F.lit(1).alias("d"))
    ends = intervals.where(F.col("valid_to").isNotNull()).select(
        *g, F.col("valid_to").alias("at"), F.lit(-1).alias("d"))
    per_run = starts.unionByName(ends).groupBy(*g, "at").agg(F.sum("d").alias("d"))
    running = Window.partitionBy(*g).orderBy("at").rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
    counts = per_run.select(*[F.col(c).alias(f"_g_{c}") for c in g], "at",
                            F.sum("d").over(running).alias("holders"))
    cond = _and([F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in g]
                + [F.col("valid_from") == F.col("at")])
    return intervals.join(counts, cond).drop(*[f"_g_{c}" for c in g], "at")


def span_changes(spans: DataFrame, counts: dict[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """``counts`` of each row, added ``at`` its valid_from and taken back at its valid_to."""
    starts = spans.select(*keep, F.col("valid_from").alias("at"),
                          *[c.cast("bigint").alias(n) for n, c in counts.items()])
    ends = spans.where(F.col("valid_to").isNotNull()).select(
        *keep, F.col("valid_to").alias("at"), *[(-c.cast("bigint")).alias(n) for n, c in counts.items()])
    return starts.unionByName(ends)


def repeated_keys(spans: DataFrame, key: str) -> DataFrame:
    """``key``, valid_from and valid_to of the rows whose key is held by several rows in some run.

    A key repeats where a row starts before an earlier one has ended.
    """
    by_key = Window.partitionBy(key)
    earlier = by_key.orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    rows = spans.where(F.col(key).isNotNull()).select(key, "valid_from", "valid_to")
    end = F.max(F.coalesce("valid_to", F.lit((1 << 31) - 1))).over(earlier)
    return rows.withColumn("_overlaps", end > F.col("valid_from")).withColumn(
        "_overlaps", F.max("_overlaps").over(by_key)).where("_overlaps").drop("_overlaps")


def running_counts(changes: DataFrame, keys: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """The counts of each key from each run ``at`` which they change, at most one row per run."""
    upto = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_run = changes.groupBy(*keys, "at").agg(*[F.sum(n).alias(n) for n in counts])
    per_run = per_run.where(" or ".join(f"{n} != 0" for n in counts))  # a row replaced by the next one
    return per_run.select(*keys, "at", *[F.sum(n).over(upto).alias(n) for n in counts])


def presence(spans: DataFrame, key: str) -> DataFrame:
    """The runs [valid_from, valid_to) during which some row holds each value of ``key``."""
    by_key = Window.partitionBy(key).orderBy("at")
    held = running_counts(span_changes(spans, {"n": F.lit(1)}, [key]), [key], ["n"]).withColumn("here", F.col("n") > 0)
    turns = held.withColumn("was", F.coalesce(F.lag("here").over(by_key), F.lit(False))).where("here != was")
    return turns.withColumn("valid_to", F.lead("at").over(by_key)).where("here").select(
        key, F.col("at").alias("valid_from"), "valid_to")
