"""Reports that look back: what was reported earlier, and what other rules would have given."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import to_cents
from orderlake.operators.asof import version_intervals
from orderlake.operators.classify import rejection_reason
from orderlake.plans.analytics import not_cancelled
from orderlake.plans.curation import CURATION_CTES, DEDUP_ORDER, Curation
from orderlake.schemas import STATUSES

MONEY = "decimal(38,2)"

# Wider status rules to try on quarantined rows: whole texts, and texts that start so.
WIDER_STATUSES = {"completed": "delivered"}
WIDER_PREFIXES = {"awaiting-partner-confirmation/": "pending"}


def closing_runs(runs: DataFrame) -> DataFrame:
    """order_date, closing_seq, closing_run_id: the first run loaded after each day's end.

    Covers the days from the first run on; earlier days are closed by the first run. One row
    per day, so the result grows with the calendar only.
    """
    day = F.to_date("_extracted_at")
    previous = F.lag(day).over(Window.orderBy("run_seq"))
    spans = runs.select("run_seq", "pipeline_run_id", day.alias("_day"), previous.alias("_from")) \
        .where(F.col("_from") < F.col("_day"))
    return spans.select(
        F.explode(F.sequence("_from", F.date_sub("_day", 1))).alias("order_date"),
        F.col("run_seq").alias("closing_seq"), F.col("pipeline_run_id").alias("closing_run_id"))


def zone_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders whose zone row changes when runs are taken out, and how.

    ``removed``: no row is left; ``replaced``: the row of another run holds; ``retagged``: the row
    stays, but no earlier run accepted the order any more, so it is an insert.
    """
    shown = {"run_id": "pipeline_run_id", "status": "status", "total_amount": "total_amount", "tag": "record_type"}
    old = before.select("order_id", *[F.col(c).alias(f"old_{n}") for n, c in shown.items()])
    new = after.select("order_id", *[F.col(c).alias(f"new_{n}") for n, c in shown.items()])
    effect = (F.when(F.col("new_run_id").isNull(), F.lit("removed"))
              .when(F.col("new_run_id") != F.col("old_run_id"), F.lit("replaced"))
              .when(F.col("new_tag") != F.col("old_tag"), F.lit("retagged")))
    return old.join(new, "order_id", "left").withColumn("effect", effect).where(F.col("effect").isNotNull()).select(
        "order_id", "effect", "old_run_id", "new_run_id", "old_status", "new_status", "old_total_amount",
        "new_total_amount")


def revenue_restatement(curation: Curation) -> DataFrame:
    """Revenue of each closed day when first reported and now, split by what moved it.

    A day is closed by the first run loaded after its end. Each order's stored versions are
    intervals of runs, so both states come from one pass instead of a replay.
    """
    runs = curation.present_runs
    first = runs.select(F.min(F.struct(
        "run_seq", "pipeline_run_id", F.to_date("_extracted_at").alias("day"))).alias("r"))
    before = F.col("order_date") < first.select("r.day").scalar()
    versions = version_intervals(curation.ranked(), "order_id", "run_seq", ["updated_at", "_earlier"],
                                 ["order_date", "status", "total_amount"])
    dated = versions.where(not_cancelled()).join(closing_runs(runs), "order_date", "left") \
        .withColumn("closing_seq", F.when(before, first.select("r.run_seq").scalar())
                    .otherwise(F.col("closing_seq"))) \
        .withColumn("closing_run_id", F.when(before, first.select("r.pipeline_run_id").scalar())
                    .otherwise(F.col("closing_run_id"))) \
        .where(F.col("closing_seq").isNotNull())
    now = F.col("valid_to").isNull()
    then = (F.col("valid_from") <= F.col("closing_seq")) & (
        now | (F.col("valid_to") > F.col("closing_seq")))
    amount = F.coalesce("total_amount", F.lit(0))
    orders = dated.where(now | then).groupBy("order_id", "order_date", "closing_run_id").agg(
        F.max(F.when(then, amount)).alias("_then"), F.max(F.when(now, amount)).alias("_now"))
    was, is_ = F.col("_then"), F.col("_now")

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY).alias(name)

    return orders.groupBy("order_date", "closing_run_id").agg(
        total(was, "first_revenue"),
        total(is_, "current_revenue"),
        total(F.when(was.isNull(), is_), "added_revenue"),
        total(F.when(is_.isNull(), was), "removed_revenue"),
        total(is_ - was, "corrected_revenue"),
    )


def daily_status_snapshot(curation: Curation) -> DataFrame:
    """Orders and value per status at the end of each day on which some order changed.

    A version counts from its change time, however late it landed. Each order gives one
    event per day it changed on; events are summed per day before the running sum.
    """
    day = F.to_date("updated_at").alias("day")
    last = curation.ranked().where(F.col("updated_at").isNotNull()).groupBy("order_id", day).agg(
        F.max(F.struct("updated_at", "_earlier", "status", "total_amount")).alias("_last"))
    until = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    states = last.select("day", until.alias("_until"), "_last.status", "_last.total_amount")
    events = states.select("day", "status", F.lit(1).alias("n"), "total_amount").unionByName(
        states.where(F.col("_until").isNotNull()).select(
            F.col("_until").alias("day"), "status", F.lit(-1).alias("n"),
            (-F.col("total_amount")).alias("total_amount")))
    # One column pair per status: a status without events on a day keeps its row that day.
    per_day = events.groupBy("day").agg(*[
        measure for s in STATUSES for measure in (
            F.sum(F.when(F.col("status") == s, F.col("n")).otherwise(0)).alias(f"n_{s}"),
            F.sum(F.when(F.col("status") == s, F.col("total_amount")).otherwise(0)).alias(f"v_{s}"))])
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = per_day.select("day", F.array(*[
        F.struct(F.lit(s).alias("status"), F.sum(f"n_{s}").over(upto).alias("orders"),
                 F.sum(f"v_{s}").over(upto).cast(MONEY).alias("total_amount"))
        for s in STATUSES]).alias("_all")).select("day", F.explode("_all").alias("_s"))
    return held.where(F.col("_s.orders") > 0).select(F.col("day").alias("snapshot_date"), "_s.*")


def wider_status(normalized: Column, statuses: Mapping[str, str],
                 prefixes: Mapping[str, str]) -> Column:
    """A normalised status under further rules; other texts stay as they are."""
    rules = [(normalized == text, target) for text, target in statuses.items()]
    rules += [(normalized.startswith(text), target) for text, target in prefixes.items()]
    out = normalized
    for applies, target in reversed(rules):
        out = F.when(applies, F.lit(target)).otherwise(out)
    return out


def quarantine_reprocess(curation: Curation, statuses: Mapping[str, str] = WIDER_STATUSES,
                         prefixes: Mapping[str, str] = WIDER_PREFIXES) -> DataFrame:
    """Quarantined rows that pass under wider status rules, and their effect on each order.

    ``effect`` compares the order's current row with the one it would have if the rules had
    always held: new_order, changed or unchanged. Both rows come from one aggregate per
    order; the stored tables are not touched.
    """
    status = wider_status(F.col("status_norm"), statuses, prefixes)
    rows = curation.classified.withColumn("_wider", status).withColumn(
        "_reason", rejection_reason(F.col("order_key"), F.col("quantity"), F.col("unit_price"),
                                    F.col("_wider")))
    fits, fitted = F.col("_reason").isNull(), F.col("reason").isNull()

    def current(accepted: Column, status_name: str) -> Column:
        values = {"status": F.col(status_name), "customer_id": F.col("customer_key"),
                  "product_id": F.col("product_key"), "unit_price": to_cents(F.col("unit_price"))}
        ranked = [values.get(c, F.col(c)).alias(c) for c in DEDUP_ORDER]
        # The newest change wins, then the earliest run, then the greatest values.
        return F.max(F.when(accepted, F.struct(
            ranked[0], (-F.col("run_seq")).alias("_earlier"), *ranked[1:])))

    orders = rows.where(F.col("order_key").isNotNull()).groupBy("order_key").agg(
        current(fitted, "status_norm").alias("_old"), current(fits, "_wider").alias("_new"),
        F.count_if(fits & ~fitted).alias("_gained")).where("_gained > 0")
    same = F.lit(True)
    for c in DEDUP_ORDER:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    effects = orders.select("order_key", F.when(F.col("_old").isNull(), "new_order")
                            .when(same, "unchanged").otherwise("changed").alias("effect"))
    gained = rows.where(fits & ~fitted)
    return gained.join(effects, "order_key").select(
        "pipeline_run_id", F.col("order_key").alias("order_id"), "updated_at",
        F.col("status_norm").alias("old_status"), F.col("_wider").alias("new_status"), "effect")


# DuckDB SQL stating the same reports by replaying every run, used to test the plans above.
REVENUE_RESTATEMENT_SQL = f"""WITH {CURATION_CTES},
closed AS (
  SELECT d.order_date, min(r.run_seq) AS closing_seq
  FROM (SELECT DISTINCT order_date FROM curated WHERE order_date IS NOT NULL) d
  JOIN runs r ON r._extracted_at AT TIME ZONE 'UTC' >= d.order_date + INTERVAL 1 DAY
  GROUP BY d.order_date
),
then_zone AS (
  SELECT * FROM (
    SELECT c.*, k.order_date AS day, row_number() OVER (
      PARTITION BY k.order_date, c.order_id ORDER BY c.updated_at DESC NULLS LAST, c.run_seq) AS rn
    FROM curated c JOIN closed k ON c.run_seq <= k.closing_seq)
  WHERE rn = 1 AND order_date = day AND status <> 'cancelled'
),
now_zone AS (
  SELECT * FROM zone WHERE status <> 'cancelled' AND order_date IN (SELECT order_date FROM closed)
),
pairs AS (
  SELECT coalesce(t.order_date, n.order_date) AS order_date, t.order_id AS was, n.order_id AS is_now,
    t.total_amount AS a, n.total_amount AS b
  FROM then_zone t FULL JOIN now_zone n ON t.order_id = n.order_id AND t.order_date = n.order_date
)
SELECT p.order_date, r.pipeline_run_id AS closing_run_id,
  coalesce(sum(a), 0) AS first_revenue, coalesce(sum(b), 0) AS current_revenue,
  coalesce(sum(b) FILTER (WHERE was IS NULL), 0) AS added_revenue,
  coalesce(sum(a) FILTER (WHERE is_now IS NULL), 0) AS removed_revenue,
  coalesce(sum(b - a), 0) AS corrected_revenue
FROM pairs p JOIN closed k ON p.order_date = k.order_date JOIN runs r ON r.run_seq = k.closing_seq
GROUP BY p.order_date, r.pipeline_run_id"""

DAILY_STATUS_SNAPSHOT_SQL = f"""WITH {CURATION_CTES},
versions AS (
  SELECT *, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM curated WHERE updated_at IS NOT NULL
),
held AS (
  SELECT d.day AS snapshot_date, v.status, v.total_amount, row_number() OVER (
    PARTITION BY d.day, v.order_id ORDER BY v.updated_at DESC, v.run_seq) AS rn
  FROM (SELECT DISTINCT day FROM versions) d JOIN versions v ON v.day <= d.day
)
SELECT snapshot_date, status, count(*) AS orders, sum(total_amount) AS total_amount
FROM held WHERE rn = 1 GROUP BY snapshot_date, status"""

_WIDER_CTES = CURATION_CTES.replace(
    "status_norm\n  FROM order_changes",
    "status_norm\n  FROM (SELECT * REPLACE (CASE WHEN lower(trim(status, ' ')) IN "
    "('completed', 'complete', 'done') THEN 'delivered' WHEN starts_with(lower(trim(status, ' ')), "
    "'awaiting-partner-confirmation/') THEN 'pending' ELSE status END AS status) FROM order_changes)")

QUARANTINE_REPROCESS_SQL = f"""WITH now_zone AS (WITH {CURATION_CTES} SELECT * FROM zone),
wider_zone AS (WITH {_WIDER_CTES} SELECT * FROM zone),
{CURATION_CTES},
gained AS (
  SELECT pipeline_run_id, order_key AS order_id, updated_at, status_norm AS old_status,
    CASE WHEN status_norm = 'completed' THEN 'delivered' ELSE 'pending' END AS new_status
  FROM verdicts WHERE reason = 'invalid_status' AND (status_norm = 'completed'
    OR starts_with(status_norm, 'awaiting-partner-confirmation/'))
)
SELECT g.*, CASE WHEN n.order_id IS NULL THEN 'new_order'
  WHEN (n.customer_id, n.product_id, n.quantity, n.unit_price, n.status, n.created_at, n.updated_at)
    IS DISTINCT FROM
    (w.customer_id, w.product_id, w.quantity, w.unit_price, w.status, w.created_at, w.updated_at)
  THEN 'changed' ELSE 'unchanged' END AS effect
FROM gained g LEFT JOIN now_zone n ON g.order_id = n.order_id
JOIN wider_zone w ON g.order_id = w.order_id"""


WITHDRAW_RUNS_SQL = f"""WITH {CURATION_CTES},
others AS (SELECT * EXCLUDE (record_type), CASE WHEN run_seq > min(run_seq) OVER (PARTITION BY order_id)
    THEN 'UPDATE' ELSE 'INSERT' END AS record_type FROM curated
  WHERE _extracted_at < TIMESTAMPTZ '2024-02-01 00:00:00+00' OR _extracted_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00'),
before AS (SELECT * FROM curated
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, run_seq) = 1),
after AS (SELECT * FROM others
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, run_seq) = 1)
SELECT b.order_id, CASE WHEN a.order_id IS NULL THEN 'removed' WHEN a.run_seq <> b.run_seq THEN 'replaced'
    ELSE 'retagged' END AS effect, b.pipeline_run_id AS old_run_id, a.pipeline_run_id AS new_run_id,
  b.status AS old_status, a.status AS new_status, b.total_amount AS old_total_amount, a.total_amount AS new_total_amount
FROM before b LEFT JOIN after a ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR a.run_seq <> b.run_seq OR a.record_type <> b.record_type"""
