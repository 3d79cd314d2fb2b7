"""Landed JSON-lines batches not yet read: gate, parse and recover pending batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.sizing import broadcast_if_small
from orderlake.plans.curation import Curation
from orderlake.schemas import FACT_COLUMNS, RAW_FIELDS
from orderlake.sources.landed import assign_batches, is_object_line, parse_lines
from orderlake.sources.runs import batches

MAX_EXTRA_KEYS = 1000


def batch_states(manifest: DataFrame) -> DataFrame:
    """One row per batch with its fields and the status of its highest attempt."""
    last = manifest.groupBy("batch_id").agg(F.max_by("status", "attempt").alias("final_status"))
    return batches(manifest).join(last, "batch_id")


def pending_batches(manifest: DataFrame) -> DataFrame:
    """Batches whose highest attempt failed or that landed and were never processed."""
    return batch_states(manifest).where(F.col("final_status").isin("failed", "landed"))


def landed_changes(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed lines as change rows (batch_id and the eight raw fields).

    Malformed lines stay, with all fields null, so they quarantine as
    missing_order_id; empty lines are skipped.
    """
    owned = assign_batches(lines, batches(manifest))
    return parse_lines(owned, keep=("batch_id",)).select("batch_id", *RAW_FIELDS)


def validate_landed_batches(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Gate of each landed, unprocessed batch: line counts, readable rows, pass or stop."""
    waiting = batch_states(manifest).where(F.col("final_status") == "landed")
    owned = assign_batches(lines, waiting.select("batch_id", "file_path"))
    nonempty = F.col("line") != ""
    counts = owned.groupBy("batch_id").agg(
        F.count_distinct("file_path").alias("files"),
        F.count_if(nonempty).alias("lines"),
        F.count_if(~nonempty).alias("empty_lines"),
        F.count_if(nonempty & ~is_object_line(F.col("line"))).alias("malformed_lines"),
    )
    spans = parse_lines(owned, keep=("batch_id",)).groupBy("batch_id").agg(
        F.min("updated_at").alias("min_updated_at"), F.max("updated_at").alias("max_updated_at"))
    zero = F.lit(0).cast("bigint")
    out = waiting.select("batch_id").join(counts, "batch_id", "left").join(spans, "batch_id", "left")
    rows = F.coalesce(F.col("lines"), zero) - F.coalesce(F.col("malformed_lines"), zero)
    return out.select(
        "batch_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("files", "lines", "empty_lines",
                                                        "malformed_lines")],
        rows.alias("rows"), "min_updated_at", "max_updated_at", (rows > 0).alias("passed"),
    )


def all_batches(changes: DataFrame, lines: DataFrame, manifest: DataFrame) -> Curation:
    """Curation over the stored change rows plus the landed, not yet read lines."""
    return Curation(changes.unionByName(landed_changes(lines, manifest)), manifest)


def process_pending(changes: DataFrame, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Curated rows of the pending runs, tagged against every earlier run."""
    curation = all_batches(changes, lines, manifest)
    pending = pending_batches(manifest).select("batch_id")
    return curation.curated.join(broadcast_if_small(pending), "batch_id", "left_semi").select(
        *curation.curated_rows().columns)


def extra_keys(lines: DataFrame) -> list[str]:
    """Names of keys in landed lines that are neither raw fields nor columns of the fact.

    They become columns, so more than ``MAX_EXTRA_KEYS`` of them are an error.
    """
    known = [c.lower() for c in (*RAW_FIELDS, *FACT_COLUMNS)]
    body = lines.where((F.col("line") != "") & is_object_line(F.col("line")))
    keys = body.select(F.explode(F.json_object_keys("line")).alias("k")).where(~F.lower("k").isin(known)).distinct()
    found = sorted(r[0] for r in keys.limit(MAX_EXTRA_KEYS + 1).collect())
    if len(found) > MAX_EXTRA_KEYS:
        raise ValueError(f"landed lines hold more than {MAX_EXTRA_KEYS} different extra keys")
    return found


def landed_changes_with_extras(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``landed_changes`` with the extra keys of the lines as text columns."""
    extra = T.StructType([T.StructField(k, T.StringType()) for k in extra_keys(lines)])
    owned = assign_batches(lines, batches(manifest))
    parsed = parse_lines(owned.withColumn("text", F.col("line")), keep=("batch_id", "text"))
    if not len(extra):
        return parsed.select("batch_id", *RAW_FIELDS)
    return parsed.withColumn("extra", F.from_json(F.when(~F.col("malformed"), F.col("text")), extra)).select(
        "batch_id", *RAW_FIELDS, "extra.*")
