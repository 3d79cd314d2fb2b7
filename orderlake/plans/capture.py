"""Capture bookkeeping: batch statistics, marks, lateness, latency and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import normalize_status, parse_id, seconds_between
from orderlake.operators.sizing import broadcast_if_small
from orderlake.schemas import (
    FRESHNESS_ERROR_HOURS, FRESHNESS_WARN_HOURS, INITIAL_MARK, SOURCE_COLUMNS, STATUSES,
)
from orderlake.sources.runs import batches, runs_of

DEFAULT_FRESHNESS_AS_OF = "2024-04-01 00:00:00"


def extract_batch_stats(changes: DataFrame) -> DataFrame:
    """Row count, distinct landed order ids and change-time range per batch."""
    return changes.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.min("updated_at").alias("min_updated_at"),
        F.max("updated_at").alias("max_updated_at"),
    )


def next_watermark(changes: DataFrame, manifest: DataFrame,
                   initial: str = INITIAL_MARK) -> DataFrame:
    """Capture mark before and after each run, replaying the high-water mark.

    The running maximum runs over one row per batch.
    """
    per_batch = changes.groupBy("batch_id").agg(F.count("*").alias("rows"),
                                                F.max("updated_at").alias("_newest"))
    runs = runs_of(manifest).join(per_batch, "batch_id")
    start = F.to_timestamp(F.lit(initial))
    upto = Window.orderBy("run_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.greatest(start, F.max("_newest").over(upto))
    marked = runs.withColumn("mark_after", after)
    before = F.coalesce(F.lag("mark_after").over(Window.orderBy("run_seq")), start)
    return marked.select("batch_id", before.alias("mark_before"), "mark_after", "rows")


def late_arrivals(changes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per batch after the first run: rows changed at or before the previous capture."""
    present = changes.select("batch_id").distinct()
    runs = runs_of(manifest).join(present, "batch_id", "left_semi")
    prev = runs.select("batch_id", "run_seq",
                       F.lag("_extracted_at").over(Window.orderBy("run_seq")).alias("_prev"))
    rows = changes.join(broadcast_if_small(prev.where(F.col("run_seq") > 1)), "batch_id")
    late = F.col("updated_at") <= F.col("_prev")
    return rows.groupBy("batch_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("updated_at").isNull()).alias("null_updated_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, seconds_between(F.col("updated_at"), F.col("_prev"))))
        .alias("max_late_seconds"),
    )


def capture_latency(changes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per batch: how long changes waited between their change time and the capture."""
    landed = broadcast_if_small(batches(manifest).select("batch_id", "landed_at"))
    lag = seconds_between(F.col("updated_at"), F.col("landed_at"))
    return changes.join(landed, "batch_id").groupBy("batch_id").agg(
        F.count("updated_at").alias("rows"),
        F.avg(lag).alias("avg_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )


def most_changed_orders(changes: DataFrame, k: int = 20) -> DataFrame:
    """The k order ids (as landed) with the most change images.

    All orders are only counted; the batches and times are gathered for the k orders found.
    """
    images = changes.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count("*").alias("images"))
    most = images.orderBy(F.desc("images"), "order_id").limit(k)
    per_order = changes.join(F.broadcast(most), "order_id").groupBy("order_id", "images").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    )
    return per_order.orderBy(F.desc("images"), "order_id")


def batch_processing_status(manifest: DataFrame) -> DataFrame:
    """Per batch: attempts, failures, final status, processing time, skipped."""
    minutes = seconds_between(F.col("landed_at"), F.col("finished_at")) / F.lit(60.0)
    processed = F.col("status") == "processed"
    per = manifest.groupBy("batch_id").agg(
        F.min("mode").alias("mode"),
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failed_attempts"),
        F.max_by("status", "attempt").alias("final_status"),
        F.max_by(F.when(processed, minutes), F.when(processed, F.col("attempt")))
        .alias("processing_minutes"),
    )
    return per.select("batch_id", "mode", "landed_at", "attempts", "failed_attempts",
                      "final_status", "processing_minutes",
                      (F.col("final_status") == "failed").alias("skipped"))


def source_status_counts(source: DataFrame) -> DataFrame:
    """Orders per exact status text of the source, with exact validity."""
    return source.groupBy("status").agg(F.count("*").alias("orders")).select(
        "status", "orders", F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)).alias("valid")
    ).orderBy("status")


def repair_timestamps(source: DataFrame) -> DataFrame:
    """Raise a change time that precedes the creation time up to the creation time."""
    early = F.coalesce(F.col("updated_at") < F.col("created_at"), F.lit(False))
    return source.select(
        *[F.when(early, F.col("created_at")).otherwise(F.col("updated_at")).alias("updated_at")
          if c == "updated_at" else F.col(c) for c in SOURCE_COLUMNS],
        early.alias("repaired"),
    )


def stored_mark(changes: DataFrame, initial: str = INITIAL_MARK):
    """The stored capture mark as a scalar column: newest landed change, else ``initial``."""
    newest = changes.agg(F.max("updated_at")).scalar()
    return F.coalesce(newest, F.to_timestamp(F.lit(initial)))


def missed_changes(source: DataFrame, changes: DataFrame) -> DataFrame:
    """Source changes at or before the mark whose (order, change time) never landed."""
    mark = changes.agg(F.max("updated_at")).scalar()
    landed = changes.select(parse_id(F.col("order_id")).alias("order_id"), "updated_at") \
        .where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull()).distinct()
    due = source.where(F.col("updated_at") <= mark)
    missed = due.join(landed, ["order_id", "updated_at"], "left_anti")
    return missed.select("order_id", "updated_at", "status",
                         (seconds_between(F.col("updated_at"), mark) / F.lit(3600.0)).alias("lag_hours"))


def reconcile_source_to_fact(source: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders where the source and the order fact disagree, with the kind of disagreement."""
    s = source.select("order_id", F.col("updated_at").alias("s_at"),
                      *[F.col(c).alias(f"s_{c}") for c in ("customer_id", "product_id", "quantity",
                                                            "unit_price")],
                      normalize_status(F.col("status")).alias("s_status"), F.lit(True).alias("_s"))
    f = fact.select("order_id", F.col("updated_at").alias("f_at"),
                    *[F.col(c).alias(f"f_{c}") for c in ("customer_id", "product_id", "quantity",
                                                          "unit_price", "status")],
                    F.lit(True).alias("_f"))
    both = s.join(f, "order_id", "full_outer")
    same = None
    for c in ("customer_id", "product_id", "quantity", "unit_price", "status"):
        term = F.coalesce(F.col(f"s_{c}") == F.col(f"f_{c}"), F.lit(False))
        same = term if same is None else same & term
    state = (
        F.when(F.col("_f").isNull(), F.lit("missing_in_fact"))
        .when(F.col("_s").isNull(), F.lit("missing_in_source"))
        .when(F.col("f_at").isNull() | (F.col("f_at") < F.col("s_at")), F.lit("stale"))
        .when(F.col("f_at") > F.col("s_at"), F.lit("ahead"))
        .when(~same, F.lit("differs"))
    )
    return both.select("order_id", state.alias("state"), F.col("s_at").alias("source_updated_at"),
                       F.col("f_at").alias("fact_updated_at")).where(F.col("state").isNotNull())


def check_freshness(zone: DataFrame, as_of: str = DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """Age of the newest change in the zone: pass, warn after 25 h, error after 49 h."""
    newest = zone.agg(F.max("updated_at").alias("newest_updated_at"))
    age = seconds_between(F.col("newest_updated_at"), F.to_timestamp(F.lit(as_of))) / F.lit(3600.0)
    return newest.select(
        "newest_updated_at",
        age.alias("age_hours"),
        F.when(F.col("newest_updated_at").isNull(), F.lit("error"))
        .when(age <= FRESHNESS_WARN_HOURS, F.lit("pass"))
        .when(age <= FRESHNESS_ERROR_HOURS, F.lit("warn"))
        .otherwise(F.lit("error")).alias("freshness"),
    )


# DuckDB SQL stating each capture query over the stored tables, used to test
# the plans above.
def _runs_sql() -> str:
    return """runs AS (
  SELECT batch_id, landed_at, row_number() OVER (ORDER BY landed_at, batch_id) AS run_seq
  FROM (SELECT batch_id, min(landed_at) AS landed_at FROM batch_manifest GROUP BY batch_id)
  WHERE batch_id IN (SELECT batch_id FROM order_changes)
)"""


EXTRACT_BATCH_STATS_SQL = """SELECT batch_id, count(*) AS row_count,
  count(DISTINCT order_id) AS distinct_orders, min(updated_at) AS min_updated_at,
  max(updated_at) AS max_updated_at
FROM order_changes GROUP BY batch_id"""

NEXT_WATERMARK_SQL = f"""WITH {_runs_sql()},
per AS (SELECT batch_id, count(*) AS rows, max(updated_at) AS newest FROM order_changes GROUP BY batch_id),
marks AS (
  SELECT r.batch_id, r.run_seq, p.rows,
    greatest(TIMESTAMPTZ '2020-01-01 00:00:00+00',
             coalesce(max(p.newest) OVER (ORDER BY r.run_seq ROWS UNBOUNDED PRECEDING),
                      TIMESTAMPTZ '2020-01-01 00:00:00+00')) AS mark_after
  FROM runs r JOIN per p ON r.batch_id = p.batch_id
)
SELECT batch_id,
  coalesce(lag(mark_after) OVER (ORDER BY run_seq), TIMESTAMPTZ '2020-01-01 00:00:00+00') AS mark_before,
  mark_after, rows
FROM marks"""

LATE_ARRIVALS_SQL = f"""WITH {_runs_sql()},
prev AS (SELECT batch_id, run_seq, lag(landed_at) OVER (ORDER BY run_seq) AS prev_at FROM runs)
SELECT c.batch_id, count(*) AS rows, count(*) FILTER (WHERE c.updated_at IS NULL) AS null_updated_rows,
  count(*) FILTER (WHERE c.updated_at <= p.prev_at) AS late_rows,
  max((epoch_us(p.prev_at) - epoch_us(c.updated_at)) / 1000000.0)
    FILTER (WHERE c.updated_at <= p.prev_at) AS max_late_seconds
FROM order_changes c JOIN prev p ON c.batch_id = p.batch_id
WHERE p.run_seq > 1 GROUP BY c.batch_id"""

CAPTURE_LATENCY_SQL = """SELECT c.batch_id, count(c.updated_at) AS rows,
  avg((epoch_us(m.landed_at) - epoch_us(c.updated_at)) / 1000000.0) AS avg_lag_seconds,
  max((epoch_us(m.landed_at) - epoch_us(c.updated_at)) / 1000000.0) AS max_lag_seconds
FROM order_changes c
JOIN (SELECT batch_id, min(landed_at) AS landed_at FROM batch_manifest GROUP BY batch_id) m
  ON c.batch_id = m.batch_id
GROUP BY c.batch_id"""

MOST_CHANGED_ORDERS_SQL = """SELECT order_id, count(*) AS images, count(DISTINCT batch_id) AS batches,
  min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM order_changes WHERE order_id IS NOT NULL GROUP BY order_id
ORDER BY images DESC, order_id LIMIT 20"""

BATCH_PROCESSING_STATUS_SQL = """SELECT batch_id, min(mode) AS mode, min(landed_at) AS landed_at,
  count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failed_attempts,
  arg_max(status, attempt) AS final_status,
  arg_max((epoch_us(finished_at) - epoch_us(landed_at)) / 60000000.0, attempt)
    FILTER (WHERE status = 'processed') AS processing_minutes,
  arg_max(status, attempt) = 'failed' AS skipped
FROM batch_manifest GROUP BY batch_id"""

SOURCE_STATUS_COUNTS_SQL = """SELECT status, count(*) AS orders,
  status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') AS valid
FROM shop_orders GROUP BY status ORDER BY status"""

REPAIR_TIMESTAMPS_SQL = """SELECT order_id, customer_id, product_id, quantity, unit_price, status,
  created_at, CASE WHEN updated_at < created_at THEN created_at ELSE updated_at END AS updated_at,
  coalesce(updated_at < created_at, false) AS repaired
FROM shop_orders"""

MISSED_CHANGES_SQL = """WITH mark AS (SELECT max(updated_at) AS m FROM order_changes),
landed AS (
  SELECT DISTINCT CASE WHEN regexp_matches(regexp_replace(order_id, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '^[+-]?[0-9]+$')
    THEN TRY_CAST(regexp_replace(order_id, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS BIGINT) END AS order_id, updated_at
  FROM order_changes
)
SELECT s.order_id, s.updated_at, s.status,
  (epoch_us((SELECT m FROM mark)) - epoch_us(s.updated_at)) / 3600000000.0 AS lag_hours
FROM shop_orders s
WHERE s.updated_at <= (SELECT m FROM mark)
  AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.order_id = s.order_id AND l.updated_at = s.updated_at)"""

EXTRACT_FULL_LOAD_SQL = """SELECT order_id, customer_id, product_id, quantity, unit_price, status,
  created_at, updated_at FROM shop_orders"""

EXTRACT_INCREMENTAL_SQL = """SELECT order_id, customer_id, product_id, quantity, unit_price, status,
  created_at, updated_at FROM shop_orders
WHERE updated_at > coalesce((SELECT max(updated_at) FROM order_changes), TIMESTAMPTZ '2020-01-01 00:00:00+00')"""

EXTRACT_WITH_LOOKBACK_SQL = """SELECT order_id, customer_id, product_id, quantity, unit_price, status,
  created_at, updated_at FROM shop_orders
WHERE updated_at > coalesce((SELECT max(updated_at) FROM order_changes), TIMESTAMPTZ '2020-01-01 00:00:00+00')
  - INTERVAL 2 HOUR"""


def _with_models(final: str) -> str:
    from orderlake.plans.models import _with_models as wrap
    return wrap(final)


CHECK_FRESHNESS_SQL = _with_models("""SELECT newest AS newest_updated_at,
  (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(newest)) / 3600000000.0 AS age_hours,
  CASE WHEN newest IS NULL THEN 'error'
       WHEN (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(newest)) / 3600000000.0 <= 25 THEN 'pass'
       WHEN (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(newest)) / 3600000000.0 <= 49 THEN 'warn'
       ELSE 'error' END AS freshness
FROM (SELECT max(updated_at) AS newest FROM zone)""")

RECONCILE_SOURCE_TO_FACT_SQL = _with_models("""SELECT * FROM (
  SELECT coalesce(s.order_id, f.order_id) AS order_id,
    CASE WHEN f.order_id IS NULL THEN 'missing_in_fact'
         WHEN s.order_id IS NULL THEN 'missing_in_source'
         WHEN f.updated_at IS NULL OR f.updated_at < s.updated_at THEN 'stale'
         WHEN f.updated_at > s.updated_at THEN 'ahead'
         WHEN NOT coalesce(s.customer_id = f.customer_id AND s.product_id = f.product_id
                  AND s.quantity = f.quantity AND s.unit_price = f.unit_price
                  AND CASE lower(trim(s.status, ' ')) WHEN 'complete' THEN 'completed'
                        WHEN 'done' THEN 'completed' WHEN 'canceled' THEN 'cancelled'
                        ELSE lower(trim(s.status, ' ')) END = f.status, false) THEN 'differs'
    END AS state,
    s.updated_at AS source_updated_at, f.updated_at AS fact_updated_at
  FROM shop_orders s FULL OUTER JOIN fact f ON s.order_id = f.order_id)
WHERE state IS NOT NULL""")
