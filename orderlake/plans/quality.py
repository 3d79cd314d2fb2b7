"""Data checks, the per-run quality mart and the run audit.

The 37 assertions run on the final tables (``run_data_checks``). The mart and
the audit need each run's outcome as the tables stood right after that run
(``check_results``); those come from the as-of intervals of ``orderlake.operators.asof`` in one
pass over all runs, not from replaying the runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.ratios import percent
from orderlake.operators.asof import (
    holders_as_of, presence, repeated_keys, running_counts, span_changes, version_intervals,
)
from orderlake.operators.materialize import materialize
from orderlake.operators.sizing import broadcast_if_small
from orderlake.plans.curation import Curation
from orderlake.plans.models import (
    Models, fact_from_flags, flag_rows, orders_enriched, product_category, stg_orders,
)
from orderlake.schemas import (
    BUSINESS_KEY, CURATED_COLUMNS, FACT_COLUMNS, INSERT, INVALID_STATUS, INVALID_VALUES, MART_COLUMNS,
    STATUSES, UPDATE,
)

PASSED, FAILED, SKIPPED = "passed", "failed", "skipped"
RECORD_TYPES = ("INSERT", "UPDATE")


@dataclass(frozen=True)
class Assertion:
    model: str
    column: str
    test: str


def _not_null(model: str, cols: list[str]) -> list[Assertion]:
    return [Assertion(model, c, "not_null") for c in cols]


# The 37 assertions, grouped by model.
ASSERTIONS: list[Assertion] = [
    *_not_null("stg_orders", ["order_id", "customer_id", "product_id", "quantity", "unit_price",
                              "status", "_extracted_at"]),
    Assertion("stg_orders", "order_id", "unique"),
    Assertion("stg_orders", "status", "accepted_values"),
    Assertion("stg_orders", "record_type", "accepted_values"),
    *_not_null("orders_enriched", ["order_id", "total_amount"]),
    *_not_null("orders_quality_flags", ["order_id", "is_valid_quantity", "is_valid_price",
                                        "is_valid_overall"]),
    *_not_null("fact_orders", ["order_id", "customer_id", "product_id", "status", "total_amount",
                               "is_insert", "is_update"]),
    Assertion("fact_orders", "order_id", "unique"),
    Assertion("fact_orders", "status", "accepted_values"),
    Assertion("fact_orders", "record_type", "accepted_values"),
    Assertion("fact_orders", "product_id", "relationships"),
    Assertion("fact_orders", "total_amount", "amount_matches"),
    *_not_null("dim_product", ["product_id", "product_category"]),
    Assertion("dim_product", "product_id", "unique"),
    *_not_null("dim_date", ["date_id", "is_weekend"]),
    Assertion("dim_date", "date_id", "unique"),
    *_not_null("mart_data_quality", ["pipeline_run_id", "quarantine_rate_pct"]),
    Assertion("mart_data_quality", "pipeline_run_id", "unique"),
]

ACCEPTED = {"status": STATUSES, "record_type": RECORD_TYPES}


def row_failure(a: Assertion) -> Column | None:
    """A per-row failure flag for row-local assertions; None for set-level ones."""
    c = F.col(a.column)
    if a.test == "not_null":
        return c.isNull()
    if a.test == "accepted_values":
        return c.isNotNull() & ~c.isin(*ACCEPTED[a.column])
    if a.test == "amount_matches":
        expected = F.round(F.col("quantity") * F.col("unit_price"), 2)
        return F.coalesce(F.abs(c - expected) > F.lit(0.01), F.lit(False))
    return None


def _count_failures(df: DataFrame, model: str) -> DataFrame:
    """One scan of ``df`` counting failing rows of every row-local assertion of ``model``."""
    local = [a for a in ASSERTIONS if a.model == model and row_failure(a) is not None]
    agg = df.agg(*[F.count_if(row_failure(a)).alias(f"f{i}") for i, a in enumerate(local)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(a.model).alias("model"), F.lit(a.column).alias("column_name"),
                 F.lit(a.test).alias("test"), F.col(f"f{i}").alias("failing_rows"))
        for i, a in enumerate(local)])).alias("r")).select("r.*")


def _unique_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    """Rows whose non-null ``column`` value occurs more than once."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                      .cast("bigint").alias("failing_rows")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.lit("unique").alias("test"), "failing_rows")


def evaluate_assertions(tables: dict[str, DataFrame]) -> DataFrame:
    """model, column_name, test, failing_rows, passed for all 37 assertions."""
    parts = [_count_failures(df, m) for m, df in tables.items()]
    parts += [_unique_failures(tables[a.model], a.model, a.column)
              for a in ASSERTIONS if a.test == "unique"]
    fact, dim = tables["fact_orders"], tables["dim_product"]
    orphans = fact.where(F.col("product_id").isNotNull()).join(
        dim.select("product_id"), "product_id", "left_anti")
    parts.append(orphans.agg(F.count("*").alias("failing_rows")).select(
        F.lit("fact_orders").alias("model"), F.lit("product_id").alias("column_name"),
        F.lit("relationships").alias("test"), "failing_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "column_name", "test", F.col("failing_rows").cast("bigint"),
                      (F.col("failing_rows") == 0).alias("passed"))


# The tables that are followed over the runs, and the models whose assertions read them. Staging,
# enriched and flagged orders have the rows of the fact.
TRACKED = {
    "fact_orders": ("stg_orders", "orders_enriched", "orders_quality_flags", "fact_orders"),
    "dim_product": ("dim_product",),
    "dim_date": ("dim_date",),
    "mart_data_quality": ("mart_data_quality",),
}


def _listed(measures: dict[int, str]) -> Column:
    """One row per assertion: its place ``k`` and the ``change`` of its failing rows."""
    return F.inline(F.array(*[F.struct(F.lit(k).alias("k"), F.col(c).alias("change")) for k, c in measures.items()]))


def _repeated_and_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Changes of assertions over several rows, from the running counts of each table's keys.

    Products count the orders that name them as well, to find those that are not listed. There are
    as many order ids as orders, so only those that repeat are counted.
    """
    unique = {k: a for k, a in enumerate(ASSERTIONS) if a.test == "unique"}
    column = {table: next(a.column for a in unique.values() if a.model in models) for table, models in TRACKED.items()}

    def counted(table: str, key: str, part: str, **counts: int) -> DataFrame:
        spans = repeated_keys(tables[table], key) if key == "order_id" else tables[table]
        changes = span_changes(spans, {n: F.lit(v) for n, v in counts.items()}, [key])
        return changes.select(F.lit(part).alias("part"), F.col(key).cast("string").alias("key"), "at", *counts)

    keys = [counted(table, key, table, rows=1, orders=0) for table, key in column.items()]
    keys.append(counted("fact_orders", "product_id", "dim_product", rows=0, orders=1))
    held = running_counts(reduce(DataFrame.unionByName, keys), ["part", "key"], ["rows", "orders"])
    failing = {"repeated": F.when(F.col("rows") > 1, F.col("rows")),
               "orphans": F.when((F.col("part") == "dim_product") & (F.col("rows") == 0), F.col("orders"))}
    failing = {n: F.when(F.col("key").isNotNull(), F.coalesce(f, F.lit(0))).otherwise(0) for n, f in failing.items()}
    before = Window.partitionBy("part", "key").orderBy("at")
    values = held.select("part", "key", "at", *[f.alias(n) for n, f in failing.items()])
    changes = values.select("part", "at", *[(F.col(n) - F.lag(n, 1, 0).over(before)).alias(n) for n in failing])
    sums = changes.groupBy("part", "at").agg(*[F.sum(n).alias(n) for n in failing])
    table_of = {model: table for table, models in TRACKED.items() for model in models}
    parts = [sums.where(F.col("part") == table).select("at", _listed(
        {k: "repeated" for k, a in unique.items() if table_of[a.model] == table})) for table in TRACKED]
    orphans = {k: "orphans" for k, a in enumerate(ASSERTIONS) if a.test == "relationships"}
    return reduce(DataFrame.unionByName, [*parts, sums.where("part = 'dim_product'").select("at", _listed(orphans))])


def results_per_run(tables: dict[str, DataFrame], runs: DataFrame) -> DataFrame:
    """run_seq, model, column_name, test, failing_rows and passed: every assertion after every run.

    The rows of ``tables`` carry the runs [valid_from, valid_to) during which they were there.
    Failures are summed as changes in run order, so no run's tables are rebuilt.
    """
    changes = [materialize(_repeated_and_orphans(tables), "key-changes")]
    for table, models in TRACKED.items():
        local = {k: row_failure(a) for k, a in enumerate(ASSERTIONS) if a.model in models and row_failure(a) is not None}
        sums = span_changes(tables[table], {f"f{k}": c for k, c in local.items()}).groupBy("at").agg(
            *[F.sum(f"f{k}").alias(f"f{k}") for k in local])
        changes.append(sums.select("at", _listed({k: f"f{k}" for k in local})))
    every = runs.select(F.col("run_seq").alias("at"), F.explode(F.array(*map(F.lit, range(len(ASSERTIONS))))).alias("k"),
                        F.lit(0).alias("change"), F.lit(True).alias("shown"))
    per_run = reduce(DataFrame.unionByName, changes).unionByName(every, allowMissingColumns=True).groupBy("k", "at").agg(
        F.sum("change").alias("change"), F.max("shown").alias("shown"))
    upto = Window.partitionBy("k").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = F.array(*[F.struct(F.lit(a.model).alias("model"), F.lit(a.column).alias("column_name"),
                               F.lit(a.test).alias("test")) for a in ASSERTIONS])
    return per_run.withColumn("failing_rows", F.sum("change").over(upto)).where("shown").select(
        F.col("at").alias("run_seq"), names[F.col("k")].alias("a"), "failing_rows").select(
        "run_seq", "a.*", "failing_rows", (F.col("failing_rows") == 0).alias("passed"))


class Quality:
    """Checks, mart and audit over one ``Models``."""

    def __init__(self, models: Models, run_ids: list[str] | None = None):
        """``run_ids``: the runs whose results are wanted; those of others may then be wrong."""
        self.models = models
        self.curation: Curation = models.curation
        self.run_ids = run_ids

    # ---- per-run state -------------------------------------------------
    @cached_property
    def intervals(self) -> DataFrame:
        """Each order's zone row after every run that curated it, with its run interval.

        Rows that were replaced before the first of the wanted runs, or came after the last, are
        left out: they change no result of the runs between.
        """
        if "curated" not in self.curation.materialize:  # the checks and the duplicates read it several times
            return self._wanted(self.curation.states(materialize(self.curation.versions, "versions")))
        return self._wanted(self.curation.states())

    def _wanted(self, spans: DataFrame) -> DataFrame:
        if self.run_ids is None:
            return spans
        ids = spans.sparkSession.createDataFrame([(i,) for i in self.run_ids], "pipeline_run_id string")
        first, last = self.curation.runs.join(ids, "pipeline_run_id").agg(F.min("run_seq"), F.max("run_seq")).first()
        return spans.where((F.col("valid_from") <= F.lit(last)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(first))))

    @cached_property
    def check_results(self) -> DataFrame:
        """Every assertion on the tables as they stood right after each run."""
        spans = ("valid_from", "valid_to")
        sized = orders_enriched(stg_orders(self.intervals, spans), spans).withColumn("_same_key", F.lit(1))
        fact = fact_from_flags(flag_rows(sized, spans), [*(c for c in FACT_COLUMNS if c != "first_seen_at"), *spans])
        products = presence(fact, "product_id")
        always = (F.lit(0).alias("valid_from"), F.lit(None).cast("int").alias("valid_to"))
        return results_per_run({
            "fact_orders": fact,
            "dim_product": products.withColumn("product_category", product_category(F.col("product_id"))),
            "dim_date": self.models.dim_date().select("*", *always),
            "mart_data_quality": self.counts_per_run.select("*", F.col("run_seq").alias("valid_from"), always[1]),
        }, self.counts_per_run)

    def check_results_per_run(self) -> DataFrame:
        """``check_results`` by run id."""
        runs = self.counts_per_run.select("run_seq", "pipeline_run_id")
        return self.check_results.join(runs, "run_seq").select(
            "pipeline_run_id", "model", "column_name", "test", "failing_rows", "passed")

    @cached_property
    def run_status(self) -> DataFrame:
        """run_seq and dbt_test_status: passed when all assertions hold after the run."""
        return self.check_results.groupBy("run_seq").agg(
            F.when(F.bool_and("passed"), F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("dbt_test_status"))

    @cached_property
    def duplicates_per_run(self) -> DataFrame:
        """run_seq, duplicate_rows: a run's curated orders flagged duplicate right after it.

        Only business keys that several orders ever had are followed over the runs. They are
        found by a hash, which may let a few others through, and counted by the key itself.
        """
        keyed = self.intervals.select("order_id", *BUSINESS_KEY, "valid_from", "valid_to", F.xxhash64(*BUSINESS_KEY).alias("_hash"))
        orders = keyed.groupBy("_hash").agg(F.min("order_id").alias("low"), F.max("order_id").alias("high"))
        shared = broadcast_if_small(materialize(orders.where("low != high").select("_hash"), "shared-keys"))
        held = holders_as_of(keyed.join(shared, "_hash", "left_semi"), BUSINESS_KEY)
        return held.groupBy(F.col("valid_from").alias("run_seq")).agg(
            F.count_if(F.col("holders") > 1).alias("duplicate_rows"))

    @cached_property
    def counts_per_run(self) -> DataFrame:
        """Per run: curated and quarantined rows, by kind and reason, and the quarantine rate.

        Stored, one row per run, as the checks read it several times.
        """
        cur = self.curation.curated.groupBy("run_seq").agg(
            F.count("*").alias("curated_rows"),
            F.count_if(F.col("record_type") == INSERT).alias("insert_rows"),
            F.count_if(F.col("record_type") == UPDATE).alias("update_rows"),
        )
        quarantine = self.curation.row_counts.where(F.col("reason").isNotNull()).groupBy("run_seq").agg(
            F.sum("n").alias("quarantine_rows"),
            F.sum(F.when(F.col("reason") == INVALID_VALUES, F.col("n"))).alias("invalid_quantity_count"),
            F.sum(F.when(F.col("reason") == INVALID_STATUS, F.col("n"))).alias("invalid_status_count"),
            F.min(F.struct(-F.col("n"), F.col("reason"))).alias("_mode"),
        )
        runs = self.curation.present_runs.select("run_seq", "pipeline_run_id", "_extracted_at")
        counted = runs.join(cur, "run_seq", "left").join(quarantine, "run_seq", "left").fillna(0)
        total = F.col("curated_rows") + F.col("quarantine_rows")
        return materialize(counted.withColumn("total_rows", total.cast("bigint")).withColumn(
            "quarantine_rate_pct", percent(F.col("quarantine_rows"), total)), "run-counts")

    def run_quality(self) -> DataFrame:
        """Each run's quarantine figures and check outcome."""
        return self.counts_per_run.join(self.run_status, "run_seq", "left").select(
            "pipeline_run_id", "quarantine_rows", "quarantine_rate_pct",
            F.coalesce("dbt_test_status", F.lit(SKIPPED)).alias("dbt_test_status"))

    # ---- tables ---------------------------------------------------------
    def mart_data_quality(self) -> DataFrame:
        """One frozen row of quality metrics per run, fully rejected runs included."""
        joined = self.counts_per_run.join(self.duplicates_per_run, "run_seq", "left").join(
            self.run_status, "run_seq", "left").fillna(0, ["duplicate_rows"])
        quarantined, duplicates = F.col("quarantine_rows"), F.col("duplicate_rows")
        top = (F.when((quarantined == 0) & (duplicates == 0), F.lit(None))
               .when(quarantined >= duplicates, F.col("_mode.reason"))
               .otherwise(F.lit("duplicate")))
        return joined.select(
            "*",
            F.to_date("_extracted_at").alias("run_date"),
            F.col("_extracted_at").alias("run_timestamp"),
            top.alias("top_rejection_reason"),
        ).withColumn("dbt_test_status", F.coalesce("dbt_test_status", F.lit(SKIPPED))).select(*MART_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        m = self.models
        return {
            "stg_orders": m.stg,
            "orders_enriched": m.enriched,
            "orders_quality_flags": m.flags,
            "fact_orders": m.fact,
            "dim_product": m.dim_product,
            "dim_date": m.dim_date(),
            "mart_data_quality": self.mart_data_quality(),
        }

    def run_data_checks(self) -> DataFrame:
        return evaluate_assertions(self.tables())

    def run_audit(self) -> DataFrame:
        """One audit record per run: real counts and the run's check outcome."""
        runs = self.counts_per_run.withColumn("run_number", F.row_number().over(Window.orderBy("run_seq")))
        return runs.join(self.run_status, "run_seq", "left").select(
            F.col("run_number").cast("bigint").alias("id"),
            F.col("pipeline_run_id").alias("run_id"),
            F.to_date("_extracted_at").alias("run_date"),
            "curated_rows", "quarantine_rows",
            F.coalesce(F.col("dbt_test_status"), F.lit(SKIPPED)).alias("dbt_test_status"),
            F.current_timestamp().alias("created_at"),
        )


# DuckDB SQL stating the frozen per-run mart by brute force: the zone as of
# every run is rebuilt from all curated rows up to that run, and checked.
def _mart_ctes() -> str:
    from orderlake.functions.sql_text import half_up_ratio_sql

    rate = half_up_ratio_sql("q.quarantine_rows * 100",
                             "coalesce(c.curated_rows, 0) + coalesce(q.quarantine_rows, 0)", 2)
    return f"""
present AS (SELECT * FROM runs WHERE batch_id IN (SELECT batch_id FROM order_changes)),
as_of_run AS (SELECT p.run_seq AS as_of_seq, c.* EXCLUDE (run_seq), c.run_seq AS src
         FROM present p JOIN curated c ON c.run_seq <= p.run_seq),
state AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY as_of_seq, order_id ORDER BY updated_at DESC NULLS LAST, src)
    AS rn FROM as_of_run) WHERE rn = 1),
held AS (SELECT *, count(*) OVER (PARTITION BY as_of_seq, customer_id, product_id, quantity, unit_price, status)
           AS holders FROM state),
dups AS (SELECT h.as_of_seq AS run_seq, count(*) FILTER (WHERE h.holders > 1) AS duplicate_rows
         FROM held h JOIN curated c ON c.run_seq = h.as_of_seq AND c.order_id = h.order_id GROUP BY h.as_of_seq),
fails AS (SELECT as_of_seq AS run_seq, count(*) FILTER (WHERE customer_id IS NULL OR product_id IS NULL
            OR quantity IS NULL OR unit_price IS NULL OR status IS NULL OR total_amount IS NULL
            OR _extracted_at IS NULL) AS failing FROM state GROUP BY as_of_seq),
cur AS (SELECT run_seq, count(*) AS curated_rows,
          count(*) FILTER (WHERE record_type = 'INSERT') AS insert_rows,
          count(*) FILTER (WHERE record_type = 'UPDATE') AS update_rows
        FROM curated GROUP BY run_seq),
reasons AS (SELECT run_seq, reason, count(*) AS n FROM verdicts WHERE reason IS NOT NULL
            GROUP BY run_seq, reason),
q AS (SELECT run_seq, sum(n) AS quarantine_rows,
        coalesce(sum(n) FILTER (WHERE reason = 'invalid_quantity_or_price'), 0) AS iq,
        coalesce(sum(n) FILTER (WHERE reason = 'invalid_status'), 0) AS ist,
        arg_min(reason, (-n, reason)) AS top_reason
      FROM reasons GROUP BY run_seq),
mart AS (
SELECT p.pipeline_run_id, CAST(p._extracted_at AT TIME ZONE 'UTC' AS DATE) AS run_date,
  p._extracted_at AS run_timestamp, coalesce(c.curated_rows, 0) AS curated_rows,
  CAST(coalesce(q.quarantine_rows, 0) AS BIGINT) AS quarantine_rows,
  CAST(coalesce(c.curated_rows, 0) + coalesce(q.quarantine_rows, 0) AS BIGINT) AS total_rows,
  coalesce(c.insert_rows, 0) AS insert_rows, coalesce(c.update_rows, 0) AS update_rows,
  coalesce(d.duplicate_rows, 0) AS duplicate_rows, CAST(coalesce(q.iq, 0) AS BIGINT) AS invalid_quantity_count,
  CAST(coalesce(q.ist, 0) AS BIGINT) AS invalid_status_count,
  coalesce({rate}, 0.0) AS quarantine_rate_pct,
  CASE WHEN coalesce(q.quarantine_rows, 0) = 0 AND coalesce(d.duplicate_rows, 0) = 0 THEN NULL
       WHEN coalesce(q.quarantine_rows, 0) >= coalesce(d.duplicate_rows, 0) THEN q.top_reason
       ELSE 'duplicate' END AS top_rejection_reason,
  CASE WHEN coalesce(f.failing, 0) = 0 THEN 'passed' ELSE 'failed' END AS dbt_test_status
FROM present p LEFT JOIN cur c ON c.run_seq = p.run_seq LEFT JOIN q ON q.run_seq = p.run_seq
LEFT JOIN dups d ON d.run_seq = p.run_seq LEFT JOIN fails f ON f.run_seq = p.run_seq
)"""


def _with_mart(final: str) -> str:
    from orderlake.plans.curation import CURATION_CTES
    from orderlake.plans.models import MODEL_CTES

    return f"WITH {CURATION_CTES},{MODEL_CTES},{_mart_ctes()}\n{final}"


MART_DATA_QUALITY_SQL = _with_mart(f"SELECT {', '.join(MART_COLUMNS)} FROM mart")


def _cdc_audit_sql() -> str:
    from orderlake.functions.sql_text import half_up_ratio_sql

    rate = half_up_ratio_sql("count(*) FILTER (WHERE f.is_update) * 100", "count(*)", 2)
    return _with_mart(f"""SELECT f.pipeline_run_id, min(f.last_updated_at) AS run_date,
  count(*) AS total_records, count(*) FILTER (WHERE f.is_insert) AS insert_count,
  count(*) FILTER (WHERE f.is_update) AS update_count, {rate} AS update_rate_pct,
  any_value(m.quarantine_rows) AS quarantine_rows, any_value(m.quarantine_rate_pct) AS quarantine_rate_pct,
  any_value(m.dbt_test_status) AS dbt_test_status
FROM fact f LEFT JOIN mart m ON m.pipeline_run_id = f.pipeline_run_id
GROUP BY f.pipeline_run_id""")


CDC_AUDIT_SQL = _cdc_audit_sql()


def _checks_sql() -> str:
    def nn(model: str, table: str, col: str) -> str:
        return (f"SELECT '{model}' AS model, '{col}' AS column_name, 'not_null' AS test, "
                f"count(*) FILTER (WHERE {col} IS NULL) AS failing_rows FROM {table}")

    def uq(model: str, table: str, col: str) -> str:
        return (f"SELECT '{model}', '{col}', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) "
                f"FROM (SELECT {col}, count(*) AS n FROM {table} WHERE {col} IS NOT NULL GROUP BY {col})")

    def av(model: str, table: str, col: str, values: tuple) -> str:
        vals = ", ".join(f"'{v}'" for v in values)
        return (f"SELECT '{model}', '{col}', 'accepted_values', "
                f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN ({vals})) FROM {table}")

    tables = {"stg_orders": "stg", "orders_enriched": "enriched", "orders_quality_flags": "flags",
              "fact_orders": "fact", "dim_product": "products", "dim_date": "calendar",
              "mart_data_quality": "mart"}
    parts = []
    for a in ASSERTIONS:
        table = tables[a.model]
        if a.test == "not_null":
            parts.append(nn(a.model, table, a.column))
        elif a.test == "unique":
            parts.append(uq(a.model, table, a.column))
        elif a.test == "accepted_values":
            parts.append(av(a.model, table, a.column, ACCEPTED[a.column]))
        elif a.test == "relationships":
            parts.append("SELECT 'fact_orders', 'product_id', 'relationships', count(*) FROM fact f "
                         "WHERE f.product_id IS NOT NULL AND NOT EXISTS "
                         "(SELECT 1 FROM products p WHERE p.product_id = f.product_id)")
        else:
            parts.append("SELECT 'fact_orders', 'total_amount', 'amount_matches', count(*) FILTER "
                         "(WHERE abs(total_amount - round(quantity * unit_price, 2)) > 0.01) FROM fact")
    calendar = ("calendar AS (SELECT CAST(d AS DATE) AS date_id, dayofweek(d) IN (0, 6) AS is_weekend "
                "FROM generate_series(DATE '2020-01-01', DATE '2025-03-30', INTERVAL 1 DAY) t(d))")
    body = "\nUNION ALL ".join(parts)
    return _with_mart(f""", {calendar}
SELECT model, column_name, test, CAST(failing_rows AS BIGINT) AS failing_rows,
  failing_rows = 0 AS passed
FROM ({body}) t(model, column_name, test, failing_rows)""").replace(")\n, calendar", "),\ncalendar", 1)


RUN_DATA_CHECKS_SQL = _checks_sql()


def order_version_history(curation: Curation) -> DataFrame:
    """Each order's stored versions with the runs during which each was current.

    One row per (order, version): the run that wrote the version, its status
    and change time, the run and load time from which it was current, and the
    run and load time at which a newer version replaced it (null while
    current). A late older version that leaves the stored row in place does
    not start a new row. The window runs over one row per order and run.
    """
    rows = curation.versions
    late = F.col("current").isNotNull()
    stored = {c: F.when(late, F.col(f"current.{c}")).otherwise(F.col(c)) for c in ("run_seq", "status", "updated_at")}
    states = rows.select("order_id", F.col("run_seq").alias("_from"), F.coalesce("valid_to", F.lit((1 << 31) - 1)).alias("_to"),
                         *[c.alias(n) for n, c in stored.items()])
    # A version that was replaced never comes back, so its run tells it; all its rows are alike.
    versions = states.groupBy("order_id", "run_seq").agg(
        F.min("status").alias("status"), F.min("updated_at").alias("updated_at"),
        F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    runs = curation.runs.select("run_seq", "pipeline_run_id", "_extracted_at")
    start = runs.select(F.col("run_seq").alias("_from"), F.col("pipeline_run_id").alias("current_from_run"),
                        F.col("_extracted_at").alias("current_from"))
    end = runs.select(F.col("run_seq").alias("_to"), F.col("pipeline_run_id").alias("replaced_by_run"),
                      F.col("_extracted_at").alias("replaced_at"))
    wrote = runs.select("run_seq", "pipeline_run_id")
    return (versions.join(wrote, "run_seq").join(start, "_from").join(end, "_to", "left")
            .select("order_id", "pipeline_run_id", "status", "updated_at", "current_from_run",
                    "current_from", "replaced_by_run", "replaced_at"))
