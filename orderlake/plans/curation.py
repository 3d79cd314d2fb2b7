"""Curation of landed batches: validate, quarantine, deduplicate, tag and merge.

Every batch is one run. All runs are curated together in one set-based plan:
run order is a column (``run_seq``), so "accepted by an earlier run" and "the
zone after all runs" are windows and aggregates over that column rather than a
loop of one job per batch. The per-batch merge in ``orderlake.jobs`` gives the
same tables one run at a time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import amount, is_valid_status, is_weekend_day, normalize_status, to_cents
from orderlake.operators.classify import classify
from orderlake.operators.latest import latest_per_key
from orderlake.operators.materialize import materialize
from orderlake.operators.sizing import broadcast_if_small
from orderlake.schemas import (
    CURATED_COLUMNS, INSERT, INVALID_STATUS, INVALID_VALUES, MISSING_ORDER_ID, QUARANTINE_COLUMNS,
    RAW_FIELDS, RUN_SUMMARY_COLUMNS, UPDATE,
)
from orderlake.sources.runs import runs_of, sequence_runs

RUN_COLUMNS = ["run_seq", "batch_id", "pipeline_run_id", "_extracted_at"]

# Curated business columns; the deduplication order is the first seven.
DEDUP_ORDER = ["updated_at", "status", "customer_id", "product_id", "quantity", "unit_price",
               "created_at"]


def status_spellings(changes: DataFrame) -> DataFrame:
    """Each landed status text with its normalised form, validity and row count."""
    counted = changes.groupBy(F.col("status").alias("raw_status")).agg(F.count("*").alias("rows"))
    norm = normalize_status(F.col("raw_status"))
    return counted.select(
        "raw_status",
        norm.alias("normalized"),
        is_valid_status(norm).alias("valid"),
        "rows",
    )


def accepted_values(classified: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Accepted rows typed as curated values (ids parsed, price in cents)."""
    return classified.where(F.col("reason").isNull()).select(
        *RUN_COLUMNS,
        F.col("order_key").alias("order_id"),
        F.col("customer_key").alias("customer_id"),
        F.col("product_key").alias("product_id"),
        "quantity",
        to_cents(F.col("unit_price")).alias("unit_price"),
        F.col("status_norm").alias("status"),
        "created_at",
        "updated_at",
        *carry,
    )


def with_derived(df: DataFrame) -> DataFrame:
    """order_date, hour_of_day, is_weekend from created_at (UTC) and total_amount."""
    return df.select(
        "*",
        F.to_date("created_at").alias("order_date"),
        F.hour("created_at").alias("hour_of_day"),
        amount(F.col("quantity"), F.col("unit_price")).alias("total_amount"),
        is_weekend_day(F.col("created_at")).alias("is_weekend"),
    )


def tag_by_first_run(df: DataFrame, first_seq: str = "first_seq") -> DataFrame:
    """record_type: UPDATE when an earlier run accepted the order, else INSERT."""
    return df.withColumn(
        "record_type",
        F.when(F.col("run_seq") > F.col(first_seq), F.lit(UPDATE)).otherwise(F.lit(INSERT)),
    )


class Curation:
    """All runs of a set of landed batches, curated together.

    ``materialize`` names intermediates ("curated": one row per run and
    order, which gives the zone too; "zone": one row per order) to store once
    as Parquet in the shared folder, for plans that read them several times.
    """

    def __init__(self, changes: DataFrame, manifest: DataFrame,
                 materialize: tuple[str, ...] = ()):
        self.changes = changes
        self.manifest = manifest
        self.materialize = materialize

    @cached_property
    def runs(self) -> DataFrame:
        """batch_id, pipeline_run_id, _extracted_at, mode, run_seq.

        One row per batch: its size follows the capture cadence, not the data.
        It is broadcast into the joins with landed rows once a count of the
        manifest's batches proves it small.
        """
        return broadcast_if_small(self._maybe_materialize(runs_of(self.manifest), "curated"))

    @cached_property
    def present_runs(self) -> DataFrame:
        """The runs that have landed rows, with ``run_number`` counting them from 1."""
        present = self.changes.select("batch_id").distinct()
        runs = self.runs.join(present, "batch_id", "left_semi")
        return runs.withColumn("run_number", F.row_number().over(Window.orderBy("run_seq")))

    @cached_property
    def classified(self) -> DataFrame:
        """Every landed row with its run and verdict."""
        return classify(self.changes.join(self.runs, "batch_id"))

    @cached_property
    def accepted(self) -> DataFrame:
        return accepted_values(self.classified)

    @cached_property
    def curated(self) -> DataFrame:
        """One row per run and accepted order: the latest version in that run.

        ``run_seq`` and ``first_seen_at`` (load time of the first accepting
        run) are kept for the merge; ``CURATED_COLUMNS`` is the stored form.
        """
        if "curated" in self.materialize:
            return self._completed(self.versions.drop("valid_to", "current"))
        return self._completed(self._with_first_run())

    def _latest_per_run(self) -> DataFrame:
        """The latest accepted version per run and order, without the run's other columns."""
        return latest_per_key(self.accepted, ["run_seq", "order_id"], DEDUP_ORDER)

    def _with_first_run(self) -> DataFrame:
        """``_latest_per_run`` with ``first_seq``, each order's earliest accepting run."""
        return self._latest_per_run().withColumn("first_seq", F.min("run_seq").over(Window.partitionBy("order_id")))

    def _completed(self, rows: DataFrame) -> DataFrame:
        """Versions with the columns that follow from them and from their runs.

        Those of the runs are looked up in the small run table, last of all, so that rows stay
        narrow while they are shuffled and stored. Runs are numbered by load time.
        """
        first = self.runs.select(F.col("run_seq").alias("first_seq"), F.col("_extracted_at").alias("first_seen_at"))
        return tag_by_first_run(with_derived(rows.join(self.runs.select(*RUN_COLUMNS), "run_seq").join(first, "first_seq")))

    @cached_property
    def versions(self) -> DataFrame:
        """One row per run and accepted order, with what the order looked like after the run.

        ``valid_to`` is the next run that had the order (null: none). ``current`` is the order's
        row after the run where an earlier run's stays, else null. So one sort by order gives
        the curated rows, the zone and its state after every run. Stored with "curated".
        """
        rows = self._latest_per_run()
        by_run = Window.partitionBy("order_id").orderBy("run_seq")
        upto = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rest = [c for c in rows.columns if c not in ("order_id", "run_seq", "updated_at")]
        best = F.max(F.struct("updated_at", (-F.col("run_seq")).alias("_earlier"), "run_seq", *rest)).over(upto)
        states = rows.select("*", F.min("run_seq").over(upto).alias("first_seq"),
                             F.lead("run_seq").over(by_run).alias("valid_to"), best.alias("_best"))
        stays = F.when(F.col("_best.run_seq") != F.col("run_seq"), F.col("_best").dropFields("_earlier"))
        return self._maybe_materialize(states.withColumn("current", stays).drop("_best"), "curated")

    def states(self, versions: DataFrame | None = None) -> DataFrame:
        """Each order's zone row after every run that curated it, for the runs [valid_from, valid_to)."""
        rows = self.versions if versions is None else versions
        own = [c for c in rows.columns if c not in ("order_id", "first_seq", "valid_to", "current")]
        late = F.col("current").isNotNull()
        return self._completed(rows.select("order_id", "first_seq", F.col("run_seq").alias("valid_from"), "valid_to", *[
            F.when(late, F.col(f"current.{c}")).otherwise(F.col(c)).alias(c) for c in own]))

    def rows_to_keep(self) -> DataFrame:
        """What a stored run keeps of its accepted rows: the latest version of each order, how
        many rows it stands for, and the fields beyond the known ones, as JSON text."""
        extra = [c for c in self.changes.columns if c not in (*RAW_FIELDS, "batch_id")]
        fields = F.to_json(F.struct(*extra)) if extra else F.lit(None).cast("string")
        accepted = accepted_values(self.classified.withColumn("extra", fields), ("extra",))
        best = accepted.groupBy("batch_id", "order_id").agg(
            F.max(F.struct(*DEDUP_ORDER, "extra")).alias("best"), F.count("*").alias("n_rows"))
        return best.select("batch_id", "order_id", "best.*", "n_rows")

    def _maybe_materialize(self, df: DataFrame, label: str) -> DataFrame:
        return materialize(df, label) if label in self.materialize else df

    def curated_rows(self) -> DataFrame:
        return self.curated.select(*CURATED_COLUMNS)

    def latest_with_ties(self) -> DataFrame:
        """Keep-ties deduplication: every accepted row at the order's latest time in the run."""
        acc = self.accepted
        keys = ["run_seq", "order_id"]
        newest = acc.groupBy(*keys).agg(F.max("updated_at").alias("_newest")).withColumn(
            "first_seq", F.min("run_seq").over(Window.partitionBy("order_id")))
        kept = acc.join(newest, keys).where(
            F.col("_newest").isNull() | (F.col("updated_at") == F.col("_newest")))
        return with_derived(tag_by_first_run(kept)).select(*CURATED_COLUMNS)

    def ranked(self) -> DataFrame:
        """Curated rows with ``_earlier``, greater for earlier runs: it settles equal change times."""
        return self.curated.withColumn("_earlier", -F.col("run_seq"))

    @cached_property
    def zone_with_history(self) -> DataFrame:
        """The merged zone: one row per order, the latest version of all runs.

        Newest updated_at wins (null lowest); on a tie the row of the earliest
        run stays. Also keeps run_seq and first_seen_at for the order fact.
        """
        if "curated" in self.materialize:
            return self.states(self.versions.where(F.col("valid_to").isNull())).drop("valid_from", "valid_to")
        rows = self._with_first_run().withColumn("_earlier", -F.col("run_seq"))
        rest = [c for c in rows.columns if c not in ("order_id", "updated_at", "_earlier")]
        zone = latest_per_key(rows, ["order_id"], ["updated_at", "_earlier"], rest)
        return self._maybe_materialize(self._completed(zone.drop("_earlier")), "zone")

    def zone(self) -> DataFrame:
        return self.zone_with_history.select(*CURATED_COLUMNS)

    @cached_property
    def quarantined(self) -> DataFrame:
        """Every rejected landed row, repeats kept, with its reason and run."""
        rejected = self.classified.where(F.col("reason").isNotNull())
        status = F.when(F.col("reason") == INVALID_STATUS, F.col("status_norm")).otherwise(
            F.col("status"))
        return rejected.select(
            "pipeline_run_id", "order_id", "customer_id", "product_id", "quantity", "unit_price",
            status.alias("status"), "created_at", "updated_at",
            F.col("reason").alias("rejection_reason"),
            F.to_date("updated_at").alias("order_date"),
        ).select(*QUARANTINE_COLUMNS)

    @cached_property
    def row_counts(self) -> DataFrame:
        """Landed rows per run (run_seq) and rejection reason, null for accepted ones: n."""
        return self.classified.groupBy("run_seq", "reason").agg(F.count("*").alias("n"))

    def run_summary(self) -> DataFrame:
        """Per-run accounting of input, rejected, accepted and curated rows."""
        reason, n = F.col("reason"), F.col("n")

        def rows(which: Column, name: str) -> Column:
            return F.coalesce(F.sum(F.when(which, n)), F.lit(0)).alias(name)

        inputs = self.row_counts.groupBy("run_seq").agg(
            F.sum("n").alias("input_rows"),
            rows(reason == MISSING_ORDER_ID, "missing_order_id_rows"),
            rows(reason == INVALID_VALUES, "invalid_value_rows"),
            rows(reason == INVALID_STATUS, "invalid_status_rows"),
            rows(reason.isNotNull(), "quarantine_rows"),
            rows(reason.isNull(), "accepted_rows"),
        )
        kept = self.curated.groupBy("run_seq").agg(
            F.count("*").alias("curated_rows"),
            F.count_if(F.col("record_type") == INSERT).alias("insert_rows"),
            F.count_if(F.col("record_type") == UPDATE).alias("update_rows"),
        )
        ids = self.runs.select("run_seq", "pipeline_run_id", "batch_id")
        return inputs.join(kept, "run_seq", "left").join(ids, "run_seq").fillna(0).select(*RUN_SUMMARY_COLUMNS)


# DuckDB SQL stating the same curation rules over the stored tables, used to
# test the plans above. Instants are taken in UTC through ``AT TIME ZONE``.
_TRIMMED = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _parse_id_sql(column: str) -> str:
    trimmed = _TRIMMED.format(c=column)
    return (f"CASE WHEN regexp_matches({trimmed}, '^[+-]?[0-9]+$') "
            f"THEN TRY_CAST({trimmed} AS BIGINT) END")


NORMALIZED_STATUS_SQL = (
    "CASE lower(trim({c}, ' ')) WHEN 'complete' THEN 'completed' WHEN 'done' THEN 'completed' "
    "WHEN 'canceled' THEN 'cancelled' ELSE lower(trim({c}, ' ')) END"
)

CURATION_CTES = f"""
runs AS (
  SELECT batch_id, run_id AS pipeline_run_id, landed_at AS _extracted_at,
         row_number() OVER (ORDER BY landed_at, batch_id) AS run_seq
  FROM (SELECT batch_id, min(run_id) AS run_id, min(landed_at) AS landed_at
        FROM batch_manifest GROUP BY batch_id)
  WHERE batch_id IN (SELECT batch_id FROM order_changes)
),
classified AS (
  SELECT r.run_seq, r.pipeline_run_id, r._extracted_at, c.*,
    {_parse_id_sql("c.order_id")} AS order_key,
    {_parse_id_sql("c.customer_id")} AS customer_key,
    {_parse_id_sql("c.product_id")} AS product_key,
    {NORMALIZED_STATUS_SQL.format(c="c.status")} AS status_norm
  FROM order_changes c JOIN runs r ON c.batch_id = r.batch_id
),
verdicts AS (
  SELECT *,
    CASE WHEN order_key IS NULL THEN 'missing_order_id'
         WHEN NOT coalesce(quantity > 0 AND unit_price >= 0, false) THEN 'invalid_quantity_or_price'
         WHEN status_norm IS NULL
           OR status_norm NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')
           THEN 'invalid_status' END AS reason
  FROM classified
),
accepted AS (
  SELECT run_seq, batch_id, pipeline_run_id, _extracted_at,
    order_key AS order_id, customer_key AS customer_id, product_key AS product_id, quantity,
    TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
    status_norm AS status, created_at, updated_at
  FROM verdicts WHERE reason IS NULL
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY run_seq, order_id
      ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST,
               product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
               created_at DESC NULLS LAST) AS rn
    FROM accepted) WHERE rn = 1
),
curated AS (
  SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, updated_at,
    CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date,
    CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
    CAST(quantity * unit_price AS DECIMAL(18,2)) AS total_amount,
    dayofweek(created_at AT TIME ZONE 'UTC') IN (0, 6) AS is_weekend,
    CASE WHEN run_seq > min(run_seq) OVER (PARTITION BY order_id) THEN 'UPDATE' ELSE 'INSERT' END
      AS record_type,
    pipeline_run_id, _extracted_at, run_seq,
    min(_extracted_at) OVER (PARTITION BY order_id) AS first_seen_at
  FROM latest
),
zone AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, run_seq ASC) AS rn
    FROM curated) WHERE rn = 1
),
quarantined AS (
  SELECT pipeline_run_id, order_id, customer_id, product_id, quantity, unit_price,
    CASE WHEN reason = 'invalid_status' THEN status_norm ELSE status END AS status,
    created_at, updated_at, reason AS rejection_reason,
    CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS order_date
  FROM verdicts WHERE reason IS NOT NULL
)"""

_CURATED_SELECT = ", ".join(CURATED_COLUMNS)

STATUS_SPELLINGS_SQL = f"""
SELECT status AS raw_status,
  {NORMALIZED_STATUS_SQL.format(c="status")} AS normalized,
  coalesce({NORMALIZED_STATUS_SQL.format(c="status")}
           IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled'), false) AS valid,
  count(*) AS rows
FROM order_changes GROUP BY status"""

CURATE_BATCHES_SQL = f"WITH {CURATION_CTES}\nSELECT {_CURATED_SELECT} FROM curated"

CURATED_ZONE_SQL = f"WITH {CURATION_CTES}\nSELECT {_CURATED_SELECT} FROM zone"

QUARANTINE_BATCHES_SQL = f"WITH {CURATION_CTES}\nSELECT {', '.join(QUARANTINE_COLUMNS)} FROM quarantined"

LATEST_WITH_TIES_SQL = f"""WITH {CURATION_CTES},
tied AS (
  SELECT * FROM (
    SELECT *, max(updated_at) OVER (PARTITION BY run_seq, order_id) AS newest,
      min(run_seq) OVER (PARTITION BY order_id) AS first_seq
    FROM accepted)
  WHERE newest IS NULL OR updated_at = newest
)
SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, updated_at,
  CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS order_date,
  CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
  CAST(quantity * unit_price AS DECIMAL(18,2)) AS total_amount,
  dayofweek(created_at AT TIME ZONE 'UTC') IN (0, 6) AS is_weekend,
  CASE WHEN run_seq > first_seq THEN 'UPDATE' ELSE 'INSERT' END AS record_type,
  pipeline_run_id, _extracted_at
FROM tied"""

RUN_SUMMARY_SQL = f"""WITH {CURATION_CTES},
inputs AS (
  SELECT pipeline_run_id, batch_id, count(*) AS input_rows,
    count(*) FILTER (WHERE reason = 'missing_order_id') AS missing_order_id_rows,
    count(*) FILTER (WHERE reason = 'invalid_quantity_or_price') AS invalid_value_rows,
    count(*) FILTER (WHERE reason = 'invalid_status') AS invalid_status_rows,
    count(*) FILTER (WHERE reason IS NOT NULL) AS quarantine_rows,
    count(*) FILTER (WHERE reason IS NULL) AS accepted_rows
  FROM verdicts GROUP BY pipeline_run_id, batch_id
),
kept AS (
  SELECT pipeline_run_id, count(*) AS curated_rows,
    count(*) FILTER (WHERE record_type = 'INSERT') AS insert_rows,
    count(*) FILTER (WHERE record_type = 'UPDATE') AS update_rows
  FROM curated GROUP BY pipeline_run_id
)
SELECT i.pipeline_run_id, i.batch_id, i.input_rows, i.missing_order_id_rows, i.invalid_value_rows,
  i.invalid_status_rows, i.quarantine_rows, i.accepted_rows,
  coalesce(k.curated_rows, 0) AS curated_rows, coalesce(k.insert_rows, 0) AS insert_rows,
  coalesce(k.update_rows, 0) AS update_rows
FROM inputs i LEFT JOIN kept k ON i.pipeline_run_id = k.pipeline_run_id"""


class StoredCuration(Curation):
    """All stored runs, from the rows kept of each: every table follows as if curated together.

    ``log`` has one row per run that counts. Which runs those are is the reader's choice: without
    some of them, the tables are those that the other runs alone would have given.
    """

    def __init__(self, log: DataFrame, accepted: DataFrame, rejected: DataFrame,
                 materialize: tuple[str, ...] = ()):
        self.log, self._accepted, self._rejected = log, accepted, rejected
        self.materialize = materialize

    @cached_property
    def runs(self) -> DataFrame:
        return broadcast_if_small(self._maybe_materialize(sequence_runs(self.log).select(
            "run_seq", "batch_id", F.col("run_id").alias("pipeline_run_id"), F.col("landed_at").alias("_extracted_at"),
            "mode", "write", "input_rows"), "curated"))

    @cached_property
    def present_runs(self) -> DataFrame:
        with_rows = self.runs.where(F.col("input_rows") > 0)
        return with_rows.withColumn("run_number", F.row_number().over(Window.orderBy("run_seq")))

    def _of_runs(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.runs.select(*RUN_COLUMNS, "write"), ["batch_id", "write"])

    def _latest_per_run(self) -> DataFrame:
        return self._of_runs(self._accepted).drop("write", "n_rows", *[c for c in RUN_COLUMNS if c != "run_seq"])

    @cached_property
    def row_counts(self) -> DataFrame:
        accepted = self._of_runs(self._accepted).groupBy("run_seq").agg(F.sum("n_rows").alias("n"))
        rejected = self._of_runs(self._rejected).groupBy("run_seq", F.col("rejection_reason").alias("reason")).agg(
            F.count("*").alias("n"))
        return rejected.unionByName(accepted, allowMissingColumns=True)

    @cached_property
    def quarantined(self) -> DataFrame:
        return self._of_runs(self._rejected).select(*QUARANTINE_COLUMNS)
