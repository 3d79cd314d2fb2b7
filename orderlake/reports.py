"""The query catalogue: one function per query, taking (spark, folder).

``folder`` holds the stored tables as ``<name>.parquet``. Intermediates that a
query reads several times are stored in the shared folder while it is built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import new_work_dir
from orderlake.jobs import extracts
from orderlake.jobs import runs as job_runs
from orderlake.jobs.warehouse import Warehouse, runs_in_order
from orderlake.operators.materialize import materialize
from orderlake.plans import analytics, capture, history, landing
from orderlake.plans.curation import Curation, status_spellings
from orderlake.plans.models import DEFAULT_AS_OF, Models
from orderlake.plans.quality import Quality
from orderlake.sources import landed
from orderlake.sources.tables import Inputs


def _curation(spark: SparkSession, folder: str) -> Curation:
    inputs = Inputs.at(spark, folder)
    return Curation(inputs.changes, inputs.manifest)


def normalize_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed status spelling, its normalised form and whether it is valid."""
    return status_spellings(Inputs.at(spark, folder).changes)


def curate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The curated rows of every run: latest valid version per order, tagged."""
    return _curation(spark, folder).curated_rows()


def quarantine_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected landed row with its reason and run."""
    return _curation(spark, folder).quarantined


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run accounting of input, rejected, accepted and curated rows."""
    return _curation(spark, folder).run_summary()


def curated_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The curated zone after all runs: one current row per order."""
    return _curation(spark, folder).zone()


def latest_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Keep-ties deduplication of each run."""
    return _curation(spark, folder).latest_with_ties()


# ---- modelled tables -------------------------------------------------------

def _models(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
            materialize: tuple[str, ...] = ("zone",)) -> Models:
    inputs = Inputs.at(spark, folder)
    return Models(Curation(inputs.changes, inputs.manifest, materialize), as_of)


def _quality(spark: SparkSession, folder: str) -> Quality:
    return Quality(_models(spark, folder, materialize=("curated", "zone")))


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging view of the curated zone."""
    return _models(spark, folder).stg


def orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows with recomputed amount, fulfillment days and calendar labels."""
    return _models(spark, folder).enriched


def orders_quality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows with validity and business-duplicate flags."""
    return _models(spark, folder).flags


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact: one current, flagged row per order."""
    return _models(spark, folder).fact


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension from all current orders."""
    return _models(spark, folder).dim_product


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension up to one year after the as-of day."""
    return _models(spark, folder).dim_date()


def mart_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run quality metrics, frozen as of right after each run."""
    return _quality(spark, folder).mart_data_quality()


def run_data_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 37 data assertions on the modelled tables after all runs."""
    return _quality(spark, folder).run_data_checks()


def check_results_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every assertion's result on the tables as they stood after each run."""
    return _quality(spark, folder).check_results_per_run()


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One audit record per run with its counts and check outcome."""
    return _quality(spark, folder).run_audit()


# ---- analytical reports ----------------------------------------------------

def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily non-cancelled revenue of the last 30 days with a rolling sum."""
    m = _models(spark, folder)
    return analytics.daily_revenue(m.sales, m.dim_date(), m.as_of)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest non-cancelled revenue."""
    m = _models(spark, folder)
    return analytics.top_products(m.sales, m.dim_product)


def status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue, share and hours in status, in lifecycle order."""
    return analytics.status_funnel(_models(spark, folder).sales)


def cdc_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts and updates per run among current fact rows, with run quality."""
    q = _quality(spark, folder)
    return analytics.cdc_audit(q.models.sales, q.run_quality())


def rejection_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows of all runs by rejection reason."""
    return analytics.rejection_breakdown(_curation(spark, folder).quarantined)


def category_wow(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly revenue per category over four weeks with week-on-week change."""
    m = _models(spark, folder)
    return analytics.category_wow(m.sales, m.dim_product, m.as_of)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers grouped by count of non-cancelled orders."""
    return analytics.customer_segments(_models(spark, folder).sales)


def customer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer order count, lifetime value and segment."""
    return analytics.customer_stats(_models(spark, folder).sales)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, cancellations, revenue and buyers per order month."""
    return analytics.monthly_revenue(_models(spark, folder).sales)


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Non-cancelled orders and revenue by weekday and hour."""
    return analytics.weekday_hour_profile(_models(spark, folder).sales)


def fulfillment_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Fulfillment days per category and status."""
    m = _models(spark, folder)
    return analytics.fulfillment_by_category(m.sales, m.dim_product)


def fulfillment_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of fulfillment days per category."""
    m = _models(spark, folder)
    return analytics.fulfillment_days_quantiles(m.sales, m.dim_product)


def approx_customer_reach_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per product."""
    return analytics.approx_customer_reach_by_product(_models(spark, folder).sales)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys shared by two or more current orders."""
    return analytics.duplicate_groups(_models(spark, folder).fact)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status moves between consecutive curated versions of each order."""
    return analytics.status_transitions(_curation(spark, folder).curated)


def quarantine_breakdown_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per run and reason with share and rank."""
    return analytics.quarantine_breakdown_per_run(_curation(spark, folder).quarantined)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each week's new customers who order again in later weeks."""
    return analytics.customer_retention(_models(spark, folder).sales)


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's revenue as first reported and as it stands now, with what moved it."""
    return history.revenue_restatement(_curation(spark, folder))


def daily_status_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and their value in each status at the end of each day."""
    return history.daily_status_snapshot(_curation(spark, folder))


def quarantine_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows that wider status rules would accept, and what they would change."""
    return history.quarantine_reprocess(_curation(spark, folder))


# ---- capture, source and landing --------------------------------------------

def extract_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and change-time range of every landed batch."""
    return capture.extract_batch_stats(Inputs.at(spark, folder).changes)


def next_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Capture mark before and after each landed batch."""
    i = Inputs.at(spark, folder)
    return capture.next_watermark(i.changes, i.manifest)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per incremental batch, rows changed at or before the previous capture."""
    i = Inputs.at(spark, folder)
    return capture.late_arrivals(i.changes, i.manifest)


def capture_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, wait between change time and capture."""
    i = Inputs.at(spark, folder)
    return capture.capture_latency(i.changes, i.manifest)


def most_changed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty orders with the most landed change images."""
    return capture.most_changed_orders(Inputs.at(spark, folder).changes)


def batch_processing_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed batch: attempts, failures, final status and processing time."""
    return capture.batch_processing_status(Inputs.at(spark, folder).manifest)


def source_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per exact status text in the source."""
    return capture.source_status_counts(Inputs.at(spark, folder).source)


def repair_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The source with change times raised to creation times where earlier."""
    return capture.repair_timestamps(Inputs.at(spark, folder).source)


def missed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Source changes at or before the mark that never landed."""
    i = Inputs.at(spark, folder)
    return capture.missed_changes(i.source, i.changes)


def reconcile_source_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Orders where the source and the order fact disagree."""
    i = Inputs.at(spark, folder)
    return capture.reconcile_source_to_fact(i.source, _models(spark, folder).sales)


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness of the curated zone: pass, warn or error."""
    return capture.check_freshness(_curation(spark, folder).zone())


def parse_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Not-yet-read JSON lines parsed with the fixed raw schema."""
    return landed.parse_lines(Inputs.at(spark, folder).landed_lines)


def load_landed_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Landed JSON lines loaded by field name ignoring case; bad lines skipped."""
    return landed.load_by_name(Inputs.at(spark, folder).landed_lines)


def validate_landed_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Gate of each landed, unprocessed batch."""
    i = Inputs.at(spark, folder)
    return landing.validate_landed_batches(i.landed_lines, i.manifest)


def process_pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows of every failed or never-processed batch, in run order."""
    i = Inputs.at(spark, folder)
    return landing.process_pending(i.changes, i.landed_lines, i.manifest)


# ---- extracts, scheduled runs and schema evolution ----------------------------

def extract_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every source row landed as one full-load JSON batch, as read back."""
    i = Inputs.at(spark, folder)
    return extracts.extract_query(spark, i.source, i.changes, "full")


def extract_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows changed after the stored mark, landed as one batch."""
    i = Inputs.at(spark, folder)
    return extracts.extract_query(spark, i.source, i.changes, "incremental")


def extract_with_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental extract re-reading two hours behind the mark."""
    i = Inputs.at(spark, folder)
    return extracts.extract_query(spark, i.source, i.changes, "incremental",
                                  dt.timedelta(hours=2))


def _bootstrapped(spark: SparkSession, folder: str):
    i = Inputs.at(spark, folder)
    wh = Warehouse(spark, f"{new_work_dir(spark, 'warehouse')}/warehouse")
    job_runs.bootstrap(wh, i.changes, i.manifest, DEFAULT_AS_OF)
    last = i.manifest.agg(F.max("landed_at")).first()[0]
    return i, wh, last + dt.timedelta(days=1)


def incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run after every landed batch: its run summary (empty if nothing changed)."""
    i, wh, load_time = _bootstrapped(spark, folder)
    run_id = f"scheduled__{load_time.isoformat()}+00:00"
    return job_runs.incremental_run(wh, i.source, run_id, load_time)


def full_load_run(spark: SparkSession, folder: str) -> DataFrame:
    """A manual full reload after every landed batch: its run summary."""
    i, wh, load_time = _bootstrapped(spark, folder)
    run_id = f"manual__{load_time.isoformat()}+00:00"
    return job_runs.full_load_run(wh, i.source, run_id, load_time)


def withdraw_runs(spark: SparkSession, folder: str, since: str = "2024-02-01 00:00:00",
                  until: str = "2024-03-01 00:00:00") -> DataFrame:
    """Take the runs landed in [since, until) out of the stored tables; the orders that changes."""
    _, wh, _ = _bootstrapped(spark, folder)
    before = materialize(wh.curated_zone(), "before")
    landed = F.col("landed_at")
    bad = wh.run_log().where((landed >= F.lit(since).cast("timestamp")) & (landed < F.lit(until).cast("timestamp")))
    wh.withdraw([r[0] for r in bad.select("run_id").collect()])  # one row per run
    return history.zone_differences(before, wh.curated_zone())


def evolve_fact_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The stored order fact after the landed batches, whose extra fields became columns.

    Landed lines may hold keys beyond the eight raw fields; they are null for orders last seen
    without them.
    """
    i, wh, _ = _bootstrapped(spark, folder)
    rows = materialize(landing.landed_changes_with_extras(i.landed_lines, i.manifest), "lines")  # parsed once
    found = {r[0] for r in rows.select("batch_id").distinct().collect()}  # one row per batch
    wh.apply_runs(rows, [run for run in runs_in_order(i.manifest) if run.batch_id in found])
    return wh.fact_orders()


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's stored versions and the runs during which each was current."""
    from orderlake.plans.quality import order_version_history as versions

    return versions(_curation(spark, folder))


def run_rejection_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's quarantine rate against the mean of the previous seven runs."""
    return analytics.run_rejection_trend(_quality(spark, folder).mart_data_quality())
