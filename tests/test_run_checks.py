"""Every kind of fault, planted in tables followed over the runs, is found from its run to its end."""

import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators.asof import repeated_keys
from orderlake.plans.models import DEFAULT_AS_OF, dim_date
from orderlake.plans.quality import results_per_run

FACT = ("order_id bigint, customer_id bigint, product_id bigint, quantity int, unit_price double, status string, "
        "total_amount double, record_type string, is_insert boolean, is_update boolean, is_valid_quantity boolean, "
        "is_valid_price boolean, is_valid_overall boolean, _extracted_at timestamp, valid_from int, valid_to int")


def test_planted_faults_last_as_long_as_their_rows(spark):
    def order(order_id, start, end, product=3, status="pending", total=5.0):  # made up for the test
        return (order_id, 7, product, 1, 5.0, status, total, "INSERT", True, False, True, True, True,
                dt.datetime(2024, 3, 1), start, end)

    fact = spark.createDataFrame([
        order(1, 1, None), order(1, 2, 3),  # repeated during run 2
        order(2, 1, 3, product=9), order(2, 3, None),  # an unlisted product until run 3
        order(3, 2, None, status="lost"), order(4, 3, None, total=9.0), order(None, 3, None)], FACT)
    spans = "valid_from int, valid_to int"
    tables = {
        "fact_orders": fact,
        "dim_product": spark.createDataFrame([(3, "A", 1, None), (3, "A", 3, None)], f"product_id bigint, product_category string, {spans}"),
        "dim_date": spark.createDataFrame([(dt.date(2024, 3, 1), None, 0, 2)], f"date_id date, is_weekend boolean, {spans}"),
        "mart_data_quality": spark.createDataFrame([("a", 0.0, 1, None), ("b", None, 2, None), ("b", 0.0, 3, None)],
                                                   f"pipeline_run_id string, quarantine_rate_pct double, {spans}"),
    }
    results = results_per_run(tables, spark.range(1, 4).select(F.col("id").cast("int").alias("run_seq"))).collect()
    assert len(results) == 3 * 37
    assert {(r.run_seq, r.model, r.column_name, r.test): r.failing_rows for r in results if not r.passed} == {
        (1, "fact_orders", "product_id", "relationships"): 1, (1, "dim_date", "is_weekend", "not_null"): 1,
        (2, "fact_orders", "product_id", "relationships"): 1,
        (2, "stg_orders", "order_id", "unique"): 2, (2, "fact_orders", "order_id", "unique"): 2,
        (2, "stg_orders", "status", "accepted_values"): 1, (2, "fact_orders", "status", "accepted_values"): 1,
        (2, "mart_data_quality", "quarantine_rate_pct", "not_null"): 1,
        (3, "stg_orders", "status", "accepted_values"): 1, (3, "fact_orders", "status", "accepted_values"): 1,
        (3, "fact_orders", "total_amount", "amount_matches"): 1,
        **{(3, m, "order_id", "not_null"): 1 for m in ("stg_orders", "orders_enriched", "orders_quality_flags", "fact_orders")},
        (3, "dim_product", "product_id", "unique"): 2, (3, "mart_data_quality", "pipeline_run_id", "unique"): 2,
        (3, "mart_data_quality", "quarantine_rate_pct", "not_null"): 1,
    }


def _agree(quality):
    """The last run's results are those of the final tables; a run passes when all its checks do."""
    results = quality.check_results_per_run().collect()
    last = quality.curation.present_runs.orderBy(F.desc("run_seq")).first().pipeline_run_id
    final = {(r.model, r.column_name, r.test): r.failing_rows for r in quality.run_data_checks().collect()}
    assert {(r.model, r.column_name, r.test): r.failing_rows for r in results if r.pipeline_run_id == last} == final
    failed = {r.pipeline_run_id for r in results if not r.passed}
    assert {r.run_id for r in quality.run_audit().where("dbt_test_status = 'failed'").collect()} == failed


def test_calendar_columns(spark):
    days = {str(r.date_id): r for r in dim_date(spark, DEFAULT_AS_OF).collect()}
    d = days["2024-12-29"]  # a Sunday
    assert (d.year, d.quarter, d.month_number, d.month_name, d.week_of_year, d.day_of_month, d.day_of_week_number,
            d.day_of_week_name, d.is_weekend) == (2024, 4, 12, "Dec", 52, 29, 0, "Sun", True)
    assert [str(x) for x in (d.first_day_of_month, d.first_day_of_quarter, d.first_day_of_year)] == [
        "2024-12-01", "2024-10-01", "2024-01-01"]
    assert min(days) == "2020-01-01" and max(days) == "2025-03-30" and len(days) == 1916


def test_repeated_keys_are_those_held_twice_in_a_run(spark):
    spans = spark.createDataFrame([(1, 1, None), (1, 2, 3), (2, 1, 3), (2, 3, None), (3, 2, None), (None, 1, None), (None, 1, None)],
                                  "order_id bigint, valid_from int, valid_to int")
    assert sorted(r.valid_from for r in repeated_keys(spans, "order_id").where("order_id = 1").collect()) == [1, 2]
    assert repeated_keys(spans, "order_id").count() == 2
