"""Laws of the queries over the stored tables, checked against brute force."""

import math

from pyspark.sql import functions as F

from orderlake import reports


def test_every_landed_row_is_curated_input_or_quarantined(spark, sf001):
    summary = reports.run_summary(spark, sf001)
    bad = summary.where((F.col("input_rows") != F.col("accepted_rows") + F.col("quarantine_rows"))
                        | (F.col("curated_rows") != F.col("insert_rows") + F.col("update_rows"))
                        | (F.col("curated_rows") > F.col("accepted_rows")))
    assert bad.isEmpty()
    landed = spark.read.parquet(f"{sf001}/order_changes.parquet").count()
    assert summary.agg(F.sum("input_rows")).first()[0] == landed


def test_zone_and_fact_are_unique_and_first_seen_precedes_last_update(spark, sf001):
    fact = reports.fact_orders(spark, sf001)
    assert fact.groupBy("order_id").count().where("count > 1").isEmpty()
    assert fact.where(F.col("first_seen_at") > F.col("last_updated_at")).isEmpty()


def test_duplicate_groups_cover_flagged_orders(spark, sf001):
    groups = reports.duplicate_groups(spark, sf001).agg(F.sum("order_count")).first()[0]
    flagged = reports.fact_orders(spark, sf001).where("is_duplicate").count()
    assert groups == flagged


def test_quantiles_lie_within_rank_bounds(spark, sf001):
    got = {r.product_category: r for r in reports.fulfillment_days_quantiles(spark, sf001).collect()}
    fact = reports.fact_orders(spark, sf001)
    dims = reports.dim_product(spark, sf001).select("product_id", "product_category")
    days = fact.where(F.col("fulfillment_days").isNotNull()).join(dims, "product_id")
    for cat, rows in _group(days.select("product_category", "fulfillment_days").collect()).items():
        r = got[cat]
        assert r.orders == len(rows) and r.p50_days <= r.p90_days
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            below = sum(1 for d in rows if d < v) / len(rows)
            upto = sum(1 for d in rows if d <= v) / len(rows)
            assert below <= q + 0.01 and upto >= q - 0.01


def _group(rows):
    out = {}
    for cat, d in rows:
        out.setdefault(cat, []).append(d)
    return out


def test_approximate_reach_within_five_percent(spark, sf001):
    got = reports.approx_customer_reach_by_product(spark, sf001)
    fact = reports.fact_orders(spark, sf001).where(
        "coalesce(status <> 'cancelled', true) AND product_id IS NOT NULL AND customer_id IS NOT NULL")
    exact = fact.groupBy("product_id").agg(F.count_distinct("customer_id").alias("exact"),
                                           F.count("*").alias("n"))
    both = got.join(exact, "product_id").collect()
    assert len(both) == got.count() == exact.count()
    for r in both:
        assert r.orders == r.n and r.customers_approx <= r.orders
        assert math.fabs(r.customers_approx - r.exact) <= 0.05 * r.exact


def test_marks_never_decrease_and_checks_number_37(spark, sf001):
    marks = reports.next_watermark(spark, sf001).collect()
    assert all(r.mark_after >= r.mark_before for r in marks)
    checks = reports.run_data_checks(spark, sf001).collect()
    assert len(checks) == 37
    assert {(r.model, r.column_name, r.test) for r in checks}.__len__() == 37


def test_freshness_thresholds(spark, sf001):
    from orderlake.plans.capture import check_freshness
    zone = reports.curated_zone(spark, sf001)
    newest = zone.agg(F.max("updated_at")).first()[0]
    import datetime as dt
    for hours, label in ((24, "pass"), (26, "warn"), (50, "error")):
        at = (newest + dt.timedelta(hours=hours)).isoformat(sep=" ")
        assert check_freshness(zone, at).first().freshness == label


def test_run_audit_agrees_with_summary_and_mart(spark, sf001):
    audit = reports.run_audit(spark, sf001).collect()
    summary = {r.pipeline_run_id: r for r in reports.run_summary(spark, sf001).collect()}
    mart = {r.pipeline_run_id: r for r in reports.mart_data_quality(spark, sf001).collect()}
    assert sorted(r.id for r in audit) == list(range(1, len(summary) + 1))
    by_id = sorted(audit, key=lambda r: r.id)
    assert [r.run_date for r in by_id] == sorted(r.run_date for r in by_id)
    for r in audit:
        assert r.curated_rows == summary[r.run_id].curated_rows
        assert r.quarantine_rows == summary[r.run_id].quarantine_rows
        assert r.dbt_test_status == mart[r.run_id].dbt_test_status


def test_rejection_trend_matches_a_running_mean(spark, sf001):
    trend = sorted(reports.run_rejection_trend(spark, sf001).collect(),
                   key=lambda r: (r.run_timestamp, r.pipeline_run_id))
    rates = [r.quarantine_rate_pct for r in trend]
    for n, r in enumerate(trend):
        prev = rates[max(0, n - 7):n]
        if not prev:
            assert r.prev_avg_rate_pct is None and r.flagged is False
            continue
        mean = sum(prev) / len(prev)
        assert math.isclose(r.prev_avg_rate_pct, mean, rel_tol=1e-9)
        assert r.flagged == (r.quarantine_rate_pct - mean > 5.0)
