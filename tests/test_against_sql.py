"""Each query against a DuckDB statement of the same rules, on two table sets."""

import pytest

from orderlake import reports
from orderlake.plans import analytics, capture, curation, history, models, quality
from tests.compare import diff

CASES = {
    "normalize_status": curation.STATUS_SPELLINGS_SQL,
    "curate_batches": curation.CURATE_BATCHES_SQL,
    "quarantine_batches": curation.QUARANTINE_BATCHES_SQL,
    "run_summary": curation.RUN_SUMMARY_SQL,
    "curated_zone": curation.CURATED_ZONE_SQL,
    "latest_with_ties": curation.LATEST_WITH_TIES_SQL,
    "stg_orders": models.STG_ORDERS_SQL,
    "orders_enriched": models.ORDERS_ENRICHED_SQL,
    "orders_quality_flags": models.ORDERS_QUALITY_FLAGS_SQL,
    "fact_orders": models.FACT_ORDERS_SQL,
    "dim_product": models.DIM_PRODUCT_SQL,
    "daily_revenue": analytics.DAILY_REVENUE_SQL,
    "top_products": analytics.TOP_PRODUCTS_SQL,
    "status_funnel": analytics.STATUS_FUNNEL_SQL,
    "rejection_breakdown": analytics.REJECTION_BREAKDOWN_SQL,
    "category_wow": analytics.CATEGORY_WOW_SQL,
    "customer_stats": analytics.CUSTOMER_STATS_SQL,
    "customer_segments": analytics.CUSTOMER_SEGMENTS_SQL,
    "customer_retention": analytics.CUSTOMER_RETENTION_SQL,
    "revenue_restatement": history.REVENUE_RESTATEMENT_SQL,
    "daily_status_snapshot": history.DAILY_STATUS_SNAPSHOT_SQL,
    "quarantine_reprocess": history.QUARANTINE_REPROCESS_SQL,
    "monthly_revenue": analytics.MONTHLY_REVENUE_SQL,
    "weekday_hour_profile": analytics.WEEKDAY_HOUR_PROFILE_SQL,
    "fulfillment_by_category": analytics.FULFILLMENT_BY_CATEGORY_SQL,
    "duplicate_groups": analytics.DUPLICATE_GROUPS_SQL,
    "status_transitions": analytics.STATUS_TRANSITIONS_SQL,
    "quarantine_breakdown_per_run": analytics.QUARANTINE_BREAKDOWN_PER_RUN_SQL,
    "extract_batch_stats": capture.EXTRACT_BATCH_STATS_SQL,
    "next_watermark": capture.NEXT_WATERMARK_SQL,
    "late_arrivals": capture.LATE_ARRIVALS_SQL,
    "capture_latency": capture.CAPTURE_LATENCY_SQL,
    "most_changed_orders": capture.MOST_CHANGED_ORDERS_SQL,
    "batch_processing_status": capture.BATCH_PROCESSING_STATUS_SQL,
    "source_status_counts": capture.SOURCE_STATUS_COUNTS_SQL,
    "repair_timestamps": capture.REPAIR_TIMESTAMPS_SQL,
    "missed_changes": capture.MISSED_CHANGES_SQL,
    "mart_data_quality": quality.MART_DATA_QUALITY_SQL,
    "cdc_audit": quality.CDC_AUDIT_SQL,
    "run_data_checks": quality.RUN_DATA_CHECKS_SQL,
    "check_freshness": capture.CHECK_FRESHNESS_SQL,
    "reconcile_source_to_fact": capture.RECONCILE_SOURCE_TO_FACT_SQL,
    "extract_full_load": capture.EXTRACT_FULL_LOAD_SQL,
    "extract_incremental": capture.EXTRACT_INCREMENTAL_SQL,
    "extract_with_lookback": capture.EXTRACT_WITH_LOOKBACK_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_statement(spark, sf001, name):
    result = getattr(reports, name)(spark, sf001)
    assert diff(result, sf001, CASES[name]) is None


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_statement_on_odd_rows(spark, odd_dir, name):
    result = getattr(reports, name)(spark, odd_dir)
    assert diff(result, odd_dir, CASES[name]) is None
