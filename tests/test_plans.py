"""Physical plans: built-in expressions only, pushdown, pruning and map-side aggregation."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from orderlake import reports
from orderlake.operators.materialize import materialize
from orderlake.plans.capture import most_changed_orders
from orderlake.plans.quality import order_version_history
from orderlake.sources.tables import Inputs
from tests.helpers import changes

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")

QUERIES = ["curate_batches", "quarantine_batches", "curated_zone", "latest_with_ties",
           "daily_revenue", "top_products", "status_funnel", "category_wow", "customer_segments",
           "monthly_revenue", "status_transitions", "duplicate_groups", "next_watermark",
           "late_arrivals", "parse_landed_lines", "load_landed_by_name", "validate_landed_batch",
           "missed_changes", "reconcile_source_to_fact", "approx_customer_reach_by_product"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_query_plans(spark, sf0001, name):
    text = plan_text(getattr(reports, name)(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES)


def test_latest_version_is_combined_map_side(spark, sf0001):
    text = plan_text(reports.curate_batches(spark, sf0001))
    assert "partial_max(struct(" in text


def test_intermediates_are_stored_with_strong_compression(spark):
    assert all(".zstd." in f for f in materialize(spark.range(9), "small").inputFiles())


def test_landed_lines_with_extra_fields_are_parsed_once(spark, monkeypatch, sf0001):
    class Stored:
        def apply_runs(self, rows, infos):
            self.plan = rows._jdf.queryExecution().optimizedPlan().toString()

        def fact_orders(self):
            return self.plan

    monkeypatch.setattr(reports, "_bootstrapped", lambda spark, folder: (Inputs.at(spark, folder), Stored(), None))
    assert "from_json" not in reports.evolve_fact_schema(spark, sf0001)
