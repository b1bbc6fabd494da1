"""Physical plans: reports stay in the JVM, and time filters and column
pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from tillpoint.plans import listing, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["abc_analysis", "inventory_velocity_strict", "dashboard_kpis", "sales_trends_year", "daily_sales_report",
           "top_products_month", "reorder_plan", "stock_valuation"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_without_python(spark, tiny, name):
    text = plan_text(getattr(reports, name)(spark, tiny))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_time_filter_is_pushed(spark, tiny):
    text = plan_text(reports.sales_trends_week(spark, tiny))
    assert "PushedFilters" in text and "created_at" in text.split("PushedFilters")[1].split("]")[0]


def test_scan_reads_only_needed_columns(spark, tiny):
    text = plan_text(listing.product_categories(spark, tiny))
    schema = text.split("ReadSchema: ")[1].split(">")[0]
    assert "description" not in schema and "category" in schema
