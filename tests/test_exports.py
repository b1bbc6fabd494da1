"""Writers round-trip exactly and reruns replace rather than append."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from compare import rows_of_spark
from tillpoint.operators.listing import invoices
from tillpoint.plans import exports
from tillpoint.sources.tables import SchemaDriftError, load_tables, read_table


def test_invoice_json_round_trip(spark, tiny):
    inv = invoices(*(read_table(spark, tiny, n) for n in ("sale_headers", "sale_items", "products", "staff")))
    target = tempfile.mkdtemp(prefix="tillpoint-inv-")
    exports.write_invoices(inv, target)
    exports.write_invoices(inv, target)
    back = spark.read.schema(inv.schema).option("timestampNTZFormat", exports.JSON_TIMESTAMP).json(target)
    assert rows_of_spark(back) == rows_of_spark(inv)
    first = next(f for f in sorted(os.listdir(target)) if f.endswith(".json"))
    with open(os.path.join(target, first)) as fh:
        record = json.loads(fh.readline())
    assert set(record) >= {"customer", "items", "discount", "created_by"}
    assert "phone" in record["customer"]


def test_archive_rerun_keeps_row_count(spark, tiny):
    sales = read_table(spark, tiny, "sale_headers")
    target = tempfile.mkdtemp(prefix="tillpoint-arch-")
    exports.write_sales_archive(sales, target)
    exports.write_sales_archive(sales, target)
    back = exports.read_sales_archive(spark, target)
    assert back.count() == sales.count()
    assert back.where("created_date <> to_date(created_at)").count() == 0


def test_load_tables_counts_and_drift(spark, tiny):
    counts = {r.table_name: r.row_count for r in load_tables(spark, tiny).collect()}
    assert counts["sale_headers"] == spark.read.parquet(os.path.join(tiny, "sale_headers.parquet")).count()
    drifted = tempfile.mkdtemp(prefix="tillpoint-drift-")
    spark.read.parquet(os.path.join(tiny, "staff.parquet")).withColumnRenamed("role", "rank").write.parquet(
        os.path.join(drifted, "staff.parquet"))
    with pytest.raises(SchemaDriftError, match="staff"):
        read_table(spark, drifted, "staff")


def test_dashboard_rerun_replaces_only_its_instant(spark, tiny):
    from datetime import datetime

    target = tempfile.mkdtemp(prefix="tillpoint-dash-")
    tables = [read_table(spark, tiny, n) for n in ("sale_headers", "sale_items", "products")]
    first = exports.refresh_dashboard(*tables, datetime(2024, 11, 30, 12), target)
    exports.refresh_dashboard(*tables, datetime(2024, 11, 1, 12), target)
    again = exports.refresh_dashboard(*tables, datetime(2024, 11, 30, 12), target)
    assert sorted(os.listdir(target)) == ["as_of=2024-11-01T12-00-00", "as_of=2024-11-30T12-00-00"]
    assert {tuple(r) for r in first.collect()} == {tuple(r) for r in again.collect()}
    counts = {r.report: r.row_count for r in again.collect()}
    assert counts["kpis"] == 1 and counts["category_value"] <= 8 and counts["top_products"] <= 5
