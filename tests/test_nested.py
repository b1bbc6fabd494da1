"""Nested results flattened and compared with SQL joins."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest

from compare import assert_same, duck
from tillpoint.plans import listing


@pytest.fixture(params=["sf", "odd"])
def sf(request, data_dir):
    import os

    return os.path.join(data_dir, "sf0.01" if request.param == "sf" else "odd")

SALE_LINES_SQL = """
SELECT s.id, u.username AS created_by_name, i.id AS line_id, i.product_id, i.quantity, i.total_price,
  p.name AS product_name, p.sku AS product_sku
FROM sale_headers s JOIN sale_items i ON i.sale_id = s.id
LEFT JOIN products p ON p.id = i.product_id LEFT JOIN staff u ON u.id = s.created_by
"""

EMPTY_SALES_SQL = "SELECT s.id FROM sale_headers s WHERE NOT EXISTS (SELECT 1 FROM sale_items i WHERE i.sale_id = s.id)"

INVOICE_HEAD_SQL = """
SELECT invoice_number, CASE WHEN customer_name IS NULL OR customer_name = '' THEN 'Walk-in Customer' ELSE customer_name END,
  NULLIF(customer_email, ''), NULLIF(customer_phone, ''), COALESCE(discount, 0), total_amount
FROM sale_headers
"""


def test_sale_details_lines(spark, sf):
    d = listing.sale_details(spark, sf)
    flat = d.select("id", "created_by_name", F.explode("items").alias("it")).select(
        "id", "created_by_name", "it.id", "it.product_id", "it.quantity", "it.total_price", "it.product_name", "it.product_sku")
    assert_same(flat, duck(sf), SALE_LINES_SQL)
    assert_same(d.where(F.size("items") == 0).select("id"), duck(sf), EMPTY_SALES_SQL)
    ordered = d.select(F.transform("items", lambda x: x["id"]).alias("ids")).collect()
    assert all(r.ids == sorted(r.ids) for r in ordered)


def test_invoice_heads(spark, sf):
    inv = listing.invoices(spark, sf)
    flat = inv.select("invoice_number", "customer.name", "customer.email", "customer.phone", "discount", "total")
    assert_same(flat, duck(sf), INVOICE_HEAD_SQL)
