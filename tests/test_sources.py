"""Ingest and schema conforming."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pandas as pd
import pytest

import serial
from rows import frame
from tillpoint.operators.quality import clean_customer_fields
from tillpoint.sources.requests import cart_ingest
from tillpoint.sources.schemas import SCHEMAS
from tillpoint.sources.tables import conform_table, read_table, schema_version


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_cart_ingest_matches_python_parse(spark, sf, odd, which):
    root = sf if which == "sf" else odd
    lines, rejects = cart_ingest(read_table(spark, root, "cart_requests"))
    got = sorted((r.seq, *tuple(r)[1:]) for r in lines.collect())
    carts = pd.read_parquet(os.path.join(root, "cart_requests.parquet")).drop_duplicates("seq")
    want, bad = [], set()
    for r in carts.itertuples():
        parsed = serial.cart_lines(r.body)
        if parsed is None:
            bad.add(int(r.seq))
        else:
            want.extend((int(r.seq), *row) for row in parsed)
    norm = [tuple(Decimal(str(x)) if isinstance(x, Decimal) else x for x in row) for row in sorted(want, key=lambda t: (t[0], t[1] or 0))]
    got = sorted(got, key=lambda t: (t[0], t[1] or 0))
    assert got == norm
    assert {r.seq for r in rejects.collect()} == bad


def test_conform_older_catalogue(spark):
    old = spark.createDataFrame([("7", "SKU-7", "Lamp", "12.50", "oops", 3, "legacy")],
                                "id string, SKU string, name string, unit_price string, cost_price string, current_stock int, barcode string")
    c = conform_table(old, "products")
    row = c.first()
    assert c.columns[:3] == ["id", "sku", "name"] and "barcode" not in c.columns
    assert (row.id, row.unit_price, row.cost_price, row.current_stock, row.minimum_stock, row.is_active, row.failed) == (
        7, Decimal("12.50"), None, 3, 10, True, ["cost_price"])
    assert json.loads(row.stored)["cost_price"] == "oops"


def test_versions_are_told_by_their_columns():
    columns = SCHEMAS["products"].fieldNames()
    without = lambda *names: [c for c in columns if c not in names]
    assert schema_version("products", columns) == "present"
    assert schema_version("products", without("maximum_stock")) == "rebuilt"
    assert schema_version("products", without("maximum_stock", "created_by")) == "initial"
    assert schema_version("products", without("sku")) == schema_version("products", [*columns, "barcode"]) == "unknown"
    assert schema_version("staff", [*SCHEMAS["staff"].fieldNames(), "password_hash"]) == "present"


def test_cleaning_is_idempotent(spark):
    # Made-up customer fields with padding, markup and mixed case.
    sales = frame(spark, "sale_headers", [
        dict(id=1, invoice_number="I1", subtotal=1, total_amount=1, customer_name="\t <b>Ann</b> \n",
             customer_email="  Ann@Example.COM ", customer_phone=" 555-123-4567 "),
        dict(id=2, invoice_number="I2", subtotal=1, total_amount=1, customer_name="", customer_email="", customer_phone=None),
    ])
    once = clean_customer_fields(sales)
    again = clean_customer_fields(once.join(sales.drop("customer_name", "customer_email", "customer_phone"), "id"))
    a = {r.id: tuple(r) for r in once.collect()}
    assert a == {r.id: tuple(r) for r in again.collect()}
    assert a[1][1:] == ("&lt;b&gt;Ann&lt;/b&gt;", "ann@example.com", "555-123-4567", True, True)
    assert a[2][1:] == ("", "", None, False, None)


def test_generic_cleaning_and_validation(spark, sf):
    from tillpoint.operators.quality import clean_records
    from tillpoint.operators.validation import stock_request_validation_errors, validate_records

    sales = read_table(spark, sf, "sale_headers")
    generic = clean_records(sales).select("id", "customer_name", "customer_email", "customer_phone", "customer_email_valid",
                                          "customer_phone_valid")
    specific = clean_customer_fields(sales)
    assert {tuple(r) for r in generic.collect()} == {tuple(r) for r in specific.collect()}
    moves = read_table(spark, sf, "stock_requests")
    valid, errors = validate_records(moves, "movement")
    assert {tuple(r) for r in errors.collect()} == {tuple(r) for r in stock_request_validation_errors(moves).collect()}
    assert valid.count() + errors.select("seq").distinct().count() == moves.select("seq").distinct().count()
