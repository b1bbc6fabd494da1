"""Checkout settles carts exactly as serial processing in request order."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import serial
from tillpoint.operators.sales import checkout
from tillpoint.operators.settlement import short_requests
from tillpoint.sources.schemas import CART_REQUESTS, PRODUCTS, SALE_HEADERS
from tillpoint.sources.tables import read_table


def _product(pid, stock):
    row = {f: None for f in PRODUCTS.fieldNames()}
    row.update(id=pid, sku=f"S{pid}", name=f"P{pid}", current_stock=stock, is_active=True)
    return row


def _cart(seq, items, **extra):
    body = {"paymentMethod": "cash", "subtotal": 1, "tax": 0, "totalAmount": 1,
            "items": [{"productId": p, "quantity": q, "unitPrice": 1.0, "totalPrice": q} for p, q in items]}
    body.update(extra)
    return {"seq": seq, "ts": datetime(2024, 12, 3, 10, 0, seq), "received_at": datetime(2024, 12, 3, 10, 0, seq),
            "actor_id": 1, "ip": "10.0.0.1", "body": json.dumps(body)}


def _run(spark, products, carts, sales=()):
    p = spark.createDataFrame(products, PRODUCTS)
    c = spark.createDataFrame(carts, CART_REQUESTS)
    s = spark.createDataFrame(list(sales), SALE_HEADERS)
    return {r.seq: (r.accepted, r.reason, r.invoice_number) for r in checkout(p, c, s).result.collect()}


def test_freed_stock_goes_to_later_cart(spark):
    got = _run(spark, [_product(1, 5), _product(2, 0)], [_cart(1, [(1, 5), (2, 1)]), _cart(2, [(1, 5)])])
    assert got[1][:2] == (False, "insufficient_stock")
    assert got[2] == (True, None, "INV-202412-00001")


def test_two_lines_of_one_product_are_summed(spark):
    got = _run(spark, [_product(1, 5)], [_cart(1, [(1, 3), (1, 3)])])
    assert got[1][:2] == (False, "insufficient_stock")


def test_reasons_and_numbering(spark):
    # Made-up request bodies, including a truncated one.
    carts = [_cart(1, [(1, 1)]), _cart(2, [(9, 1)]), _cart(3, []), _cart(4, [(1, 1)], paymentMethod="cheque"),
             {**_cart(5, [(1, 1)]), "body": '{"paymentMethod": "cash", "items": ['}, _cart(6, [(1, 1)])]
    sale = {f: None for f in SALE_HEADERS.fieldNames()}
    sale.update(id=1, invoice_number="INV-202412-00041", subtotal=Decimal(1), total_amount=Decimal(1))
    got = _run(spark, [_product(1, 5)], carts, [sale])
    assert got == {
        1: (True, None, "INV-202412-00042"), 2: (False, "unknown_product", None), 3: (False, "invalid", None),
        4: (False, "invalid", None), 5: (False, "malformed", None), 6: (True, None, "INV-202412-00043"),
    }


def _contended_demand(spark, root):
    from tillpoint.operators.sales import cart_lines, parse_carts

    products = read_table(spark, root, "products").where("is_active")
    carts = read_table(spark, root, "cart_requests")
    lines = cart_lines(parse_carts(carts)).join(
        products.select(F.col("id").alias("product_id"), F.col("current_stock").alias("_stock")), "product_id")
    demand = lines.groupBy("seq", "product_id").agg(F.sum("quantity").cast("bigint").alias("qty"), F.first("_stock").alias("_stock"))
    # Shrink stock so that many carts contend for it.
    return demand.withColumn("_stock", (F.col("_stock") / 8).cast("int"))


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("block_rows", [40, 100_000])
def test_settling_equals_serial_on_contended_demand(spark, request, folder, block_rows):
    demand = _contended_demand(spark, request.getfixturevalue(folder))
    units = demand.withColumnsRenamed({"qty": "units", "_stock": "stock"})
    short = {r.seq for r in short_requests(units, block_rows=block_rows).collect()}
    expected = serial.settle_carts(demand.toPandas())
    assert short == {seq for seq, fits in expected.items() if not fits} and 0 < len(short) < len(expected)
