"""Written ledgers: balances follow on from each other and end in the written
stock, whatever the order of request times; odd requests stop no batch."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

import serial
from tillpoint.operators.events import login_replay
from tillpoint.operators.sales import checkout
from tillpoint.plans import exports, ledgers
from tillpoint.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("job, order", [(ledgers.stock_move_ledger, ["seq"]), (ledgers.refund_ledger, ["seq", "sale_item_id"]),
                                        (ledgers.checkout_ledger, ["seq", "line"])])
def test_balances_follow_on(spark, request, folder, job, order):
    root = request.getfixturevalue(folder)
    stock = {r.id: r.current_stock for r in read_table(spark, root, "products").collect()}
    final, last = {}, defaultdict(lambda: None)
    for r in job(spark, root).orderBy(*order).collect():
        assert r.previous_stock == stock[r.product_id]
        assert r.new_stock == r.previous_stock + (r.quantity if r.transaction_type == "inward" else -r.quantity)
        stock[r.product_id] = r.new_stock
        final[r.product_id] = r.final_stock
    assert final and all(stock[p] == n for p, n in final.items())


def test_huge_numbers_get_a_decision(spark, tiny):
    """Made-up carts: more units than any stock, and a line total beyond the money type."""
    products = read_table(spark, tiny, "products")
    carts = read_table(spark, tiny, "cart_requests")
    p = products.where("is_active and current_stock > 1").first()
    body = '{"items":[{"productId":%d,"quantity":%s,"unitPrice":%s}],"subtotal":1,"tax":0,"totalAmount":1,"paymentMethod":"cash"}'
    cases = [("3000000000", "1"), ("99999999999999999999999", "1"), ("2", "99999999.99")]
    odd = carts.limit(1).withColumn("n", F.explode(F.array(*[F.lit(i) for i in range(3)]))).withColumn("seq", F.col("n").cast("bigint")).withColumn(
        "body", F.element_at(F.array(*[F.lit(body % (p.id, *c)) for c in cases]), F.col("n") + 1)).drop("n")
    batch = checkout(products, odd, read_table(spark, tiny, "sale_headers"), read_table(spark, tiny, "reorder_alerts"))
    assert {r.seq: r.reason for r in batch.result.collect()} == {0: "insufficient_stock", 1: "insufficient_stock", 2: None}
    assert batch.products.where(F.col("id") == p.id).first().current_stock == p.current_stock - 2


def test_outputs_of_two_inputs_stay_apart(spark, sf, tiny):
    first = exports.archive_sales_by_date(spark, sf)
    second = exports.archive_sales_by_date(spark, tiny)
    assert first.count() == read_table(spark, sf, "sale_headers").count()
    assert second.count() == read_table(spark, tiny, "sale_headers").count()


def test_rejected_carts_keep_all_failed_fields(spark, tiny):
    carts = {r.seq: r.body for r in read_table(spark, tiny, "cart_requests").collect()}
    rows = ledgers.checkout_quarantine(spark, tiny).collect()
    assert len(rows) == len({r.seq for r in rows}) > 0
    for r in rows:
        assert r.body == carts[r.seq]
        assert r.failed_fields == (sorted(serial.cart_errors(r.body)) if r.reason in ("malformed", "invalid") else [])


def test_new_products_have_their_first_stock_in_the_ledger(spark, tiny):
    known = {r.id for r in read_table(spark, tiny, "products").collect()}
    rows = ledgers.create_products_rows(spark, tiny).collect()
    assert rows and not known & {r.id for r in rows}
    for r in rows:
        assert (r.ledger_product_id, r.ledger_quantity, r.ledger_new_stock) == ((r.id, r.current_stock, r.current_stock) if r.current_stock else (None,) * 3)


def test_staff_after_all_logins(spark, sf):
    staff = {r.id: r for r in read_table(spark, sf, "staff").collect()}
    expected = {i: (r.failed_attempts, r.locked_until, r.last_login) for i, r in staff.items()}
    attempts = login_replay(read_table(spark, sf, "access_log"), read_table(spark, sf, "staff")).orderBy("ts", "seq").collect()
    for a in attempts:
        if a.outcome in ("success", "unlocked"):
            expected[a.user_id] = (0, None, a.ts)
        elif a.outcome in ("locked", "failed"):
            lock = a.ts + timedelta(minutes=15) if a.outcome == "locked" else None
            expected[a.user_id] = (a.failed_attempts, lock, expected[a.user_id][2])
    found = ledgers.login_lockout_state(spark, sf).collect()
    assert {r.id: (r.failed_attempts, r.locked_until, r.last_login) for r in found} == expected
