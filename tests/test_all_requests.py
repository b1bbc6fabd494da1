"""All requests on one stock, against a serial replay in order of arrival."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

import serial
from tillpoint.plans import ledgers
from tillpoint.sources.tables import read_table


def pending(root: str):
    """Every request once, in the order in which it applies."""
    out = []
    for source, name in enumerate(("cart_requests", "stock_requests", "admin_requests")):
        rows = pd.read_parquet(os.path.join(root, f"{name}.parquet")).drop_duplicates("seq")
        if source == 2:
            rows = rows[rows.kind.isin(["refund_sale", "delete_product"])]
        out += [(r.received_at, source, r.seq, r) for r in rows.itertuples()]
    return [(source, r) for _, source, _, r in sorted(out, key=lambda x: x[:3])]


def replay(root: str):
    """Products and rejects after applying all requests one by one."""
    load = lambda name: pd.read_parquet(os.path.join(root, f"{name}.parquet"))
    products = {int(p.id): {"active": p.is_active, "opening": int(p.current_stock), "stock": int(p.current_stock), "min": p.minimum_stock,
                            "sold": 0, "in": 0, "out": 0, "refunded": 0, "breach": None} for p in load("products").itertuples()}
    refunded = {int(s.id): s.payment_status == "refunded" for s in load("sale_headers").itertuples()}
    lines = load("sale_items").dropna(subset=["product_id"]).groupby("sale_id")
    lines = {int(k): [(int(p), int(q)) for p, q in zip(g.product_id, g.quantity, strict=True)] for k, g in lines}
    rejects = set()

    def take(pid, units, name):
        p = products[pid]
        p["stock"] -= units
        p[name] += units
        if not pd.isna(p["min"]) and p["stock"] <= p["min"]:
            p["breach"] = p["stock"]

    def cart(r):
        wrong = serial.cart_errors(r.body)
        if wrong:
            return "malformed" if wrong == {"body"} else "invalid"
        items = [(int(i["productId"]), serial._whole(i["quantity"])) for i in json.loads(r.body)["items"]]
        if any(pid not in products or products[pid]["active"] is not True for pid, _ in items):
            return "unknown_product"
        if any(sum(q for p, q in items if p == pid) > products[pid]["stock"] for pid, _ in items):
            return "insufficient_stock"
        for pid, units in items:
            take(pid, units, "sold")

    def move(r):
        if pd.isna(r.product_id) or pd.isna(r.quantity) or r.quantity < 1 or r.transaction_type not in ("inward", "outward") or len(r.notes or "") > 500:
            return "invalid"
        p = products.get(int(r.product_id))
        if p is None or p["active"] is not True:
            return "not_found"
        if r.transaction_type == "inward":
            p["stock"] += int(r.quantity)
            p["in"] += int(r.quantity)
        elif r.quantity > p["stock"]:
            return "insufficient_stock"
        else:
            take(int(r.product_id), int(r.quantity), "out")

    def change(r):
        target = None if pd.isna(r.target_id) else int(r.target_id)
        if r.kind == "delete_product":
            if target not in products:
                return "not_found"
            if products[target]["active"] is not True:
                return "already_inactive"
            products[target]["active"] = False
            return None
        wrong = serial.admin_errors("refund_sale", r.body)
        if wrong:
            return "malformed" if wrong == {"body"} else "invalid"
        if target not in refunded:
            return "not_found"
        if refunded[target]:
            return "already_refunded"
        refunded[target] = True
        for pid, units in lines.get(target, ()):
            if pid in products:
                products[pid]["stock"] += units
                products[pid]["refunded"] += units

    for source, r in pending(root):
        reason = (cart, move, change)[source](r)
        if reason:
            rejects.add((("cart_requests", "stock_requests", "admin_requests")[source], int(r.seq), reason))
    return products, rejects


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_equals_serial_replay(spark, request, monkeypatch, folder):
    root = request.getfixturevalue(folder)
    tables = {}
    keep = ledgers._written
    monkeypatch.setattr(ledgers, "_written", lambda s, n, outputs: tables.update(zip(outputs, out := keep(s, n, outputs), strict=True)) or out)
    got = {r.id: r for r in ledgers.apply_all_requests(spark, root).collect()}
    products, rejects = replay(root)
    assert {(r.table, r.seq, r.reason) for r in tables["rejects"].collect()} == rejects
    assert {i: (r.is_active, r.opening_stock, r.sold, r.moved_in, r.moved_out, r.refunded, r.closing_stock, r.breach_stock) for i, r in got.items()} == {
        i: (p["active"], p["opening"], p["sold"], p["in"], p["out"], p["refunded"], p["stock"], p["breach"]) for i, p in products.items()}
    balances = {i: p["opening"] for i, p in products.items()}
    for r in tables["stock_ledger"].groupBy("product_id").agg({"id": "count", "new_stock": "min"}).collect():
        assert r["min(new_stock)"] >= 0 and r.product_id in balances
    assert {r.id: r.current_stock for r in tables["products"].collect()} == {i: p["stock"] for i, p in products.items()}
    invoices = [r.invoice_number for r in tables["sale_headers"].collect()]
    known = {r.invoice_number for r in read_table(spark, root, "sale_headers").collect()}
    assert len(set(invoices) - known) == len(invoices) - read_table(spark, root, "sale_headers").count()
