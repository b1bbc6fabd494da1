"""Audit rows that bulk changes write."""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd

import serial
from tillpoint.operators.catalog import patch_products
from tillpoint.operators.sales import refund_sales
from tillpoint.plans import ledgers
from tillpoint.sources.tables import read_table


def test_product_edits_form_a_chain_from_stored_to_written_row(spark, sf):
    products = read_table(spark, sf, "products")
    batch = patch_products(products, read_table(spark, sf, "admin_requests"))
    as_json = lambda df: {r["id"]: json.loads(r["row"]) for r in df.selectExpr(
        "id", "to_json(struct(*), map('ignoreNullFields', 'false')) as row").collect()}
    stored, written = as_json(products), as_json(batch.tables["products"])
    edits = defaultdict(list)
    for r in batch.audit.orderBy("created_at", "id").collect():
        edits[int(r.entity_id)].append((json.loads(r.old_values), json.loads(r.new_values)))
    assert edits
    for product, rows in edits.items():
        before, after = [old for old, _ in rows], [new for _, new in rows]
        assert stored[product] in before and written[product] in after
        assert all(row in after or row == stored[product] for row in before)


def test_refunds_carry_the_client_address(spark, sf):
    batch = refund_sales(*[read_table(spark, sf, t) for t in ("admin_requests", "sale_headers", "sale_items", "products")])
    assert batch.audit.count() and not batch.audit.where("ip_address is null").count()


def test_every_accepted_request_has_a_row(spark, sf):
    rows = {(r.action, r.seq): r for r in ledgers.audit_rows_of_changes(spark, sf).collect()}
    requests = {r.seq: r for r in read_table(spark, sf, "admin_requests").collect()}
    registered = serial.register_users(pd.read_parquet(f"{sf}/staff.parquet"), pd.read_parquet(f"{sf}/admin_requests.parquet"))
    assert {seq for action, seq in rows if action == "REGISTER"} == {seq for seq, (accepted, _) in registered.items() if accepted}
    edited = serial.patch_products(pd.read_parquet(f"{sf}/products.parquet"), pd.read_parquet(f"{sf}/admin_requests.parquet"))
    assert {seq for action, seq in rows if action == "UPDATE_PRODUCT"} == {seq for seq, (accepted, _) in edited.items() if accepted}
    deleted = {seq for seq, r in requests.items() if r.kind == "delete_user" and r.target_id != r.actor_id}
    assert {seq for action, seq in rows if action == "DELETE_USER"} == deleted
    for (action, seq), r in rows.items():
        old, new = ({f.field: f.value for f in values} if values is not None else None for values in (r.old_values, r.new_values))
        assert (old is not None) == (action in ("UPDATE_PRODUCT", "DELETE_PRODUCT"))
        assert (new is None) == (action in ("DELETE_PRODUCT", "DELETE_USER"))
        assert r.new_values is None or [f.field for f in r.new_values] == sorted(new)
        if action == "CREATE_SALE":
            assert list(new) == ["invoiceNumber", "itemCount", "totalAmount"] and (r.entity_id, new["totalAmount"][-3]) == (None, ".")
        elif action == "UPDATE_PRODUCT":
            supplied = json.loads(requests[seq].body)
            assert new.keys() == old.keys() and "updated_at" not in new and all(new[f] == old[f] for f in new if f not in supplied)
        elif action == "REFUND_SALE":
            assert list(new) == ["reason"] and r.user_id == requests[seq].actor_id
