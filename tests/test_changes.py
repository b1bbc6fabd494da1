"""Bulk changes follow their request-order rules on small made-up batches."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from rows import frame, ts
from tillpoint.operators import catalog as K
from tillpoint.operators import events as E
from tillpoint.operators import sales as C
from tillpoint.operators import staff as U

T0 = datetime(2024, 12, 2, 9, 0)


def admin(seq, kind, target=None, body=None, actor=1):
    return dict(seq=seq, ts=T0 + timedelta(minutes=seq), received_at=T0 + timedelta(minutes=seq), actor_id=actor,
                ip="10.0.0.1", kind=kind, target_id=target, body=None if body is None else json.dumps(body))


def test_refund_twice_restores_once(spark):
    sales = frame(spark, "sale_headers", [dict(id=1, invoice_number="INV-202412-00001", subtotal=10, total_amount=10,
                                               payment_status="completed", created_at=T0)])
    items = frame(spark, "sale_items", [dict(id=5, sale_id=1, product_id=7, quantity=3, unit_price=1, total_price=3)])
    products = frame(spark, "products", [dict(id=7, sku="A", name="a", unit_price=1, current_stock=2, is_active=False)])
    reqs = frame(spark, "admin_requests", [admin(1, "refund_sale", 1, {"reason": "damaged"}), admin(2, "refund_sale", 1),
                                           admin(3, "refund_sale", 99), admin(4, "refund_sale", 1, {"reason": "x" * 501})])
    b = C.refund_sales(reqs, sales, items, products)
    got = {r.seq: (r.accepted, r.reason, r.restored_units) for r in b.result.collect()}
    assert got == {1: (True, None, 3), 2: (False, "already_refunded", None), 3: (False, "not_found", None),
                   4: (False, "invalid", None)}
    assert b.products.first().current_stock == 5
    assert b.sales.first().payment_status == "refunded"
    assert [r.notes for r in b.ledger.collect()] == ["damaged"]


def _attempt(seq, user, minute, outcome):
    return dict(seq=seq, ts=T0 + timedelta(minutes=minute), received_at=T0 + timedelta(minutes=minute), ip="10.0.0.9",
                user_id=user, method="POST", path="/api/auth/login", resource="auth", action="login", status=200,
                login_outcome=outcome)


def test_lockout_timing(spark):
    staff = frame(spark, "staff", [dict(id=1, email="a@example.com", username="aaa", role="admin", failed_attempts=None, is_active=True)])
    attempts = [_attempt(i, 1, i, "bad_password") for i in range(1, 6)]
    attempts += [_attempt(6, 1, 5 + 14, "success"), _attempt(7, 1, 5 + 15, "bad_password"), _attempt(8, 9, 30, "success")]
    got = {r.seq: r for r in E.login_lockouts(frame(spark, "access_log", attempts), staff).collect()}
    assert [got[i].outcome for i in range(1, 9)] == ["failed"] * 4 + ["locked", "refused", "locked", "unknown_user"]
    assert got[6].failed_attempts == 5 and got[7].failed_attempts == 6
    assert got[7].locked_until == T0 + timedelta(minutes=35)
    assert got[8].failed_attempts is None


def test_admin_cannot_read_invoices(spark):
    staff = frame(spark, "staff", [dict(id=1, email="a@example.com", username="aaa", role="admin", is_active=True),
                                   dict(id=2, email="b@example.com", username="bbb", role="auditor", is_active=True)])
    grants = spark.createDataFrame([("admin", "sales", ["read"]), ("sales_staff", "invoices", ["read"]), ("admin", "users", ["*"])],
                                   "role string, resource string, actions array<string>")
    def req(seq, user, resource, action):
        r = _attempt(seq, user, seq, None)
        r.update(resource=resource, action=action, path=f"/api/{resource}")
        return r
    log = frame(spark, "access_log", [req(1, 1, "invoices", "read"), req(2, 1, "sales", "read"), req(3, 1, "sales", "delete"),
                                      req(4, 1, "users", "delete"), req(5, 2, "sales", "read"), req(6, None, "sales", "read"),
                                      req(7, None, "auth", "login")])
    got = {r.seq: (r.allowed, r.reason) for r in E.access_decisions(log, staff, grants).collect()}
    assert got == {1: (False, "no_resource"), 2: (True, None), 3: (False, "no_action"), 4: (True, None),
                   5: (False, "unknown_role"), 6: (False, "unauthenticated"), 7: (True, None)}


def test_register_chain(spark):
    staff = frame(spark, "staff", [dict(id=1, email="Taken@example.com", username="taken", role="admin", is_active=True)])
    reqs = frame(spark, "admin_requests", [
        admin(1, "register_user", body={"email": "one@example.com", "username": "user1"}),
        admin(2, "register_user", body={"email": "two@example.com", "username": "user1"}),
        admin(3, "register_user", body={"email": " TWO@example.com ", "username": "user3"}),
        admin(4, "register_user", body={"email": "taken@example.com", "username": "user4"}),
        admin(5, "register_user", body={"email": "bad", "username": "user5"}),
        admin(6, "register_user", body={"email": "six@example.com", "username": "u6", "role": "boss"}),
    ])
    got = {r.seq: (r.accepted, r.reason, r.email) for r in U.register_users(staff, reqs).result.collect()}
    assert got == {1: (True, None, "one@example.com"), 2: (False, "duplicate", None), 3: (True, None, "two@example.com"),
                   4: (False, "duplicate", None), 5: (False, "invalid", None), 6: (False, "invalid", None)}


def test_patch_products_sku_release(spark):
    products = frame(spark, "products", [dict(id=i, sku=s, name=f"p{i}", unit_price=1, current_stock=1, is_active=True)
                                         for i, s in ((1, "A"), (2, "B"), (3, "C"))])
    reqs = frame(spark, "admin_requests", [
        admin(1, "update_product", 1, {"sku": "D"}), admin(2, "update_product", 2, {"sku": "A"}),
        admin(3, "update_product", 3, {"sku": "D"}), admin(4, "update_product", 3, {"category": None, "name": "new"}),
        admin(5, "update_product", 9, {"name": "x"}), admin(6, "update_product", 3, {"color": "red"}),
        admin(7, "update_product", 3, {"unit_price": -1}),
    ])
    b = K.patch_products(products, reqs)
    reasons = {r.seq: r.reason for r in b.rejects.collect()}
    assert reasons == {3: "duplicate_sku", 5: "not_found", 6: "empty", 7: "invalid"}
    got = {r.id: (r.sku, r.name, r.edits) for r in b.result.collect()}
    assert got == {1: ("D", "p1", 1), 2: ("A", "p2", 1), 3: ("C", "new", 1)}


def test_user_status_parity(spark):
    staff = frame(spark, "staff", [dict(id=i, email=f"u{i}@example.com", username=f"user{i}", role="sales_staff", is_active=a)
                                   for i, a in ((1, True), (2, True), (3, None), (4, False))])
    reqs = frame(spark, "admin_requests", [
        admin(1, "toggle_user_status", 1, actor=9), admin(2, "toggle_user_status", 1, actor=9),
        admin(3, "delete_user", 2, actor=9), admin(4, "toggle_user_status", 2, actor=9),
        admin(5, "toggle_user_status", 3, actor=9), admin(6, "toggle_user_status", 4, actor=4),
        admin(7, "toggle_user_status", 77, actor=9), admin(8, "delete_user", 77, actor=9),
    ])
    b = U.set_user_status(staff, reqs)
    assert {r.id: (r.is_active, r.changes) for r in b.result.collect()} == {1: (True, 2), 2: (True, 2), 3: (None, 1)}
    assert {r.seq: r.reason for r in b.rejects.collect()} == {6: "self", 7: "not_found"}
    actions = {r.entity_id: r.action for r in b.audit.collect() if r.entity_id != "3"}
    audit = sorted((r.entity_id, r.action) for r in b.audit.collect())
    assert audit == [("1", "DISABLE_USER"), ("1", "ENABLE_USER"), ("2", "DELETE_USER"), ("2", "ENABLE_USER"), ("3", "DISABLE_USER"), ("77", "DELETE_USER")]
    assert actions


def test_deactivate_twice(spark):
    products = frame(spark, "products", [dict(id=1, sku="A", name="a", unit_price=1, current_stock=1, is_active=True),
                                         dict(id=2, sku="B", name="b", unit_price=1, current_stock=1, is_active=None)])
    reqs = frame(spark, "admin_requests", [admin(1, "delete_product", 1), admin(2, "delete_product", 1),
                                           admin(3, "delete_product", 2), admin(4, "delete_product", None)])
    got = {r.seq: r.reason for r in K.deactivate_products(products, reqs).result.collect()}
    assert got == {1: None, 2: "already_inactive", 3: "already_inactive", 4: "not_found"}


def test_protect_round_trip_and_wrong_key(spark):
    # Made-up addresses, one with non-ASCII text.
    staff = frame(spark, "staff", [dict(id=1, email="zoë@example.com", username="zoe", role="admin"),
                                   dict(id=2, email=None, username="nul", role="admin")])
    key, other = b"k" * 32, b"o" * 32
    protected = U.protect_columns(staff, ["email"], key)
    assert protected.where("id = 1").first().email != "zoë@example.com"
    back = {r.id: r.email for r in U.unprotect_columns(protected, ["email"], key).collect()}
    assert back == {1: "zoë@example.com", 2: None}
    wrong = {r.id: r.email for r in U.unprotect_columns(protected, ["email"], other).collect()}
    assert wrong == {1: None, 2: None}


def test_lockout_state_and_audit(spark):
    staff = frame(spark, "staff", [dict(id=1, email="a@example.com", username="aaa", role="admin", failed_attempts=2, is_active=True),
                                   dict(id=2, email="b@example.com", username="bbb", role="admin", failed_attempts=0, is_active=True)])
    attempts = frame(spark, "access_log", [_attempt(1, 1, 1, "bad_password"), _attempt(2, 1, 2, "bad_password"),
                                           _attempt(3, 1, 3, "bad_password"), _attempt(4, 1, 4, "bad_second_factor")])
    replay = E.login_replay(attempts, staff)
    state = {r.id: (r.failed_attempts, r.locked_until) for r in E.lockout_state(replay, staff).collect()}
    assert state == {1: (5, T0 + timedelta(minutes=18)), 2: (0, None)}
    assert sorted(r.action for r in E.login_audit_records(replay).collect()) == ["LOGIN_FAILED"] * 3


def test_products_with_numbers_too_large_are_rejected(spark):
    products = frame(spark, "products", [dict(id=7, sku="A", name="a", unit_price=1, current_stock=2, is_active=True)])
    body = {"name": "b", "sku": "B", "unit_price": 1}
    requests = [{"current_stock": 3_000_000_000}, {"minimum_stock": 2**40}, {"unit_price": 1e9}, {"cost_price": 123456789.5}, {"current_stock": 2**31 - 1}]
    made = K.create_products(products, frame(spark, "admin_requests", [admin(i, "create_product", None, body | odd) for i, odd in enumerate(requests)]))
    assert {r.seq: (r.reason, r.current_stock) for r in made.result.collect()} == {**{i: ("invalid", None) for i in range(4)}, 4: (None, 2**31 - 1)}


def test_missing_line_total_is_rounded_once(spark):
    products = frame(spark, "products", [dict(id=7, sku="A", name="a", unit_price=1, current_stock=9, is_active=True)])
    body = {"paymentMethod": "cash", "subtotal": 1, "tax": 0, "totalAmount": 1, "items": [{"productId": 7, "quantity": 3, "unitPrice": 1.005}]}
    carts = frame(spark, "cart_requests", [dict(seq=1, ts=T0, received_at=T0, actor_id=1, ip="10.0.0.1", body=json.dumps(body))])
    line = C.checkout(products, carts, frame(spark, "sale_headers", [])).items.first()
    assert (str(line.unit_price), str(line.total_price)) == ("1.01", "3.02")
