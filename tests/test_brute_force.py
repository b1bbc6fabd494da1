"""Distributed jobs against plain-Python replays of the same rules, on the
small tables and on the odd copy with nulls, repeats and dirty values."""

from __future__ import annotations

import os

import pandas as pd
import pytest

import serial
from tillpoint.operators.events import login_lockouts
from tillpoint.operators.validation import cart_validation_errors
from tillpoint.sources.tables import read_table


@pytest.fixture(params=["sf", "odd"])
def root(request, sf, odd):
    return sf if request.param == "sf" else odd


def test_cart_errors(spark, root):
    got = {}
    for r in cart_validation_errors(read_table(spark, root, "cart_requests")).collect():
        got.setdefault(r.seq, set()).add(r.field)
    carts = pd.read_parquet(os.path.join(root, "cart_requests.parquet")).drop_duplicates("seq")
    want = {int(r.seq): e for r in carts.itertuples() if (e := serial.cart_errors(r.body))}
    assert got == want


def test_lockouts(spark, root):
    got = {r.seq: (r.outcome, r.failed_attempts, r.locked_until, r.last_login)
           for r in login_lockouts(read_table(spark, root, "access_log"), read_table(spark, root, "staff")).collect()}
    want = serial.lockouts(pd.read_parquet(os.path.join(root, "access_log.parquet")),
                           pd.read_parquet(os.path.join(root, "staff.parquet")))
    norm = {k: (o, f, None if lu is None else pd.Timestamp(lu).to_pydatetime(), None if ll is None else pd.Timestamp(ll).to_pydatetime())
            for k, (o, f, lu, ll) in want.items()}
    assert got == norm


def test_admin_errors(spark, root):
    from tillpoint.operators.validation import admin_request_validation_errors

    got = {}
    for r in admin_request_validation_errors(read_table(spark, root, "admin_requests")).collect():
        got.setdefault(r.seq, set()).add(r.field)
    reqs = pd.read_parquet(os.path.join(root, "admin_requests.parquet")).drop_duplicates("seq")
    want = {int(r.seq): e for r in reqs.itertuples() if (e := serial.admin_errors(r.kind, None if pd.isna(r.body) else r.body))}
    assert got == want


def test_approx_daily_customers_within_tolerance(spark, root):
    from tillpoint.operators.quality import approx_daily_customers

    got = {r.sale_date: r.approx_customers for r in approx_daily_customers(read_table(spark, root, "sale_headers")).collect()}
    s = pd.read_parquet(os.path.join(root, "sale_headers.parquet"))
    s = s[s.payment_status == "completed"]
    email = s.customer_email.str.strip().str.lower().replace("", None)
    days = s.created_at.dt.date.astype(object).where(s.created_at.notna(), None)
    exact = email.groupby(days, dropna=False).nunique()
    exact.index = [None if pd.isna(d) else d for d in exact.index]
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert (got[day] == 0) if n == 0 else abs(got[day] - n) <= 0.05 * n


def test_heavy_clients_exact_shares(spark, root):
    from tillpoint.operators.quality import heavy_clients

    got = {r.ip: r.approx_hits for r in heavy_clients(read_table(spark, root, "access_log")).collect()}
    log = pd.read_parquet(os.path.join(root, "access_log.parquet")).drop_duplicates("seq")
    counts = log.ip.value_counts()
    n = len(log)
    assert set(got) == {ip for ip, c in counts.items() if c >= 0.01 * n}
    for ip, hits in got.items():
        assert abs(hits - counts[ip]) <= 0.005 * n


def test_audit_field_changes_match_json_diff(spark, root):
    import json

    from tillpoint.operators.quality import audit_field_changes

    got = {(r.id, r.field): (r.old_value, r.new_value) for r in audit_field_changes(read_table(spark, root, "audit_trail")).collect()}

    def load(text):
        try:
            v = json.loads(text) if text is not None else None
        except ValueError:
            return None
        return v if isinstance(v, dict) else None

    def as_text(v):
        return None if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    want = {}
    for r in pd.read_parquet(os.path.join(root, "audit_trail.parquet")).itertuples():
        old, new = load(r.old_values), load(r.new_values)
        if old is None or new is None:
            continue
        for k in set(old) | set(new):
            a, b = as_text(old.get(k)), as_text(new.get(k))
            if a != b:
                want[(int(r.id), k)] = (a, b)
    assert got == want
