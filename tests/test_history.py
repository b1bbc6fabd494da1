"""Customers, past forecasts, prices and stock statements against plain Python."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

import serial
from tillpoint.operators.history import forecast_backtest
from tillpoint.plans import quality


@pytest.fixture(params=["sf", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def rows(root: str, name: str) -> list:
    table = pd.read_parquet(os.path.join(root, f"{name}.parquet"), dtype_backend="pyarrow").astype(object)
    return list(table.where(table.notna(), None).itertuples())


def test_customers_are_linked_by_contacts(spark, root):
    contacts, sales = defaultdict(list), {}
    for s in rows(root, "sale_headers"):
        email, phone = re.sub(r"^\s+|\s+$", "", s.customer_email or "").lower(), re.sub("[^0-9]", "", s.customer_phone or "")
        found = [("e", email)] * bool(re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", email)) + [("p", phone)] * (len(phone) >= 7)
        if found:
            sales[s.id] = s, found
            for c in found:
                contacts[c].append(s.id)
    expected, seen = {}, set()
    for first in sorted(sales):
        if first in seen:
            continue
        group, todo = set(), [first]
        while todo:
            if (at := todo.pop()) not in group:
                group.add(at)
                todo += [other for c in sales[at][1] for other in contacts[c]]
        seen |= group
        named = [(s.created_at is not None, s.created_at or datetime.min, s.id, s.customer_name.strip()) for s in (sales[i][0] for i in group) if (s.customer_name or "").strip()]
        of = lambda kind, group=group: sorted({v for i in group for k, v in sales[i][1] if k == kind}, key=str.encode)
        revenue = sum((sales[i][0].total_amount for i in group if sales[i][0].payment_status == "completed"), Decimal("0.00"))
        expected[first] = (max(named)[3] if named else None, of("e"), of("p"), len(group), revenue)
    got = {r.customer_id: (r.name, r.emails, r.phones, r.sales, r.completed_revenue) for r in quality.customer_directory(spark, root).collect()}
    assert got == expected


def test_forecasts_are_repeated_week_by_week(spark, root):
    monday = {s.id: s.created_at.date() - timedelta(s.created_at.weekday()) for s in rows(root, "sale_headers") if s.payment_status == "completed" and s.created_at}
    units = defaultdict(int)
    for i in rows(root, "sale_items"):
        if i.product_id is not None and i.sale_id in monday:
            units[i.product_id, monday[i.sale_id]] += i.quantity
    expected = {}
    for p in rows(root, "products"):
        sums = [[0, 0, 0, 0] for _ in range(4)]
        origin = date(2023, 3, 27)
        while origin <= date(2024, 10, 28):
            past = [units[p.id, w] for k in range(1, 13) if (p.id, w := origin - timedelta(7 * k)) in units]
            mean = int((Decimal(sum(past)) / len(past)).quantize(Decimal(1), ROUND_HALF_UP)) if past else 0
            naive = units.get((p.id, origin - timedelta(7)), 0)
            for ahead, s in enumerate(sums):
                sold = units.get((p.id, origin + timedelta(7 * ahead)), 0)
                s[:] = s[0] + mean, s[1] + sold, s[2] + abs(mean - sold), s[3] + abs(naive - sold)
            origin += timedelta(7)
        expected |= {(p.id, f"Week +{k + 1}"): (*s, s[2] / s[1] if s[1] else None) for k, s in enumerate(sums)}
    got = {(r.product_id, r.week): (r.projected, r.sold, r.absolute_error, r.naive_error, r.error_rate) for r in quality.forecast_backtest(spark, root).collect()}
    assert got == expected


def logged_price(values: str | None) -> Decimal | None:
    try:
        v = json.loads(values or "null", parse_float=Decimal)
    except ValueError:
        return None
    price = v.get("unit_price") if isinstance(v, dict) else None
    if isinstance(price, bool) or not isinstance(price, (int, Decimal, str)) or (isinstance(price, str) and serial._num(price) is None):
        return None
    return Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_lines_are_held_against_the_price_of_the_time(spark, root):
    new, old = defaultdict(list), defaultdict(list)
    for a in rows(root, "audit_trail"):
        if a.entity_type == "product" and a.created_at is not None:
            for side, values in ((new, a.new_values), (old, a.old_values)):
                if (price := logged_price(values)) is not None:
                    side[a.entity_id].append((a.created_at, a.id, price))
    sales, products = {s.id: s for s in rows(root, "sale_headers") if s.created_at}, {p.id: p for p in rows(root, "products")}
    expected = {}
    for i in rows(root, "sale_items"):
        if i.sale_id in sales and i.product_id in products:
            at, key = sales[i.sale_id].created_at, str(i.product_id)
            known, later = [c for c in new[key] if c[0] <= at], [c for c in old[key] if c[0] > at]
            price = max(known)[2] if known else min(later)[2] if later else products[i.product_id].unit_price
            if price != i.unit_price:
                expected[i.id] = (i.sale_id, i.product_id, at, sales[i.sale_id].created_by, price, i.unit_price, (price - i.unit_price) * i.quantity)
    got = quality.price_overrides(spark, root).collect()
    assert {r.sale_item_id: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def test_stock_statement_carries_balances_on(spark, root):
    products, moves = {p.id: p for p in rows(root, "products")}, defaultdict(list)
    for m in rows(root, "stock_ledger"):
        if m.created_at is not None and m.product_id in products:
            moves[m.product_id].append((m.created_at, m.id, m))
    expected = defaultdict(lambda: [0, 0, 0, 0, Decimal(0)])
    months = [date(2023 + m // 12, m % 12 + 1, 1) for m in range(24)]
    for pid, log in moves.items():
        log.sort(key=lambda x: x[:2])

        def balance(at, log=log):
            earlier = [m for t, _, m in log if t < datetime(at.year, at.month, 1)]
            return earlier[-1].new_stock if earlier else log[0][2].previous_stock

        for month, after in zip(months, months[1:], strict=False):
            here = [m for t, _, m in log if (t.year, t.month) == (month.year, month.month)]
            of = lambda kind, here=here: sum(m.quantity for m in here if m.transaction_type == kind)
            sums, close = expected[month, products[pid].category], balance(after)
            sums[:] = sums[0] + balance(month), sums[1] + of("inward"), sums[2] + of("outward"), sums[3] + close, sums[4] + close * (products[pid].cost_price or 0)
    got = {(r.month, r.category): r for r in quality.stock_statement_month(spark, root).collect()}
    assert {k: [r.opening, r.received, r.issued, r.closing, r.closing_value] for k, r in got.items()} == expected
    assert all(r.unexplained == r.closing - r.opening - r.received + r.issued for r in got.values())


def backtest_of(spark, products: list, sales: list, items: list):
    return forecast_backtest(
        spark.createDataFrame(products, "id long"), spark.createDataFrame(sales, "id long, created_at timestamp_ntz, payment_status string"),
        spark.createDataFrame(items, "sale_id long, product_id long, quantity int"), date(2024, 1, 1), date(2024, 1, 29))


def test_backtest_of_odd_rows(spark):
    monday = datetime(2024, 1, 8)
    sales = [(1, monday, "completed"), (2, monday + timedelta(8), "completed"), (3, monday, None), (4, None, "completed"), (5, datetime(2020, 1, 1), "completed")]
    items = [(1, 7, 4), (1, 7, None), (2, 7, 1), (2, None, 9), (3, 7, 9), (4, 7, 9), (5, 7, 9), (None, 7, 9), (2, 8, None), (2, 99, 5)]
    got = [tuple(r) for r in backtest_of(spark, [(7,), (7,), (8,), (None,)], sales, items).collect()]
    # Product 7 sold 4 and 1 in the second and third of five weeks: forecasts 0, 0, 4, 3 (2.5 rounded up), 3.
    seven = [("Week +1", 10, 5, 13, 8), ("Week +2", 10, 5, 15, 10), ("Week +3", 10, 1, 11, 6), ("Week +4", 10, 0, 10, 5)]
    seven = [(7, *r, r[3] / r[2] if r[2] else None) for r in seven]
    none = [(i, f"Week +{w}", 0, 0, 0, 0, None) for i in (8, None) for w in range(1, 5)]
    assert sorted(got, key=str) == sorted([*seven, *seven, *none], key=str)


def test_backtest_shuffles_weeks_before_it_multiplies_them(spark):
    plan = backtest_of(spark, [(7,)], [(1, datetime(2024, 1, 8), "completed")], [(1, 7, 4)])._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert dealt and not any("origin#" in keys or "ahead#" in keys for keys in dealt)
