"""A hand-sized catalogue and six sales with results worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from rows import frame, ts
from tillpoint.operators import reports as R

AS_OF = datetime(2024, 3, 15, 12, 0)


@pytest.fixture(scope="module")
def shop(spark):
    products = frame(spark, "products", [
        dict(id=1, sku="K1", name="Kettle", category="Kitchen", unit_price=50, cost_price=30, current_stock=4, minimum_stock=5, is_active=True),
        dict(id=2, sku="M1", name="Mug", category="Kitchen", unit_price=10, cost_price=None, current_stock=100, minimum_stock=10, is_active=True),
        dict(id=3, sku="R1", name="Rake", category="Garden", unit_price=20, cost_price=12, current_stock=0, minimum_stock=2, is_active=True),
        dict(id=4, sku="T1", name="Twine", category=None, unit_price=5, cost_price=2, current_stock=7, minimum_stock=None, is_active=True),
        dict(id=5, sku="H1", name="Hose", category="Garden", unit_price=40, cost_price=25, current_stock=1, minimum_stock=5, is_active=False),
    ])
    sales = frame(spark, "sale_headers", [
        dict(id=11, invoice_number="INV-202403-00001", customer_email="a@example.com", subtotal=150, total_amount=150, payment_status="completed", created_at=ts("2024-03-15 09:00")),
        dict(id=12, invoice_number="INV-202403-00002", customer_email=None, subtotal=30, total_amount=30, payment_status="completed", created_at=ts("2024-03-15 10:00")),
        dict(id=13, invoice_number="INV-202403-00003", customer_email="b@example.com", subtotal=120, total_amount=120, payment_status="completed", created_at=ts("2024-03-14 15:00")),
        dict(id=14, invoice_number="INV-202403-00004", customer_email="a@example.com", subtotal=200, total_amount=200, payment_status="refunded", created_at=ts("2024-03-13 11:00")),
        dict(id=15, invoice_number="INV-202402-00001", customer_email="b@example.com", subtotal=120, total_amount=120, payment_status="completed", created_at=ts("2024-02-14 06:00")),
        dict(id=16, invoice_number="INV-202311-00001", customer_email="a@example.com", subtotal=380, total_amount=380, payment_status="completed", created_at=ts("2023-11-01 10:00")),
    ])
    lines = [(11, 1, 2, 50), (11, 2, 5, 10), (12, 2, 3, 10), (13, 1, 2, 50), (13, 3, 1, 20), (14, 1, 4, 50),
             (15, 2, 12, 10), (16, 1, 6, 50), (16, 3, 4, 20)]
    items = frame(spark, "sale_items", [
        dict(id=100 + i, sale_id=s, product_id=p, quantity=q, unit_price=u, total_price=q * u) for i, (s, p, q, u) in enumerate(lines)
    ])
    return products, sales, items


def by_id(df, *cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_kpis(shop):
    products, sales, _ = shop
    r = R.dashboard_kpis(sales, products, AS_OF).first()
    assert (r.today_sales, float(r.today_revenue), r.monthly_sales, float(r.monthly_revenue)) == (2, 180.0, 4, 420.0)
    assert (r.total_products, r.low_stock_count) == (4, 2)


def test_category_value(shop):
    got = {r.category: (float(r.value), r.products) for r in R.category_stock_value(shop[0]).collect()}
    assert got == {"Kitchen": (1200.0, 2), "Garden": (0.0, 1)}


def test_daily_report_change(shop):
    rows = {r.date.isoformat(): r for r in R.daily_sales_report(shop[1], datetime(2024, 3, 13), datetime(2024, 3, 15)).collect()}
    d = rows["2024-03-15"]
    assert (d.transactions, float(d.revenue), d.avg_order_value, d.unique_customers, d.revenue_change_pct) == (2, 180.0, 90.0, 1, "+50.0%")
    assert rows["2024-03-13"].transactions == 0 and rows["2024-03-13"].revenue_change is None
    assert rows["2024-03-14"].revenue_change is None


def test_top_products(shop):
    products, sales, items = shop
    got = by_id(R.top_products(sales, items, products, AS_OF, "month"), "quantity_sold", "revenue", "transaction_count")
    assert {k: (q, float(r), n) for k, (q, r, n) in got.items()} == {1: (4, 200.0, 2), 2: (8, 80.0, 2), 3: (1, 20.0, 1)}


def test_reorder_plan(shop):
    products, sales, items = shop
    weekly = R.weekly_demand(sales, items, AS_OF)
    got = by_id(R.reorder_plan(products, weekly), "avg_weekly_demand", "weeks_of_stock", "suggested_reorder_qty")
    assert [got[i] for i in (1, 2, 3, 4)] == [(4.0, 1.0, 12), (10.0, 10.0, 0), (1.0, 0.0, 4), (0.0, None, 0)]
    forecast = {(r.product_id, r.week): r.projected_demand for r in R.demand_forecast(products, weekly).collect()}
    assert forecast[(2, "Week +4")] == 10 and forecast[(4, "Week +1")] == 0 and len(forecast) == 20


def test_velocity(shop):
    products, sales, items = shop
    d = by_id(R.inventory_velocity(products, items), "units_sold_30d", "days_of_stock", "velocity_class")
    assert [d[i] for i in (1, 2, 3, 4)] == [(14, 8.6, "medium"), (20, 150.0, "medium"), (5, 0.0, "slow"), (0, None, "slow")]
    s = by_id(R.inventory_velocity(products, items, sales, AS_OF, strict=True), "units_sold_30d", "days_of_stock", "velocity_class")
    assert [s[i] for i in (1, 2, 3, 4)] == [(4, 30.0, "slow"), (8, 375.0, "slow"), (1, 0.0, "slow"), (0, None, "slow")]


def test_abc(shop):
    products, sales, items = shop
    d = by_id(R.abc_analysis(products, items), "revenue", "abc_class", "revenue_pct")
    assert [(float(d[i][0]), d[i][1]) for i in (1, 2, 3, 4)] == [(700.0, "A"), (200.0, "B"), (100.0, "C"), (0.0, "C")]
    assert d[1][2] == 70.0
    s = by_id(R.abc_analysis(products, items, sales, strict=True), "revenue", "abc_class")
    assert [(float(s[i][0]), s[i][1]) for i in (1, 2, 3, 4)] == [(500.0, "A"), (200.0, "B"), (100.0, "C"), (0.0, "C")]


def test_low_stock_and_valuation(shop):
    products = shop[0]
    assert [(r.id, r.deficit) for r in R.low_stock(products).collect()] == [(3, 2), (1, 1)]
    v = R.stock_valuation(products).first()
    assert (v.total_products, float(v.total_retail_value), float(v.total_cost_value), v.low_stock_count, v.total_units) == (
        4, 1235.0, 134.0, 2, 111)


def test_velocity_class_edges(spark):
    products = frame(spark, "products", [dict(id=i, sku=f"S{i}", name="n", unit_price=1, current_stock=1, is_active=True)
                                         for i in (1, 2, 3, 4)])
    items = frame(spark, "sale_items", [dict(id=i, sale_id=1, product_id=i, quantity=q, unit_price=1, total_price=q)
                                        for i, q in ((1, 10), (2, 11), (3, 50), (4, 51))])
    got = by_id(R.inventory_velocity(products, items), "velocity_class")
    assert [got[i][0] for i in (1, 2, 3, 4)] == ["slow", "medium", "medium", "fast"]


def test_abc_leader_and_zero_total(spark):
    products = frame(spark, "products", [dict(id=i, sku=f"S{i}", name="n", unit_price=1, current_stock=1, is_active=True)
                                         for i in (1, 2)])
    items = frame(spark, "sale_items", [dict(id=1, sale_id=1, product_id=1, quantity=1, unit_price=80, total_price=80),
                                        dict(id=2, sale_id=1, product_id=2, quantity=1, unit_price=20, total_price=20)])
    assert [r.abc_class for r in R.abc_analysis(products, items).orderBy("id").collect()] == ["B", "C"]
    none = R.abc_analysis(products, items.limit(0)).collect()
    assert {(r.abc_class, r.revenue_pct) for r in none} == {("C", None)}


def test_empty_valuation(spark):
    v = R.stock_valuation(frame(spark, "products", [])).first()
    assert v.total_products == 0 and v.total_retail_value is None and v.low_stock_count is None
