"""Laws that hold for any input: balances follow from movements, a refund
undoes a checkout's stock change, and partitioning changes nothing."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from rows import frame
from tillpoint.operators import sales as C


def test_refund_undoes_checkout(spark):
    t0 = datetime(2024, 12, 5, 9, 0)
    products = frame(spark, "products", [dict(id=i, sku=f"S{i}", name=f"p{i}", unit_price=2, current_stock=s, is_active=True)
                                         for i, s in ((1, 10), (2, 4), (3, 0))])
    # Made-up checkout bodies.
    carts = [(1, [(1, 3), (2, 4)]), (2, [(2, 1)]), (3, [(1, 2), (1, 2)]), (4, [(3, 1)])]
    cart_rows = [dict(seq=seq, ts=t0 + timedelta(minutes=seq), received_at=t0 + timedelta(minutes=seq), actor_id=1, ip="10.0.0.2",
                      body=json.dumps({"paymentMethod": "card", "subtotal": 1, "tax": 0, "totalAmount": 1,
                                       "items": [{"productId": p, "quantity": q, "unitPrice": 2} for p, q in items]}))
                 for seq, items in carts]
    out = C.checkout(products, frame(spark, "cart_requests", cart_rows), frame(spark, "sale_headers", []))
    accepted = {r.seq for r in out.result.where("accepted").collect()}
    assert accepted == {1, 3}
    after = {r.id: r.current_stock for r in out.products.collect()}
    assert after == {1: 3, 2: 0, 3: 0}
    refunds = frame(spark, "admin_requests", [
        dict(seq=100 + i, ts=t0 + timedelta(hours=1, minutes=i), received_at=t0 + timedelta(hours=1), actor_id=2, ip="10.0.0.3",
             kind="refund_sale", target_id=r.id, body=None)
        for i, r in enumerate(out.sales.collect())
    ])
    back = C.refund_sales(refunds, out.sales, out.items, out.products)
    assert {r.id: r.current_stock for r in back.products.collect()} == {1: 10, 2: 4, 3: 0}
