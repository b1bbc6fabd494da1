"""All pending requests on one shared stock.

Checkouts, stock moves, refunds and product removals arrive in separate tables
but affect each other: a refund brings back units that a later cart can sell, a
removed product can't be sold or moved any more. They are applied in one order,
that of their arrival. Removals and refunds depend on no stock, so they are
decided first; carts and outward moves then compete for the units.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.ordering import order_cuts
from tillpoint.functions.storage import stored
from tillpoint.operators import sales as C
from tillpoint.operators import stock as S
from tillpoint.operators.catalog import deactivate_products
from tillpoint.operators.settlement import short_requests, with_balances
from tillpoint.sources.schemas import STOCK_LEDGER

#: Microsecond of arrival, then carts before stock moves before other changes, then seq.
ORDER = ("at", "source", "seq")
SOURCES = ("cart_requests", "stock_requests", "admin_requests")


@dataclass
class Update:
    """Every table that an update writes, and what it did to each product."""

    summary: DataFrame
    tables: dict[str, DataFrame]


def _placed(requests: DataFrame, source: str) -> DataFrame:
    at = F.unix_micros(F.col("received_at").cast("timestamp"))
    return requests.withColumn("at", at).withColumn("source", F.lit(SOURCES.index(source)).cast("long"))


def apply_all_requests(carts: DataFrame, moves: DataFrame, changes: DataFrame, products: DataFrame, sales: DataFrame,
                       items: DataFrame, alerts: DataFrame) -> Update:
    """Apply ``carts``, stock ``moves`` and, of the other ``changes``, refunds and
    removals in order of arrival. Each request is judged by the rules of its
    own job on the stock, activity and sale status that earlier ones left."""
    carts, moves, changes = (_placed(t, s) for t, s in zip((carts, moves, changes), SOURCES, strict=True))

    removals = deactivate_products(products, changes, ORDER)
    closing = removals.result.where("accepted").join(changes.dropDuplicates(["seq"]).select(*ORDER), "seq").select(
        F.col("product_id").alias("_closed"), F.struct(*ORDER).alias("_closes"))
    dated = stored(products.join(closing, F.col("id") == F.col("_closed"), "left").drop("_closed"), "products")
    closed = F.coalesce(F.struct(*ORDER) > F.col("_closes"), F.lit(False))
    refunds = stored(C.judged_refunds(changes, sales, ORDER), "refunds")
    returned = stored(C.refunded_lines(refunds.where("accepted"), items, products), "returned")

    parsed = stored(C.parse_carts(carts), "carts")
    lines = stored(C.cart_lines(parsed).join(parsed.select(*ORDER), "seq"), "lines")
    unknown, cart_demand = C.cart_demand(parsed, lines, dated, ORDER, closed)
    judged_moves = stored(S.judged_moves(moves, dated, closed), "moves")

    stock = products.select(F.col("id").alias("product_id"), F.col("current_stock").alias("stock"))
    brought = returned.groupBy(*ORDER, "product_id").agg((-F.sum(F.col("quantity").cast("long"))).alias("units")).join(stock, "product_id")
    move_demand = judged_moves.where("_reason is null").select(*ORDER, "product_id", S.units_out().alias("units"), F.col("_stock").alias("stock"))
    demand = cart_demand.unionByName(move_demand).unionByName(brought)
    cuts = order_cuts(parsed.select("at").union(judged_moves.select("at")), "at")
    short = stored(short_requests(demand, ORDER, cuts=cuts), "short")

    judged_carts = stored(C.judged_carts(parsed, unknown, short.where("source = 0")), "decided")
    sold_carts = judged_carts.where("accepted")
    numbered = sold_carts.join(stored(C.assign_invoice_numbers(sold_carts.select(*ORDER, "ts"), sales, ORDER, cuts), "invoices"), "seq")
    sold = lines.join(numbered.select("seq", "ts", "actor_id", "invoice_number"), "seq")
    lacking = short.where("source = 1").select("seq", F.lit(True).alias("_short"))
    decided_moves = judged_moves.join(lacking, "seq", "left").withColumn("reason", F.coalesce("_reason", F.when(F.col("_short"), "insufficient_stock")))

    place = [*ORDER, "line"]
    entries = C.sale_entries(sold, *ORDER, "line").unionByName(C.refund_entries(returned, *ORDER)).unionByName(
        S.move_entries(decided_moves.where("reason is null").withColumn("line", F.lit(1)), *place))
    applied = stored(with_balances(entries, products, place, cuts).withColumn("applied", F.struct(*place)), "applied")
    ledger = applied.select(*STOCK_LEDGER.fieldNames())
    removed = deactivate_products(S.apply_balances(products, ledger), changes, ORDER)
    done = refunds.where("accepted")
    rejects = [judged_carts.where("not accepted"), decided_moves.where("reason is not null"), refunds.where("not accepted"), removals.rejects]
    named = [r.select(F.lit(t).alias("table"), "seq", "reason") for r, t in zip(rejects, (*SOURCES, SOURCES[-1]), strict=True)]
    return Update(_summary(products, removed.tables["products"], applied), {
        "sale_headers": C.refunded_headers(sales, done).unionByName(C.sale_rows(numbered)),
        "sale_items": C.line_rows(sold),
        "stock_ledger": ledger,
        "products": removed.tables["products"],
        "reorder_alerts": S.upsert_reorder_alerts(alerts, applied, products),
        "audit_trail": C.sale_audit(numbered).unionByName(C.refund_audit(done)).unionByName(removals.audit),
        "rejects": named[0].union(named[1]).union(named[2]).union(named[3]),
    })


def _summary(before: DataFrame, after: DataFrame, applied: DataFrame) -> DataFrame:
    """Units sold, moved and refunded of every product, with its stock before and after."""
    opening = before.select("id", F.col("current_stock").cast("long").alias("opening_stock"), "minimum_stock")
    moved = applied.join(opening.select(F.col("id").alias("product_id"), "minimum_stock"), "product_id")
    outward = F.col("transaction_type") == "outward"
    units = lambda which: F.coalesce(F.sum(F.when(which, F.col("quantity").cast("long"))), F.lit(0).cast("long"))
    breach = outward & (F.col("new_stock") <= F.col("minimum_stock"))
    of_move = F.col("source") == SOURCES.index("stock_requests")
    totals = moved.groupBy("product_id").agg(
        units(F.col("source") == 0).alias("sold"), units(of_move & ~outward).alias("moved_in"), units(of_move & outward).alias("moved_out"),
        units(F.col("source") == 2).alias("refunded"), F.max_by("new_stock", F.when(breach, F.col("applied"))).alias("breach_stock"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    closing = after.select("id", "is_active", F.col("current_stock").cast("long").alias("closing_stock"))
    return opening.join(closing, "id").join(totals, F.col("id") == F.col("product_id"), "left").select(
        "id", "is_active", "opening_stock", zero("sold"), zero("moved_in"), zero("moved_out"), zero("refunded"), "closing_stock", "breach_stock")
