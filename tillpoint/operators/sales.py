"""Checkout and refunds as bulk jobs.

Checkout accepts whole carts in request order: every product active and in
stock after the carts accepted before it. Refunds put the units of whole sales
back. Each job first decides on its requests, then derives from the decisions
every table that it writes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions import json as J
from tillpoint.functions.columns import is_true, normal_email, stable_id, trim_space
from tillpoint.functions.ordering import keyed_running_sum, order_cuts
from tillpoint.functions.storage import stored
from tillpoint.operators.settlement import short_requests, with_balances
from tillpoint.operators.stock import apply_balances, upsert_reorder_alerts
from tillpoint.operators.validation import cart_errors, distinct_requests, refund_errors
from tillpoint.sources.schemas import SALE_HEADERS, SALE_ITEMS, STOCK_LEDGER

ANY_STOCK = 1 << 40
INVOICE_PATTERN = r"^INV-([0-9]{6})-([0-9]+)$"


@dataclass
class CheckoutBatch:
    result: DataFrame
    sales: DataFrame
    items: DataFrame
    ledger: DataFrame
    products: DataFrame
    alerts: DataFrame | None
    audit: DataFrame
    rejects: DataFrame


def parse_carts(carts: DataFrame) -> DataFrame:
    """Distinct checkout requests with the parsed body ``_v`` and the first
    failing reason so far ('malformed' or 'invalid')."""
    c = distinct_requests(carts).withColumn("_v", J.parse(F.col("body")))
    reason = F.when(~J.is_object(F.col("_v")), "malformed").when(F.size(cart_errors(F.col("_v"))) > 0, "invalid")
    return c.withColumn("_reason", reason)


def cart_lines(parsed: DataFrame) -> DataFrame:
    """One row per item of each well-formed cart: ``seq, line`` (1-based),
    product id, quantity, unit and total price."""
    ok = parsed.where(F.col("_reason").isNull())
    x = ok.select("seq", F.posexplode(J.items(F.col("_v"))).alias("_pos", "_it"))
    it = F.col("_it")
    # No stock reaches ANY_STOCK, so a larger quantity means the same without overflowing sums.
    qty = F.least(F.coalesce(J.whole_value(J.field(it, "quantity")).try_cast("bigint"), F.lit(ANY_STOCK)), F.lit(ANY_STOCK))
    price = J.numeric_value(J.field(it, "unitPrice"))
    total = J.numeric_value(J.field(it, "totalPrice"))
    return x.select(
        "seq",
        (F.col("_pos") + 1).alias("line"),
        J.whole_value(J.field(it, "productId")).try_cast("bigint").alias("product_id"),
        qty.alias("quantity"),
        price.try_cast("decimal(10,2)").alias("unit_price"),
        F.when(total.isNull(), F.try_multiply(qty.cast("decimal(13,0)"), price.try_cast("decimal(20,10)")).try_cast("decimal(10,2)")).otherwise(
            total.try_cast("decimal(10,2)")).alias("total_price"),
    )


def assign_invoice_numbers(accepted: DataFrame, sales: DataFrame, order: Sequence[str] = ("seq",), cuts: list[float] | None = None) -> DataFrame:
    """``seq, invoice_number`` for accepted carts (``seq, ts``): per month of
    ``ts``, the month's highest stored suffix plus the cart's rank by ``order``
    among the month's accepted carts, zero-padded to at least five digits."""
    stored = sales.select(
        F.regexp_extract("invoice_number", INVOICE_PATTERN, 1).alias("_m"),
        F.regexp_extract("invoice_number", INVOICE_PATTERN, 2).alias("_n"),
    ).where(F.col("_m") != "")
    base = stored.groupBy("_m").agg(F.max(F.col("_n").cast("decimal(38,0)")).alias("_base"))
    a = accepted.withColumn("_m", F.date_format("ts", "yyyyMM")).withColumn("_one", F.lit(1).cast("bigint"))
    ranked = keyed_running_sum(a, "_m", list(order), "_one", "_rank", cuts=cuts)
    j = ranked.join(base, "_m", "left")
    n = (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_rank")).cast("decimal(38,0)")
    return j.select("seq", F.concat(F.lit("INV-"), F.col("_m"), F.lit("-"), F.format_string("%05d", n.cast("bigint")))
                    .alias("invoice_number"))


def _blank_to_null(c: Column) -> Column:
    t = trim_space(c)
    return F.when(t != "", t)


def cart_demand(parsed: DataFrame, lines: DataFrame, products: DataFrame, order: Sequence[str] = ("seq",),
                closed: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """``seq`` of carts with a product that is not for sale, and what the others
    ask for per product. ``closed`` tells of a line and its product whether that
    is withdrawn by then."""
    active = products.where(is_true(F.col("is_active"))).select(
        F.col("id").alias("_pid"), F.col("current_stock").alias("stock"), *([F.col("_closes")] if closed is not None else []))
    found = lines.join(active, F.col("product_id") == F.col("_pid"), "left").withColumn(
        "_missing", F.col("_pid").isNull() | (closed if closed is not None else F.lit(False)))
    unknown = found.where("_missing").select("seq").distinct().withColumn("_unknown", F.lit(True))
    demand = found.join(unknown, "seq", "left_anti").groupBy(*order, "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.first("stock").alias("stock"))
    return unknown, demand


def judged_carts(parsed: DataFrame, unknown: DataFrame, short: DataFrame) -> DataFrame:
    """Carts with ``reason``, the first that applies, and ``accepted``."""
    reason = F.coalesce("_reason", F.when(F.col("_unknown"), "unknown_product"), F.when(F.col("_short"), "insufficient_stock"))
    return parsed.join(unknown, "seq", "left").join(short.select("seq", F.lit(True).alias("_short")), "seq", "left").withColumn(
        "reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("_unknown", "_short")


def decide_carts(products: DataFrame, carts: DataFrame) -> tuple[DataFrame, DataFrame, list[float]]:
    """Every distinct cart with its decision, the lines of all well-formed ones,
    and where to cut their order for running sums."""
    parsed = stored(parse_carts(carts), "carts")
    lines = stored(cart_lines(parsed), "lines")
    unknown, demand = cart_demand(parsed, lines, products)
    cuts = order_cuts(parsed, "seq")
    return stored(judged_carts(parsed, unknown, short_requests(demand, cuts=cuts)), "decided"), lines, cuts


def rejected_carts(judged: DataFrame) -> DataFrame:
    """Rejected carts as received, with every field that fails a rule."""
    failed = F.when(F.col("reason") == "malformed", F.array(F.lit("body"))).when(
        F.col("reason") == "invalid", F.array_sort(F.array_distinct(F.transform(cart_errors(F.col("_v")), lambda e: e["field"])))
    ).otherwise(F.array().cast("array<string>"))
    return judged.where("not accepted").select("seq", "reason", failed.alias("failed_fields"), "body", "actor_id", "ip", "ts")


def sale_rows(numbered: DataFrame) -> DataFrame:
    """Sale headers of accepted carts with their ``invoice_number``."""
    v = F.col("_v")
    money = lambda key: J.numeric_value(J.field(v, key)).try_cast("decimal(10,2)")
    zero = F.lit(0).cast("decimal(10,2)")
    return numbered.select(
        stable_id("sale", F.col("seq")).alias("id"),
        "invoice_number",
        _blank_to_null(J.text_of(J.field(v, "customerName"))).alias("customer_name"),
        normal_email(J.text_of(J.field(v, "customerEmail"))).alias("customer_email"),
        _blank_to_null(J.text_of(J.field(v, "customerPhone"))).alias("customer_phone"),
        money("subtotal").alias("subtotal"), F.coalesce(money("tax"), zero).alias("tax"),
        F.coalesce(money("discount"), zero).alias("discount"), money("totalAmount").alias("total_amount"),
        J.as_string(J.field(v, "paymentMethod")).alias("payment_method"),
        F.lit("completed").alias("payment_status"),
        F.col("actor_id").alias("created_by"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    ).select(*SALE_HEADERS.fieldNames())


def line_rows(sold: DataFrame) -> DataFrame:
    """Sale lines of accepted carts."""
    return sold.select(
        stable_id("line", F.col("seq"), F.col("line")).alias("id"), stable_id("sale", F.col("seq")).alias("sale_id"),
        "product_id", F.col("quantity").cast("int").alias("quantity"), "unit_price", "total_price", F.col("ts").alias("created_at"),
    ).select(*SALE_ITEMS.fieldNames())


def sale_entries(sold: DataFrame, *order: str) -> DataFrame:
    """Outward ledger entries of sale lines, without balances."""
    return sold.select(
        *order, stable_id("sale-move", F.col("seq"), F.col("line")).alias("id"), "product_id", F.lit("outward").alias("transaction_type"),
        F.col("quantity").cast("int").alias("quantity"), F.lit("sale").alias("reference_type"),
        stable_id("sale", F.col("seq")).cast("string").alias("reference_id"),
        F.concat(F.lit("Sale: "), F.col("invoice_number")).alias("notes"), F.col("actor_id").alias("created_by"), F.col("ts").alias("created_at"))


def sale_audit(numbered: DataFrame) -> DataFrame:
    """CREATE_SALE audit rows of accepted carts."""
    total = J.numeric_value(J.field(F.col("_v"), "totalAmount")).try_cast("decimal(10,2)").alias("totalAmount")
    none = F.lit(None).cast("string")
    return numbered.select(
        stable_id("audit-sale", F.col("seq")).alias("id"),
        F.col("actor_id").alias("user_id"), F.lit("CREATE_SALE").alias("action"), F.lit("sale").alias("entity_type"),
        stable_id("sale", F.col("seq")).cast("string").alias("entity_id"), none.alias("old_values"),
        F.to_json(F.struct(F.col("invoice_number").alias("invoiceNumber"), total, F.size(J.items(F.col("_v"))).alias("itemCount"))).alias("new_values"),
        F.col("ip").alias("ip_address"), none.alias("user_agent"), F.col("ts").alias("created_at"))


def checkout(products: DataFrame, carts: DataFrame, sales: DataFrame, alerts: DataFrame | None = None) -> CheckoutBatch:
    """Apply checkout requests in seq order. Reasons, first failing:
    malformed, invalid, unknown_product, insufficient_stock. ``rejects`` keeps
    the rejected carts as received, with every field that fails a rule."""
    judged, lines, cuts = decide_carts(products, carts)
    accepted = judged.where("accepted")
    numbers = stored(assign_invoice_numbers(accepted.select("seq", "ts"), sales, cuts=cuts), "invoices")
    result = judged.join(numbers, "seq", "left").select("seq", "accepted", "reason", "invoice_number")
    numbered = accepted.join(numbers, "seq")
    sold = lines.join(numbered.select("seq", "ts", "actor_id", "invoice_number"), "seq")
    applied = with_balances(sale_entries(sold, "seq", "line"), products, ["seq", "line"], cuts).withColumn("applied", F.struct("seq", "line"))
    ledger = applied.select(*STOCK_LEDGER.fieldNames())
    new_products = apply_balances(products, ledger)
    new_alerts = None if alerts is None else upsert_reorder_alerts(alerts, applied, new_products)
    return CheckoutBatch(result, sale_rows(numbered), line_rows(sold), ledger, new_products, new_alerts, sale_audit(numbered), rejected_carts(judged))


@dataclass
class RefundBatch:
    result: DataFrame
    sales: DataFrame
    ledger: DataFrame
    products: DataFrame
    audit: DataFrame
    rejects: DataFrame


def judged_refunds(requests: DataFrame, sales: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Distinct refund requests with ``reason``, ``accepted`` and the parsed
    body: the first acceptable request of a sale not already refunded wins."""
    r = distinct_requests(requests.where(F.col("kind") == "refund_sale")).withColumn("_v", J.parse(F.col("body")))
    s = sales.select(F.col("id").alias("_sid"), F.col("payment_status").alias("_status"))
    reason0 = (
        F.when(F.col("body").isNotNull() & ~J.is_object(F.col("_v")), "malformed")
        .when(F.col("body").isNotNull() & (F.size(refund_errors(F.col("_v"))) > 0), "invalid")
        .when(F.col("_sid").isNull(), "not_found")
        .when(F.col("_status").eqNullSafe("refunded"), "already_refunded")
    )
    j = r.join(s, F.col("target_id") == F.col("_sid"), "left").withColumn("_reason0", reason0)
    first = j.where("_reason0 is null").groupBy(F.col("target_id").alias("_ft")).agg(F.min(F.struct(*order)).alias("_first"))
    reason = F.coalesce("_reason0", F.when(F.struct(*order) != F.col("_first"), "already_refunded"))
    return j.join(first, F.col("target_id") == F.col("_ft"), "left").withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def _refund_note() -> Column:
    return F.coalesce(_blank_to_null(J.as_string(J.field(F.col("_v"), "reason"))), F.lit("Sale refunded"))


def refunded_lines(accepted: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of refunded sales whose product is known, each with its request."""
    known = products.select(F.col("id").alias("_kp"))
    return items.select("id", "sale_id", "product_id", "quantity").join(accepted, F.col("sale_id") == F.col("target_id")).join(
        known, F.col("product_id") == F.col("_kp"), "left_semi")


def refund_entries(lines: DataFrame, *order: str) -> DataFrame:
    """Inward ledger entries of refunded lines, without balances."""
    return lines.select(
        *order, F.col("id").alias("line"), stable_id("refund-move", F.col("seq"), F.col("id")).alias("id"), "product_id",
        F.lit("inward").alias("transaction_type"), "quantity", F.lit("refund").alias("reference_type"),
        F.col("sale_id").cast("string").alias("reference_id"), _refund_note().alias("notes"),
        F.col("actor_id").alias("created_by"), F.col("ts").alias("created_at"))


def refunded_headers(sales: DataFrame, accepted: DataFrame) -> DataFrame:
    """Sale headers with refunded sales marked at the time of their request."""
    done = accepted.select(F.col("target_id").alias("_rs"), F.col("ts").alias("_rts"))
    changed = {"payment_status": F.when(F.col("_rs").isNotNull(), "refunded").otherwise(F.col("payment_status")),
               "updated_at": F.when(F.col("_rs").isNotNull(), F.col("_rts")).otherwise(F.col("updated_at"))}
    return sales.join(done, F.col("id") == F.col("_rs"), "left").select(*[changed.get(c, F.col(c)).alias(c) for c in sales.columns])


def refund_audit(accepted: DataFrame) -> DataFrame:
    """REFUND_SALE audit rows of accepted requests."""
    none = F.lit(None).cast("string")
    return accepted.select(
        stable_id("audit-refund", F.col("seq")).alias("id"), F.col("actor_id").alias("user_id"),
        F.lit("REFUND_SALE").alias("action"), F.lit("sale").alias("entity_type"),
        F.col("target_id").cast("string").alias("entity_id"), none.alias("old_values"),
        F.to_json(F.struct(trim_space(J.text_of(J.field(F.col("_v"), "reason"))).alias("reason")), {"ignoreNullFields": "false"}).alias("new_values"),
        F.col("ip").alias("ip_address"), none.alias("user_agent"), F.col("ts").alias("created_at"))


def refund_sales(requests: DataFrame, sales: DataFrame, items: DataFrame, products: DataFrame) -> RefundBatch:
    """Apply refund requests in seq order. Reasons, first that applies:
    malformed, invalid, not_found, already_refunded. Each line's units return
    to stock, inactive products included."""
    judged = judged_refunds(requests, sales)
    accepted = judged.where("accepted")
    lines = refunded_lines(accepted, items, products)
    units = lines.groupBy(F.col("sale_id").alias("_us")).agg(F.sum("quantity").cast("bigint").alias("_units"))
    result = judged.join(units, F.col("target_id") == F.col("_us"), "left").select(
        "seq", F.col("target_id").alias("sale_id"), "accepted", "reason",
        F.when(F.col("accepted"), F.coalesce(F.col("_units"), F.lit(0).cast("bigint"))).alias("restored_units"))
    ledger = with_balances(refund_entries(lines, "seq"), products, ["seq", "line"]).select(*STOCK_LEDGER.fieldNames())
    return RefundBatch(result, refunded_headers(sales, accepted), ledger, apply_balances(products, ledger), refund_audit(accepted),
                       judged.where("not accepted").select("seq", "reason"))
