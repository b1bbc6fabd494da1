"""What bulk changes write, row for row: each job applies its requests, writes
the ledger rows and the new product stock, and returns them as read back."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.columns import stable_id
from tillpoint.operators import catalog as K
from tillpoint.operators import events as E
from tillpoint.operators import requests as R
from tillpoint.operators import sales as C
from tillpoint.operators import staff as U
from tillpoint.operators import stock as S
from tillpoint.session import output_dir
from tillpoint.sources.sinks import write_outputs
from tillpoint.sources.tables import read_table


def _written(spark: SparkSession, name: str, outputs: dict[str, DataFrame]) -> tuple[DataFrame, ...]:
    target = output_dir(spark, f"{name}/{uuid.uuid4().hex}")
    write_outputs(outputs, target)
    return tuple(spark.read.schema(df.schema).parquet(f"{target}/{table}") for table, df in outputs.items())


def _final_stock(products: DataFrame, kind: str) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), F.col("current_stock").cast(kind).alias("final_stock"))


def stock_move_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of accepted stock moves with their request's seq and the product's final stock."""
    b = S.apply_stock_moves(read_table(spark, root, "products"), read_table(spark, root, "stock_requests"))
    ledger, products, result = _written(spark, "stock_moves", {"stock_ledger": b.ledger, "products": b.products, "result": b.result})
    keys = result.where("accepted").select("seq", stable_id("move", F.col("seq")).alias("id"))
    return ledger.join(keys, "id").join(_final_stock(products, "bigint"), "product_id").select(
        "seq", "product_id", "transaction_type", "quantity", "previous_stock",
        "new_stock", "reference_type", "reference_id", "notes", "created_by", "created_at", "final_stock")


def refund_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows of refunded sale lines with the line's id and the product's final stock."""
    items = read_table(spark, root, "sale_items")
    b = C.refund_sales(read_table(spark, root, "admin_requests"), read_table(spark, root, "sale_headers"), items, read_table(spark, root, "products"))
    ledger, products, result = _written(spark, "refunds", {"stock_ledger": b.ledger, "products": b.products, "result": b.result})
    lines = items.select(F.col("id").alias("sale_item_id"), "sale_id").join(result.where("accepted").select("seq", "sale_id"), "sale_id")
    keys = lines.withColumn("id", stable_id("refund-move", F.col("seq"), F.col("sale_item_id")))
    return ledger.join(keys, "id").join(_final_stock(products, "bigint"), "product_id").select(
        "sale_item_id", "seq", "sale_id", "product_id", "transaction_type", "quantity", "previous_stock",
        "new_stock", "reference_type", "reference_id", "notes", "created_by", "created_at", "final_stock")


def stock_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Final balance, rejections and reorder alert of every product that moved."""
    b = S.apply_stock_moves(read_table(spark, root, "products"), read_table(spark, root, "stock_requests"), read_table(spark, root, "reorder_alerts"))
    _, _, _, b.alerts = _written(spark, "stock_monitor", {
        "stock_ledger": b.ledger, "rejects": b.rejects, "products": b.products, "reorder_alerts": b.alerts})
    return S.monitored_products(b)


def checkout_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines of accepted carts with their ledger rows and the product's final stock."""
    b = C.checkout(read_table(spark, root, "products"), read_table(spark, root, "cart_requests"), read_table(spark, root, "sale_headers"))
    items, ledger, products = _written(spark, "checkout", {"sale_items": b.items, "stock_ledger": b.ledger, "products": b.products})
    lines = C.cart_lines(C.parse_carts(read_table(spark, root, "cart_requests"))).select(
        "seq", F.col("line").cast("int").alias("line"), stable_id("line", F.col("seq"), F.col("line")).alias("item"),
        stable_id("sale-move", F.col("seq"), F.col("line")).alias("id"))
    sold = lines.join(items.select(F.col("id").alias("item"), "unit_price", "total_price"), "item")
    return ledger.join(sold, "id").join(_final_stock(products, "int"), "product_id").select(
        "seq", "line", F.substring("notes", len("Sale: ") + 1, 100).alias("invoice_number"), "product_id", "quantity", "unit_price",
        "total_price", "transaction_type", F.col("previous_stock").cast("int").alias("previous_stock"),
        F.col("new_stock").cast("int").alias("new_stock"), "reference_type", "notes", "created_by", "created_at", "final_stock")


def checkout_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected cart as received, with all fields that fail a rule."""
    judged, *_ = C.decide_carts(read_table(spark, root, "products"), read_table(spark, root, "cart_requests"))
    return _written(spark, "quarantine", {"rejects": C.rejected_carts(judged)})[0]


def apply_all_requests(spark: SparkSession, root: str) -> DataFrame:
    """What all pending requests together did to the stock of each product."""
    names = ("cart_requests", "stock_requests", "admin_requests", "products", "sale_headers", "sale_items", "reorder_alerts")
    update = R.apply_all_requests(*(read_table(spark, root, name) for name in names))
    return _written(spark, "update", {**update.tables, "summary": update.summary})[-1]


def create_products_rows(spark: SparkSession, root: str) -> DataFrame:
    """New products with their request's seq and the ledger row of their first stock."""
    b = K.create_products(read_table(spark, root, "products"), read_table(spark, root, "admin_requests"))
    added, ledger, result = _written(spark, "new_products", {
        "products": b.tables["new_products"], "stock_ledger": b.tables["stock_ledger"], "result": b.result})
    keys = result.where("accepted").select("seq", stable_id("product", F.col("seq")).alias("id"))
    first = ledger.select(
        F.col("product_id").alias("ledger_product_id"), F.col("transaction_type").alias("ledger_type"),
        F.col("reference_type").alias("ledger_reference_type"), F.col("quantity").alias("ledger_quantity"),
        F.col("previous_stock").alias("ledger_previous_stock"), F.col("new_stock").alias("ledger_new_stock"))
    return keys.join(added, "id").join(first, F.col("id") == F.col("ledger_product_id"), "left").select("seq", *added.columns, *first.columns)


def audit_rows_of_changes(spark: SparkSession, root: str) -> DataFrame:
    """The audit rows of every bulk change to sales, products and accounts, each
    run alone, with the values before and after as lists of fields."""
    carts, changes, products, sales, items, staff = (
        read_table(spark, root, t) for t in ("cart_requests", "admin_requests", "products", "sale_headers", "sale_items", "staff"))
    batches = {
        "sale": (carts, C.checkout(products, carts, sales)), "refund": (changes, C.refund_sales(changes, sales, items, products)),
        "CREATE_PRODUCT": (changes, K.create_products(products, changes)),
        "UPDATE_PRODUCT": (changes, K.patch_products(products, changes)), "DELETE_PRODUCT": (changes, K.deactivate_products(products, changes)),
        "REGISTER": (changes, U.register_users(staff, changes)), "user-patch": (changes, U.patch_users(staff, changes)),
        "user-status": (changes, U.set_user_status(staff, changes))}
    written = _written(spark, "audit", {label: batch[1].audit for label, batch in batches.items()})
    rows = []
    for (label, batch), audit in zip(batches.items(), written, strict=True):
        # An audit row's id is made of its request's number.
        named = batch[0].select("seq", stable_id(f"audit-{label}", F.col("seq")).alias("id")).distinct()
        rows.append(audit.join(named, "id"))
    new = F.col("action").isin("CREATE_SALE", "CREATE_PRODUCT", "REGISTER")
    unstated, money = ("id", "created_at", "updated_at"), ("totalAmount", "unit_price", "cost_price")

    def fields(values: str) -> Column:
        listed = F.map_entries(F.from_json(values, "map<string, string>"))
        stated = F.filter(listed, lambda e: (F.col("entity_type") != "product") | ~e["key"].isin(*unstated))
        # Reading JSON drops the last zeros of money.
        text = lambda e: F.when(e["key"].isin(*money), e["value"].cast("decimal(10,2)").cast("string")).otherwise(e["value"])
        return F.array_sort(F.transform(stated, lambda e: F.struct(e["key"].alias("field"), text(e).alias("value")))).alias(values)

    return reduce(DataFrame.unionByName, rows).select(
        "seq", "action", F.when(F.col("action") != "REGISTER", F.col("user_id")).alias("user_id"), "entity_type",
        F.when(~new, F.col("entity_id")).alias("entity_id"), fields("old_values"), fields("new_values"), "ip_address", "created_at")


def login_lockout_state(spark: SparkSession, root: str) -> DataFrame:
    """The staff table as the logged login attempts leave it."""
    staff = read_table(spark, root, "staff")
    return _written(spark, "lockouts", {"staff": E.lockout_state(E.login_replay(read_table(spark, root, "access_log"), staff), staff)})[0]
