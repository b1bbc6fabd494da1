"""What the stored history tells: who the customers are, what prices and stock
were at the time, and how good past forecasts would have been."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions import json as J
from tillpoint.functions.columns import completed, email_ok, normal_email, order_key, signed_ratio_half_up, trim_space
from tillpoint.functions.components import connected_components
from tillpoint.functions.storage import stored

MONEY = "decimal(38,2)"


def customer_directory(sales: DataFrame) -> DataFrame:
    """One row per customer: sales that share an e-mail or a phone number,
    directly or through other sales, have the same one. Sales with neither a
    valid e-mail nor seven digits of a phone number belong to nobody."""
    email = normal_email(F.col("customer_email"))
    digits = F.regexp_replace("customer_phone", "[^0-9]", "")
    known = stored(sales.select(
        "id", F.when(email_ok(email), email).alias("email"), F.when(F.length(digits) >= 7, digits).alias("phone"), "created_at",
        F.nullif(trim_space(F.col("customer_name")), F.lit("")).alias("name"),
        F.when(completed(F.col("payment_status")), F.col("total_amount")).alias("revenue")
    ).where("email is not null or phone is not null"), "buyers")
    # Sales of one contact hang on its smallest sale, so that a frequent buyer costs one edge per sale.
    contact = known.select("id", F.explode(F.array(F.struct(F.lit("e").alias("kind"), F.col("email").alias("value")), F.struct(F.lit("p").alias("kind"), F.col("phone").alias("value")))).alias("c"))
    contact = contact.where("c.value is not null")
    first = contact.groupBy("c").agg(F.min("id").alias("first"))
    buyers = connected_components(contact.join(first, "c").select(F.col("id").alias("a"), F.col("first").alias("b")))
    latest = F.struct(F.col("created_at").isNotNull(), "created_at", "id")
    return known.join(buyers, F.col("id") == F.col("node")).groupBy(F.col("component").alias("customer_id")).agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), latest)).alias("name"),
        F.array_sort(F.collect_set("email")).alias("emails"), F.array_sort(F.collect_set("phone")).alias("phones"),
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("completed_revenue"))


def forecast_backtest(products: DataFrame, sales: DataFrame, items: DataFrame, first: date, last: date, past_weeks: int = 12, horizon: int = 4) -> DataFrame:
    """The demand forecast repeated for every Monday from ``first`` to ``last``
    and compared with the units sold in each of the ``horizon`` weeks after it.

    Weeks with sales are few, so each is sent to the origins that it speaks for;
    origins of a product that meet no sale have a forecast of zero and no error.
    The weeks of a product are brought together before they are multiplied, over
    all shuffle partitions: their size then is no measure of the work to come."""
    dated = sales.where(completed(F.col("payment_status"))).select(F.col("id").alias("sale_id"), F.trunc(F.to_date("created_at"), "week").alias("sold_in"))
    weekly = items.where("product_id is not null").join(dated.where("sold_in is not null"), "sale_id").groupBy("product_id", "sold_in").agg(
        F.sum(F.col("quantity").cast("long")).alias("units")).repartition(
        int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")), "product_id")
    # An origin lies from ``horizon`` - 1 weeks before a week of sales to ``past_weeks`` weeks after it.
    origins = weekly.withColumn("k", F.explode(F.sequence(F.lit(1 - horizon), F.lit(past_weeks)))).withColumn(
        "origin", F.date_add("sold_in", F.col("k") * 7)).where((F.col("origin") >= F.lit(first)) & (F.col("origin") <= F.lit(last)))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    at = lambda k: zero(F.sum(F.when(F.col("k") == k, F.col("units"))))
    before = F.col("k") > 0
    weeks = range(1, horizon + 1)
    per_origin = origins.groupBy("product_id", "origin").agg(
        signed_ratio_half_up(F.sum(F.when(before, F.col("units"))), F.count_if(before), 0).alias("mean"), at(1).alias("naive"),
        *(at(1 - w).alias(f"sold_{w}") for w in weeks)).withColumn("mean", zero(F.col("mean").cast("long")))
    off = lambda forecast, w: F.sum(F.abs(F.col(forecast) - F.col(f"sold_{w}")))
    sums = per_origin.groupBy("product_id").agg(F.sum("mean").alias("projected"), *(c for w in weeks for c in (
        F.sum(f"sold_{w}").alias(f"sold_{w}"), off("mean", w).alias(f"absolute_{w}"), off("naive", w).alias(f"naive_{w}"))))
    by_week = F.inline(F.array(*(F.struct(
        F.lit(f"Week +{w}").alias("week"), zero(F.col("projected")).alias("projected"), zero(F.col(f"sold_{w}")).alias("sold"),
        zero(F.col(f"absolute_{w}")).alias("absolute_error"), zero(F.col(f"naive_{w}")).alias("naive_error")) for w in weeks)))
    return products.select(F.col("id").alias("product_id")).join(sums, "product_id", "left").select("product_id", by_week).withColumn(
        "error_rate", F.when(F.col("sold") != 0, F.col("absolute_error") / F.col("sold")))


def _logged_price(values: str) -> Column:
    v = J.parse(F.col(values))
    return F.when(J.is_object(v), J.numeric_value(J.field(v, "unit_price")).try_cast("decimal(10,2)"))


def price_overrides(items: DataFrame, sales: DataFrame, products: DataFrame, audit: DataFrame) -> DataFrame:
    """Sale lines whose price differs from the catalogue's at that time, with
    the loss. The price at an instant is the last one logged up to then, else
    the old price of the next change, else the present one."""
    logged = audit.where("entity_type = 'product' and created_at is not null").select(
        F.expr("try_cast(entity_id as bigint)").alias("product_id"), "created_at", "id",
        _logged_price("new_values").alias("new"), _logged_price("old_values").alias("old")).where("new is not null or old is not null")
    logged = logged.where("product_id is not null")
    along = Window.partitionBy("product_id").orderBy("created_at", "id")
    # A new price holds from its change to the next one. Before all of them, old prices hold up to their own change.
    changed = logged.where("new is not null").select("product_id", F.col("created_at").alias("since"), F.lead("created_at").over(along).alias("until"), F.col("new").alias("listed"))
    first = changed.groupBy("product_id").agg(F.min("since").alias("first"))
    before = logged.where("old is not null").withColumn("since", F.lag("created_at").over(along)).join(first, "product_id", "left").select(
        "product_id", "since", F.least("created_at", "first").alias("until"), F.col("old").alias("listed"))
    spans = changed.union(before).where("since is null or until is null or since < until").withColumnRenamed("product_id", "priced")
    sold_lines = items.select(F.col("id").alias("sale_item_id"), "sale_id", "product_id", "quantity", "unit_price").join(
        sales.where("created_at is not null").select(F.col("id").alias("sale_id"), F.col("created_at").alias("sold_at"), F.col("created_by").alias("sold_by")),
        "sale_id").join(products.select(F.col("id").alias("product_id"), F.col("unit_price").alias("present")), "product_id")
    valid = F.expr("product_id = priced and (since is null or since <= sold_at) and (until is null or sold_at < until)")
    return sold_lines.join(spans, valid, "left").withColumn("list_price", F.coalesce("listed", "present")).where("unit_price <> list_price").select(
        "sale_item_id", "sale_id", "product_id", "sold_at", "sold_by", "list_price", "unit_price",
        ((F.col("list_price") - F.col("unit_price")) * F.col("quantity")).cast(MONEY).alias("loss"))


def stock_statement(ledger: DataFrame, products: DataFrame, first: date, last: date) -> DataFrame:
    """Per month and category: stock at both ends, units received and issued,
    and what these leave unexplained."""
    known = products.select(F.col("id").alias("product_id"), "category", F.coalesce("cost_price", F.lit(0)).alias("cost"))
    rows = ledger.where("created_at is not null").select("id", "product_id", "transaction_type", "quantity", "previous_stock", "new_stock", "created_at").join(known, "product_id")
    moved = lambda kind: F.coalesce(F.sum(F.when(F.col("transaction_type") == kind, F.col("quantity").cast("long"))), F.lit(0).cast("long"))
    order = order_key("created_at", "id")
    monthly = rows.groupBy("product_id", "category", "cost", F.trunc("created_at", "month").alias("moved_in")).agg(
        F.max_by("new_stock", order).cast("long").alias("end"), F.min_by("previous_stock", order).cast("long").alias("start"),
        moved("inward").alias("received"), moved("outward").alias("issued"))
    # A month's balances hold until the product's next month with movements.
    along = Window.partitionBy("product_id").orderBy("moved_in")
    held = monthly.withColumn("next", F.lead("moved_in").over(along)).withColumn("before", F.lag("end").over(along))
    until = F.least(F.coalesce(F.add_months("next", -1), F.lit(last)), F.lit(last))
    start = F.greatest(F.when(F.col("before").isNull(), F.lit(first)).otherwise(F.col("moved_in")), F.lit(first))
    spread = held.withColumn("month", F.explode(F.when(start <= until, F.sequence(start, until, F.expr("interval 1 month"))).otherwise(F.array().cast("array<date>"))))
    here = F.col("month") == F.col("moved_in")
    opening = F.when(F.col("month") > F.col("moved_in"), F.col("end")).otherwise(F.coalesce("before", "start"))
    closing = F.when(F.col("month") < F.col("moved_in"), F.col("start")).otherwise(F.col("end"))
    stated = spread.select("month", "category", opening.alias("opening"), closing.alias("closing"), "cost",
                           F.when(here, F.col("received")).otherwise(0).alias("received"), F.when(here, F.col("issued")).otherwise(0).alias("issued"))
    return stated.groupBy("month", "category").agg(
        F.sum("opening").alias("opening"), F.sum("received").alias("received"), F.sum("issued").alias("issued"),
        (F.sum("closing") - F.sum("opening") - F.sum("received") + F.sum("issued")).alias("unexplained"), F.sum("closing").alias("closing"),
        F.sum(F.col("closing") * F.col("cost")).cast(MONEY).alias("closing_value"))
