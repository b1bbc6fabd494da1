"""Sales and stock reports: KPIs, charts, trends, top products, demand
forecast, reorder plan, velocity, ABC classes, low stock and valuation.

Every report is a ``DataFrame -> DataFrame`` function. ``as_of`` replaces the
clock and is always an argument. Lines are aggregated before they are joined
to the catalogue, and time filters are plain literals so they reach the scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.columns import (
    cents,
    completed,
    is_true,
    signed_ratio_half_up,
)
from tillpoint.functions.ordering import BUCKET, materialized, with_order_buckets
from tillpoint.functions.time import days_before, day, midnight_days_before, ntz, period_days

MONEY_SUM = "decimal(20,2)"


def _completed_since(sales: DataFrame, since: datetime) -> DataFrame:
    return sales.where(completed(F.col("payment_status")) & (F.col("created_at") >= ntz(since)))


def _zero_money() -> F.Column:
    return F.lit(0).cast(MONEY_SUM)


def dashboard_kpis(sales: DataFrame, products: DataFrame, as_of: datetime) -> DataFrame:
    """One row: completed sales and revenue on the ``as_of`` date and since
    midnight 30 days earlier (no upper bound), active and low-stock product
    counts. Both tables feed one global aggregate, so no join is needed."""
    today = day(as_of)
    month_start = midnight_days_before(as_of, 30)
    s = _completed_since(sales, month_start).select(
        (F.to_date("created_at") == today).alias("_today"),
        F.col("total_amount").alias("_amount"),
        F.lit(True).alias("_sale"),
    )
    p = products.where(is_true(F.col("is_active"))).select(
        (F.col("current_stock") <= F.col("minimum_stock")).alias("_low"),
        F.lit(True).alias("_product"),
    )
    both = s.unionByName(p, allowMissingColumns=True)
    return both.agg(
        F.count_if(F.col("_sale") & F.col("_today")).alias("today_sales"),
        F.count_if(F.col("_sale")).alias("monthly_sales"),
        F.count_if(F.col("_product")).alias("total_products"),
        F.count_if(F.col("_product") & F.coalesce(F.col("_low"), F.lit(False))).alias("low_stock_count"),
        F.coalesce(F.sum(F.when(F.col("_today"), F.col("_amount"))), _zero_money()).cast(MONEY_SUM).alias("today_revenue"),
        F.coalesce(F.sum("_amount"), _zero_money()).cast(MONEY_SUM).alias("monthly_revenue"),
    )


def revenue_chart(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Completed revenue and orders per day over the rolling last seven days."""
    t = sales_trends(sales, as_of, "week")
    return t.select("bucket", "label", "revenue", "orders")


def sales_trends(sales: DataFrame, as_of: datetime, period: str) -> DataFrame:
    """Completed orders, revenue and average order value per day (week and
    month periods) or per calendar month (year period), oldest first."""
    days = period_days(period)
    s = _completed_since(sales, days_before(as_of, days))
    d = F.to_date("created_at")
    if period == "year":
        bucket, fmt = F.trunc(d, "month"), "MMM yyyy"
    else:
        bucket, fmt = d, "MMM dd"
    g = s.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue")
    )
    return g.select(
        "bucket",
        F.date_format("bucket", fmt).alias("label"),
        "orders",
        "revenue",
        (F.col("revenue").cast("double") / F.col("orders")).alias("avg_order_value"),
    ).orderBy("bucket")


def category_stock_value(products: DataFrame, n: int = 8) -> DataFrame:
    """Stock value at retail price and product count per exact category text
    of active products; the ``n`` most valuable categories."""
    p = products.where(is_true(F.col("is_active")) & F.col("category").isNotNull())
    g = p.groupBy("category").agg(
        F.sum(F.col("current_stock") * F.col("unit_price")).cast("decimal(38,2)").alias("value"),
        F.count(F.lit(1)).alias("products"),
    )
    return g.orderBy(F.col("value").desc(), F.col("category").asc()).limit(n)


def _period_lines(sales: DataFrame, items: DataFrame, since: datetime) -> DataFrame:
    """Lines of completed sales created since ``since``. The sales side is
    filtered first; it is the smaller side of the join."""
    s = _completed_since(sales, since).select(F.col("id").alias("sale_id"), F.col("created_at").alias("sale_created_at"))
    return items.join(s, "sale_id", "inner")


def top_products(sales: DataFrame, items: DataFrame, products: DataFrame, as_of: datetime,
                 period: str = "month", n: int = 10) -> DataFrame:
    """Products ranked by line revenue of completed sales in the period, with
    units and distinct sales; inactive products included; ties by id."""
    lines = _period_lines(sales, items, days_before(as_of, period_days(period)))
    per = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity_sold"),
        F.sum("total_price").cast(MONEY_SUM).alias("revenue"),
        F.count_distinct("sale_id").alias("transaction_count"),
    )
    joined = per.join(products.select("id", "name", "sku", "category"), per.product_id == products.id, "inner")
    return joined.select("id", "name", "sku", "category", "quantity_sold", "revenue", "transaction_count").orderBy(
        F.col("revenue").desc(), F.col("id").asc()
    ).limit(n)


def top_products_chart(sales: DataFrame, items: DataFrame, products: DataFrame, as_of: datetime) -> DataFrame:
    """The chart's top five products of the rolling last 30 days."""
    t = top_products(sales, items, products, as_of, "month", 5)
    return t.select("id", "name", "revenue", F.col("quantity_sold").alias("qty"))


def daily_sales_report(sales: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per calendar day from ``start`` to ``end``: completed transactions,
    revenue, average order, distinct customer e-mails, and the change in
    revenue on the previous calendar day (text and number). Empty days give
    zeros. The previous day is joined by date, not taken with ``lag``, so gaps
    in the data cannot shift it."""
    first = midnight_days_before(start, 1)
    s = sales.where(
        completed(F.col("payment_status"))
        & (F.col("created_at") >= ntz(first))
        & (F.to_date("created_at") <= day(end))
    )
    daily = s.groupBy(F.to_date("created_at").alias("d")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").cast(MONEY_SUM).alias("revenue"),
        F.count_distinct("customer_email").alias("unique_customers"),
    )
    dates = daily.sparkSession.range(1).select(
        F.explode(F.sequence(day(start), day(end))).alias("date")
    )
    today = daily.alias("t")
    prev = daily.select(F.col("d").alias("pd"), F.col("revenue").alias("prev"))
    j = (
        dates.join(F.broadcast(today), F.col("date") == F.col("t.d"), "left")
        .join(F.broadcast(prev), F.col("pd") == F.date_sub(F.col("date"), 1), "left")
    )
    rev = F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY_SUM))
    tx = F.coalesce(F.col("transactions"), F.lit(0).cast("bigint"))
    prev_c = F.col("prev")
    change = F.when(prev_c > 0, (rev - prev_c).cast("double") / prev_c.cast("double") * F.lit(100.0))
    tenths = F.when(prev_c > 0, signed_ratio_half_up(cents(rev - prev_c) * F.lit(100), cents(prev_c), 1))
    pct = (
        F.when(tenths.isNull(), F.lit(None).cast("string"))
        .when(tenths == 0, F.lit("0.0%"))
        .when(tenths > 0, F.concat(F.lit("+"), F.format_string("%.1f", tenths), F.lit("%")))
        .otherwise(F.concat(F.format_string("%.1f", tenths), F.lit("%")))
    )
    return j.select(
        "date",
        tx.alias("transactions"),
        rev.alias("revenue"),
        F.when(tx > 0, rev.cast("double") / tx).otherwise(F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.col("unique_customers"), F.lit(0).cast("bigint")).alias("unique_customers"),
        change.alias("revenue_change"),
        pct.alias("revenue_change_pct"),
    ).orderBy("date")


def weekly_demand(sales: DataFrame, items: DataFrame, as_of: datetime, days: int = 84) -> DataFrame:
    """Units per product per Monday-based week of completed sales over the
    rolling last ``days`` days."""
    lines = _period_lines(sales, items, days_before(as_of, days)).where(F.col("product_id").isNotNull())
    return lines.groupBy(
        "product_id", F.trunc(F.to_date("sale_created_at"), "week").alias("week")
    ).agg(F.sum("quantity").cast("bigint").alias("quantity_sold"))


def _weekly_mean(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("product_id").agg(
        F.sum("quantity_sold").alias("_units"), F.count(F.lit(1)).alias("_weeks")
    )


def demand_forecast(products: DataFrame, weekly: DataFrame, horizon: int = 4) -> DataFrame:
    """Flat forecast: for every product, ``horizon`` rows ``Week +k`` carrying
    the mean of its weeks with sales (0 without), rounded half up."""
    m = _weekly_mean(weekly)
    p = products.select("id").join(m, products.id == m.product_id, "left")
    avg = F.coalesce(signed_ratio_half_up(F.col("_units"), F.col("_weeks"), 0), F.lit(0.0)).cast("bigint")
    return p.select(
        F.col("id").alias("product_id"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"),
        avg.alias("projected_demand"),
    ).select("product_id", F.concat(F.lit("Week +"), F.col("_k")).alias("week"), "projected_demand")


def reorder_plan(products: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per product: mean weekly demand, weeks of stock left, whether stock is
    at or below its minimum (NULL minimum counting as 0) and how many units
    bring it to four weeks of demand. Rounding applies to exact ratios."""
    m = _weekly_mean(weekly)
    p = products.join(m, products.id == m.product_id, "left")
    units = F.coalesce(F.col("_units"), F.lit(0))
    weeks = F.col("_weeks")
    stock = F.col("current_stock")
    has_demand = weeks.isNotNull() & (units > 0)
    avg2 = F.when(weeks.isNotNull(), signed_ratio_half_up(units, weeks, 2)).otherwise(F.lit(0.0))
    wos = F.when(has_demand, signed_ratio_half_up(stock.cast("bigint") * weeks, units, 1))
    four = F.when(weeks.isNotNull(), signed_ratio_half_up(units * F.lit(4), weeks, 0)).otherwise(F.lit(0.0)).cast("bigint")
    return p.select(
        "id", "name", "sku", "current_stock", "minimum_stock",
        avg2.alias("avg_weekly_demand"),
        wos.alias("weeks_of_stock"),
        (stock <= F.coalesce(F.col("minimum_stock"), F.lit(0))).alias("reorder_suggested"),
        F.greatest(F.lit(0).cast("bigint"), four - stock).alias("suggested_reorder_qty"),
    )


def _line_totals(items: DataFrame, sales: DataFrame | None, since: datetime | None) -> DataFrame:
    """Units and revenue per product. Without ``sales`` every line counts (the
    default form); with it, only lines of completed sales, since ``since`` if given."""
    lines = items
    if sales is not None:
        s = sales.where(completed(F.col("payment_status")))
        if since is not None:
            s = s.where(F.col("created_at") >= ntz(since))
        lines = items.join(s.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
    return lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("_units"), F.sum("total_price").cast(MONEY_SUM).alias("_revenue")
    )


def inventory_velocity(products: DataFrame, items: DataFrame, sales: DataFrame | None = None,
                       as_of: datetime | None = None, strict: bool = False) -> DataFrame:
    """Active products classed fast (over 50 units), medium (over 10) or slow,
    with days of stock left. The default form counts every line of the
    product, as the reporting source did; ``strict`` counts only completed
    sales of the rolling last 30 days."""
    since = days_before(as_of, 30) if strict else None
    t = _line_totals(items, sales if strict else None, since)
    p = products.where(is_true(F.col("is_active"))).select("id", "name", "sku", "category", "current_stock")
    j = p.join(t, p.id == t.product_id, "left")
    units = F.coalesce(F.col("_units"), F.lit(0).cast("bigint"))
    stock = F.col("current_stock")
    dos = (
        F.when(stock == 0, F.lit(0.0))
        .when(units == 0, F.lit(None).cast("double"))
        .otherwise(signed_ratio_half_up(stock.cast("bigint") * F.lit(30), units, 1))
    )
    cls = F.when(units > 50, "fast").when(units > 10, "medium").otherwise("slow")
    return j.select(
        "id", "name", "sku", "category", "current_stock",
        units.alias("units_sold_30d"),
        F.coalesce(F.col("_revenue"), F.lit(0).cast(MONEY_SUM)).alias("revenue_30d"),
        dos.alias("days_of_stock"),
        cls.alias("velocity_class"),
    )


def abc_analysis(products: DataFrame, items: DataFrame, sales: DataFrame | None = None,
                 strict: bool = False) -> DataFrame:
    """ABC classes of active products by cumulative share of line revenue.

    Revenue per product is computed once and materialized. The running total
    is bucketed on revenue (no single-partition window): each bucket sums in
    parallel and adds the totals of the buckets before it, taken from a
    table with one row per bucket that also carries the grand total.
    Products without revenue form one large tie; they skip the window and
    take the sum of all positive revenues directly.
    """
    t = _line_totals(items, sales if strict else None, None)
    p = products.where(is_true(F.col("is_active"))).select("id", "name", "sku", "category")
    j = p.join(t, p.id == t.product_id, "left").select(
        "id", "name", "sku", "category", F.coalesce(F.col("_revenue"), F.lit(0).cast(MONEY_SUM)).alias("revenue")
    )
    b = with_order_buckets(materialized(j), "revenue", True)
    everything = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    stats = b.groupBy(BUCKET).agg(
        F.sum("revenue").alias("_sum"), F.sum(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("_pos")
    ).select(
        BUCKET,
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"),
        F.coalesce(F.sum("_sum").over(everything), F.lit(0)).cast("decimal(30,2)").alias("total_revenue"),
        F.coalesce(F.sum("_pos").over(everything), F.lit(0)).cast("decimal(30,2)").alias("_positive"),
    )
    upto = Window.partitionBy(BUCKET).orderBy(F.col("revenue").desc(), F.col("id").asc()).rowsBetween(
        Window.unboundedPreceding, 0)
    nonzero = b.where(F.col("revenue") != 0).withColumn("_local", F.sum("revenue").over(upto))
    zero = b.where(F.col("revenue") == 0).withColumn("_local", F.lit(None).cast(MONEY_SUM))
    allrows = nonzero.unionByName(zero).join(F.broadcast(stats), BUCKET)
    cum = F.when(F.col("_local").isNotNull(), F.col("_offset") + F.col("_local")).otherwise(F.col("_positive")).cast(
        "decimal(30,2)")
    total = F.col("total_revenue")
    cls = (
        F.when(total <= 0, "C")
        .when(cum * F.lit(100) <= total * F.lit(70), "A")
        .when(cum * F.lit(100) <= total * F.lit(90), "B")
        .otherwise("C")
    )
    pct = F.when(total > 0, signed_ratio_half_up(cents(F.col("revenue")) * F.lit(100), cents(total), 2))
    return allrows.select(
        "id", "name", "sku", "category", "revenue", "total_revenue",
        cum.alias("cumulative_revenue"), cls.alias("abc_class"), pct.alias("revenue_pct"),
    )


def low_stock(products: DataFrame) -> DataFrame:
    """Active products at or below a non-null minimum, largest shortfall first."""
    p = products.where(
        is_true(F.col("is_active")) & F.col("minimum_stock").isNotNull()
        & (F.col("current_stock") <= F.col("minimum_stock"))
    )
    return p.select(
        "id", "sku", "name", "category", "current_stock", "minimum_stock",
        (F.col("minimum_stock") - F.col("current_stock")).alias("deficit"),
    ).orderBy(F.col("deficit").desc(), F.col("id").asc())


def stock_valuation(products: DataFrame) -> DataFrame:
    """One row over active products: count, retail and cost value (NULL cost
    as 0), low-stock count and units. With no active product the four sums are NULL."""
    p = products.where(is_true(F.col("is_active")))
    stock = F.col("current_stock")
    return p.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.sum(stock * F.col("unit_price")).cast("decimal(38,2)").alias("total_retail_value"),
        F.sum(stock * F.coalesce(F.col("cost_price"), F.lit(0).cast("decimal(10,2)"))).cast("decimal(38,2)").alias("total_cost_value"),
        F.sum(F.when(stock <= F.col("minimum_stock"), 1).otherwise(0)).cast("bigint").alias("low_stock_count"),
        F.sum(stock).cast("bigint").alias("total_units"),
    )


def reorder_alert_report(alerts: DataFrame, products: DataFrame, staff: DataFrame) -> DataFrame:
    """Every alert of a known product with product name, SKU, category and the
    acknowledging staff member's name; ``acknowledged`` before ``pending``,
    then newest first."""
    p = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"), "sku", "category")
    u = staff.select(F.col("id").alias("_uid"), F.col("username").alias("acknowledged_by_name"))
    j = alerts.join(p, alerts.product_id == p._pid, "inner").join(
        u, F.col("acknowledged_by") == F.col("_uid"), "left"
    )
    cols = alerts.columns + ["product_name", "sku", "category", "acknowledged_by_name"]
    return j.select(*cols).orderBy(F.col("status").asc_nulls_last(), F.col("created_at").desc(), F.col("id").asc())


def sales_summary(sales: DataFrame) -> DataFrame:
    """Count, revenue and distinct customer e-mails over all sales, any status."""
    return sales.agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue"),
        F.count_distinct("customer_email").alias("unique_customers"),
    )


def sales_summary_day(sales: DataFrame) -> DataFrame:
    """Count and revenue of all sales, any status, per calendar day."""
    return sales.groupBy(F.to_date("created_at").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("total_sales"), F.sum("total_amount").cast(MONEY_SUM).alias("total_revenue")
    )



def gross_margin_month(sales: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Margin of completed sales per month and category at present cost
    prices. A cost of NULL or 0 is unknown; revenue without a cost is shown
    apart and left out of the margin."""
    sold = items.join(sales.where(F.col("payment_status") == "completed").select(
        F.col("id").alias("sale_id"), F.trunc("created_at", "month").alias("month")), "sale_id")
    priced = sold.join(products.select(F.col("id").alias("product_id"), "category", F.nullif(F.col("cost_price"), F.lit(0)).alias("_cost")),
                       "product_id", "left")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
    total = priced.groupBy("month", "category").agg(
        F.sum("quantity").cast("bigint").alias("units"), money(F.col("total_price")).alias("revenue"),
        money(F.when(F.col("_cost").isNull(), F.col("total_price"))).alias("uncosted_revenue"), money(F.col("quantity") * F.col("_cost")).alias("cost"))
    costed = F.col("revenue") - F.col("uncosted_revenue")
    return total.withColumn("margin", (costed - F.col("cost")).cast("decimal(38,2)")).withColumn(
        "margin_rate", F.col("margin").cast("double") / F.nullif(costed.cast("double"), F.lit(0.0)))


def products_bought_together(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of products sold in one completed sale, with the number of
    such sales and how much it exceeds chance."""
    completed_sales = sales.where(F.col("payment_status") == "completed").select(F.col("id").alias("sale_id"))
    held = items.where(F.col("product_id").isNotNull()).select("sale_id", "product_id").distinct().join(completed_sales, "sale_id", "left_semi")
    single = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # A sale has few products, so pairs are made from its own list.
    baskets = held.groupBy("sale_id").agg(F.array_sort(F.collect_list("product_id")).alias("p"))
    pairs = baskets.select("p", F.posexplode("p").alias("at", "product_a")).select(
        "product_a", F.explode(F.expr("slice(p, at + 2, size(p))")).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("baskets_together"))
    total = held.agg(F.countDistinct("sale_id").alias("_all"))
    return (
        pairs.join(single.select(F.col("product_id").alias("product_a"), F.col("n").alias("baskets_a")), "product_a")
        .join(single.select(F.col("product_id").alias("product_b"), F.col("n").alias("baskets_b")), "product_b")
        .crossJoin(F.broadcast(total))  # one row
        .select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
                (F.col("baskets_together") * F.col("_all") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))
    )
