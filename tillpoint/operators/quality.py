"""Table quality jobs: ledger continuity, stock reconciliation, header totals,
customer activity, approximate distinct counts, constraint checks, field
cleaning and audit diffs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions import json as J
from tillpoint.functions.columns import completed, email_ok, escape_markup, order_key, phone_ok, trim_space
from tillpoint.functions.ordering import keyed_running_sum
from tillpoint.sources.schemas import LEDGER_TYPES, PAYMENT_METHODS, ROLES


def _with_prior(ledger: DataFrame) -> DataFrame:
    """Add ``_prior`` (the previous row's new_stock per product in
    (created_at, id) order) and ``_has_prior``.

    The ordering window is partitioned by product *and day*, so a product with
    a huge history is spread over many tasks. The first row of each day takes
    the last balance of the product's previous active day from a per-day
    summary, whose own window only spans one row per day.
    """
    x = ledger.where(F.col("product_id").isNotNull()).withColumn("_day", F.to_date("created_at"))
    w_day = Window.partitionBy("product_id", "_day").orderBy(F.col("created_at").asc_nulls_last(), "id")
    x = x.withColumn("_lag", F.lag("new_stock").over(w_day)).withColumn("_rn", F.row_number().over(w_day))
    days = x.groupBy("product_id", "_day").agg(
        F.max_by("new_stock", order_key("created_at", "id")).alias("_last")
    )
    by_day = Window.partitionBy("product_id").orderBy(F.col("_day").asc_nulls_last())
    days = days.withColumn("_carry", F.lag("_last").over(by_day)).withColumn(
        "_earlier", F.row_number().over(by_day) > 1)
    d = days.select(F.col("product_id").alias("_dp"), F.col("_day").alias("_dd"), "_carry", "_earlier")
    # Rows without a time form their own (last) day; the null-safe match keeps their carry.
    x = x.join(d, (F.col("product_id") == F.col("_dp")) & F.col("_day").eqNullSafe(F.col("_dd")), "left")
    first = F.col("_rn") == 1
    return x.withColumn("_prior", F.when(first, F.col("_carry")).otherwise(F.col("_lag"))).withColumn(
        "_has_prior", F.when(first, F.col("_earlier")).otherwise(F.lit(True))
    )


def ledger_continuity_breaks(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose previous balance differs from the prior row's new
    balance ('chain'), or whose new balance does not follow from their own
    quantity ('arithmetic'); 'chain' wins when both apply."""
    x = _with_prior(ledger)
    t = F.col("transaction_type")
    computed = (
        F.when(t == "inward", F.col("previous_stock").cast("bigint") + F.col("quantity"))
        .when(t == "outward", F.col("previous_stock").cast("bigint") - F.col("quantity"))
    )
    chain = F.col("_has_prior") & (F.col("previous_stock") != F.col("_prior"))
    arith = computed.isNotNull() & (F.col("new_stock") != computed)
    chain = F.coalesce(chain, F.lit(False))
    arith = F.coalesce(arith, F.lit(False))
    return x.where(chain | arith).select(
        "id", "product_id",
        F.when(chain, "chain").otherwise("arithmetic").alias("kind"),
        F.when(chain, F.col("_prior")).otherwise(computed).cast("bigint").alias("expected"),
        F.when(chain, F.col("previous_stock")).otherwise(F.col("new_stock")).cast("bigint").alias("actual"),
    )


def closing_balances(ledger: DataFrame) -> DataFrame:
    """``product_id, ledger_stock``: new_stock of each product's latest row by
    (created_at, id). ``max_by`` aggregates map-side, so a busy product costs
    one partial row per task."""
    return ledger.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max_by("new_stock", order_key("created_at", "id")).alias("ledger_stock")
    )


def stock_reconciliation(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored stock against the ledger's closing balance, for every product."""
    b = closing_balances(ledger)
    j = products.select("id", "current_stock").join(b, F.col("id") == F.col("product_id"), "left")
    diff = F.col("current_stock").cast("bigint") - F.col("ledger_stock")
    return j.select("id", "current_stock", "ledger_stock", diff.alias("difference"), (diff == 0).alias("matches"))


def sale_total_mismatches(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Sales whose subtotal differs from the sum of their lines, or whose
    total differs from subtotal + tax - discount (NULLs as 0). Exact decimals."""
    lines = items.groupBy("sale_id").agg(F.sum("total_price").alias("_lines"))
    j = sales.join(lines, sales.id == lines.sale_id, "left")
    zero = F.lit(0).cast("decimal(10,2)")
    lines_total = F.coalesce(F.col("_lines"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    expected = (F.col("subtotal") + F.coalesce(F.col("tax"), zero) - F.coalesce(F.col("discount"), zero)).cast(
        "decimal(12,2)"
    )
    lm = F.col("subtotal") == lines_total
    tm = F.col("total_amount") == expected
    return j.where(~lm | ~tm).select(
        "id", "invoice_number", "subtotal", lines_total.alias("lines_total"), expected.alias("expected_total"),
        "total_amount", lm.alias("lines_match"), tm.alias("total_match"),
    )


def _customer_key() -> F.Column:
    return F.nullif(F.lower(trim_space(F.col("customer_email"))), F.lit(""))


def customer_activity(sales: DataFrame) -> DataFrame:
    """Per customer (trimmed, lower-cased e-mail): sales of any status,
    completed sales and revenue, first and last purchase. Partial aggregation
    keeps a very frequent buyer from landing whole in one task."""
    s = sales.withColumn("customer_email", _customer_key()).where(F.col("customer_email").isNotNull())
    done = completed(F.col("payment_status"))
    return s.groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(done).alias("completed_sales"),
        F.coalesce(F.sum(F.when(done, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)").alias("completed_revenue"),
        F.min("created_at").alias("first_purchase"),
        F.max("created_at").alias("last_purchase"),
    )


def approx_daily_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per day of completed sales (HyperLogLog++,
    relative standard deviation ``rsd``); a day without e-mails gives 0."""
    s = sales.where(completed(F.col("payment_status")))
    return s.groupBy(F.to_date("created_at").alias("sale_date")).agg(
        F.approx_count_distinct(_customer_key(), rsd).cast("double").alias("approx_customers")
    )


def heavy_clients(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Client addresses holding at least ``min_share`` of all requests (copies
    of one ``seq`` counted once), with their hit count and share.

    Counts per address are aggregated map-side, so even an address that sends
    a third of all traffic costs one partial row per task; the grand total is
    a one-row aggregate joined back by broadcast."""
    d = requests.select("seq", "ip").dropDuplicates(["seq"])
    per = d.groupBy("ip").agg(F.count(F.lit(1)).alias("_hits"))
    total = per.agg(F.sum("_hits").alias("_n")).withColumn("_one", F.lit(1))
    j = per.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return j.where(F.col("_hits") >= F.col("_n") * F.lit(min_share)).select(
        "ip", F.col("_hits").cast("double").alias("approx_hits"), (F.col("_hits") / F.col("_n")).alias("share")
    )


# ---------------------------------------------------------------------------
# Constraint checks the files do not enforce.
# ---------------------------------------------------------------------------


def _row_rules(df: DataFrame, table: str, rules: dict[str, F.Column]) -> DataFrame:
    """All row-level rules of one table (check, length) counted in a single
    pass, one output row per rule."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_{i}") for i, cond in enumerate(rules.values())])
    pairs = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"_{i}").alias("violations")) for i, rule in enumerate(rules)])
    return counts.select(F.explode(pairs).alias("_r")).select(
        F.lit(table).alias("table_name"), F.col("_r.rule").alias("rule"), F.col("_r.violations").cast("bigint").alias("violations")
    )


def _unique(df: DataFrame, table: str, col: str) -> DataFrame:
    dup = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"unique:{col}").alias("rule"), "violations"
    )


def _fk(df: DataFrame, table: str, col: str, parent: DataFrame) -> DataFrame:
    keys = parent.select(F.col("id").alias("_k"))
    orphans = df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_k"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"fk:{col}").alias("rule"), "violations"
    )


def _outside(col: str, allowed: tuple[str, ...]) -> F.Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(*allowed)


def constraint_violations(staff: DataFrame, products: DataFrame, sales: DataFrame, items: DataFrame,
                          ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Rows breaking the source schema's check, length, unique and foreign-key
    rules, one row per (table, rule), zeros included. NULL passes check,
    unique and foreign-key rules. Check and length rules of a table share
    one scan; unique rules aggregate and foreign keys anti-join."""
    parts = [
        _row_rules(staff, "staff", {
            "check:role": _outside("role", ROLES),
            "length:email": F.length("email") > 255,
            "length:username": F.length("username") > 100,
        }),
        _unique(staff, "staff", "email"),
        _unique(staff, "staff", "username"),
        _row_rules(products, "products", {
            "length:sku": F.length("sku") > 50,
            "check:unit_price": F.col("unit_price") < 0,
            "check:cost_price": F.col("cost_price") < 0,
            "check:current_stock": F.col("current_stock") < 0,
        }),
        _unique(products, "products", "sku"),
        _fk(products, "products", "created_by", staff),
        _row_rules(sales, "sale_headers", {
            "check:payment_method": _outside("payment_method", PAYMENT_METHODS),
            "length:customer_phone": F.length("customer_phone") > 20,
            "length:customer_name": F.length("customer_name") > 255,
        }),
        _unique(sales, "sale_headers", "invoice_number"),
        _fk(sales, "sale_headers", "created_by", staff),
        _row_rules(items, "sale_items", {"check:quantity": F.col("quantity") <= 0}),
        _fk(items, "sale_items", "sale_id", sales),
        _fk(items, "sale_items", "product_id", products),
        _row_rules(ledger, "stock_ledger", {"check:transaction_type": _outside("transaction_type", LEDGER_TYPES)}),
        _fk(ledger, "stock_ledger", "product_id", products),
        _unique(alerts, "reorder_alerts", "product_id"),
        _fk(alerts, "reorder_alerts", "product_id", products),
    ]
    return reduce(DataFrame.unionByName, parts)


def clean_customer_fields(sales: DataFrame) -> DataFrame:
    """Trimmed customer fields with markup neutralised in names, lower-cased
    e-mails, and shape flags for e-mail and phone (NULL for NULL fields).
    Cleaning is idempotent."""
    name = escape_markup(trim_space(F.col("customer_name")))
    email = F.lower(trim_space(F.col("customer_email")))
    phone = trim_space(F.col("customer_phone"))
    return sales.select(
        "id",
        name.alias("customer_name"),
        email.alias("customer_email"),
        phone.alias("customer_phone"),
        email_ok(email).alias("email_valid"),
        phone_ok(phone).alias("phone_valid"),
    )


def audit_field_changes(audit: DataFrame) -> DataFrame:
    """One row per changed top-level field of audit rows whose before and
    after values are both JSON objects. Values are text: strings unquoted,
    other values as compact JSON, NULL for a missing key or JSON null."""
    mt = "map<string,variant>"
    old = F.when(J.is_object(J.parse(F.col("old_values"))), F.try_variant_get(J.parse(F.col("old_values")), "$", mt))
    new = F.when(J.is_object(J.parse(F.col("new_values"))), F.try_variant_get(J.parse(F.col("new_values")), "$", mt))
    a = audit.select("id", "action", "entity_type", "entity_id", "created_at", old.alias("_o"), new.alias("_n")).where(
        F.col("_o").isNotNull() & F.col("_n").isNotNull()
    )
    k = a.select("*", F.explode(F.array_union(F.map_keys("_o"), F.map_keys("_n"))).alias("field"))
    ov = J.text_of(F.try_element_at(F.col("_o"), F.col("field")))
    nv = J.text_of(F.try_element_at(F.col("_n"), F.col("field")))
    k = k.select("id", "action", "entity_type", "entity_id", "field", ov.alias("old_value"), nv.alias("new_value"),
                 F.col("created_at").alias("changed_at"))
    return k.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def _clean_value(c: F.Column, dtype, email: bool) -> F.Column:
    from pyspark.sql import types as T

    if isinstance(dtype, T.StringType):
        t = trim_space(c)
        return F.lower(t) if email else escape_markup(t)
    if isinstance(dtype, T.StructType):
        return F.struct(*[_clean_value(c[f.name], f.dataType, "email" in f.name.lower()).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: _clean_value(x, dtype.elementType, email))
    return c


def clean_records(df: DataFrame) -> DataFrame:
    """Trim every string column (nested ones included) and neutralise markup;
    e-mail columns (named like ``*email*``) are trimmed and lower-cased
    instead. Each e-mail column gets an ``<name>_valid`` flag and each phone
    column a ``<name>_valid`` flag from the shape rules; NULL stays NULL."""
    from pyspark.sql import types as T

    cols, flags = [], []
    for f in df.schema.fields:
        name = f.name.lower()
        cleaned = _clean_value(F.col(f"`{f.name}`"), f.dataType, "email" in name)
        cols.append(cleaned.alias(f.name))
        if isinstance(f.dataType, T.StringType) and "email" in name:
            flags.append(email_ok(cleaned).alias(f"{f.name}_valid"))
        elif isinstance(f.dataType, T.StringType) and "phone" in name:
            flags.append(phone_ok(cleaned).alias(f"{f.name}_valid"))
    return df.select(*cols, *flags)


def low_stock_periods(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """When each product was at or below its minimum stock: one row per unbroken
    run of low ledger rows, in (created_at, id) order, with the time of the row
    that ends it. A running count of the rows that are not low numbers the
    runs, so a busy product's history is spread over many tasks."""
    minimum = products.where("minimum_stock is not null").select(F.col("id").alias("_pid"), "minimum_stock")
    rows = ledger.where("created_at is not null").join(minimum, F.col("product_id") == F.col("_pid")).select(
        "id", "product_id", "created_at", "new_stock", F.unix_micros(F.col("created_at").cast("timestamp")).alias("_at"),
        F.when(F.col("new_stock") <= F.col("minimum_stock"), 0).otherwise(1).alias("_fine"))
    counted = keyed_running_sum(rows, "product_id", ["_at", "id"], "_fine", "_before")
    low = F.col("_fine") == 0
    runs = counted.withColumn("_run", F.col("_before") - F.col("_fine")).groupBy("product_id", "_run").agg(
        F.min(F.when(low, F.struct("created_at", "id"))).alias("_first"),
        F.min(F.when(~low, F.col("created_at"))).alias("ended_at"),
        F.min(F.when(low, F.col("new_stock"))).alias("lowest_stock"),
        F.count_if(low).alias("movements"),
    )
    return runs.where("movements > 0").select(
        F.col("_first.id").alias("start_id"), "product_id", F.col("_first.created_at").alias("started_at"), "ended_at",
        "lowest_stock", "movements")
