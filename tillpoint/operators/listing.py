"""Search, listings, lookups and invoice assembly.

Listings are full exports: every page is produced, with ``position`` and
``page`` columns, ranked without a single-partition window. Lookups take a
table of requested ids and answer with a semi join. Search text keeps '%' and
'_' as wildcards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.columns import contains_ci, is_true
from tillpoint.functions.ordering import with_position


def _newest_pages(df: DataFrame, page_size: int) -> DataFrame:
    """Rank newest first (ties by id) and add ``position`` and ``page``."""
    ranked = with_position(df, F.col("created_at").desc(), F.col("id").asc())
    return ranked.withColumn("page", F.ceil(F.col("position") / page_size).cast("bigint"))


def _names(staff: DataFrame, alias: str, key: str = "_uid") -> DataFrame:
    return staff.select(F.col("id").alias(key), F.col("username").alias(alias))


def _any_contains(cols: list[str], q: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(contains_ci(F.col(c), q), F.lit(False))
    return cond


def list_products(products: DataFrame, search: str | None = None, page_size: int = 10) -> DataFrame:
    """Active products whose name, SKU or category contains ``search``, newest first, paged."""
    p = products.where(is_true(F.col("is_active")))
    if search:
        p = p.where(_any_contains(["name", "sku", "category"], search))
    return _newest_pages(p, page_size).select(*products.columns, "position", "page")


def search_products(products: DataFrame, q: str, n: int = 20) -> DataFrame:
    """The first ``n`` active products by name whose name or SKU contains ``q``."""
    cols = ["id", "sku", "name", "unit_price", "current_stock", "category"]
    if not q:
        return products.select(*cols).limit(0)
    p = products.where(is_true(F.col("is_active")) & _any_contains(["name", "sku"], q))
    return p.select(*cols).orderBy(F.col("name").asc(), F.col("id").asc()).limit(n)


def lookup_products(products: DataFrame, ids: DataFrame, id_col: str = "product_id") -> DataFrame:
    """Active products whose id is requested; unknown or inactive ids give no row."""
    wanted = ids.select(F.col(id_col).alias("_want")).where(F.col("_want").isNotNull())
    p = products.where(is_true(F.col("is_active")))
    return p.join(wanted, p.id == wanted._want, "left_semi")


def product_categories(products: DataFrame) -> DataFrame:
    """Distinct non-null category texts of active products, sorted."""
    return (
        products.where(is_true(F.col("is_active")) & F.col("category").isNotNull())
        .select("category").distinct().orderBy("category")
    )


def list_sales(sales: DataFrame, staff: DataFrame, status: str | None = None, page_size: int = 20) -> DataFrame:
    """Sales (optionally of one status) newest first with the creator's name, paged."""
    s = sales if status is None else sales.where(F.col("payment_status") == F.lit(status))
    j = s.join(_names(staff, "created_by_name"), F.col("created_by") == F.col("_uid"), "left")
    keep = [c for c in sales.columns if c not in ("created_by", "updated_at")]
    return _newest_pages(j, page_size).select(*keep, "created_by_name", "position", "page")


def search_sales(sales: DataFrame, q: str, n: int = 20) -> DataFrame:
    """The ``n`` newest sales whose invoice number, customer name or e-mail contains ``q``."""
    cols = ["id", "invoice_number", "customer_name", "customer_email", "total_amount", "payment_status", "created_at"]
    if not q:
        return sales.select(*cols).limit(0)
    s = sales.where(_any_contains(["invoice_number", "customer_name", "customer_email"], q))
    return s.select(*cols).orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(n)


def _nested_lines(items: DataFrame, products: DataFrame, fields: list[str]) -> DataFrame:
    """Lines per sale as an array of structs ordered by line id. Lines are
    grouped per sale first, so the header join is one to one."""
    p = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"), F.col("sku").alias("product_sku"))
    lines = items.where(F.col("sale_id").isNotNull()).join(p, items.product_id == p._pid, "left")
    return lines.groupBy("sale_id").agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias("_items")
    )


def sale_details(sales: DataFrame, items: DataFrame, products: DataFrame, staff: DataFrame) -> DataFrame:
    """Each sale with its creator's name and its lines (with product name and
    SKU) nested in id order; a sale without lines has an empty array."""
    fields = ["id", "product_id", "quantity", "unit_price", "total_price", "product_name", "product_sku"]
    nested = _nested_lines(items, products, fields)
    j = sales.join(nested, sales.id == nested.sale_id, "left").join(
        _names(staff, "created_by_name"), F.col("created_by") == F.col("_uid"), "left"
    )
    empty = F.array().cast(nested.schema["_items"].dataType)
    return j.select(
        sales.id, "invoice_number", "total_amount", "payment_status", sales.created_at, "created_by_name",
        F.coalesce(F.col("_items"), empty).alias("items"),
    )


def invoices(sales: DataFrame, items: DataFrame, products: DataFrame, staff: DataFrame) -> DataFrame:
    """Printable invoice records: customer block with a walk-in default, nested
    line items, totals with a NULL discount shown as 0.00, and the creator."""
    fields = ["id", "product_name", "product_sku", "quantity", "unit_price", "total_price"]
    nested = _nested_lines(items, products, fields)
    j = sales.join(nested, sales.id == nested.sale_id, "left").join(
        _names(staff, "created_by_name"), F.col("created_by") == F.col("_uid"), "left"
    )
    empty = F.array().cast(nested.schema["_items"].dataType)
    name = F.when(F.col("customer_name").isNull() | (F.col("customer_name") == ""), F.lit("Walk-in Customer")).otherwise(
        F.col("customer_name")
    )
    return j.select(
        "invoice_number",
        F.col("created_at").alias("date"),
        F.struct(
            name.alias("name"),
            F.nullif(F.col("customer_email"), F.lit("")).alias("email"),
            F.nullif(F.col("customer_phone"), F.lit("")).alias("phone"),
        ).alias("customer"),
        F.coalesce(F.col("_items"), empty).alias("items"),
        "subtotal", "tax",
        F.coalesce(F.col("discount"), F.lit(0).cast("decimal(10,2)")).alias("discount"),
        F.col("total_amount").alias("total"),
        "payment_method", "payment_status",
        F.col("created_by_name").alias("created_by"),
    )


def list_movements(ledger: DataFrame, products: DataFrame, staff: DataFrame, transaction_type: str | None = None,
                   product_id: int | None = None, page_size: int = 20) -> DataFrame:
    """Ledger rows with product and staff names, newest first, paged; optional
    movement-type and product filters."""
    m = ledger
    if transaction_type is not None:
        m = m.where(F.col("transaction_type") == F.lit(transaction_type))
    if product_id is not None:
        m = m.where(F.col("product_id") == F.lit(product_id))
    p = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"), "sku")
    j = m.join(p, m.product_id == p._pid, "left").join(
        _names(staff, "created_by_name"), F.col("created_by") == F.col("_uid"), "left"
    )
    return _newest_pages(j, page_size).select(*ledger.columns, "product_name", "sku", "created_by_name", "position", "page")


USER_COLUMNS = ["id", "email", "username", "role", "two_factor_enabled", "is_active", "last_login", "created_at"]


def list_users(staff: DataFrame, search: str | None = None, role: str | None = None, page_size: int = 20) -> DataFrame:
    """Staff directory, inactive accounts included, filtered by username or
    e-mail text and role, newest first, paged."""
    u = staff
    if search:
        u = u.where(_any_contains(["username", "email"], search))
    if role:
        u = u.where(F.col("role") == F.lit(role))
    return _newest_pages(u.select(*USER_COLUMNS), page_size)


def lookup_users(staff: DataFrame, ids: DataFrame, id_col: str = "actor_id") -> DataFrame:
    """Directory entries of the requested staff ids, active or not."""
    wanted = ids.select(F.col(id_col).alias("_want")).where(F.col("_want").isNotNull())
    return staff.select(*USER_COLUMNS).join(wanted, F.col("id") == wanted._want, "left_semi")


def list_audit_logs(audit: DataFrame, staff: DataFrame, action: str | None = None, page_size: int = 20) -> DataFrame:
    """Audit rows (optionally of one action) with the acting username, newest
    first, paged; rows without a user are kept."""
    a = audit if action is None else audit.where(F.col("action") == F.lit(action))
    j = a.join(_names(staff, "username", "_uid"), F.col("user_id") == F.col("_uid"), "left")
    return _newest_pages(j, page_size).select(*audit.columns, "username", "position", "page")


def paginate(listing: DataFrame, page: int = 1) -> DataFrame:
    """One page of a listing produced above (its rows whose ``page`` equals
    ``page``, in order); a page below 1 falls back to the first."""
    page = page if page and page > 0 else 1
    return listing.where(F.col("page") == F.lit(page)).orderBy("position")


def page_summary(df: DataFrame, page_size: int) -> DataFrame:
    """``total`` rows of a listing and ``pages`` = ceil(total / page_size)."""
    return df.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(page_size)).cast("bigint").alias("pages"), F.lit(page_size).alias("limit")
    )
