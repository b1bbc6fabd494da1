"""Listing, search and lookup jobs over a folder of tables, with the search
parameters a back-office screen would send. SQL statements of the same
results sit beside them (DuckDB dialect)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import listing as L
from tillpoint.sources.tables import read_table

PRODUCT_SEARCH = "mug"
QUICK_PRODUCT_QUERY = "oak"
SALE_QUERY = "frequent"
SALE_STATUS = "refunded"
MOVEMENT_TYPE = "outward"
USER_SEARCH = "ka"
AUDIT_ACTION = "LOGIN_FAILED"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def list_products(spark: SparkSession, root: str) -> DataFrame:
    return L.list_products(_t(spark, root, "products"), PRODUCT_SEARCH, 10)


def search_products(spark: SparkSession, root: str) -> DataFrame:
    return L.search_products(_t(spark, root, "products"), QUICK_PRODUCT_QUERY)


def lookup_products(spark: SparkSession, root: str) -> DataFrame:
    return L.lookup_products(_t(spark, root, "products"), _t(spark, root, "stock_requests"))


def product_categories(spark: SparkSession, root: str) -> DataFrame:
    return L.product_categories(_t(spark, root, "products"))


def list_sales(spark: SparkSession, root: str) -> DataFrame:
    return L.list_sales(_t(spark, root, "sale_headers"), _t(spark, root, "staff"), SALE_STATUS, 20)


def search_sales(spark: SparkSession, root: str) -> DataFrame:
    return L.search_sales(_t(spark, root, "sale_headers"), SALE_QUERY)


def sale_details(spark: SparkSession, root: str) -> DataFrame:
    return L.sale_details(
        _t(spark, root, "sale_headers"), _t(spark, root, "sale_items"), _t(spark, root, "products"), _t(spark, root, "staff")
    )


def invoices(spark: SparkSession, root: str) -> DataFrame:
    return L.invoices(
        _t(spark, root, "sale_headers"), _t(spark, root, "sale_items"), _t(spark, root, "products"), _t(spark, root, "staff")
    )


def list_movements(spark: SparkSession, root: str) -> DataFrame:
    return L.list_movements(
        _t(spark, root, "stock_ledger"), _t(spark, root, "products"), _t(spark, root, "staff"), MOVEMENT_TYPE, None, 20
    )


def list_users(spark: SparkSession, root: str) -> DataFrame:
    return L.list_users(_t(spark, root, "staff"), USER_SEARCH, None, 20)


def lookup_users(spark: SparkSession, root: str) -> DataFrame:
    return L.lookup_users(_t(spark, root, "staff"), _t(spark, root, "admin_requests"))


def list_audit_logs(spark: SparkSession, root: str) -> DataFrame:
    return L.list_audit_logs(_t(spark, root, "audit_trail"), _t(spark, root, "staff"), AUDIT_ACTION, 20)


_PAGE = "ROW_NUMBER() OVER (ORDER BY {t}created_at DESC, {t}id ASC)"


def _paged(page: int, t: str = "") -> str:
    pos = _PAGE.format(t=t)
    return f"{pos} AS position, CAST(CEIL({pos} / {page}.0) AS BIGINT) AS page"


LIST_PRODUCTS_SQL = f"""
SELECT *, {_paged(10)} FROM products
WHERE is_active AND (name ILIKE '%mug%' ESCAPE '\\' OR sku ILIKE '%mug%' ESCAPE '\\'
                     OR category ILIKE '%mug%' ESCAPE '\\')
"""

SEARCH_PRODUCTS_SQL = """
SELECT id, sku, name, unit_price, current_stock, category FROM products
WHERE is_active AND (name ILIKE '%oak%' ESCAPE '\\' OR sku ILIKE '%oak%' ESCAPE '\\')
ORDER BY name COLLATE "C", id LIMIT 20
"""

LOOKUP_PRODUCTS_SQL = """
SELECT * FROM products
WHERE is_active AND id IN (SELECT product_id FROM stock_requests WHERE product_id IS NOT NULL)
"""

PRODUCT_CATEGORIES_SQL = """
SELECT DISTINCT category FROM products WHERE is_active AND category IS NOT NULL
"""

LIST_SALES_SQL = f"""
SELECT s.id, s.invoice_number, s.customer_name, s.customer_email, s.customer_phone, s.subtotal, s.tax, s.discount,
  s.total_amount, s.payment_method, s.payment_status, s.created_at, u.username AS created_by_name, {_paged(20, "s.")}
FROM sale_headers s LEFT JOIN staff u ON u.id = s.created_by
WHERE s.payment_status = 'refunded'
"""

SEARCH_SALES_SQL = """
SELECT id, invoice_number, customer_name, customer_email, total_amount, payment_status, created_at FROM sale_headers
WHERE invoice_number ILIKE '%frequent%' ESCAPE '\\' OR customer_name ILIKE '%frequent%' ESCAPE '\\'
   OR customer_email ILIKE '%frequent%' ESCAPE '\\'
ORDER BY created_at DESC, id LIMIT 20
"""

LIST_MOVEMENTS_SQL = f"""
SELECT m.*, p.name AS product_name, p.sku, u.username AS created_by_name, {_paged(20, "m.")}
FROM stock_ledger m LEFT JOIN products p ON p.id = m.product_id LEFT JOIN staff u ON u.id = m.created_by
WHERE m.transaction_type = 'outward'
"""

LIST_USERS_SQL = f"""
SELECT id, email, username, role, two_factor_enabled, is_active, last_login, created_at, {_paged(20)}
FROM staff WHERE username ILIKE '%ka%' ESCAPE '\\' OR email ILIKE '%ka%' ESCAPE '\\'
"""

LOOKUP_USERS_SQL = """
SELECT id, email, username, role, two_factor_enabled, is_active, last_login, created_at FROM staff
WHERE id IN (SELECT actor_id FROM admin_requests)
"""

LIST_AUDIT_LOGS_SQL = f"""
SELECT a.*, u.username, {_paged(20, "a.")}
FROM audit_trail a LEFT JOIN staff u ON u.id = a.user_id
WHERE a.action = 'LOGIN_FAILED'
"""
