"""Quality jobs over a folder of tables, with SQL statements of the same
results beside them where SQL states them exactly (DuckDB dialect)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import history as H
from tillpoint.operators import quality as Q
from tillpoint.operators import validation as V
from tillpoint.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def ledger_continuity_breaks(spark: SparkSession, root: str) -> DataFrame:
    return Q.ledger_continuity_breaks(_t(spark, root, "stock_ledger"))


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return Q.stock_reconciliation(_t(spark, root, "products"), _t(spark, root, "stock_ledger"))


def sale_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return Q.sale_total_mismatches(_t(spark, root, "sale_headers"), _t(spark, root, "sale_items"))


def audit_field_changes(spark: SparkSession, root: str) -> DataFrame:
    return Q.audit_field_changes(_t(spark, root, "audit_trail"))


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    return Q.customer_activity(_t(spark, root, "sale_headers"))


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_daily_customers(_t(spark, root, "sale_headers"))


def approx_heavy_clients(spark: SparkSession, root: str) -> DataFrame:
    return Q.heavy_clients(_t(spark, root, "access_log"), 0.01)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    names = ["staff", "products", "sale_headers", "sale_items", "stock_ledger", "reorder_alerts"]
    return Q.constraint_violations(*[_t(spark, root, n) for n in names])


def clean_customer_fields(spark: SparkSession, root: str) -> DataFrame:
    return Q.clean_customer_fields(_t(spark, root, "sale_headers"))


def customer_directory(spark: SparkSession, root: str) -> DataFrame:
    """Who the shop's customers are, found from the contacts of their sales."""
    return H.customer_directory(_t(spark, root, "sale_headers"))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far past demand forecasts were from what was then sold."""
    return H.forecast_backtest(_t(spark, root, "products"), _t(spark, root, "sale_headers"), _t(spark, root, "sale_items"), date(2023, 3, 27), date(2024, 10, 28))


def price_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines that were not sold at the catalogue's price of the time."""
    return H.price_overrides(*[_t(spark, root, n) for n in ("sale_items", "sale_headers", "products", "audit_trail")])


def stock_statement_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly stock statement of each product category."""
    return H.stock_statement(_t(spark, root, "stock_ledger"), _t(spark, root, "products"), date(2023, 1, 1), date(2024, 11, 1))


def cart_validation_errors(spark: SparkSession, root: str) -> DataFrame:
    return V.cart_validation_errors(_t(spark, root, "cart_requests"))


def stock_request_validation_errors(spark: SparkSession, root: str) -> DataFrame:
    return V.stock_request_validation_errors(_t(spark, root, "stock_requests"))


def admin_request_validation_errors(spark: SparkSession, root: str) -> DataFrame:
    return V.admin_request_validation_errors(_t(spark, root, "admin_requests"))


LEDGER_CONTINUITY_BREAKS_SQL = """
WITH x AS (
  SELECT *, LAG(new_stock) OVER (PARTITION BY product_id ORDER BY created_at, id) AS prior,
    ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY created_at, id) AS rn
  FROM stock_ledger WHERE product_id IS NOT NULL
), y AS (
  SELECT *, CASE transaction_type WHEN 'inward' THEN previous_stock + quantity
                                  WHEN 'outward' THEN previous_stock - quantity END AS computed,
    COALESCE(rn > 1 AND previous_stock <> prior, FALSE) AS chain
  FROM x
)
SELECT id, product_id, CASE WHEN chain THEN 'chain' ELSE 'arithmetic' END AS kind,
  CAST(CASE WHEN chain THEN prior ELSE computed END AS BIGINT) AS expected,
  CAST(CASE WHEN chain THEN previous_stock ELSE new_stock END AS BIGINT) AS actual
FROM y WHERE chain OR COALESCE(new_stock <> computed, FALSE)
"""

STOCK_RECONCILIATION_SQL = """
WITH b AS (SELECT product_id, arg_max(new_stock, (created_at, id)) AS ledger_stock FROM stock_ledger
           WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.id, p.current_stock, b.ledger_stock, CAST(p.current_stock - b.ledger_stock AS BIGINT) AS difference,
  p.current_stock = b.ledger_stock AS matches
FROM products p LEFT JOIN b ON b.product_id = p.id
"""

SALE_TOTAL_MISMATCHES_SQL = """
WITH l AS (SELECT sale_id, SUM(total_price) AS t FROM sale_items GROUP BY sale_id), x AS (
  SELECT s.id, s.invoice_number, s.subtotal, CAST(COALESCE(l.t, 0) AS DECIMAL(20,2)) AS lines_total,
    CAST(s.subtotal + COALESCE(s.tax, 0) - COALESCE(s.discount, 0) AS DECIMAL(12,2)) AS expected_total, s.total_amount
  FROM sale_headers s LEFT JOIN l ON l.sale_id = s.id
)
SELECT *, subtotal = lines_total AS lines_match, total_amount = expected_total AS total_match FROM x
WHERE subtotal <> lines_total OR total_amount <> expected_total
"""

CUSTOMER_ACTIVITY_SQL = """
WITH s AS (
  SELECT NULLIF(lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')), '') AS e, * FROM sale_headers
)
SELECT e AS customer_email, CAST(COUNT(*) AS BIGINT) AS sales,
  CAST(COUNT(*) FILTER (WHERE payment_status = 'completed') AS BIGINT) AS completed_sales,
  CAST(COALESCE(SUM(total_amount) FILTER (WHERE payment_status = 'completed'), 0) AS DECIMAL(20,2)) AS completed_revenue,
  MIN(created_at) AS first_purchase, MAX(created_at) AS last_purchase
FROM s WHERE e IS NOT NULL GROUP BY e
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH dup AS (
  SELECT 'staff' AS t, 'unique:email' AS r, COALESCE(SUM(n), 0) AS v FROM (SELECT COUNT(*) n FROM staff WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
  UNION ALL SELECT 'staff', 'unique:username', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM staff WHERE username IS NOT NULL GROUP BY username HAVING COUNT(*) > 1)
  UNION ALL SELECT 'products', 'unique:sku', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING COUNT(*) > 1)
  UNION ALL SELECT 'sale_headers', 'unique:invoice_number', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM sale_headers WHERE invoice_number IS NOT NULL GROUP BY invoice_number HAVING COUNT(*) > 1)
  UNION ALL SELECT 'reorder_alerts', 'unique:product_id', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) n FROM reorder_alerts WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1)
), checks AS (
  SELECT 'staff' AS t, 'check:role' AS r, COUNT(*) FILTER (WHERE role NOT IN ('admin', 'inventory_manager', 'sales_staff')) AS v FROM staff
  UNION ALL SELECT 'staff', 'length:email', COUNT(*) FILTER (WHERE length(email) > 255) FROM staff
  UNION ALL SELECT 'staff', 'length:username', COUNT(*) FILTER (WHERE length(username) > 100) FROM staff
  UNION ALL SELECT 'products', 'length:sku', COUNT(*) FILTER (WHERE length(sku) > 50) FROM products
  UNION ALL SELECT 'products', 'check:unit_price', COUNT(*) FILTER (WHERE unit_price < 0) FROM products
  UNION ALL SELECT 'products', 'check:cost_price', COUNT(*) FILTER (WHERE cost_price < 0) FROM products
  UNION ALL SELECT 'products', 'check:current_stock', COUNT(*) FILTER (WHERE current_stock < 0) FROM products
  UNION ALL SELECT 'products', 'fk:created_by', COUNT(*) FILTER (WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM staff)) FROM products
  UNION ALL SELECT 'sale_headers', 'check:payment_method', COUNT(*) FILTER (WHERE payment_method NOT IN ('cash', 'card', 'bank_transfer')) FROM sale_headers
  UNION ALL SELECT 'sale_headers', 'length:customer_phone', COUNT(*) FILTER (WHERE length(customer_phone) > 20) FROM sale_headers
  UNION ALL SELECT 'sale_headers', 'length:customer_name', COUNT(*) FILTER (WHERE length(customer_name) > 255) FROM sale_headers
  UNION ALL SELECT 'sale_headers', 'fk:created_by', COUNT(*) FILTER (WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM staff)) FROM sale_headers
  UNION ALL SELECT 'sale_items', 'check:quantity', COUNT(*) FILTER (WHERE quantity <= 0) FROM sale_items
  UNION ALL SELECT 'sale_items', 'fk:sale_id', COUNT(*) FILTER (WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT id FROM sale_headers)) FROM sale_items
  UNION ALL SELECT 'sale_items', 'fk:product_id', COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)) FROM sale_items
  UNION ALL SELECT 'stock_ledger', 'check:transaction_type', COUNT(*) FILTER (WHERE transaction_type NOT IN ('inward', 'outward', 'adjustment')) FROM stock_ledger
  UNION ALL SELECT 'stock_ledger', 'fk:product_id', COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)) FROM stock_ledger
  UNION ALL SELECT 'reorder_alerts', 'fk:product_id', COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)) FROM reorder_alerts
)
SELECT t AS table_name, r AS rule, CAST(v AS BIGINT) AS violations FROM dup
UNION ALL SELECT t, r, CAST(v AS BIGINT) FROM checks
"""


def low_stock_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a product was at or below its minimum stock."""
    return Q.low_stock_periods(read_table(spark, root, "stock_ledger"), read_table(spark, root, "products"))


LOW_STOCK_PERIODS_SQL = """
WITH marked AS (
  SELECT l.*, l.new_stock <= p.minimum_stock AS low,
         lag(l.new_stock <= p.minimum_stock) OVER w AS was_low
  FROM stock_ledger l JOIN products p ON p.id = l.product_id
  WHERE l.created_at IS NOT NULL AND p.minimum_stock IS NOT NULL
  WINDOW w AS (PARTITION BY l.product_id ORDER BY l.created_at, l.id)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE low IS DISTINCT FROM was_low) OVER (
    PARTITION BY product_id ORDER BY created_at, id) AS run
  FROM marked
), runs AS (
  SELECT product_id, run, low, first(id ORDER BY created_at, id) AS start_id, min(created_at) AS started_at,
         min(new_stock) AS lowest_stock, count(*) AS movements
  FROM numbered GROUP BY product_id, run, low
)
SELECT a.start_id, a.product_id, a.started_at, b.started_at AS ended_at, a.lowest_stock, a.movements
FROM runs a LEFT JOIN runs b ON b.product_id = a.product_id AND b.run = a.run + 1
WHERE a.low
"""
