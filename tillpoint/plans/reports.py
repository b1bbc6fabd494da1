"""Report jobs over a folder of tables: each function takes ``(spark, root)``,
reads what it needs with declared schemas and returns the report.

Each job carries, beside it, an independent SQL statement of the same report
(``<NAME>_SQL``), written for DuckDB over views named after the tables; the
tests compare the two.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import reports as R
from tillpoint.sources.tables import read_table

# The dashboard's reporting instant: the end of the stored history's last full day.
AS_OF = datetime(2024, 11, 30, 12, 0, 0)
REPORT_START = datetime(2024, 11, 1)
REPORT_END = datetime(2024, 11, 30)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def abc_analysis(spark: SparkSession, root: str) -> DataFrame:
    return R.abc_analysis(_t(spark, root, "products"), _t(spark, root, "sale_items"))


def abc_analysis_strict(spark: SparkSession, root: str) -> DataFrame:
    return R.abc_analysis(
        _t(spark, root, "products"), _t(spark, root, "sale_items"), _t(spark, root, "sale_headers"), strict=True
    )


def inventory_velocity(spark: SparkSession, root: str) -> DataFrame:
    return R.inventory_velocity(_t(spark, root, "products"), _t(spark, root, "sale_items"))


def inventory_velocity_strict(spark: SparkSession, root: str) -> DataFrame:
    return R.inventory_velocity(
        _t(spark, root, "products"), _t(spark, root, "sale_items"), _t(spark, root, "sale_headers"), AS_OF, strict=True
    )


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.dashboard_kpis(_t(spark, root, "sale_headers"), _t(spark, root, "products"), AS_OF)


def revenue_chart(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_chart(_t(spark, root, "sale_headers"), AS_OF)


def category_stock_value(spark: SparkSession, root: str) -> DataFrame:
    return R.category_stock_value(_t(spark, root, "products"))


def top_products_chart(spark: SparkSession, root: str) -> DataFrame:
    return R.top_products_chart(
        _t(spark, root, "sale_headers"), _t(spark, root, "sale_items"), _t(spark, root, "products"), AS_OF
    )


def top_products_month(spark: SparkSession, root: str) -> DataFrame:
    return R.top_products(
        _t(spark, root, "sale_headers"), _t(spark, root, "sale_items"), _t(spark, root, "products"), AS_OF, "month", 10
    )


def sales_trends_week(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_trends(_t(spark, root, "sale_headers"), AS_OF, "week")


def sales_trends_month(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_trends(_t(spark, root, "sale_headers"), AS_OF, "month")


def sales_trends_year(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_trends(_t(spark, root, "sale_headers"), AS_OF, "year")


def gross_margin_month(spark: SparkSession, root: str) -> DataFrame:
    return R.gross_margin_month(_t(spark, root, "sale_headers"), _t(spark, root, "sale_items"), _t(spark, root, "products"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return R.products_bought_together(_t(spark, root, "sale_headers"), _t(spark, root, "sale_items"))


def daily_sales_report(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_sales_report(_t(spark, root, "sale_headers"), REPORT_START, REPORT_END)


def weekly_demand(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_demand(_t(spark, root, "sale_headers"), _t(spark, root, "sale_items"), AS_OF)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    weekly = R.weekly_demand(_t(spark, root, "sale_headers"), _t(spark, root, "sale_items"), AS_OF)
    return R.demand_forecast(_t(spark, root, "products"), weekly)


def reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    weekly = R.weekly_demand(_t(spark, root, "sale_headers"), _t(spark, root, "sale_items"), AS_OF)
    return R.reorder_plan(_t(spark, root, "products"), weekly)


def low_stock(spark: SparkSession, root: str) -> DataFrame:
    return R.low_stock(_t(spark, root, "products"))


def stock_valuation(spark: SparkSession, root: str) -> DataFrame:
    return R.stock_valuation(_t(spark, root, "products"))


def reorder_alert_report(spark: SparkSession, root: str) -> DataFrame:
    return R.reorder_alert_report(_t(spark, root, "reorder_alerts"), _t(spark, root, "products"), _t(spark, root, "staff"))


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_summary(_t(spark, root, "sale_headers"))


def sales_summary_day(spark: SparkSession, root: str) -> DataFrame:
    return R.sales_summary_day(_t(spark, root, "sale_headers"))


# ---------------------------------------------------------------------------
# Independent SQL statements of the same reports (DuckDB dialect).
# ---------------------------------------------------------------------------

_HALF_UP = "CAST(SIGN({a}) * ((2 * ABS(CAST({a} AS HUGEINT)) * {s} + CAST({b} AS HUGEINT)) // (2 * CAST({b} AS HUGEINT))) AS DOUBLE) / {s}"


def _half_up(a: str, b: str, places: int) -> str:
    return _HALF_UP.format(a=a, b=b, s=10**places)


_ABC_SQL = """
WITH rev AS (
  SELECT i.product_id, SUM(i.total_price) AS r FROM sale_items i {strict} GROUP BY i.product_id
), p AS (
  SELECT p.id, p.name, p.sku, p.category, CAST(COALESCE(rev.r, 0) AS DECIMAL(20,2)) AS revenue
  FROM products p LEFT JOIN rev ON rev.product_id = p.id WHERE p.is_active
), w AS (
  SELECT *, CAST(SUM(revenue) OVER () AS DECIMAL(30,2)) AS total_revenue,
    CAST(SUM(revenue) OVER (ORDER BY revenue DESC, id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS DECIMAL(30,2)) AS cumulative_revenue
  FROM p
)
SELECT id, name, sku, category, revenue, total_revenue, cumulative_revenue,
  CASE WHEN total_revenue <= 0 THEN 'C'
       WHEN cumulative_revenue * 100 <= total_revenue * 70 THEN 'A'
       WHEN cumulative_revenue * 100 <= total_revenue * 90 THEN 'B' ELSE 'C' END AS abc_class,
  CASE WHEN total_revenue > 0 THEN {pct} END AS revenue_pct
FROM w
"""
ABC_ANALYSIS_SQL = _ABC_SQL.format(strict="", pct=_half_up("revenue * 10000", "total_revenue * 100", 2))
ABC_ANALYSIS_STRICT_SQL = _ABC_SQL.format(
    strict="JOIN sale_headers s ON s.id = i.sale_id AND s.payment_status = 'completed'",
    pct=_half_up("revenue * 10000", "total_revenue * 100", 2),
)

_VELOCITY_SQL = """
WITH t AS (
  SELECT i.product_id, SUM(i.quantity) AS u, SUM(i.total_price) AS r FROM sale_items i {strict} GROUP BY i.product_id
)
SELECT p.id, p.name, p.sku, p.category, p.current_stock,
  CAST(COALESCE(t.u, 0) AS BIGINT) AS units_sold_30d,
  CAST(COALESCE(t.r, 0) AS DECIMAL(20,2)) AS revenue_30d,
  CASE WHEN p.current_stock = 0 THEN 0.0 WHEN COALESCE(t.u, 0) = 0 THEN NULL
       ELSE {dos} END AS days_of_stock,
  CASE WHEN COALESCE(t.u, 0) > 50 THEN 'fast' WHEN COALESCE(t.u, 0) > 10 THEN 'medium' ELSE 'slow' END AS velocity_class
FROM products p LEFT JOIN t ON t.product_id = p.id
WHERE p.is_active
"""
INVENTORY_VELOCITY_SQL = _VELOCITY_SQL.format(strict="", dos=_half_up("p.current_stock * 30", "t.u", 1))
INVENTORY_VELOCITY_STRICT_SQL = _VELOCITY_SQL.format(
    strict="JOIN sale_headers s ON s.id = i.sale_id AND s.payment_status = 'completed' "
    "AND s.created_at >= TIMESTAMP '2024-10-31 12:00:00'",
    dos=_half_up("p.current_stock * 30", "t.u", 1),
)

DASHBOARD_KPIS_SQL = """
WITH s AS (
  SELECT
    COUNT(*) FILTER (WHERE CAST(created_at AS DATE) = DATE '2024-11-30') AS today_sales,
    COUNT(*) AS monthly_sales,
    COALESCE(SUM(total_amount) FILTER (WHERE CAST(created_at AS DATE) = DATE '2024-11-30'), 0) AS today_revenue,
    COALESCE(SUM(total_amount), 0) AS monthly_revenue
  FROM sale_headers
  WHERE payment_status = 'completed' AND created_at >= TIMESTAMP '2024-10-31 00:00:00'
), p AS (
  SELECT COUNT(*) AS total_products, COUNT(*) FILTER (WHERE current_stock <= minimum_stock) AS low_stock_count
  FROM products WHERE is_active
)
SELECT CAST(today_sales AS BIGINT) AS today_sales, CAST(monthly_sales AS BIGINT) AS monthly_sales,
  CAST(total_products AS BIGINT) AS total_products, CAST(low_stock_count AS BIGINT) AS low_stock_count,
  CAST(today_revenue AS DECIMAL(20,2)) AS today_revenue, CAST(monthly_revenue AS DECIMAL(20,2)) AS monthly_revenue
FROM s, p
"""

_TRENDS_SQL = """
SELECT {bucket} AS bucket, strftime({bucket}, '{fmt}') AS label, CAST(COUNT(*) AS BIGINT) AS orders,
  CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue,
  CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM sale_headers
WHERE payment_status = 'completed' AND created_at >= TIMESTAMP '{since}'
GROUP BY 1
"""
SALES_TRENDS_WEEK_SQL = _TRENDS_SQL.format(bucket="CAST(created_at AS DATE)", fmt="%b %d", since="2024-11-23 12:00:00")
SALES_TRENDS_MONTH_SQL = _TRENDS_SQL.format(bucket="CAST(created_at AS DATE)", fmt="%b %d", since="2024-10-31 12:00:00")
SALES_TRENDS_YEAR_SQL = _TRENDS_SQL.format(
    bucket="CAST(date_trunc('month', created_at) AS DATE)", fmt="%b %Y", since="2023-12-01 12:00:00"
)
REVENUE_CHART_SQL = """
SELECT CAST(created_at AS DATE) AS bucket, strftime(CAST(created_at AS DATE), '%b %d') AS label,
  CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue, CAST(COUNT(*) AS BIGINT) AS orders
FROM sale_headers
WHERE payment_status = 'completed' AND created_at >= TIMESTAMP '2024-11-23 12:00:00'
GROUP BY 1
"""

CATEGORY_STOCK_VALUE_SQL = """
SELECT category, CAST(SUM(current_stock * unit_price) AS DECIMAL(38,2)) AS value, CAST(COUNT(*) AS BIGINT) AS products
FROM products WHERE is_active AND category IS NOT NULL
GROUP BY category ORDER BY value DESC, category ASC LIMIT 8
"""

_TOP_SQL = """
WITH l AS (
  SELECT i.product_id, SUM(i.quantity) AS q, SUM(i.total_price) AS r, COUNT(DISTINCT i.sale_id) AS n
  FROM sale_items i JOIN sale_headers s ON s.id = i.sale_id
  WHERE s.payment_status = 'completed' AND s.created_at >= TIMESTAMP '2024-10-31 12:00:00'
  GROUP BY i.product_id
)
SELECT {cols} FROM l JOIN products p ON p.id = l.product_id
ORDER BY l.r DESC, p.id ASC LIMIT {n}
"""
TOP_PRODUCTS_MONTH_SQL = _TOP_SQL.format(
    cols="p.id, p.name, p.sku, p.category, CAST(l.q AS BIGINT) AS quantity_sold, "
    "CAST(l.r AS DECIMAL(20,2)) AS revenue, CAST(l.n AS BIGINT) AS transaction_count",
    n=10,
)
TOP_PRODUCTS_CHART_SQL = _TOP_SQL.format(
    cols="p.id, p.name, CAST(l.r AS DECIMAL(20,2)) AS revenue, CAST(l.q AS BIGINT) AS qty", n=5
)

DAILY_SALES_REPORT_SQL = """
WITH d AS (
  SELECT CAST(created_at AS DATE) AS d, COUNT(*) AS tx, SUM(total_amount) AS rev, COUNT(DISTINCT customer_email) AS cust
  FROM sale_headers WHERE payment_status = 'completed' GROUP BY 1
), days AS (
  SELECT CAST(x AS DATE) AS date FROM range(DATE '2024-11-01', DATE '2024-12-01', INTERVAL 1 DAY) t(x)
), j AS (
  SELECT days.date, CAST(COALESCE(t.tx, 0) AS BIGINT) AS transactions,
    CAST(COALESCE(t.rev, 0) AS DECIMAL(20,2)) AS revenue,
    CAST(COALESCE(t.cust, 0) AS BIGINT) AS unique_customers, y.rev AS prev
  FROM days LEFT JOIN d t ON t.d = days.date LEFT JOIN d y ON y.d = days.date - INTERVAL 1 DAY
)
SELECT date, transactions, revenue,
  CASE WHEN transactions > 0 THEN CAST(revenue AS DOUBLE) / transactions ELSE 0.0 END AS avg_order_value,
  unique_customers,
  CASE WHEN prev > 0 THEN CAST(revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100.0 END AS revenue_change,
  CASE WHEN prev > 0 THEN
    CASE WHEN r = 0 THEN '0.0%' WHEN r > 0 THEN '+' || printf('%.1f', r) || '%' ELSE printf('%.1f', r) || '%' END
  END AS revenue_change_pct
FROM (SELECT *, CASE WHEN prev > 0 THEN {r} END AS r FROM j)
""".format(r=_half_up("(revenue - prev) * 10000", "prev * 100", 1))

WEEKLY_DEMAND_SQL = """
SELECT i.product_id, CAST(date_trunc('week', s.created_at) AS DATE) AS week, CAST(SUM(i.quantity) AS BIGINT) AS quantity_sold
FROM sale_items i JOIN sale_headers s ON s.id = i.sale_id
WHERE s.payment_status = 'completed' AND s.created_at >= TIMESTAMP '2024-09-07 12:00:00' AND i.product_id IS NOT NULL
GROUP BY 1, 2
"""

_WEEKLY_MEAN = """
WITH w AS ({weekly}), m AS (SELECT product_id, SUM(quantity_sold) AS u, COUNT(*) AS n FROM w GROUP BY product_id)
""".format(weekly=WEEKLY_DEMAND_SQL)

DEMAND_FORECAST_SQL = _WEEKLY_MEAN + """
SELECT p.id AS product_id, 'Week +' || k AS week,
  CAST(COALESCE({avg}, 0) AS BIGINT) AS projected_demand
FROM products p LEFT JOIN m ON m.product_id = p.id CROSS JOIN range(1, 5) t(k)
""".format(avg=_half_up("m.u", "m.n", 0))

REORDER_PLAN_SQL = _WEEKLY_MEAN + """
SELECT p.id, p.name, p.sku, p.current_stock, p.minimum_stock,
  COALESCE({avg2}, 0.0) AS avg_weekly_demand,
  CASE WHEN COALESCE(m.u, 0) > 0 THEN {wos} END AS weeks_of_stock,
  p.current_stock <= COALESCE(p.minimum_stock, 0) AS reorder_suggested,
  CAST(GREATEST(0, CAST(COALESCE({four}, 0) AS BIGINT) - p.current_stock) AS BIGINT) AS suggested_reorder_qty
FROM products p LEFT JOIN m ON m.product_id = p.id
""".format(avg2=_half_up("m.u", "m.n", 2), wos=_half_up("p.current_stock * m.n", "m.u", 1), four=_half_up("m.u * 4", "m.n", 0))

LOW_STOCK_SQL = """
SELECT id, sku, name, category, current_stock, minimum_stock, minimum_stock - current_stock AS deficit
FROM products WHERE is_active AND minimum_stock IS NOT NULL AND current_stock <= minimum_stock
"""

STOCK_VALUATION_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_products,
  CAST(SUM(current_stock * unit_price) AS DECIMAL(38,2)) AS total_retail_value,
  CAST(SUM(current_stock * COALESCE(cost_price, 0)) AS DECIMAL(38,2)) AS total_cost_value,
  CAST(SUM(CASE WHEN current_stock <= minimum_stock THEN 1 ELSE 0 END) AS BIGINT) AS low_stock_count,
  CAST(SUM(current_stock) AS BIGINT) AS total_units
FROM products WHERE is_active
"""

REORDER_ALERT_REPORT_SQL = """
SELECT a.*, p.name AS product_name, p.sku, p.category, u.username AS acknowledged_by_name
FROM reorder_alerts a JOIN products p ON p.id = a.product_id LEFT JOIN staff u ON u.id = a.acknowledged_by
"""

SALES_SUMMARY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_sales, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue,
  CAST(COUNT(DISTINCT customer_email) AS BIGINT) AS unique_customers
FROM sale_headers
"""

SALES_SUMMARY_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS sale_date, CAST(COUNT(*) AS BIGINT) AS total_sales,
  CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM sale_headers GROUP BY 1
"""

GROSS_MARGIN_MONTH_SQL = """
WITH x AS (SELECT CAST(date_trunc('month', s.created_at) AS DATE) AS month, p.category, i.quantity, i.total_price, NULLIF(p.cost_price, 0) AS c
  FROM sale_items i JOIN sale_headers s ON s.id = i.sale_id LEFT JOIN products p ON p.id = i.product_id WHERE s.payment_status = 'completed'),
t AS (SELECT month, category, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(total_price) AS DECIMAL(38,2)) AS revenue,
  CAST(COALESCE(SUM(total_price) FILTER (WHERE c IS NULL), 0) AS DECIMAL(38,2)) AS uncosted_revenue,
  CAST(COALESCE(SUM(quantity * c), 0) AS DECIMAL(38,2)) AS cost FROM x GROUP BY 1, 2)
SELECT *, CAST(revenue - uncosted_revenue - cost AS DECIMAL(38,2)) AS margin,
  CAST(revenue - uncosted_revenue - cost AS DOUBLE) / NULLIF(CAST(revenue - uncosted_revenue AS DOUBLE), 0) AS margin_rate FROM t
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT i.sale_id, i.product_id FROM sale_items i JOIN sale_headers s ON s.id = i.sale_id
  WHERE s.payment_status = 'completed' AND i.product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS n FROM h GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS k
  FROM h a JOIN h b ON a.sale_id = b.sale_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, k AS baskets_together, x.n AS baskets_a, y.n AS baskets_b,
  k * (SELECT COUNT(DISTINCT sale_id) FROM h) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b
"""
