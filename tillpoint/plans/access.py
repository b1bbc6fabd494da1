"""Event-log jobs over a folder of tables: request-rate windows, access
decisions, login lockouts and daily sales totals net of refunds, with SQL
statements of the same results where SQL states them (DuckDB dialect)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import events as E
from tillpoint.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def rate_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    return E.rate_limit_breaches(_t(spark, root, "access_log"), E.GENERAL_CAP)


def auth_rate_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    return E.rate_limit_breaches(_t(spark, root, "access_log"), E.AUTH_CAP, resource="auth")


def access_decisions(spark: SparkSession, root: str) -> DataFrame:
    return E.access_decisions(_t(spark, root, "access_log"), _t(spark, root, "staff"), _t(spark, root, "role_grants"))


def login_lockouts(spark: SparkSession, root: str) -> DataFrame:
    return E.login_lockouts(_t(spark, root, "access_log"), _t(spark, root, "staff"))


def live_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return E.live_sales_totals(_t(spark, root, "sale_headers"), _t(spark, root, "admin_requests"))


_RATE_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM access_log {where}),
w AS (
  SELECT ip, date_trunc('hour', ts) + INTERVAL 15 MINUTE * CAST(floor(minute(ts) / 15) AS INTEGER) AS window_start,
    COUNT(*) AS hits
  FROM r GROUP BY 1, 2
)
SELECT ip, window_start, CAST(hits AS BIGINT) AS hits, CAST(GREATEST(hits - {cap}, 0) AS BIGINT) AS refused,
  hits > {cap} AS over_limit
FROM w
"""
RATE_LIMIT_BREACHES_SQL = _RATE_SQL.format(where="", cap=100)
AUTH_RATE_LIMIT_BREACHES_SQL = _RATE_SQL.format(where="WHERE resource = 'auth'", cap=10)

ACCESS_DECISIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM access_log),
g AS (SELECT role, resource, flatten(list(actions)) AS actions FROM role_grants GROUP BY role, resource),
x AS (
  SELECT r.seq, CASE
    WHEN r.resource = 'auth' THEN NULL
    WHEN r.user_id IS NULL THEN 'unauthenticated'
    WHEN u.id IS NULL THEN 'unknown_user'
    WHEN u.is_active IS NOT TRUE THEN 'inactive'
    WHEN u.locked_until > r.ts THEN 'locked'
    WHEN u.role NOT IN (SELECT role FROM role_grants) THEN 'unknown_role'
    WHEN g.actions IS NULL THEN 'no_resource'
    WHEN NOT (list_contains(g.actions, r.action) OR list_contains(g.actions, '*')) THEN 'no_action'
  END AS reason
  FROM r LEFT JOIN staff u ON u.id = r.user_id LEFT JOIN g ON g.role = u.role AND g.resource = r.resource
)
SELECT seq, reason IS NULL AS allowed, reason FROM x
"""

LIVE_SALES_TOTALS_SQL = """
WITH refunded AS (
  SELECT DISTINCT target_id FROM admin_requests
  WHERE kind = 'refund_sale' AND target_id IS NOT NULL AND (
    body IS NULL OR (json_valid(body) AND json_type(body) = 'OBJECT'
      AND COALESCE(length(CASE WHEN json_type(body, '$.reason') = 'VARCHAR' THEN json_extract_string(body, '$.reason')
                               WHEN json_type(body, '$.reason') = 'NULL' THEN NULL
                               ELSE json_extract(body, '$.reason')::VARCHAR END), 0) <= 500))
)
SELECT CAST(s.created_at AS DATE) AS sale_date,
  CAST(COUNT(*) FILTER (WHERE f.target_id IS NULL) AS BIGINT) AS orders,
  CAST(COALESCE(SUM(s.total_amount) FILTER (WHERE f.target_id IS NULL), 0) AS DECIMAL(20,2)) AS revenue
FROM sale_headers s LEFT JOIN refunded f ON f.target_id = s.id
WHERE s.payment_status = 'completed'
GROUP BY 1
"""
