"""Declared schemas of the back-office tables.

Money is decimal(10,2), timestamps carry no time zone (UTC wall clock), ids are
opaque bigints. These are the schemas every reader enforces.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()

STAFF = _s(
    ("id", L), ("email", S), ("username", S), ("role", S), ("two_factor_enabled", B),
    ("failed_attempts", I), ("locked_until", TS), ("last_login", TS), ("created_at", TS),
    ("updated_at", TS), ("is_active", B),
)

PRODUCTS = _s(
    ("id", L), ("sku", S), ("name", S), ("description", S), ("category", S), ("unit_price", MONEY),
    ("cost_price", MONEY), ("current_stock", I), ("minimum_stock", I), ("maximum_stock", I),
    ("location", S), ("is_active", B), ("created_at", TS), ("updated_at", TS), ("created_by", L),
)

SALE_HEADERS = _s(
    ("id", L), ("invoice_number", S), ("customer_name", S), ("customer_email", S), ("customer_phone", S),
    ("subtotal", MONEY), ("tax", MONEY), ("discount", MONEY), ("total_amount", MONEY),
    ("payment_method", S), ("payment_status", S), ("created_by", L), ("created_at", TS), ("updated_at", TS),
)

SALE_ITEMS = _s(
    ("id", L), ("sale_id", L), ("product_id", L), ("quantity", I), ("unit_price", MONEY),
    ("total_price", MONEY), ("created_at", TS),
)

STOCK_LEDGER = _s(
    ("id", L), ("product_id", L), ("transaction_type", S), ("quantity", I), ("previous_stock", I),
    ("new_stock", I), ("reference_type", S), ("reference_id", S), ("notes", S), ("created_by", L),
    ("created_at", TS),
)

REORDER_ALERTS = _s(
    ("id", L), ("product_id", L), ("current_stock", I), ("minimum_stock", I),
    ("suggested_order_quantity", I), ("status", S), ("created_at", TS), ("acknowledged_by", L),
    ("acknowledged_at", TS),
)

AUDIT_TRAIL = _s(
    ("id", L), ("user_id", L), ("action", S), ("entity_type", S), ("entity_id", S), ("old_values", S),
    ("new_values", S), ("ip_address", S), ("user_agent", S), ("created_at", TS),
)

CART_REQUESTS = _s(("seq", L), ("ts", TS), ("received_at", TS), ("actor_id", L), ("ip", S), ("body", S))

STOCK_REQUESTS = _s(
    ("seq", L), ("ts", TS), ("received_at", TS), ("actor_id", L), ("ip", S), ("product_id", L),
    ("transaction_type", S), ("quantity", I), ("notes", S), ("reference_type", S), ("reference_id", S),
)

ADMIN_REQUESTS = _s(
    ("seq", L), ("ts", TS), ("received_at", TS), ("actor_id", L), ("ip", S), ("kind", S),
    ("target_id", L), ("body", S),
)

ACCESS_LOG = _s(
    ("seq", L), ("ts", TS), ("received_at", TS), ("ip", S), ("user_id", L), ("method", S), ("path", S),
    ("resource", S), ("action", S), ("status", I), ("login_outcome", S), ("user_agent", S),
)

ROLE_GRANTS = _s(("role", S), ("resource", S), ("actions", T.ArrayType(S, True)))

SCHEMAS: dict[str, T.StructType] = {
    "staff": STAFF,
    "products": PRODUCTS,
    "sale_headers": SALE_HEADERS,
    "sale_items": SALE_ITEMS,
    "stock_ledger": STOCK_LEDGER,
    "reorder_alerts": REORDER_ALERTS,
    "audit_trail": AUDIT_TRAIL,
    "cart_requests": CART_REQUESTS,
    "stock_requests": STOCK_REQUESTS,
    "admin_requests": ADMIN_REQUESTS,
    "access_log": ACCESS_LOG,
    "role_grants": ROLE_GRANTS,
}

# Versions in which tables were written before the present one: the columns that
# each lacks, with the value that its rows had in effect (None: none).
VERSIONS: dict[str, dict[str, dict[str, object]]] = {
    "staff": {"initial": {"updated_at": None}},
    "products": {"initial": {"created_by": None, "maximum_stock": None}, "rebuilt": {"maximum_stock": None}},
    "sale_headers": {"initial": {"updated_at": None}},
    "stock_ledger": {"initial": {"reference_id": None}},
}

# Columns that were stored once and are left out now: secrets and reset codes of accounts.
RETIRED = {"staff": {"password_hash", "two_factor_secret", "reset_token", "reset_expires"}}

# Values that a missing entry stands for.
DEFAULTS: dict[str, dict[str, object]] = {
    "staff": {"two_factor_enabled": False, "failed_attempts": 0, "is_active": True},
    "products": {"current_stock": 0, "minimum_stock": 10, "is_active": True},
    "sale_headers": {"tax": 0, "discount": 0, "payment_status": "completed"},
    "reorder_alerts": {"status": "pending"},
}

ROLES = ("admin", "inventory_manager", "sales_staff")
PAYMENT_METHODS = ("cash", "card", "bank_transfer")
MOVE_TYPES = ("inward", "outward")
LEDGER_TYPES = ("inward", "outward", "adjustment")
