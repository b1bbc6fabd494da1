"""Validation of raw request tables.

Each request kind has a list of rules; a rule names a field, a failing
condition over the parsed body and a message. ``*_errors`` columns collect
every failed rule of a row into an array, so one pass over the table both
splits valid from quarantined rows and reports the reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions import json as J
from tillpoint.functions.columns import email_ok, trim_space
from tillpoint.sources.schemas import MOVE_TYPES, PAYMENT_METHODS, ROLES

ERROR = "struct<field:string,message:string>"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests with repeated ``seq`` rows (retries, exact copies) counted once."""
    return requests.dropDuplicates(["seq"])


def _err(cond: Column, field: str | Column, message: str) -> Column:
    f = F.lit(field) if isinstance(field, str) else field
    return F.when(F.coalesce(cond, F.lit(False)), F.struct(f.alias("field"), F.lit(message).alias("message")))


def _errors(*rules: Column) -> Column:
    return F.array_compact(F.array(*rules))


def _text(x: Column) -> Column:
    """A present, non-null value as text (strings unquoted)."""
    return J.text_of(x)


def _blank(x: Column) -> Column:
    """Missing, JSON null, or blank after trimming."""
    return J.is_null_value(x) | (trim_space(_text(x)) == F.lit(""))


def _not_number_ge(x: Column, low: float) -> Column:
    n = J.numeric_value(x)
    return n.isNull() | (n < F.lit(low))


def _not_whole_ge(x: Column, low: int) -> Column:
    n = J.whole_value(x)
    return n.isNull() | (n < F.lit(low))


def _email_bad(x: Column) -> Column:
    return ~F.coalesce(email_ok(F.lower(trim_space(_text(x)))), F.lit(False))


def _username_bad(x: Column) -> Column:
    n = F.length(trim_space(_text(x)))
    return n.isNull() | (n < 3) | (n > 50)


def _role_bad(x: Column) -> Column:
    return ~F.coalesce(J.as_string(x).isin(*ROLES), F.lit(False))


# ---------------------------------------------------------------------------
# Checkout bodies
# ---------------------------------------------------------------------------


def cart_errors(v: Column) -> Column:
    """Every failed rule of a parsed checkout body (``v`` a variant)."""
    def f(k: str) -> Column:
        return J.field(v, k)

    items = J.items(v)
    item_errs = F.transform(
        F.coalesce(items, F.array().cast("array<variant>")),
        lambda it, i: F.array(
            _err(J.is_null_value(J.field(it, "productId")),
                 F.format_string("items[%d].productId", i), "product id is required"),
            _err(_not_whole_ge(J.field(it, "quantity"), 1),
                 F.format_string("items[%d].quantity", i), "quantity must be a whole number of at least 1"),
            _err(_not_number_ge(J.field(it, "unitPrice"), 0),
                 F.format_string("items[%d].unitPrice", i), "unit price must be a number of at least 0"),
        ),
    )
    email = f("customerEmail")
    email_given = ~J.is_null_value(email) & (_text(email) != F.lit(""))
    head = F.array(
        _err(~F.coalesce(J.as_string(f("paymentMethod")).isin(*PAYMENT_METHODS), F.lit(False)),
             "paymentMethod", "payment method must be cash, card or bank_transfer"),
        _err(items.isNull() | (F.size(items) == 0), "items", "cart must have at least one item"),
        _err(_not_number_ge(f("subtotal"), 0), "subtotal", "subtotal must be a number of at least 0"),
        _err(_not_number_ge(f("tax"), 0), "tax", "tax must be a number of at least 0"),
        _err(_not_number_ge(f("totalAmount"), 0), "totalAmount", "total must be a number of at least 0"),
        _err(F.length(trim_space(_text(f("customerName")))) > 255, "customerName", "name is longer than 255 characters"),
        _err(email_given & _email_bad(email), "customerEmail", "e-mail address is malformed"),
        _err(F.length(_text(f("customerPhone"))) > 50, "customerPhone", "phone is longer than 50 characters"),
    )
    return F.array_compact(F.concat(head, F.flatten(item_errs)))


def cart_validation_errors(carts: DataFrame) -> DataFrame:
    """``seq, field, message`` for every failed rule of each distinct checkout request."""
    c = distinct_requests(carts).select("seq", J.parse(F.col("body")).alias("_v"))
    errs = F.when(~J.is_object(F.col("_v")), F.array(_err(F.lit(True), "body", "body is not a JSON object"))).otherwise(
        cart_errors(F.col("_v"))
    )
    return c.select("seq", F.explode(errs).alias("_e")).select("seq", "_e.field", "_e.message")


# ---------------------------------------------------------------------------
# Stock movement requests
# ---------------------------------------------------------------------------


def movement_errors() -> Column:
    """Every failed rule of a stock movement request row."""
    return _errors(
        _err(F.col("product_id").isNull(), "product_id", "product id is required"),
        _err(F.col("quantity").isNull() | (F.col("quantity") < 1), "quantity", "quantity must be at least 1"),
        _err(~F.coalesce(F.col("transaction_type").isin(*MOVE_TYPES), F.lit(False)),
             "transaction_type", "movement type must be inward or outward"),
        _err(F.length("notes") > 500, "notes", "notes are longer than 500 characters"),
    )


def stock_request_validation_errors(requests: DataFrame) -> DataFrame:
    r = distinct_requests(requests).select("seq", movement_errors().alias("_errs"))
    return r.select("seq", F.explode("_errs").alias("_e")).select("seq", "_e.field", "_e.message")


# ---------------------------------------------------------------------------
# Product, refund and staff requests
# ---------------------------------------------------------------------------


def new_product_errors(v: Column) -> Column:
    def f(k: str) -> Column:
        return J.field(v, k)

    def opt_num(k: str) -> Column:
        return ~J.is_null_value(f(k)) & _not_number_ge(f(k), 0)

    def opt_whole(k: str) -> Column:
        return ~J.is_null_value(f(k)) & _not_whole_ge(f(k), 0)

    return _errors(
        _err(_blank(f("name")), "name", "name is required"),
        _err(_blank(f("sku")), "sku", "SKU is required"),
        _err(_not_number_ge(f("unit_price"), 0), "unit_price", "unit price must be a number of at least 0"),
        _err(opt_num("cost_price"), "cost_price", "cost price must be a number of at least 0"),
        _err(opt_whole("current_stock"), "current_stock", "stock must be a whole number of at least 0"),
        _err(opt_whole("minimum_stock"), "minimum_stock", "minimum stock must be a whole number of at least 0"),
    )


def product_patch_errors(v: Column) -> Column:
    def f(k: str) -> Column:
        return J.field(v, k)

    return _errors(
        _err(J.present(f("name")) & _blank(f("name")), "name", "name must not be blank"),
        _err(J.present(f("unit_price")) & _not_number_ge(f("unit_price"), 0),
             "unit_price", "unit price must be a number of at least 0"),
        _err(J.present(f("cost_price")) & ~J.is_null_value(f("cost_price")) & _not_number_ge(f("cost_price"), 0),
             "cost_price", "cost price must be a number of at least 0"),
        _err(J.present(f("minimum_stock")) & _not_whole_ge(f("minimum_stock"), 0),
             "minimum_stock", "minimum stock must be a whole number of at least 0"),
    )


def refund_errors(v: Column) -> Column:
    return _errors(_err(F.length(_text(J.field(v, "reason"))) > 500, "reason", "reason is longer than 500 characters"))


def new_user_errors(v: Column) -> Column:
    def f(k: str) -> Column:
        return J.field(v, k)

    return _errors(
        _err(J.is_null_value(f("email")) | _email_bad(f("email")), "email", "a valid e-mail address is required"),
        _err(J.is_null_value(f("username")) | _username_bad(f("username")), "username", "username must have 3 to 50 characters"),
        _err(~J.is_null_value(f("role")) & _role_bad(f("role")), "role", "unknown role"),
    )


def _given(x: Column) -> Column:
    """Present, non-null and not the empty string."""
    return ~J.is_null_value(x) & F.coalesce(_text(x) != F.lit(""), F.lit(True))


def user_patch_errors(v: Column) -> Column:
    def f(k: str) -> Column:
        return J.field(v, k)

    return _errors(
        _err(_given(f("email")) & _email_bad(f("email")), "email", "e-mail address is malformed"),
        _err(_given(f("username")) & _username_bad(f("username")), "username", "username must have 3 to 50 characters"),
        _err(_given(f("role")) & _role_bad(f("role")), "role", "unknown role"),
    )


def admin_errors(kind: Column, v: Column) -> Column:
    """Every failed rule of an admin request body, by kind. A NULL body is
    read as an empty object."""
    body = F.coalesce(v, F.parse_json(F.lit("{}")))
    return (
        F.when(kind == "create_product", new_product_errors(body))
        .when(kind == "update_product", product_patch_errors(body))
        .when(kind == "refund_sale", refund_errors(body))
        .when(kind == "register_user", new_user_errors(body))
        .when(kind.isin("update_user", "update_profile"), user_patch_errors(body))
        .otherwise(F.array().cast(f"array<{ERROR}>"))
    )


def parsed_admin(requests: DataFrame) -> DataFrame:
    """Distinct admin requests with ``_v`` (parsed body) and ``_malformed``
    (a non-null body that is not a JSON object)."""
    r = distinct_requests(requests).withColumn("_v", J.parse(F.col("body")))
    return r.withColumn("_malformed", F.col("body").isNotNull() & ~J.is_object(F.col("_v")))


def admin_request_validation_errors(requests: DataFrame) -> DataFrame:
    r = parsed_admin(requests)
    errs = F.when(F.col("_malformed"), F.array(_err(F.lit(True), "body", "body is not a JSON object"))).otherwise(
        admin_errors(F.col("kind"), F.col("_v"))
    )
    return r.select("seq", F.explode(errs).alias("_e")).select("seq", "_e.field", "_e.message")


def validate_records(requests: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Split a request table into valid rows and ``errors(seq, field,
    message)``. ``kind`` is ``cart``, ``movement`` or ``admin`` (admin rows
    are checked by their own ``kind`` column)."""
    r = distinct_requests(requests)
    if kind == "cart":
        v = J.parse(F.col("body"))
        errs = F.when(~J.is_object(v), F.array(_err(F.lit(True), "body", "body is not a JSON object"))).otherwise(cart_errors(v))
    elif kind == "movement":
        errs = movement_errors()
    elif kind == "admin":
        v = J.parse(F.col("body"))
        malformed = F.col("body").isNotNull() & ~J.is_object(v)
        errs = F.when(malformed, F.array(_err(F.lit(True), "body", "body is not a JSON object"))).otherwise(
            admin_errors(F.col("kind"), v))
    else:
        raise ValueError(f"unknown request kind {kind!r}")
    checked = r.withColumn("_errors", errs)
    valid = checked.where(F.size("_errors") == 0).drop("_errors")
    errors = checked.select("seq", F.explode("_errors").alias("_e")).select("seq", "_e.field", "_e.message")
    return valid, errors
