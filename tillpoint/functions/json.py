"""Reading raw JSON request bodies with Spark's variant type.

A body is parsed once with ``try_parse_json``. Field access keeps the JSON
type, so a number, numeric text, a JSON null and a missing key can be told
apart, which the validation rules need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)"
_INTEGRAL_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
# Number syntax accepted in text, as a float validator reads it.
_NUMBER_TEXT = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"
_INT_TEXT = r"^[-+]?[0-9]+$"


def parse(body: Column) -> Column:
    """Variant of the body, NULL when it is not valid JSON."""
    return F.try_parse_json(body)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The value under a top-level key as a variant; SQL NULL when the key is
    missing, a variant null when it holds JSON null."""
    return F.variant_get(v, f"$['{key}']", "variant")


def jtype(x: Column) -> Column:
    """JSON type name of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, OBJECT<..>, ARRAY<..> or VOID for JSON null."""
    return F.schema_of_variant(x)


def present(x: Column) -> Column:
    """The key exists (its value may be JSON null)."""
    return x.isNotNull()


def is_null_value(x: Column) -> Column:
    """The key is missing or holds JSON null."""
    return x.isNull() | F.is_variant_null(x)


def is_number(x: Column) -> Column:
    return F.coalesce(jtype(x).rlike(_NUMERIC_TYPE), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce(jtype(x) == F.lit("STRING"), F.lit(False))


def as_string(x: Column) -> Column:
    """String values as given; other types give NULL."""
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def as_number(x: Column) -> Column:
    """A JSON number as decimal(38,10), NULL for any other type."""
    return F.when(is_number(x), F.try_variant_get(x, "$", "decimal(38,10)"))


def as_whole(x: Column) -> Column:
    """A JSON number with no fractional part as bigint, NULL otherwise."""
    n = as_number(x)
    return F.when(n == F.floor(n), n.try_cast("bigint"))


def as_money(x: Column) -> Column:
    """A JSON number rounded half up to cents, NULL for any other type."""
    return as_number(x).try_cast("decimal(10,2)")


def numeric_value(x: Column) -> Column:
    """A number given as a JSON number or as numeric text; NULL otherwise."""
    text = as_string(x)
    from_text = F.when(text.rlike(_NUMBER_TEXT), text.try_cast("decimal(38,10)"))
    return F.coalesce(as_number(x), from_text)


def whole_value(x: Column) -> Column:
    """A whole number given as a JSON number or as integer text; NULL otherwise."""
    text = as_string(x)
    from_text = F.when(text.rlike(_INT_TEXT), text.try_cast("decimal(38,10)"))
    n = F.coalesce(as_number(x), from_text)
    return F.when(n == F.floor(n), n)


def items(v: Column, key: str = "items") -> Column:
    """The array under ``key`` as array<variant>; NULL when missing or not an array."""
    x = field(v, key)
    return F.when(F.coalesce(jtype(x).startswith("ARRAY"), F.lit(False)),
                  F.try_variant_get(x, "$", "array<variant>"))


def text_of(x: Column) -> Column:
    """A value as text: strings without quotes, other values as compact JSON,
    NULL for a missing key or JSON null."""
    return F.when(is_null_value(x), F.lit(None).cast("string")).when(
        is_string(x), F.try_variant_get(x, "$", "string")
    ).otherwise(F.to_json(x))
