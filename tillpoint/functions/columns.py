"""Column expressions shared by the operators. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Java's '$' also matches before a final line break; anchor on the true end instead.
_EMAIL_JAVA = r"(?U)\A[^\s@]+@[^\s@]+\.[^\s@]+\z"
_PHONE_JAVA = r"\A\+?\(?[0-9]{3}\)?[-\s.]?[0-9]{3}[-\s.]?[0-9]{4,6}\z"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def is_true(c: Column) -> Column:
    """True only for a true flag: a NULL flag is not true."""
    return c.eqNullSafe(F.lit(True))


def completed(status: Column) -> Column:
    return status.eqNullSafe(F.lit("completed"))


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included
    (Spark's ``trim`` only removes the space character)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def escape_markup(c: Column) -> Column:
    """Neutralise markup by escaping every angle bracket."""
    return F.replace(F.replace(c, F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def email_ok(c: Column) -> Column:
    return c.rlike(_EMAIL_JAVA)


def phone_ok(c: Column) -> Column:
    return c.rlike(_PHONE_JAVA)


def normal_email(c: Column) -> Column:
    """Trimmed, lower-cased e-mail; empty becomes NULL."""
    return F.nullif(F.lower(trim_space(c)), F.lit(""))


def like_pattern(q: str) -> str:
    """An ILIKE pattern for 'contains q'. '%' and '_' in q stay wildcards; a
    backslash is doubled so it matches itself."""
    return "%" + q.replace("\\", "\\\\") + "%"


def contains_ci(c: Column, q: str) -> Column:
    return c.ilike(like_pattern(q))


def idiv(a: Column, b: Column) -> Column:
    """Integral division, rounding toward zero."""
    return F.call_function("div", a, b)


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """Exact ratio of two non-negative whole numbers (or decimals of equal
    scale) rounded half up to ``places`` decimals, as a double. NULL when the
    denominator is zero or NULL."""
    scale = 10**places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = idiv(n * F.lit(2 * scale) + d, d * F.lit(2))
    return F.when(d > 0, q.cast("double") / F.lit(float(scale)))


def signed_ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """As :func:`ratio_half_up` for a signed numerator, rounding halves away from zero."""
    mag = ratio_half_up(F.abs(num), den, places)
    return F.when(num < 0, -mag).otherwise(mag)


def cents(c: Column) -> Column:
    """A money value as a whole number of cents."""
    return (c * F.lit(100)).cast("decimal(38,0)")


def minutes_floor(ts: Column, minutes: int) -> Column:
    """Timestamp rounded down to a multiple of ``minutes`` since midnight,
    computed on the wall clock so the session time zone plays no part."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
        F.floor(F.minute(ts) / F.lit(minutes)).cast("int") * F.lit(minutes), F.lit(0),
    )


def stable_id(kind: str, *cols: Column) -> Column:
    """A non-negative bigint id derived from a record kind and its source
    keys, so a rerun of the same batch produces the same ids."""
    return F.xxhash64(F.lit(kind), *cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def order_key(*cols: str) -> Column:
    """A struct that orders like ``ORDER BY cols`` ascending with NULLs last,
    for ``max_by``/``min_by``: the latest row is the last one in that order."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    return F.struct(*parts)
