"""A bit filter of fixed size over 64-bit keys, built and read by plain
DataFrame operations.

A filter of 2**bits bits is a table of at most 2**bits / 64 rows, so it may be
broadcast whatever the number of keys. It can answer yes for a key that was
never added, never no for one that was; callers decide exactly afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: The largest filter is a table of 2 million rows.
MOST_BITS = 27


def fitting_bits(keys: int) -> int:
    """Bits of a filter that says yes to about one in sixteen other keys, as far as its bounded size allows."""
    return min(MOST_BITS, max(16, keys.bit_length() + 4))


def _slot(key: Column, bits: int) -> Column:
    return F.pmod(key, F.lit(1 << bits))


def build_filter(keys: DataFrame, key: str, bits: int = 24) -> DataFrame:
    """Rows ``(word, mask)``: 64 filter bits each."""
    slot = _slot(F.col(key), bits)
    return (
        keys.select(F.shiftright(slot, 6).alias("word"), F.expr("1L").alias("one"), (slot % 64).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(one, bit)")).alias("mask"))
    )


def with_membership(rows: DataFrame, key: str, filter_rows: DataFrame, flag: str, bits: int = 24) -> DataFrame:
    """``rows`` with boolean ``flag``: false only if ``key`` was never added."""
    slot = _slot(F.col(key), bits)
    probe = filter_rows.select(F.col("word").alias("_word"), F.col("mask").alias("_mask"))
    return (
        rows.join(F.broadcast(probe), F.shiftright(slot, 6) == F.col("_word"), "left")
        .withColumn("_bit", (slot % 64).cast("int"))
        .withColumn(flag, F.coalesce(F.expr("shiftrightunsigned(_mask, _bit) & 1L") == 1, F.lit(False)))
        .drop("_word", "_mask", "_bit")
    )
