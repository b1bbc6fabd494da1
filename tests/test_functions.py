"""Column helpers: exact half-up rounding, wall-clock windows, pattern escaping."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tillpoint.functions.columns import like_pattern, minutes_floor, signed_ratio_half_up


def test_ratio_rounding_is_exact_half_up(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(1, 10**6)) for _ in range(300)]
    pairs += [(1, 8), (3, 8), (-1, 8), (5, 2), (-5, 2), (0, 3), (23, 20), (1005, 1000)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", *[signed_ratio_half_up(F.col("a"), F.col("b"), k).alias(f"r{k}") for k in (0, 1, 2)]).collect()
    for r in got:
        for k in (0, 1, 2):
            exact = (Decimal(r.a) / Decimal(r.b))
            want = abs(exact).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP) * (1 if exact >= 0 else -1)
            assert Decimal(str(r[f"r{k}"])) == want, (r.a, r.b, k)


def test_fifteen_minute_windows_ignore_time_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 12, 1, 23, 59, 59),), (datetime(2024, 12, 1, 0, 15),)], "t timestamp_ntz")
    got = [r.w for r in df.select(minutes_floor(F.col("t"), 15).alias("w")).collect()]
    assert got == [datetime(2024, 12, 1, 23, 45), datetime(2024, 12, 1, 0, 15)]


def test_like_pattern_keeps_wildcards_and_escapes_backslash():
    assert like_pattern("a%b_c\\d") == "%a%b_c\\\\d%"
