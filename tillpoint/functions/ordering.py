"""Global ranks and running totals without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task.
Instead the rows are cut into ordered ranges, ranked or summed inside each one
in parallel, and shifted by the totals of earlier ranges, a table with one row
per range. Where the ranges are cut affects balance, not results.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.storage import stored

BUCKET = "_order_bucket"
MAX_BUCKETS = 4096


def _numeric(key: Column, kind: str) -> Column:
    if kind == "timestamp":
        return F.unix_micros(key.cast("timestamp")).cast("double")
    return key.cast("double")


def order_cuts(df: DataFrame, key: str, kind: str = "number", buckets: int | None = None) -> list[float]:
    """Cut points splitting ``key`` into about ``buckets`` ranges of equal
    row counts (from ``approxQuantile``; only the cut values reach the driver)."""
    spark = df.sparkSession
    n = buckets or min(MAX_BUCKETS, max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")) * 4))
    probe = df.select(_numeric(F.col(key), kind).alias("k")).where(F.col("k").isNotNull())
    probs = [i / n for i in range(1, n)]
    return sorted(set(probe.approxQuantile("k", probs, 1.0 / (4 * n)))) if probs else []


def with_order_buckets(df: DataFrame, key: str, descending: bool, kind: str = "number",
                       buckets: int | None = None, nulls_first: bool = False,
                       cuts: list[float] | None = None) -> DataFrame:
    """Add ``_order_bucket``: bucket 0 holds the rows that sort first. NULL keys
    get the first or the last bucket, as ``nulls_first`` says. Precomputed
    ``cuts`` may be passed when the same ranges serve several passes. Rows
    find their bucket by binary search over the cuts (``Bucketizer``), so
    thousands of buckets cost a few comparisons per row."""
    if cuts is None:
        cuts = order_cuts(df, key, kind, buckets)
    splits = [float("-inf")] + [c for c in cuts if c not in (float("-inf"), float("inf"))] + [float("inf")]
    keyed = df.withColumn("_order_key", _numeric(F.col(key), kind))
    if len(splits) < 3:
        b = keyed.withColumn("_order_raw", F.lit(0.0))
    else:
        b = Bucketizer(splits=splits, inputCol="_order_key", outputCol="_order_raw", handleInvalid="keep").transform(keyed)
    last = len(splits) - 2
    raw = F.col("_order_raw").cast("int")
    ranked = (F.lit(last) - raw) if descending else raw
    null_bucket = F.lit(0) if nulls_first else F.lit(last + 1)
    shift = 1 if nulls_first else 0
    out = b.withColumn(BUCKET, F.when(F.col("_order_key").isNull(), null_bucket).otherwise(ranked + F.lit(shift)))
    return out.drop("_order_key", "_order_raw")


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so the several
    passes of a bucketed ranking (cut points, bucket totals, the ranking
    itself) read it instead of recomputing its joins and aggregates."""
    from tillpoint.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_position(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``position``, the 1-based rank by ``order``.

    Rows are cut into ranges of the whole order, ranked in parallel, and moved
    up by the sizes of earlier ranges. With a unique last term, rows that are
    equal in the others still spread over many tasks."""
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranges.withColumn("_place", F.monotonically_increasing_id()), "ranked")
    task, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per range, at most as many as there are tasks.
    before = sizes.select("_task", (F.sum("_size").over(Window.orderBy("_task")) - F.col("_size")).alias("_before"))
    return placed.join(F.broadcast(before), task == F.col("_task")).withColumn("position", F.col("_before") + row + 1).drop("_place", "_task", "_before")


def keyed_running_sum(df: DataFrame, key: str, order: str | list[str], value: str | list[str],
                      name: str | list[str], cuts: list[float] | None = None) -> DataFrame:
    """Running totals of ``value`` per ``key`` in ``order`` (current row
    included), written to ``name``; several values may be summed at once.

    A two-level scan: rows are cut into global ranges of ``order``, summed
    inside each (key, range) in parallel, and shifted by the totals of the
    key's earlier ranges. A key holding a large share of all rows is thus
    spread over many tasks instead of one.
    """
    order = [order] if isinstance(order, str) else order
    values = [value] if isinstance(value, str) else value
    names = [name] if isinstance(name, str) else name
    b = with_order_buckets(df, order[0], False, "number", cuts=cuts)
    upto = Window.partitionBy(key, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b
    for v, n in zip(values, names):
        local = local.withColumn(f"_local_{n}", F.sum(v).over(upto))
    seg = b.groupBy(key, BUCKET).agg(*[F.sum(v).alias(f"_seg_{n}") for v, n in zip(values, names)])
    before = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select(key, BUCKET, *[
        F.coalesce(F.sum(f"_seg_{n}").over(before), F.lit(0)).alias(f"_offset_{n}") for n in names
    ])
    out = local.join(seg, [key, BUCKET], "left")
    for n in names:
        out = out.withColumn(n, F.col(f"_offset_{n}") + F.col(f"_local_{n}")).drop(f"_offset_{n}", f"_local_{n}")
    return out.drop(BUCKET)
