"""Connected components of a graph held as a table of edges.

Alternating star contraction: each round hangs every node's neighbours on the
smallest of them, first upwards, then downwards. The number of rounds grows
with the logarithm of the longest chain, not with its length.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import checkpoint_dir


#: Edges in a file of a round's table, so that small graphs aren't kept in many tiny files.
EDGES_A_FILE = 1_000_000


def _stored(df: DataFrame, edges: int | None = None) -> DataFrame:
    """Written to the shared folder, so that rounds have no lineage and joins
    see sizes, by which adaptive execution splits hot nodes. ``edges`` is how
    many rows ``df`` has at most, if that is known."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/edges-{uuid.uuid4().hex}"
    if edges is not None:
        df = df.coalesce(spark.sparkContext.defaultParallelism + edges // EDGES_A_FILE)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _shape(stars: DataFrame) -> tuple[int, int]:
    """The number of edges, and of nodes that keep them from being stars: those
    below several nodes, or both below one and above another."""
    below = stars.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above"))
    above = stars.select(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above"))
    ends = below.union(above).groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    edges, tangled = ends.agg(F.sum("below"), F.count_if(F.col("below") + F.col("above") > 1)).first()
    return edges or 0, tangled


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of
    ``edges(a, b)``. NULL ends are left out; loops and repeats do no harm."""
    whole = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a is not null and b is not null")
    nodes = whole.select("a").union(whole.select("b")).distinct()
    stars = _stored(whole.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    count, tangled = _shape(stars)
    while tangled:
        both = stars.union(stars.select("b", "a"))
        least = _stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), 2 * count)
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        up = _stored(up, count)
        lowest = _stored(up.groupBy("a").agg(F.min("b").alias("least")), count)
        down = up.join(lowest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = _stored(down.union(lowest.select("a", "least")).distinct(), 2 * count)
        count, tangled = _shape(stars)
    return nodes.join(stars, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))
