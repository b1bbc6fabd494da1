"""Sources and exactly-once tables for the streaming jobs.

Every micro-batch writes its own folder ``batch=<id>`` with overwrite, so a
batch repeated after a failure replaces its files instead of adding rows, and
reads only what earlier batches wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def read_stream(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """A stream of the Parquet files that arrive in ``source``."""
    return spark.readStream.schema(schema).parquet(source)


def run_available(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Hand each micro-batch of ``stream`` to ``apply`` until all files now there are taken in."""
    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def write_batch(df: DataFrame, target: str, batch_id: int, by: Sequence[str] = ()) -> None:
    df.write.mode("overwrite").partitionBy(*by).parquet(f"{target.rstrip('/')}/batch={batch_id:012d}")


def read_batches(spark: SparkSession, target: str, schema: StructType | str, before: int | None = None) -> DataFrame:
    """Rows of all batches under ``target``, or of those ``before`` one, with their ``batch``."""
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    full = StructType([*declared.fields, StructField("batch", LongType())])
    if before == 0:
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).parquet(target)
    return rows if before is None else rows.where(F.col("batch") < before)


def unseen(log: DataFrame, batch_id: int) -> DataFrame:
    """Rows of one batch of ``log`` whose ``seq`` came in no earlier one; the rest are copies."""
    return log.where(F.col("batch") == batch_id).join(log.where(F.col("batch") < batch_id).select("seq"), "seq", "left_anti")


def latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of the rows of ``read_batches``, the last one of each key."""
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_last"))
    return last.select(*keys, *(F.col(f"_last.{c}") for c in values))


def standing(rows: DataFrame, restated: DataFrame, key: str) -> DataFrame:
    """Of the rows of ``read_batches``, those that still hold: a key that a
    later batch ``restated`` counts from that batch on."""
    since = restated.groupBy(F.col(key).alias("_key")).agg(F.max("batch").alias("_since"))
    return rows.join(since, F.col(key) == F.col("_key"), "left").where("_since is null or batch >= _since").drop("_key", "_since")
