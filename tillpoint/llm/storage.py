"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tillpoint.session import checkpoint_dir


def shared_path(df_or_spark, name: str) -> str:
    """A path of its own for this run below ``spark.checkpoint.dir``."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def small_batches(df: DataFrame, rows: int = 1000) -> DataFrame:
    """``df``, with the session's Arrow batches bounded to ``rows`` rows: whole
    texts are too long for batches of 10,000."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(name)) <= rows:
        df.sparkSession.conf.set(name, str(rows))
    return df


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later steps neither recompute it nor
    depend on executors that may be gone."""
    path = shared_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
