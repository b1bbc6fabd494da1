"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tillpoint.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later steps neither recompute it nor
    depend on executors that may be gone, and joins know its size."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
