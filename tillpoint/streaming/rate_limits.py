"""Requests per client address and 15-minute window, kept current from the
access log.

The log's rows are filed by day. A batch counts again only the windows that it
touches, from the files of their days: however late a row comes, it is counted,
and copies of one request count once. Days that can get no more rows may be
deleted from the folder at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.functions.columns import minutes_floor
from tillpoint.operators.events import GENERAL_CAP, WINDOW_MINUTES, rate_limit_breaches
from tillpoint.sources.schemas import ACCESS_LOG
from tillpoint.streaming.sinks import latest, read_batches, read_stream, run_available, write_batch

FILED = "seq bigint, ip string, ts timestamp_ntz, window_start timestamp_ntz, day date"
COUNTS = "ip string, window_start timestamp_ntz, hits bigint, refused bigint, over_limit boolean"


def start(spark: SparkSession, source: str, run: str, cap: int = GENERAL_CAP) -> StreamingQuery:
    """Take in the files now in ``source``; tables and progress are kept below ``run``."""
    def count(batch: DataFrame, batch_id: int) -> None:
        window = minutes_floor(F.col("ts"), WINDOW_MINUTES)
        filed = batch.select("seq", "ip", "ts", window.alias("window_start"), F.to_date("ts").alias("day"))
        write_batch(filed.repartition("day"), f"{run}/log", batch_id, by=["day"])
        log = read_batches(spark, f"{run}/log", FILED, batch_id + 1)
        touched = log.where(F.col("batch") == batch_id).select("day", "ip", "window_start").distinct()
        days = [r.day for r in touched.select("day").distinct().collect()]
        rows = log.where(F.col("day").isin(days)).join(touched, ["day", "ip", "window_start"], "left_semi")
        write_batch(rate_limit_breaches(rows, cap), f"{run}/windows", batch_id)

    return run_available(read_stream(spark, source, ACCESS_LOG), count, f"{run}/progress")


def result(spark: SparkSession, run: str) -> DataFrame:
    return latest(read_batches(spark, f"{run}/windows", COUNTS), ["ip", "window_start"])
