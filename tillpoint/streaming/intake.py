"""Taking in request tables as streams: each request once, as ready or quarantined.

A request goes to one of two tables with the first batch that brings it; copies
that come later are only counted. Quarantined ones keep their raw row and the
fields that break a rule, and JSON lines that can't be read their text, so
nothing that arrives is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.operators import validation as V
from tillpoint.sources.requests import read_commands
from tillpoint.sources.schemas import SCHEMAS
from tillpoint.streaming.sinks import read_batches, run_available, unseen, write_batch

RULES = {"cart_requests": V.cart_validation_errors, "stock_requests": V.stock_request_validation_errors,
         "admin_requests": V.admin_request_validation_errors}
SORTED = "seq bigint, failed_fields array<string>"


def start(spark: SparkSession, source: str, run: str, table: str) -> StreamingQuery:
    """Take in the files of ``table`` now in ``source``; tables and progress are kept below ``run``."""
    def sort(batch: DataFrame, batch_id: int) -> None:
        if "unparsed" in batch.columns:
            write_batch(batch.where("unparsed is not null").select("unparsed"), f"{run}/unreadable", batch_id)
            batch = batch.where("unparsed is null").drop("unparsed")
        write_batch(batch, f"{run}/log", batch_id)
        new = unseen(read_batches(spark, f"{run}/log", SCHEMAS[table], batch_id + 1), batch_id).drop("batch").dropDuplicates(["seq"])
        failed = RULES[table](new).groupBy("seq").agg(F.array_sort(F.collect_set("field")).alias("failed_fields"))
        judged = new.join(failed, "seq", "left")
        write_batch(judged.where("failed_fields is null").drop("failed_fields"), f"{run}/ready", batch_id)
        write_batch(judged.where("failed_fields is not null"), f"{run}/quarantined", batch_id)

    return run_available(read_commands(spark, table.removesuffix("_requests"), source, stream=True), sort, f"{run}/progress")


def result(spark: SparkSession, run: str, table: str) -> DataFrame:
    """Every request with how often it came and the fields that failed."""
    received = read_batches(spark, f"{run}/log", SCHEMAS[table]).groupBy("seq").agg(F.count(F.lit(1)).alias("received"))
    bad = read_batches(spark, f"{run}/quarantined", SORTED).select("seq", "failed_fields")
    fields = F.coalesce("failed_fields", F.array().cast("array<string>"))
    return received.join(bad, "seq", "left").select(
        F.lit(table.removesuffix("_requests")).alias("source"), "seq", "received",
        F.when(F.size(fields) > 0, "quarantined").otherwise("ready").alias("status"), fields.alias("failed_fields"))
