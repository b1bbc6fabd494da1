"""Access decisions kept current from the access log.

Each batch is labelled by the rules of the batch job against the staff and
permission tables, so the stream keeps no state and takes any late row. A copy
of a request gets the same label again. Denied requests have a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillpoint.operators.events import access_decisions
from tillpoint.sources.schemas import ACCESS_LOG
from tillpoint.streaming.sinks import latest, read_batches, read_stream, run_available, write_batch

DECISIONS = "seq bigint, allowed boolean, reason string"


def start(spark: SparkSession, source: str, run: str, staff: DataFrame, grants: DataFrame) -> StreamingQuery:
    """Take in the files now in ``source``; tables and progress are kept below ``run``."""
    def label(batch: DataFrame, batch_id: int) -> None:
        write_batch(access_decisions(batch, staff, grants), f"{run}/decisions", batch_id)
        made = read_batches(spark, f"{run}/decisions", DECISIONS, batch_id + 1).where(f"batch = {batch_id}")
        write_batch(made.where("not allowed").drop("batch"), f"{run}/denied", batch_id)

    return run_available(read_stream(spark, source, ACCESS_LOG), label, f"{run}/progress")


def result(spark: SparkSession, run: str) -> DataFrame:
    return latest(read_batches(spark, f"{run}/decisions", DECISIONS), ["seq"])
