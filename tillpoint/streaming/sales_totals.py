"""Daily totals of completed sales kept current from sales and refunds.

Both streams are filed as they arrive. A batch touches the days of its sales
and those of the sales that its refunds name, however old, and adds these up
again; a refund that comes before its sale waits in its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.functions.columns import completed
from tillpoint.operators.events import accepted_refund_targets
from tillpoint.sources.schemas import ADMIN_REQUESTS, SALE_HEADERS
from tillpoint.streaming.sinks import latest, read_batches, read_stream, run_available, write_batch

EVENTS = "sale_id bigint, refund boolean, day date, amount decimal(10,2)"
TOTALS = "sale_date date, orders bigint, revenue decimal(20,2)"


def sale_events(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Completed sales and the sales that acceptable refund requests name."""
    sold = sales.where(completed(F.col("payment_status"))).select(
        F.col("id").alias("sale_id"), F.lit(False).alias("refund"), F.to_date("created_at").alias("day"), F.col("total_amount").alias("amount"))
    return sold.unionByName(accepted_refund_targets(requests).select(F.col("_sale").alias("sale_id"), F.lit(True).alias("refund")), allowMissingColumns=True)


def start(spark: SparkSession, sales_source: str, refund_source: str, run: str) -> StreamingQuery:
    """Take in the files now in both sources; tables and progress are kept below ``run``."""
    def add_up(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{run}/events", batch_id)
        events = read_batches(spark, f"{run}/events", EVENTS, batch_id + 1)
        sales = events.where("not refund").dropDuplicates(["sale_id"])
        refunds = events.where("refund").groupBy("sale_id").agg(F.max("batch").alias("refunded"))
        every = sales.join(refunds, "sale_id", "left")
        touched = every.where((F.col("batch") == batch_id) | (F.col("refunded") == batch_id)).select(F.col("day").alias("_day")).distinct()
        kept = F.col("refunded").isNull()
        totals = every.join(touched, F.col("day").eqNullSafe(F.col("_day")), "left_semi").groupBy(F.col("day").alias("sale_date")).agg(
            F.count_if(kept).alias("orders"), F.coalesce(F.sum(F.when(kept, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
        write_batch(totals, f"{run}/days", batch_id)

    events = sale_events(read_stream(spark, sales_source, SALE_HEADERS), read_stream(spark, refund_source, ADMIN_REQUESTS))
    return run_available(events, add_up, f"{run}/progress")


def result(spark: SparkSession, run: str) -> DataFrame:
    return latest(read_batches(spark, f"{run}/days", TOTALS), ["sale_date"])
