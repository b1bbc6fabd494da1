"""Stock, rejections and reorder alerts kept current from stock requests.

Requests are applied by the batch job, from the stock and alerts that earlier
batches left. A product that gets a request older than one already applied is
done again from its first request on, and what was written for it before no
longer stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillpoint.functions.storage import stored
from tillpoint.operators.stock import StockBatch, apply_stock_moves, monitored_products
from tillpoint.sources.schemas import REORDER_ALERTS, STOCK_LEDGER, STOCK_REQUESTS
from tillpoint.streaming.sinks import latest, read_batches, read_stream, run_available, standing, unseen, write_batch

STOCK = "id bigint, current_stock bigint, upto bigint"
DECIDED = "seq bigint, product_id bigint, accepted boolean, reason string, new_stock bigint"
LEDGER = StructType([StructField(f.name, LongType() if f.name in ("previous_stock", "new_stock") else f.dataType) for f in STOCK_LEDGER.fields])
RESTATED = "product_id bigint"


def start(spark: SparkSession, source: str, run: str, products: DataFrame, alerts: DataFrame) -> StreamingQuery:
    """Take in the files now in ``source``; tables and progress are kept below ``run``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{run}/log", batch_id)
        log = read_batches(spark, f"{run}/log", STOCK_REQUESTS, batch_id + 1)
        new = unseen(log, batch_id)
        stock = latest(read_batches(spark, f"{run}/stock", STOCK, batch_id), ["id"])
        late = new.join(stock.select(F.col("id").alias("product_id"), "upto"), "product_id").where("seq <= upto")
        again = stored(late.select("product_id").distinct(), "restated")
        write_batch(again, f"{run}/restated", batch_id)
        requests = log.join(again, "product_id", "left_semi").unionByName(new.join(again, "product_id", "left_anti")).drop("batch")

        kept = stock.join(again, F.col("id") == F.col("product_id"), "left_anti").select(F.col("id").alias("_id"), F.col("current_stock").alias("_now"))
        now = products.join(kept, F.col("id") == F.col("_id"), "left").withColumn("current_stock", F.coalesce("_now", "current_stock")).drop("_id", "_now")
        touched = requests.select("product_id").distinct()
        raised = _alerts(spark, run, alerts, batch_id).join(again, "product_id", "left_anti").union(alerts.join(again, "product_id", "left_semi").select(*REORDER_ALERTS.fieldNames()))
        done = apply_stock_moves(now, requests, raised.join(touched, "product_id", "left_semi"))
        write_batch(done.moves.select("seq", "product_id", "accepted", "reason", "new_stock"), f"{run}/decided", batch_id)
        write_batch(done.ledger, f"{run}/ledger", batch_id)
        write_batch(done.alerts, f"{run}/alerts", batch_id)
        last = done.moves.where("accepted").groupBy(F.col("product_id").alias("id")).agg(F.max_by("new_stock", "seq").alias("current_stock"))
        upto = requests.where("product_id is not null").groupBy(F.col("product_id").alias("id")).agg(F.max("seq").alias("upto"))
        stored_stock = now.select("id", F.col("current_stock").cast("long").alias("_before"))
        write_batch(upto.join(last, "id", "left").join(stored_stock, "id").select(
            "id", F.coalesce("current_stock", "_before").alias("current_stock"), "upto"), f"{run}/stock", batch_id)

    return run_available(read_stream(spark, source, STOCK_REQUESTS), apply, f"{run}/progress")


def _alerts(spark: SparkSession, run: str, alerts: DataFrame, before: int | None = None) -> DataFrame:
    """The alert table after the batches ``before`` one, or after all."""
    written = standing(read_batches(spark, f"{run}/alerts", REORDER_ALERTS, before), read_batches(spark, f"{run}/restated", RESTATED, before), "product_id")
    first = alerts.select(*REORDER_ALERTS.fieldNames(), F.lit(-1).cast("long").alias("batch"))
    return latest(first.unionByName(written), ["id"]).select(*REORDER_ALERTS.fieldNames())


def ledger(spark: SparkSession, run: str) -> DataFrame:
    """Ledger rows of all accepted moves, as they stand now."""
    return standing(read_batches(spark, f"{run}/ledger", LEDGER), read_batches(spark, f"{run}/restated", RESTATED), "product_id").drop("batch")


def result(spark: SparkSession, run: str, alerts: DataFrame) -> DataFrame:
    decided = latest(read_batches(spark, f"{run}/decided", DECIDED), ["seq"])
    return monitored_products(StockBatch(None, None, None, _alerts(spark, run, alerts), None, decided))
