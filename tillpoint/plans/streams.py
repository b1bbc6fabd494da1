"""Streaming jobs run over stored tables as if their rows arrived live.

Spark writes a table in its stored order to a source folder, first one half,
then the other; the job takes in each half and is stopped in between. What it
keeps current is returned at the end.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.functions.ordering import order_cuts
from tillpoint.session import output_dir
from tillpoint.sources.tables import read_table
from tillpoint.streaming import access, intake, lockouts, rate_limits, sales_totals, stock_monitor


def arriving(spark: SparkSession, root: str, names: list[str], start: Callable[..., StreamingQuery]) -> str:
    """Run ``start(*sources, run)`` twice on the same folders, each time with
    another half of the tables in their sources. Returns the run's folder."""
    run = output_dir(spark, f"streams/{uuid.uuid4().hex}")
    sources = [f"{run}/source-{name}" for name in names]
    tables = [read_table(spark, root, name).withColumn("_place", F.monotonically_increasing_id()) for name in names]
    middle = [(order_cuts(t, "_place", buckets=2) or [0])[0] for t in tables]
    for half in (False, True):
        for table, source, cut in zip(tables, sources, middle, strict=True):
            table.where((F.col("_place") > cut) == half).drop("_place").write.mode("append").parquet(source)
        query = start(*sources, run)
        query.awaitTermination()
        query.stop()
    return run


def rate_limit_stream(spark: SparkSession, root: str) -> DataFrame:
    """Requests per client address and window from the access log."""
    return rate_limits.result(spark, arriving(spark, root, ["access_log"], lambda source, run: rate_limits.start(spark, source, run)))


def access_decisions_stream(spark: SparkSession, root: str) -> DataFrame:
    """A decision on every request of the access log."""
    staff, grants = read_table(spark, root, "staff"), read_table(spark, root, "role_grants")
    return access.result(spark, arriving(spark, root, ["access_log"], lambda source, run: access.start(spark, source, run, staff, grants)))


def login_lockouts_stream(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every login attempt in the access log."""
    staff = read_table(spark, root, "staff")
    return lockouts.result(spark, arriving(spark, root, ["access_log"], lambda source, run: lockouts.start(spark, source, run, staff)))


def stock_monitor_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stock, rejections and alert of every product that stock requests moved."""
    products, alerts = read_table(spark, root, "products"), read_table(spark, root, "reorder_alerts")
    run = arriving(spark, root, ["stock_requests"], lambda source, run: stock_monitor.start(spark, source, run, products, alerts))
    return stock_monitor.result(spark, run, alerts)


def live_sales_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue of each day, refunded sales left out."""
    run = arriving(spark, root, ["sale_headers", "admin_requests"], lambda sales, refunds, run: sales_totals.start(spark, sales, refunds, run))
    return sales_totals.result(spark, run)


def request_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every checkout, stock and admin request, sorted into ready and quarantined."""
    taken = [intake.result(spark, arriving(spark, root, [t], lambda source, run, t=t: intake.start(spark, source, run, t)), t) for t in intake.RULES]
    return reduce(DataFrame.unionByName, taken)
