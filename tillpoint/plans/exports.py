"""Jobs that read or write whole tables: checked loading, request ingest,
the date-partitioned sales archive, the invoice JSON export and the
dashboard refresh.

Outputs go under ``tillpoint.output.dir`` (or the shared checkpoint folder
when that setting is absent). Every writer replaces what an earlier run of
the same job wrote, so reruns never duplicate rows.
"""

from __future__ import annotations

import hashlib
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.operators import listing as L
from tillpoint.operators import reports as R
from tillpoint.session import checkpoint_dir, output_dir
from tillpoint.sources import tables as TB
from tillpoint.sources.requests import cart_ingest as ingest_carts
from tillpoint.sources.schemas import SALE_HEADERS
from tillpoint.sources.sinks import JSON_TIMESTAMP, export_json, write_table
from tillpoint.sources.tables import read_table

DASHBOARD_AS_OF = datetime(2024, 11, 30, 12, 0, 0)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _target(spark: SparkSession, name: str, root: str) -> str:
    """A folder for the outputs made from the tables below ``root``, apart from those of other inputs."""
    return output_dir(spark, f"{name}/{hashlib.sha256(root.encode()).hexdigest()[:16]}")


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the twelve tables, each read with its declared schema."""
    return TB.load_tables(spark, root)


def cart_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed cart lines; unparsable bodies are written to a folder of their own."""
    lines, rejects = ingest_carts(_t(spark, root, "cart_requests"))
    rejects.write.mode("overwrite").parquet(_target(spark, "cart_ingest_rejects", root))
    return lines


def write_sales_archive(sales: DataFrame, target: str) -> None:
    """Write sale headers partitioned by ``created_date``. Dynamic partition
    overwrite replaces exactly the dates being written, so a rerun of the
    same input leaves the same rows and other dates stay untouched."""
    dated = sales.withColumn("created_date", F.to_date("created_at"))
    write_table(dated.hint("rebalance", "created_date").sortWithinPartitions("created_at", "id"), target, ["created_date"])


def read_sales_archive(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType(SALE_HEADERS.fields + [T.StructField("created_date", T.DateType())])
    return spark.read.schema(schema).parquet(target)


def archive_sales_by_date(spark: SparkSession, root: str) -> DataFrame:
    target = _target(spark, "sales_archive", root)
    write_sales_archive(_t(spark, root, "sale_headers"), target)
    return read_sales_archive(spark, target)


def write_invoices(invoices: DataFrame, target: str) -> None:
    """Invoices as JSON lines; NULL fields are written as explicit nulls."""
    export_json(invoices, target)


def invoice_export(spark: SparkSession, root: str) -> DataFrame:
    inv = L.invoices(_t(spark, root, "sale_headers"), _t(spark, root, "sale_items"), _t(spark, root, "products"),
                     _t(spark, root, "staff"))
    target = _target(spark, "invoices", root)
    write_invoices(inv, target)
    return spark.read.schema(inv.schema).option("timestampNTZFormat", JSON_TIMESTAMP).json(target)


def refresh_dashboard(sales: DataFrame, items: DataFrame, products: DataFrame, as_of: datetime, target_root: str) -> DataFrame:
    """Compute the KPI row and the three charts for ``as_of`` and write each
    under ``<target_root>/as_of=<instant>/<report>``; a rerun replaces that
    folder only. Returns ``report, row_count`` read back from what was written."""
    folder = f"{target_root.rstrip('/')}/as_of={as_of.strftime('%Y-%m-%dT%H-%M-%S')}"
    outputs = {
        "kpis": R.dashboard_kpis(sales, products, as_of),
        "revenue_chart": R.revenue_chart(sales, as_of),
        "category_value": R.category_stock_value(products),
        "top_products": R.top_products_chart(sales, items, products, as_of),
    }
    spark = sales.sparkSession
    for name, df in outputs.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")
    counts = [
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count")
        for name in outputs
    ]
    # The counts are kept apart from the written folder, which a later rerun replaces.
    checkpoint_dir(spark)
    return reduce(DataFrame.unionByName, counts).checkpoint(eager=True)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_dashboard(_t(spark, root, "sale_headers"), _t(spark, root, "sale_items"), _t(spark, root, "products"),
                             DASHBOARD_AS_OF, _target(spark, "dashboard", root))
