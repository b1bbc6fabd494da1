"""Raw request bodies into typed rows.

Checkout bodies are JSON text; parsing them into one row per cart line gives
later jobs plain columns to work on. Bodies that are not JSON objects go to a
rejects table with their raw text, instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillpoint.functions import json as J
from tillpoint.operators.validation import distinct_requests


def cart_ingest(carts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejects)``. Lines: one row per (seq, line) of every body that
    is a JSON object, ``line`` being the 1-based item position; a missing,
    non-array or empty item list gives one row with ``line`` and the item
    columns NULL. Header fields repeat on every line. Strings are kept as
    given; ids and quantities take whole JSON numbers only, money takes JSON
    numbers rounded half up to cents; any other value is NULL.
    Rejects: ``seq, body`` of bodies that are not JSON objects."""
    c = distinct_requests(carts).withColumn("_v", J.parse(F.col("body")))
    ok = J.is_object(F.col("_v"))
    rejects = c.where(~ok).select("seq", "body")
    v = F.col("_v")
    items = J.items(v)
    lines = c.where(ok).select(
        "seq", "_v",
        F.explode_outer(F.when(F.size(items) > 0, F.arrays_zip(F.sequence(F.lit(1), F.size(items)).alias("line"),
                                                               items.alias("item")))).alias("_li"),
    )
    it = F.col("_li.item")

    def s(k: str):
        return J.as_string(J.field(v, k))

    def money(x):
        return J.as_money(x)

    out = lines.select(
        "seq",
        F.col("_li.line").cast("int").alias("line"),
        J.as_whole(J.field(it, "productId")).alias("product_id"),
        J.as_whole(J.field(it, "quantity")).try_cast("int").alias("quantity"),
        money(J.field(it, "unitPrice")).alias("unit_price"),
        money(J.field(it, "totalPrice")).alias("total_price"),
        s("customerName").alias("customer_name"),
        s("customerEmail").alias("customer_email"),
        s("customerPhone").alias("customer_phone"),
        s("paymentMethod").alias("payment_method"),
        money(J.field(v, "subtotal")).alias("subtotal"),
        money(J.field(v, "tax")).alias("tax"),
        money(J.field(v, "discount")).alias("discount"),
        money(J.field(v, "totalAmount")).alias("total_amount"),
    )
    return out, rejects


def read_commands(spark, kind: str, path: str, stream: bool = False) -> DataFrame:
    """Read a request table (``cart``, ``stock`` or ``admin``) from Parquet or,
    if ``path`` ends with json or jsonl, from JSON lines with its declared schema,
    as a batch or as a file stream. JSON rows have a column ``unparsed``: the
    text of a line that can't be read, whose other columns are NULL."""
    from tillpoint.sources.schemas import SCHEMAS

    schema = SCHEMAS[f"{kind}_requests"]
    reader = spark.readStream if stream else spark.read
    if path.rstrip("/").endswith(("json", "jsonl")):
        return reader.schema(StructType([*schema.fields, StructField("unparsed", StringType())])).option("mode", "PERMISSIVE").option(
            "columnNameOfCorruptRecord", "unparsed").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)
    return reader.schema(schema).parquet(path)
