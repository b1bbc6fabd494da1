"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_root)`` and returns a table; it is
written to the shared checkpoint folder and read again for the next stage. All
stages but the last return rows of ``documents`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.exact_copies import exact_copies
from tillpoint.llm.near_copies import keep_one_of_near_copies
from tillpoint.llm.packing import pack_documents
from tillpoint.llm.quality_rules import keep_good_documents
from tillpoint.llm.queries import table, tokenizer_file, toxicity_network
from tillpoint.llm.storage import written
from tillpoint.llm.toxicity import drop_toxic_documents


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below the toxicity limit."""
    return drop_toxic_documents(docs, toxicity_network(spark, root, docs))


def of_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules for texts and hosts."""
    return keep_good_documents(docs)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_copies(docs, carry=docs.columns).where("kept").select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near copies."""
    return keep_one_of_near_copies(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of 2048 for training."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json")).select(F.col("id").alias("doc_id"), "piece", "start", "length", "sequence_id", "offset", "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table below ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
