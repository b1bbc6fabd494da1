"""Ready-made corpus jobs over the tables ``documents``, ``pages`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.exact_copies import exact_copies
from tillpoint.llm.license_scan import scan_licenses
from tillpoint.llm.main_text import extract_main_text
from tillpoint.llm.near_copies import near_copies
from tillpoint.llm.packing import pack_documents
from tillpoint.llm.piece_viterbi import decode_pieces, encode_pieces
from tillpoint.llm.quality_rules import judged_documents
from tillpoint.llm.site_quality import classify_quality, train_text_model
from tillpoint.llm.storage import shared_path
from tillpoint.llm.toxicity import Network, toxicity, train_network
from tillpoint.llm.url_rules import judge_urls
from tillpoint.llm.warc import PAGE_URN, read_archives, write_archives


#: Rules for the URLs of pages: host, beginning of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records and return the catalogue read back."""
    path = shared_path(spark, "archives")
    write_archives(table(spark, root, "pages"), path)
    page = lambda c: F.when(F.col(c) != PAGE_URN, F.substring(c, len(PAGE_URN) + 1, 20)).cast("long")
    return read_archives(spark, path, with_payload=False).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judged_documents(table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_failed")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return pack_documents(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again to prove them."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(table(spark, root, "documents"), model, keep=("doc_id", "text"))
    return decode_pieces(encoded, model).select(
        "doc_id", "ids", F.size("ids").alias("n_ids"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies(table(spark, root, "documents"), every_digest=True).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its class of near copies and its number of links."""
    return near_copies(table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, from whose labels nothing is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_network(spark: SparkSession, root: str, docs: DataFrame) -> Network:
    """A network from the labels that are not held out."""
    return train_network(docs, table(spark, root, "labels").where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is."""
    docs = table(spark, root, "documents")
    return toxicity(docs, toxicity_network(spark, root, docs)).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its text, host and language section."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    weights = train_text_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return classify_quality(docs, weights).withColumnRenamed("id", "doc_id")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of each page is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, root, "pages"), rules).withColumnRenamed("id", "page_id")
