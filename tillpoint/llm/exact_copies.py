"""Exact duplicate texts by progressive refinement.

Rows are first grouped by length, the rows left over by a hash of their
beginning, and only what still collides is hashed in full. Repeated keys,
those hashes included, travel as a broadcast filter of bounded size, so texts
are not shuffled to find out that they are alone. Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.key_filter import build_filter, fitting_bits, with_membership
from tillpoint.llm.storage import written

#: Rows of a group of copies are spread over so many keys when they meet the group's verdict.
SALTS = 16


def _flagged(rows: DataFrame, counted: DataFrame, key: str, flag: str, bits: int | None) -> DataFrame:
    """``rows`` with ``flag``, true where another row of ``counted`` may share their ``key``."""
    repeated = written(counted.groupBy(key).count().where("count > 1").select(key), "repeated")
    bits = bits or fitting_bits(repeated.count())
    return with_membership(rows, key, build_filter(repeated, key, bits), flag, bits)


def exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
    every_digest: bool = False,
    prefix_chars: int = 64,
    filter_bits: int | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept``, ``digest`` and ``doc``, a struct of the
    columns named in ``carry``.

    Texts are equal when they are identical; NULL counts as empty. The row with
    the largest id stays; a NULL id loses to any other, and of rows that repeat
    both text and id exactly one stays. ``digest`` is the SHA-256 of the text,
    filled for texts that were hashed in full, or for all with
    ``every_digest``. Other columns may have any names. An empty table gives an
    empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.struct(*[F.col(f"`{c}`") for c in carry] or [F.lit(None).alias("none")]).alias("doc"),
        text.alias("text"),
        F.octet_length(text).cast("long").alias("length"),
    )
    by_length = _flagged(rows, rows, "length", "length_repeats", filter_bits)
    prefixed = by_length.withColumn("prefix", F.xxhash64("length", F.substring("text", 1, prefix_chars)))
    marked = _flagged(prefixed, prefixed.where("length_repeats"), "prefix", "prefix_repeats", filter_bits)
    digest = F.sha2(F.col("text"), 256)
    alone = lambda rows, digest: rows.select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), digest.alias("digest"), "doc")
    settled = alone(marked.where("not (length_repeats and prefix_repeats)"), digest if every_digest else F.lit(None).cast("string"))
    # Written, so that row numbers stay as they are when a lost task reads its files again.
    hashed = written(marked.where("length_repeats and prefix_repeats").select(
        F.monotonically_increasing_id().alias("row"), "id", "doc", digest.alias("digest")), "copies")
    hashed = hashed.withColumn("mark", F.xxhash64("digest"))
    hashed = _flagged(hashed, hashed, "mark", "digest_repeats", filter_bits)
    copies = hashed.where("digest_repeats").withColumn("salt", F.pmod("row", F.lit(SALTS)))
    groups = (
        copies.groupBy("digest")
        .agg(F.max(F.struct("id", "row")).alias("best"), F.count(F.lit(1)).alias("group_size"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    )
    judged = copies.join(groups, ["digest", "salt"]).select(
        "id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "digest", "doc")
    return settled.unionByName(alone(hashed.where("not digest_repeats"), F.col("digest"))).unionByName(judged)
