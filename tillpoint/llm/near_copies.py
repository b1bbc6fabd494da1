"""Near-duplicate texts: a Jaccard join on word n-grams with Bayesian pruning.

Equal texts are joined to one. Texts that agree in a band of MinHash values
become candidates: each with the first text of its bucket, and across the
groups that this leaves apart, so that a large group of copies costs links to
one text instead of all pairs. Candidates are compared a few MinHash values at
a time and dropped as soon as it is improbable that they reach the threshold.
What remains connected is verified exactly, n-gram by n-gram, in blocks of
bounded size. In a class of many blocks, texts that hardly differ from its most
linked one are near copies of each other by the triangle inequality, so that
only the others are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.components import connected_components
from tillpoint.llm.exact_copies import exact_copies
from tillpoint.llm.key_filter import build_filter, with_membership
from tillpoint.llm.storage import written
from tillpoint.llm.text import Words, buffers, mixed, read_words, slices, with_text_columns

THRESHOLD, WORDS = 0.8, 5
#: Bands of MinHash values. At a similarity of 0.8, fewer than 1 pair in 100,000 agrees in none.
BANDS, BAND_SIZE = 30, 5
#: MinHash values compared at a time, and the probability of a link below which a pair is dropped.
STEP, TOLERANCE = 15, 1e-6
#: Texts and n-grams in a block that is compared at once.
BLOCK_TEXTS, BLOCK_NGRAMS = 512, 1_000_000
#: Signatures that one call compares, bucket by bucket.
PACKED_TEXTS = 20_000

_SEEDS = np.random.default_rng(5).integers(1, 1 << 32, (2, BANDS * BAND_SIZE), dtype=np.uint32)


def ngrams(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the row of each, in row order;
    a shorter text is one run."""
    hashes = w.hashes
    grams, first = w.windows(hashes, size)
    rows, count = w.row_of[first], np.diff(w.rows)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = count[short] > k
            whole[has] = mixed(whole[has]) + hashes[w.rows[short[has]] + k]
        at = np.searchsorted(rows, short)
        grams, rows = np.insert(grams, at, mixed(whole)), np.insert(rows, at, short)
    return grams, rows


def sign_texts(column: pa.Array, size: int = WORDS) -> dict[str, pa.Array]:
    """MinHash signature (16 bits a value), band keys and number of n-grams of
    each text; texts without words have no bands."""
    data, edges = buffers(column)
    signatures, bands, counts = [], [], []
    for lo, hi in slices(edges):
        grams, rows = ngrams(read_words(data, edges[lo: hi + 1]), size)
        count = np.bincount(rows, minlength=hi - lo)
        full = np.flatnonzero(count)
        least = np.zeros((BANDS * BAND_SIZE, len(full)), np.uint32)
        if len(full):
            low, begins = (grams >> np.uint64(32)).astype(np.uint32), np.searchsorted(rows, full)
            for k, (factor, shift) in enumerate(_SEEDS.T):
                least[k] = np.minimum.reduceat(low * factor + shift, begins)
        keys = np.zeros((len(full), BANDS), np.uint64)
        for k in range(BAND_SIZE):
            keys = mixed(keys * np.uint64(31) + least[k::BAND_SIZE].T + np.arange(BANDS, dtype=np.uint64) * np.uint64(7919))
        counts.append(count)
        short = (least.T & 0xFFFF).astype("<u2")
        place = dict(zip(full.tolist(), range(len(full)), strict=True))
        signatures += [short[place[r]].tobytes() if r in place else None for r in range(hi - lo)]
        bands += [keys[place[r]].view(np.int64) if r in place else [] for r in range(hi - lo)]
    return {"signature": pa.array(signatures, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64())),
            "n_grams": np.concatenate(counts or [np.empty(0)]).astype(np.int64)}


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """For each number of compared values, the matches below which the
    probability of reaching ``threshold`` is under ``tolerance``, all
    similarities being equally likely beforehand."""
    x = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, BANDS * BAND_SIZE + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log1p(-x)
            weight = np.exp(log - log.max())
            if weight[x >= threshold].sum() >= tolerance * weight.sum():
                break
        out.append((n, m))
    return out


def _surviving(signatures: np.ndarray, others: np.ndarray, one: np.ndarray, two: np.ndarray,
               bounds: list[tuple[int, int]]) -> np.ndarray:
    """Which of the pairs (``one`` among ``signatures``, ``two`` among
    ``others``) Bayesian pruning leaves."""
    alive, matches = np.arange(len(one)), np.zeros(len(one), np.int64)
    for n, least in bounds:
        matches = matches + (signatures[one[alive], n - STEP: n] == others[two[alive], n - STEP: n]).sum(1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive


def _signature_array(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(len(column), -1)


def _likely(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` that Bayesian pruning leaves."""
    left = signatures.select(F.col("row").alias("a"), F.col("signature").alias("of_a"))
    right = signatures.select(F.col("row").alias("b"), F.col("signature").alias("of_b"))
    bounds = least_matches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                same = np.arange(batch.num_rows)
                alive = _surviving(_signature_array(batch.column(2)), _signature_array(batch.column(3)), same, same, bounds)
                yield batch.select(["a", "b"]).take(pa.array(alive))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(run, "a bigint, b bigint")


def _labels(one: np.ndarray, two: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The smallest of ``rows`` that each is connected to by the links ``one`` - ``two``."""
    label = rows.copy()
    while True:
        least = label.copy()
        np.minimum.at(least, one, label[two])
        np.minimum.at(least, two, label[one])
        if (least == label).all():
            return label
        label = least


def _meetings(rows: DataFrame) -> DataFrame:
    """``rows`` repeated so that each ``open`` one meets all others of its group
    in one block. Open rows are dealt over ``open_blocks`` blocks and all rows
    over ``blocks``; every pair of these is a block ``(low, high)``, in which a row
    stands for the open ones (``outer``), for all (``inner``) or for both."""
    deal = lambda blocks: F.pmod(F.xxhash64("row"), F.col(blocks).cast("long"))
    upto = lambda blocks: F.sequence(F.lit(0).cast("long"), F.col(blocks).cast("long") - 1)
    place = lambda low, high: F.struct(low.alias("low"), high.alias("high"))
    outer = F.when(F.col("open"), F.transform(upto("blocks"), lambda b: place(deal("open_blocks"), b)))
    inner = F.transform(upto("open_blocks"), lambda b: place(b, deal("blocks")))
    met = rows.withColumn("at", F.explode(F.when(F.col("open"), F.array_union(outer, inner)).otherwise(inner)))
    return met.withColumns({
        "outer": F.col("open") & (F.col("at.low") == deal("open_blocks")), "inner": F.col("at.high") == deal("blocks"),
        "low": F.col("at.low"), "high": F.col("at.high")}).drop("at", "blocks", "open_blocks")


def _likely_across(split: DataFrame, signatures: DataFrame) -> DataFrame:
    """Edges between texts of ``split(bucket, row, part, largest, n, n_open)`` that
    share a bucket but no part, and that pruning leaves linked."""
    bounds = least_matches()

    def compared(table: pa.Table) -> pa.Table:
        signed, (rows, place) = _signature_array(table["signature"]), np.unique(table["row"].to_numpy(), return_inverse=True)
        part, outer, inner = (table[c].to_numpy() for c in ("part", "outer", "inner"))
        unit = table["unit"].to_numpy()
        order = np.argsort(unit, kind="stable")
        edges = np.flatnonzero(np.diff(unit[order], prepend=unit[order[0]] - 1, append=unit[order[-1]] + 1))
        found: list[np.ndarray] = []
        waiting: list[np.ndarray] = []

        def prune() -> None:
            if waiting:
                one, two = np.concatenate(waiting, axis=1)
                alive = _surviving(signed, signed, one, two, bounds)
                found.append(place[np.stack([one[alive], two[alive]])])
                waiting.clear()

        for lo, hi in zip(edges, edges[1:], strict=False):
            here = order[lo:hi]
            left, right = here[outer[here]], here[inner[here]]
            pairs = np.stack([np.repeat(left, len(right)), np.tile(right, len(left))])
            waiting.append(pairs[:, part[pairs[0]] != part[pairs[1]]])
            if sum(p.shape[1] for p in waiting) > 1 << 18:
                prune()
        prune()
        one, two = np.concatenate(found, axis=1)
        label = _labels(one, two, rows)
        return pa.table({"a": label[label != rows], "b": rows[label != rows]})

    packs = 1 + split.count() // PACKED_TEXTS
    sized = split.select(
        "bucket", "row", "part", (F.col("part") != F.col("largest")).alias("open"),
        F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks"), F.ceil(F.col("n_open") / BLOCK_TEXTS).alias("open_blocks"))
    met = _meetings(sized).withColumn("unit", F.xxhash64("bucket", "low", "high")).select("unit", "row", "part", "outer", "inner")
    return met.join(signatures.select("row", "signature"), "row").groupBy(F.pmod("unit", F.lit(packs)).alias("pack")).applyInArrow(
        compared, "a bigint, b bigint")


def _candidates(texts: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect all texts which may be linked."""
    entries = texts.select("row", F.explode("bands").alias("bucket"))
    firsts = entries.groupBy("bucket").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket", "first")
    shared = written(entries.join(firsts, "bucket"), "buckets")
    to_first = shared.where("row <> first").select(F.col("first").alias("a"), F.col("row").alias("b")).distinct()
    likely = written(_likely(to_first, texts), "likely")
    groups = connected_components(likely)
    # Texts that share a bucket but no group yet: those outside the bucket's largest group meet all others in it.
    grouped = shared.join(groups, shared["row"] == groups["node"], "left").select("bucket", "row", F.coalesce("component", "row").alias("part"))
    parts = grouped.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(
        F.max_by("part", F.struct("n", "part")).alias("largest"), F.count(F.lit(1)).alias("parts"), F.sum("n").alias("n"),
        (F.sum("n") - F.max("n")).alias("n_open")).where("parts > 1")
    split = written(grouped.join(parts.select("bucket", "largest", "n", "n_open"), "bucket"), "split")
    return likely.union(_likely_across(split, texts))


def _gram_sets(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text of ``table`` and the row of each, sorted by n-gram."""
    column = table["text"].combine_chunks()
    data, edges = buffers(column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
    grams, rows = ngrams(read_words(data, edges), size)
    order = np.lexsort((rows, grams))
    grams, rows = grams[order], rows[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1]))
    return grams[new], rows[new]


def _marked(table: pa.Table, threshold: float, size: int) -> pa.Table:
    """Rows of a block with ``open``, false for texts so close to the pivot that
    any two of them are near copies."""
    grams, rows = _gram_sets(table, size)
    counts = np.bincount(rows, minlength=table.num_rows)
    pivot = int(np.flatnonzero(table["pivot"].to_numpy())[0])
    common = np.bincount(rows[np.isin(grams, grams[rows == pivot])], minlength=table.num_rows)
    apart = counts + counts[pivot] - 2 * common
    close = (1 + threshold) * apart <= (1 - threshold) * counts + 1e-9
    return table.select(["component", "row", "copies", "text", "blocks"]).append_column("open", pa.array(~close)).filter(table["home"])


def _linked(table: pa.Table, threshold: float, size: int) -> pa.Table:
    """Exact links between the outer and the inner texts of a block."""
    grams, rows = _gram_sets(table, size)
    n = table.num_rows
    counts = np.bincount(rows, minlength=n)
    begins = np.append(True, grams[1:] != grams[:-1])
    shared = np.bincount(np.cumsum(begins) - 1)[np.cumsum(begins) - 1] > 1
    rows, column_of = rows[shared], np.cumsum(begins[shared]) - 1
    common = np.zeros((n, n), np.float32)
    for lo in range(0, int(column_of[-1]) + 1 if len(rows) else 0, 4096):
        i, j = np.searchsorted(column_of, (lo, lo + 4096))
        held = np.zeros((n, 4096), np.float32)
        held[rows[i:j], column_of[i:j] - lo] = 1
        common += held @ held.T
    linked = common.astype(np.float64) * (1 + threshold) >= threshold * (counts[:, None] + counts[None, :]) - 1e-6
    is_open, outer, inner = (table[c].to_numpy() for c in ("open", "outer", "inner"))
    linked &= outer[:, None] & inner[None, :] & ~np.eye(n, dtype=bool)
    rows, copies = table["row"].to_numpy(), table["copies"].to_numpy()
    # Open texts count their links as outer ones; the others only have links to open texts here.
    links = linked @ copies + np.where(is_open, 0, copies @ linked)
    label = _labels(*np.nonzero(linked), rows)
    some = linked.any(1) | linked.any(0)
    return pa.table({"row": rows[some], "links": links[some], "label": label[some]})


def _verified(texts: DataFrame, rows: DataFrame, threshold: float, size: int, bits: int) -> DataFrame:
    """``row, links, label`` of texts with exact links. ``rows`` are all texts
    with their keys; only those of candidates are moved."""
    candidates = written(_candidates(texts), "candidates")
    groups = written(connected_components(candidates), "groups")
    members = groups.join(texts.select("row", "text_key", "copies", "n_grams"), F.col("node") == F.col("row"))
    ends = candidates.select(F.col("a").alias("row")).union(candidates.select("b")).groupBy("row").agg(F.count(F.lit(1)).alias("degree"))
    sizes = members.join(ends, "row").groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_grams") / BLOCK_NGRAMS)).alias("blocks"),
        F.max_by("row", F.struct("degree", -F.col("row"))).alias("center"))
    members = written(members.join(sizes, "component").select(
        "row", "text_key", F.xxhash64("text_key").alias("key"), "copies", "component", "blocks", (F.col("row") == F.col("center")).alias("pivot")), "members")

    def placed(wanted: DataFrame) -> DataFrame:
        found = with_membership(rows, "key", build_filter(wanted, "key", bits), "wanted", bits).where("wanted").groupBy("text_key").agg(
            F.first("text").alias("text"))
        return wanted.join(found, "text_key").select("component", "row", "copies", "text", "blocks", "pivot")

    link = lambda met: met.groupBy("component", "low", "high").applyInArrow(
        lambda table: _linked(table, threshold, size), "row bigint, links bigint, label bigint")
    met = _meetings(placed(members.where("blocks = 1")).drop("pivot").withColumns({"open": F.lit(True), "open_blocks": F.lit(1)}))
    wide = members.where("blocks > 1")
    if wide.isEmpty():
        return link(met)
    home = F.pmod(F.xxhash64("row"), F.col("blocks").cast("long"))
    everywhere = F.when(F.col("pivot"), F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)).otherwise(F.array(home))
    dealt = placed(wide).withColumn("block", F.explode(everywhere)).withColumn("home", F.col("block") == home)
    marked = written(dealt.groupBy("component", "block").applyInArrow(
        lambda table: _marked(table, threshold, size), "component bigint, row bigint, copies bigint, text string, blocks bigint, open boolean"), "marked")
    close = marked.groupBy("component").agg(
        F.count_if("open").alias("n_open"), F.count(F.lit(1)).alias("n"),
        F.sum(F.when(~F.col("open"), F.col("copies"))).alias("close_copies"), F.min(F.when(~F.col("open"), F.col("row"))).alias("close_row"))
    known = marked.join(close, "component")
    among = known.where("not open").select("row", (F.col("close_copies") - F.col("copies")).alias("links"), F.col("close_row").alias("label"))
    rest = known.where("n_open > 0").withColumn("open_blocks", F.ceil(F.col("blocks") * F.col("n_open") / F.col("n")))
    return link(met.unionByName(_meetings(rest.select("component", "row", "copies", "text", "blocks", "open", "open_blocks")))).union(among)


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD,
                filter_bits: int = 24) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``class_id`` (the smallest id among
    the documents connected to it by links) and ``n_links``, the number of other
    documents whose set of five-word runs has a Jaccard similarity of at least
    ``threshold`` with its own.

    Words are separated by white space; a text of fewer than five words is one
    run. Texts without words, NULL included, have no links and are classes of
    their own. Equal texts are links of each other. Ids may be NULL or repeated.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.md5(text).alias("text_key"))
    signed = written(with_text_columns(
        keyed, "text", [F.monotonically_increasing_id().alias("row"), "id", "text_key"],
        "signature binary, bands array<bigint>, n_grams bigint", sign_texts), "signatures")
    worded = signed.where("n_grams > 0")
    classes = written(worded.groupBy("text_key").agg(
        F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id")), "classes")
    texts = written(classes.join(worded.select("row", "signature", "bands", "n_grams"), "row"), "texts")
    rows = keyed.select("text", "text_key", F.xxhash64("text_key").alias("key"))
    verified = written(_verified(texts, rows, threshold, WORDS, filter_bits), "links")
    parts = connected_components(verified.select(F.col("row").alias("a"), F.col("label").alias("b")))
    links = verified.groupBy("row").agg(F.sum("links").alias("links"))
    labelled = written(
        classes.join(parts, F.col("row") == F.col("node"), "left").join(links, "row", "left")
        .select("text_key", "first_id", F.coalesce("component", "row").alias("part"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "labelled")
    smallest = written(labelled.groupBy("part").agg(F.min("first_id").alias("class_id")), "smallest")
    judged = written(labelled.join(smallest, "part").select("text_key", "class_id", "n_links"), "judged")
    return signed.where("n_grams > 0").select("id", "text_key").join(judged, "text_key").select("id", "class_id", "n_links").union(
        signed.where("n_grams = 0").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def keep_one_of_near_copies(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id", filter_bits: int = 24) -> DataFrame:
    """The rows of ``docs``, unchanged, that are alone or first in their class
    of near copies; equal texts count as copies. Of the texts without words, one
    of each kind stays."""
    alone = exact_copies(docs, id_column, text_column, carry=docs.columns).where("kept").select("doc")
    single = written(alone.withColumn("number", F.monotonically_increasing_id()), "single")
    judged = near_copies(single.select("number", F.col(f"doc.`{text_column}`").alias("text")), "number", "text", filter_bits=filter_bits)
    dropped = written(judged.where("id <> class_id").select(F.col("id").alias("number")), "dropped")
    marked = with_membership(single, "number", build_filter(dropped, "number", filter_bits), "doubtful", filter_bits)
    return marked.where("not doubtful").select("doc.*").union(
        marked.where("doubtful").join(dropped, "number", "left_anti").select("doc.*"))
