"""Quality rules per text and per host.

Each text is measured once. Failures of every rule are then counted by host,
each host's failure rate is drawn towards the rate of all hosts by a beta
prior fitted to them, and hosts whose rate stays too high lose all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.storage import written
from tillpoint.llm.text import buffers, counted, mixed, read_words, slices, with_text_columns

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
WINDOW = 8
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

#: Failures that are counted by host.
RULES = {
    "few_words": "n_words < 20",
    "repeats": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_words",
}
BASE_FAILED = f"({RULES['few_words']}) or ({RULES['repeats']})"


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def measure_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts for each text: words, code points in words, symbols, lines equal
    to an earlier one, and words in 8-word runs that occur more than once."""
    data, edges = buffers(column)
    parts = []
    for lo, hi in slices(edges):
        w = read_words(data, edges[lo: hi + 1])
        between = lambda total, at: total[at[1:]] - total[at[:-1]]
        chars = between(counted(w.solid & ((w.text & 0xC0) != 0x80)), w.edges)
        symbols = between(counted(_SYMBOL[w.text]), w.edges)
        # Lines end at a line feed or with their text.
        feeds = np.flatnonzero(w.text == 10)
        begins = np.unique(np.concatenate((feeds + 1, w.edges[:-1])))
        begins = begins[begins < len(w.text)]
        line_row = np.searchsorted(w.edges, begins, "right") - 1
        stops = np.minimum(np.append(feeds, len(w.text))[np.searchsorted(feeds, begins)], w.edges[line_row + 1])
        full = np.searchsorted(w.starts, stops) > np.searchsorted(w.starts, begins)
        begins, stops, line_row = begins[full], stops[full], line_row[full]
        line = mixed(w.hashed(begins, stops) + line_row.astype(np.uint64))
        _, first = np.unique(line, return_index=True)
        again = np.ones(len(line), bool)
        again[first] = False
        repeated = np.bincount(line_row[again], minlength=hi - lo)
        runs, at = w.windows(w.hashes, WINDOW)
        twice = at[_repeats(mixed(runs + w.row_of[at].astype(np.uint64)))]
        cover = np.zeros(len(w.starts) + 1, np.int64)
        np.add.at(cover, twice, 1)
        np.add.at(cover, twice + WINDOW, -1)
        covered = counted(np.cumsum(cover)[:-1] > 0)
        parts.append((np.diff(w.rows), chars, symbols, repeated, between(covered, w.rows)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return {k: np.concatenate([p[i] for p in parts] or [np.empty(0)]).astype(np.int64) for i, k in enumerate(names)}


def measured(docs: DataFrame, text_column: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """``keep`` (default: all columns but the text) with the measures of each
    text; NULL counts as empty."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text_column] if keep is None else keep
    return with_text_columns(docs, text_column, kept, MEASURES, measure_texts)


def host_verdicts(measures: DataFrame, host: str, max_rate: float = 0.5, min_prior: float = 10.0) -> DataFrame:
    """One row per host: its number of documents, each rule's failure rate
    after shrinking, and ``host_failed``.

    For each rule the beta prior has the mean of all documents and the spread
    between hosts beyond what chance explains (method of moments); ``min_prior``
    bounds its weight from below in documents. Documents without a host have no
    row here.
    """
    counts = measures.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()])
    mean = {name: F.sum(name) / F.sum("n") for name in RULES}
    overall = counts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("docs"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        *[m.alias(f"{name}_mean") for name, m in mean.items()],
        *[F.sum(F.col(name) * F.col(name) / F.col("n")).alias(f"{name}_squares") for name in RULES])
    priors = ["1 as one"]
    for name in RULES:
        m = f"{name}_mean"
        between = f"({name}_squares - docs * {m} * {m} - (hosts - 1) * {m} * (1 - {m}))"
        variance = f"({between} / nullif(docs - squares / docs, 0))"
        weight = f"if({variance} > 0, {m} * (1 - {m}) / {variance} - 1, 1e6)"
        priors.append(f"greatest(coalesce({weight}, 1e6), {min_prior}) as {name}_weight")
    prior = overall.selectExpr(*[f"{name}_mean" for name in RULES], *priors)
    rates = counts.crossJoin(F.broadcast(prior)).select(  # one row of priors
        host, F.col("n").alias("host_docs"),
        *[F.expr(f"({name} + {name}_mean * {name}_weight) / (n + {name}_weight)").alias(f"{name}_rate") for name in RULES])
    return rates.withColumn("host_failed", F.greatest(*[F.col(f"{name}_rate") for name in RULES]) > max_rate)


def judged_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
                     max_rate: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``host``, the measures,
    ``base_failed``, ``host_failed`` and ``kept``.

    A document is kept if it passes the base rules and its host is not
    rejected; without a host only the base rules count. Ids may be NULL or
    repeated; other columns are not read.
    """
    measures = written(measured(docs, text_column, [F.col(id_column).alias("id"), F.col(host_column).alias("host")]), "measures")
    verdicts = written(host_verdicts(measures, "host", max_rate).select("host", "host_failed"), "hosts")
    failed = F.expr(BASE_FAILED)
    # Documents without a host stay out of the join, where they would all meet in one task.
    hosted = measures.where("host is not null").join(verdicts, "host", "left")
    return (
        hosted.unionByName(measures.where("host is null"), allowMissingColumns=True)
        .withColumn("base_failed", failed)
        .withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
    )


def keep_good_documents(docs: DataFrame, text_column: str = "text", host_column: str = "source", max_rate: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, that the base rules and the verdict on
    their host keep. Texts are measured a second time rather than shuffled."""
    measures = written(measured(docs, text_column, [F.col(host_column).alias("host")]), "measures")
    # Written, so that the planner knows its size and leaves the texts where they are if it is small.
    bad = written(host_verdicts(measures, "host", max_rate).where("host_failed").select(F.col("host").alias("bad_host")), "hosts")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    passed = lambda rows: measured(rows, text_column, [whole, F.col(host_column).alias("host")]).where(f"not ({BASE_FAILED})")
    hosted = passed(docs.where(F.col(host_column).isNotNull())).join(bad, F.col("host") == F.col("bad_host"), "left_anti")
    return hosted.union(passed(docs.where(F.col(host_column).isNull()))).select("doc.*")
