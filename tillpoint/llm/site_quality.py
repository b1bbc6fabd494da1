"""Document quality from the text and from the company it keeps.

A logistic model reads surface features of each text. Its evidence is averaged
by host and by path within the host; averages of sparse hosts are drawn to the
global one, and those of sparse paths to their host's, by beta priors fitted to
the data. A document's final score combines its own evidence with its path's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.quality_rules import measure_texts
from tillpoint.llm.storage import written
from tillpoint.llm.text import buffers, counted, read_words, slices, with_text_columns
from tillpoint.llm.toxicity import labelled_sample

FEATURES = ("size", "word_length", "symbols", "repeated_lines", "repeated_runs", "capitals", "marks", "echoes")
#: Labelled documents at most that the text model is fitted to.
TRAINING_TEXTS = 10_000
#: How strongly a path's average speaks for each of its documents, and the prior's least weight in documents.
SITE_WEIGHT, LEAST_PRIOR = 1.0, 20.0

_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?|", np.uint8))


def surface_features(column: pa.Array) -> dict[str, np.ndarray]:
    """Features of each text, mostly shares of its words: see FEATURES. Echoes
    are words equal to the one before."""
    m = measure_texts(column)
    data, edges = buffers(column)
    capitals, marks, echoes = [], [], []
    for lo, hi in slices(edges):
        w = read_words(data, edges[lo: hi + 1])
        between = lambda mask, at: np.diff(counted(mask)[at])
        capitals.append(between(_CAPITAL[w.text], w.edges))
        marks.append(between(_MARK[w.text], w.edges))
        h, row = w.hashes, w.row_of
        echoes.append(between(np.append(False, (h[1:] == h[:-1]) & (row[1:] == row[:-1]))[: len(h)], w.rows))
    words, chars = np.maximum(m["n_words"], 1), np.maximum(m["word_chars"], 1)
    whole = lambda parts: np.concatenate(parts or [np.empty(0)])
    values = (np.log1p(m["n_words"]) / 10, np.minimum(chars / words, 50) / 10, m["n_symbols"] / chars, m["n_dup_lines"] / words,
              m["n_repeat_words"] / words, whole(capitals) / chars, whole(marks) / chars, whole(echoes) / words)
    return {k: v.astype(np.float64) for k, v in zip(FEATURES, values, strict=True)}


def featured(docs: DataFrame, text_column: str, keep: list[Column]) -> DataFrame:
    return with_text_columns(docs, text_column, keep, ", ".join(f"{f} double" for f in FEATURES), surface_features)


def fit_text_model(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic weights, the constant last, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    w[-1] = 1.0
    for _ in range(30 if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = ridge * np.append(w[:-1], 0.01 * w[-1]) * 0.1
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * ridge * np.eye(len(w)), x.T @ (p - y) + pull)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train_text_model(docs: DataFrame, labels: DataFrame, text_column: str = "text", id_column: str = "doc_id",
                     label_column: str = "quality", limit: int = TRAINING_TEXTS) -> list[float]:
    sample = labelled_sample(docs.select(id_column, text_column), labels, limit, label_column, id_column)
    rows = sorted(map(tuple, featured(sample, text_column, [F.col("label")]).collect()))
    data = np.array(rows, float).reshape(len(rows), len(FEATURES) + 1)
    return fit_text_model(data[:, 1:], data[:, 0]).tolist()


def _prior_weight() -> Column:
    """Documents that the prior counts for: much if groups differ little from
    their parent's mean, little if they differ a lot (method of moments)."""
    spread = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("parent_mean"), 2)) / F.sum("n")
    chance = F.sum(F.col("parent_mean") * (1 - F.col("parent_mean"))) / F.sum("n")
    room = F.sum(F.col("n") * F.col("parent_mean") * (1 - F.col("parent_mean"))) / F.sum("n")
    return F.greatest(F.coalesce(F.when(spread > chance, room / (spread - chance) - 1), F.lit(1e6)), F.lit(LEAST_PRIOR))


def _shrunk(groups: DataFrame) -> DataFrame:
    """``posterior``: each group's mean drawn to ``parent_mean``."""
    prior = groups.agg(_prior_weight().alias("weight"))
    return groups.crossJoin(F.broadcast(prior)).withColumn(  # one row
        "posterior", (F.col("n") * F.col("mean") + F.col("weight") * F.col("parent_mean")) / (F.col("n") + F.col("weight")))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """``host, path, host_posterior, posterior, global_mean`` from documents with ``host, path, own``."""
    paths = written(scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("own").alias("total")), "paths")
    overall = paths.agg((F.sum("total") / F.sum("n")).alias("parent_mean"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).withColumn("mean", F.col("total") / F.col("n"))
    hosts = _shrunk(hosts.crossJoin(F.broadcast(overall))).select(  # one row
        F.col("host").alias("of_host"), F.col("posterior").alias("host_posterior"), F.col("parent_mean").alias("global_mean"))
    below = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host")
    return _shrunk(below.select("host", "path", "n", (F.col("total") / F.col("n")).alias("mean"), F.col("host_posterior").alias("parent_mean"),
                                "global_mean")).select("host", "path", F.col("parent_mean").alias("host_posterior"), "posterior", "global_mean")


def classify_quality(docs: DataFrame, weights: list[float], id_column: str = "doc_id", text_column: str = "text",
                     host_column: str = "source", path_column: str = "lang", min_score: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``own`` (probability of good quality
    from the text alone), ``host_posterior``, ``path_posterior``, ``score`` and
    ``kept`` (``score`` of at least ``min_score``).

    NULL texts are empty. NULL hosts and NULL paths are groups like any other.
    Ids may be NULL or repeated.
    """
    own = 1 / (1 + F.exp(-sum((F.lit(w) * F.col(f) for w, f in zip(weights, FEATURES, strict=False)), F.lit(weights[-1]))))
    keep = [F.col(id_column).alias("id"), F.col(host_column).cast("string").alias("host"), F.col(path_column).cast("string").alias("path")]
    scored = written(featured(docs, text_column, keep).select("id", "host", "path", own.alias("own")), "scored")
    # Groups are joined by text keys in which NULL has a place of its own.
    key = F.to_json(F.struct("host", "path"))
    sites = written(site_posteriors(scored).select(key.alias("site"), "host_posterior", "posterior", "global_mean"), "sites")
    odds = lambda p: F.log(F.greatest(p, F.lit(1e-6)) / F.greatest(1 - p, F.lit(1e-6)))
    total = odds(F.col("own")) + SITE_WEIGHT * (odds(F.col("posterior")) - odds(F.col("global_mean")))
    return (
        scored.withColumn("site", key).join(sites, "site")
        .select("id", "own", "host_posterior", F.col("posterior").alias("path_posterior"), (1 / (1 + F.exp(-total))).alias("score"))
        .withColumn("kept", F.col("score") >= min_score)
    )
