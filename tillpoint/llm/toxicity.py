"""Toxicity scores from a small recurrent network trained in numpy.

A word's inputs are how much the word itself and its letter triples lean to
toxic texts in the training sample. A gated recurrent network reads windows of
words in both directions, attention pools its states, and a text scores as its
worst window. Windows overlap by half, so that every passage lies well inside
one of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.text import Words, buffers, read_words, slices, with_text_columns

WINDOW, STRIDE, STATES = 32, 16, 8
TRIPLES = 1 << 18
#: Texts at most in the training sample, and bytes at most of each.
TRAINING_TEXTS, TRAINING_BYTES = 3000, 100_000
#: Documents that a word's or letter triple's leaning is drawn to the average by.
PRIOR_TEXTS = 10.0
#: Weight decay, as if so many texts spoke for weights of zero.
DECAY_TEXTS = 4.0

#: Words are read in lower case, with ASCII punctuation as white space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32


@dataclass
class Network:
    """Leanings of words and letter triples, and the network's weights."""

    words: np.ndarray
    leanings: np.ndarray
    triples: np.ndarray
    weights: dict[str, np.ndarray]


def _read(column: pa.Array):
    """Words of each slice of the texts, folded."""
    data, edges = buffers(column)
    for lo, hi in slices(edges):
        part = edges[lo: hi + 1]
        yield read_words(_FOLD[data[part[0]: part[-1]]], part - part[0])


def _triples_of(w: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter triples around every byte of the chosen words, and where each
    word's begin; the text's edges count as spaces."""
    before, after = np.append(np.uint8(32), w.text[:-1]), np.append(w.text[1:], np.uint8(32))
    inner = w.edges[(w.edges > 0) & (w.edges < len(w.text))]
    before[inner], after[inner - 1] = 32, 32
    size = w.ends[which] - w.starts[which]
    begins = np.cumsum(size) - size
    at = np.arange(size.sum()) - np.repeat(begins - w.starts[which], size)
    code = before[at].astype(np.uint64) << np.uint64(16) | w.text[at].astype(np.uint64) << np.uint64(8) | after[at].astype(np.uint64)
    return (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64), begins


def _lean(toxic: np.ndarray, total: np.ndarray, share: float) -> np.ndarray:
    """Log odds of a toxic text given a word, less those of any text."""
    odds = (toxic + PRIOR_TEXTS * share) / (total - toxic + PRIOR_TEXTS * (1 - share))
    return (np.log(odds) - np.log(share / (1 - share))).astype(np.float32)


def _windows(count: int) -> np.ndarray:
    return np.arange(0, max(1, count - STRIDE), STRIDE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _step(x: np.ndarray, h: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the recurrence from projected inputs ``x``."""
    own = h @ u
    gates = _sigmoid(x[:, : 2 * STATES] + own[:, : 2 * STATES])
    reset, keep = gates[:, :STATES], gates[:, STATES:]
    new = np.tanh(x[:, 2 * STATES:] + reset * own[:, 2 * STATES:])
    return new + keep * (h - new), reset, keep, new, own[:, 2 * STATES:]


def _pooled(states: np.ndarray, weights: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over the states (steps, windows, both directions), and logits."""
    pull = states @ weights["attention"]
    pull = np.exp(pull - pull.max(0))
    pull /= pull.sum(0)
    pool = np.einsum("lb,lbh->bh", pull, states)
    return pull, pool, pool @ weights["out"] + weights["bias"][0]


def _gradients(x: np.ndarray, y: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the log loss over windows ``x`` (steps, windows, inputs)."""
    steps, count, _ = x.shape
    states, trace = np.zeros((steps, count, 2 * STATES), np.float32), {}
    for side, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
        h = np.zeros((count, STATES), np.float32)
        projected = x @ w[f"x{side}"] + w[f"c{side}"]
        for t in order:
            new, *rest = _step(projected[t], h, w[f"u{side}"])
            trace[side, t] = (h, *rest)
            h = new
            states[t, :, STATES * (side == "b"):][:, :STATES] = h
    pull, pool, logit = _pooled(states, w)
    error = ((_sigmoid(logit) - y) / count).astype(np.float32)
    g = {"out": pool.T @ error, "bias": np.array([error.sum()])}
    to_pool = error[:, None] * w["out"]
    to_pull = np.einsum("lbh,bh->lb", states, to_pool)
    to_pull = pull * (to_pull - (pull * to_pull).sum(0))
    g["attention"] = np.einsum("lb,lbh->h", to_pull, states)
    to_states = pull[:, :, None] * to_pool + to_pull[:, :, None] * w["attention"]
    for side, order in (("f", range(steps - 1, -1, -1)), ("b", range(steps))):
        u, carry = w[f"u{side}"], np.zeros((count, STATES), np.float32)
        to_u, to_x = np.zeros_like(u), np.zeros((steps, count, 3 * STATES), np.float32)
        for t in order:
            h, reset, keep, new, own = trace[side, t]
            d = carry + to_states[t, :, STATES * (side == "b"):][:, :STATES]
            d_new = d * (1 - keep) * (1 - new * new)
            d_reset, d_keep = d_new * own * reset * (1 - reset), d * (h - new) * keep * (1 - keep)
            to_x[t] = np.concatenate((d_reset, d_keep, d_new), 1)
            to_own = np.concatenate((d_reset, d_keep, d_new * reset), 1)
            to_u += h.T @ to_own
            carry = d * keep + to_own @ u.T
        g[f"u{side}"], g[f"c{side}"] = to_u, to_x.sum((0, 1))
        g[f"x{side}"] = np.einsum("lbi,lbo->io", x, to_x)
    return g


def _fitted(x: np.ndarray, y: np.ndarray, rounds: int, rate: float = 0.03) -> dict[str, np.ndarray]:
    """Weights after ``rounds`` steps of Adam over all windows."""
    r = np.random.default_rng(11)
    shapes = {"xf": (3, 3 * STATES), "xb": (3, 3 * STATES), "uf": (STATES, 3 * STATES), "ub": (STATES, 3 * STATES), "cf": 3 * STATES,
              "cb": 3 * STATES, "attention": 2 * STATES, "out": 2 * STATES}
    w = {k: r.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()} | {"bias": np.array([-2], np.float32)}
    mean, spread = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    for n in range(1, rounds + 1):
        for k, g in _gradients(x, y, w).items():
            g = g + (DECAY_TEXTS / len(y) * w[k] if k != "bias" else 0)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g * g
            w[k] = (w[k] - rate * (mean[k] / (1 - 0.9**n)) / (np.sqrt(spread[k] / (1 - 0.99**n)) + 1e-7)).astype(np.float32)
    return w


def train(texts: list[str | None], toxic: list[int], rounds: int = 80) -> Network:
    """A network from labelled texts. In training, a text's words lean as the
    other texts say, so that the network learns to trust what carries over."""
    y = np.array(toxic, np.float32)
    share = float(np.clip(y.mean() if len(y) else 0, 0.01, 0.99))
    words, triples, sides = [], [], []
    for text in texts:
        w = next(_read(pa.array([text or ""])))
        hashes, first, inverse = np.unique(w.hashes, return_index=True, return_inverse=True)
        words.append(hashes)
        triples.append(_triples_of(w, first))
        sides.append(inverse)
    known, place = np.unique(np.concatenate([*words, np.empty(0, np.uint64)]), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), [len(h) for h in words])
    total, bad = np.bincount(place, minlength=len(known)), np.bincount(place, y[owner], minlength=len(known))
    triple_total, triple_bad = np.zeros(TRIPLES), np.zeros(TRIPLES)
    for (codes, _), label in zip(triples, y, strict=True):
        seen = np.unique(codes)
        triple_total[seen] += 1
        triple_bad[seen] += label
    inputs, labels, at = [], [], 0
    for hashes, (codes, begins), inverse, label in zip(words, triples, sides, y, strict=True):
        own = place[at: at + len(hashes)]
        at += len(hashes)
        features = _features(_lean(bad[own] - label, total[own] - 1, share),
                             _lean(triple_bad[codes] - label, triple_total[codes] - 1, share), begins)
        padded = np.zeros((len(inverse) + WINDOW, 3), np.float32)
        padded[: len(inverse)] = features[inverse]
        starts = _windows(len(inverse))
        worst = max(starts, key=lambda s: padded[s: s + WINDOW, 0].max() + padded[s: s + WINDOW, 1].max())
        inputs.append(padded[worst: worst + WINDOW])
        labels.append(label)
    x = np.stack(inputs, 1) if inputs else np.zeros((WINDOW, 1, 3), np.float32)
    weights = _fitted(x, np.array(labels or [0], np.float32), rounds)
    lean = _lean(bad, total, share)
    told = np.abs(lean) > 0.3
    return Network(known[told], lean[told], _lean(triple_bad, triple_total, share), weights)


def _features(words: np.ndarray, triples: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Inputs of each word: its leaning, and the largest and mean leaning of its letter triples."""
    if not len(begins):
        return np.zeros((0, 3), np.float32)
    size = np.diff(np.append(begins, len(triples)))
    return np.stack((words, np.maximum.reduceat(triples, begins), np.add.reduceat(triples, begins) / size), 1).astype(np.float32)


def score_texts(column: pa.Array, network: Network) -> np.ndarray:
    """The highest window probability of each text."""
    scores, w = [np.empty(0)], network.weights
    for read in _read(column):
        hashes, first, inverse = np.unique(read.hashes, return_index=True, return_inverse=True)
        lean = np.zeros(len(hashes), np.float32)
        if len(network.words):
            at = np.minimum(np.searchsorted(network.words, hashes), len(network.words) - 1)
            lean = np.where(network.words[at] == hashes, network.leanings[at], 0)
        codes, begins = _triples_of(read, first)
        features = np.concatenate((_features(lean, network.triples[codes], begins), np.zeros((1, 3), np.float32)))  # the last one fills up
        counts = np.diff(read.rows)
        number = np.maximum(1, -(-(counts - STRIDE) // STRIDE))
        text = np.repeat(np.arange(len(counts)), number)
        start = read.rows[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number))
        logits = np.empty(len(text), np.float32)
        inverse = np.append(inverse, len(hashes))
        for lo in range(0, len(text), 4096):
            begin, end = start[lo: lo + 4096], read.rows[text[lo: lo + 4096] + 1]
            states = np.zeros((WINDOW, len(begin), 2 * STATES), np.float32)
            words = [inverse[np.where(begin + t < end, begin + t, len(inverse) - 1)] for t in range(WINDOW)]
            for side, order in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
                projected, h = features @ w[f"x{side}"] + w[f"c{side}"], np.zeros((len(begin), STATES), np.float32)
                for t in order:
                    h = _step(projected[words[t]], h, w[f"u{side}"])[0]
                    states[t, :, STATES * (side == "b"):][:, :STATES] = h
            logits[lo: lo + 4096] = _pooled(states, w)[2]
        scores.append(_sigmoid(np.maximum.reduceat(logits, np.cumsum(number) - number)).astype(np.float64))
    return np.concatenate(scores)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int, label: str, id_column: str = "doc_id") -> DataFrame:
    """Up to ``limit`` rows of ``docs`` with their label, the same ones each time."""
    chosen = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("labelled_id"), F.col(label).cast("int").alias("label")
    ).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(limit)
    return docs.join(F.broadcast(chosen), F.col(id_column) == F.col("labelled_id"))  # ``limit`` rows at most


def train_network(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "toxic") -> Network:
    """A network from at most ``limit`` labelled documents; texts of more than
    ``TRAINING_BYTES`` aren't learned from."""
    short = docs.where(F.coalesce(F.octet_length(text_column), F.lit(0)) <= TRAINING_BYTES)
    rows = labelled_sample(short, labels, limit, label_column, id_column).select(F.col(text_column).alias("text"), "label").collect()
    rows.sort(key=lambda r: (r.text or "", r.label))
    return train([r.text for r in rows], [r.label for r in rows])


def toxicity(docs: DataFrame, network: Network, text_column: str = "text", keep: list[Column | str] | None = None) -> DataFrame:
    """``keep`` (default: the id) with ``score``, from 0 to 1. Every text is
    scored whole; NULL and empty texts score as neutral words do."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return with_text_columns(docs, text_column, ["doc_id"] if keep is None else keep, "score double",
                             lambda column: {"score": score_texts(column, shared.value)})


def drop_toxic_documents(docs: DataFrame, network: Network, text_column: str = "text", limit: float = 0.3) -> DataFrame:
    """The rows of ``docs``, unchanged, that score below ``limit``."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return toxicity(docs, network, text_column, [whole]).where(F.col("score") < limit).select("doc.*")
