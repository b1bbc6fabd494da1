"""The toxicity network: gradients, held-out texts, and independence of batches."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from llm.rows import ODD_TEXTS, documents, made_up_texts
from tillpoint.llm import toxicity as t

#: Made-up stand-ins for insults.
RUDE = ["zorkface", "blimphead", "gruntwad", "snotfish"]


def labelled(count: int, seed: int):
    r, texts, labels = random.Random(seed), [], []
    for text in made_up_texts(count, seed):
        words = text.split(" ")
        labels.append(int(r.random() < 0.25))
        for _ in range(3 * labels[-1]):
            words.insert(r.randrange(len(words) + 1), r.choice(RUDE) + r.choice(["", ",", "!"]))
        texts.append(" ".join(words))
    return texts, labels


@pytest.fixture(scope="module")
def network():
    return t.train(*labelled(300, 1))


def test_gradients_equal_differences():
    r = np.random.default_rng(3)
    x, y = r.normal(size=(6, 5, 3)), np.array([0, 1, 1, 0, 1.0])
    w = {k: v.astype(np.float64) for k, v in t._fitted(x.astype(np.float32), y.astype(np.float32), 1).items()}

    def loss() -> float:
        states = np.zeros((6, 5, 2 * t.STATES))
        for side, order in (("f", range(6)), ("b", range(5, -1, -1))):
            h = np.zeros((5, t.STATES))
            for k in order:
                h = t._step(x[k] @ w[f"x{side}"] + w[f"c{side}"], h, w[f"u{side}"])[0]
                states[k, :, t.STATES * (side == "b"):][:, : t.STATES] = h
        logit = t._pooled(states, w)[2]
        return float(np.mean(np.log1p(np.exp(logit)) - y * logit))

    for name, g in t._gradients(x, y, w).items():
        at = tuple(0 for _ in w[name].shape)
        kept = w[name][at]
        w[name][at] = kept + 1e-4
        up = loss()
        w[name][at] = kept - 1e-4
        assert abs((up - loss()) / 2e-4 - g[at]) < 1e-3, name
        w[name][at] = kept


def test_held_out_texts(network):
    texts, labels = labelled(200, 2)
    found = t.score_texts(pa.array(texts), network) >= 0.3
    assert (found == np.array(labels, bool)).mean() > 0.95


def test_late_passage_of_a_long_text_counts(network):
    clean = " ".join(made_up_texts(60, 5))
    scores = t.score_texts(pa.array([clean, clean + " zorkface blimphead", clean + " x" * 40]), network)
    assert scores[1] > 0.5 > scores[0]


def test_rows_are_scored_alone(spark, network):
    docs = documents(spark, [*ODD_TEXTS, *labelled(20, 4)[0]])
    for row in t.toxicity(docs, network, keep=["doc_id", "text"]).collect():
        assert 0 <= row.score <= 1 and row.score == pytest.approx(t.score_texts(pa.array([row.text], pa.string()), network)[0], abs=1e-5)
    kept = t.drop_toxic_documents(docs, network)
    assert kept.schema == docs.schema and kept.exceptAll(docs).count() == 0
    assert t.toxicity(docs.where("false"), network).count() == 0


def test_without_labels():
    assert 0 <= t.score_texts(pa.array(["a text"]), t.train([], []))[0] < 0.3
