"""Quality from texts and sites, on made-up sites."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from llm.rows import made_up_texts
from tillpoint.llm.site_quality import classify_quality, site_posteriors, train_text_model

SCHEMA = "doc_id bigint, text string, source string, lang string, score string, host string"


@pytest.fixture(scope="module")
def judged(spark):
    """Every third text is junk, on host "junk" nearly all are; "new" has one."""
    texts = [t + " and some more words to read here" for t in made_up_texts(300, 8)]
    junk = lambda t: "*** ".join(t.split()) + "!!! ### $$$"
    rows = [(i, junk(t) if i % 3 == 0 or i % 5 == 0 and i % 10 else t, "junk" if i % 3 == 0 else f"good{i % 2}", None if i % 4 else "en", "s", "h")
            for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (300, texts[1], "junk", "en", "s", "h"), (301, junk(texts[1]), "new", "x", "s", "h"),
                                  (None, None, None, None, None, None), (302, "", "new", "x", "s", "h")], SCHEMA)
    labels = docs.where("doc_id < 200").select("doc_id", (~F.col("text").contains("***")).cast("int").alias("quality"))
    return docs, {r.id: r for r in classify_quality(docs, train_text_model(docs, labels)).collect()}


def test_every_row_has_a_verdict(judged):
    docs, got = judged
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got.values())


def test_held_out_texts(judged):
    docs, got = judged
    rows = docs.where("doc_id between 200 and 299").collect()
    assert sum(got[r.doc_id].kept == ("***" not in r.text) for r in rows) > 95


def test_sparse_sites_are_drawn_to_their_parents(judged):
    _, got = judged
    assert got[0].host_posterior < got[301].host_posterior < got[1].host_posterior
    assert got[300].score < got[300].own


def test_posteriors_equal_plain_arithmetic(spark):
    r = random.Random(4)
    rows = [(r.choice(["a", "b", "c", None]), r.choice(["x", "y", None]), round(r.random() ** r.choice([1, 3]), 3)) for _ in range(400)]
    rows += [("sparse", "x", 0.01), ("sparse", "x", 0.01)]
    got = {(x.host, x.path): (x.host_posterior, x.posterior) for x in site_posteriors(spark.createDataFrame(rows, "host string, path string, own double")).collect()}

    def shrunk(groups):
        """Means of groups (their parent's mean and their values) drawn to the parent's."""
        n = sum(len(v) for _, v in groups.values())
        over = lambda f: sum(len(v) * f(p, sum(v) / len(v)) for p, v in groups.values()) / n
        spread, chance = over(lambda p, m: (m - p) ** 2), over(lambda p, m: p * (1 - p) / 1) * len(groups) / n
        weight = max(20.0, over(lambda p, m: p * (1 - p)) / (spread - chance) - 1 if spread > chance else 1e6)
        return {k: (sum(v) + weight * p) / (len(v) + weight) for k, (p, v) in groups.items()}

    overall = sum(x[2] for x in rows) / len(rows)
    hosts = shrunk({h: (overall, [x[2] for x in rows if x[0] == h]) for h in {x[0] for x in rows}})
    paths = shrunk({k: (hosts[k[0]], [x[2] for x in rows if x[:2] == k]) for k in {x[:2] for x in rows}})
    assert got == {k: (pytest.approx(hosts[k[0]]), pytest.approx(v)) for k, v in paths.items()}


def test_empty_table(spark, judged):
    docs, _ = judged
    empty = docs.where("false")
    weights = train_text_model(empty, empty.select("doc_id", F.lit(1).alias("quality")))
    assert classify_quality(empty, weights).count() == 0
