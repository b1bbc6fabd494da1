"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from llm.rows import ODD_TEXTS, SCHEMA, documents, made_up_texts
from tillpoint.llm import near_copies as nc


def sets(text: str | None) -> frozenset:
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    return frozenset(tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def all_pairs(rows):
    """Links and classes by comparing every row with every other."""
    grams = [sets(r.text) for r in rows]
    near = [[j for j, b in enumerate(grams) if j != i and a and b and 5 * len(a & b) >= 4 * len(a | b)] for i, a in enumerate(grams)]
    label = list(range(len(rows)))
    for _ in rows:
        for i, links in enumerate(near):
            label[i] = min([label[i], *(label[j] for j in links)])
    ids = {k: min((r.doc_id for r, x in zip(rows, label, strict=True) if x == k and r.doc_id is not None), default=None) for k in label}
    return sorted(str((r.doc_id, ids[x], len(links))) for r, x, links in zip(rows, label, near, strict=True))


def varied(seed: int, count: int = 60) -> list[str]:
    """Texts with copies that differ in some words, chains of them, and a shared passage."""
    r = random.Random(seed)
    texts = made_up_texts(count, seed)
    for k in range(count):
        words = texts[k].split(" ")
        for _ in range(r.randint(0, 4)):
            words[r.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    passage = " ".join(made_up_texts(1, 99)[0].split()[:60])
    return [*texts, *(passage + " " + " ".join(t.split()[: 3 * i]) for i, t in enumerate(texts[:20])), texts[0], texts[0]]


@pytest.mark.parametrize("blocks", [(512, 1_000_000, 20_000), (3, 500, 2)])
def test_equals_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(nc, "BLOCK_TEXTS", blocks[0])
    monkeypatch.setattr(nc, "BLOCK_NGRAMS", blocks[1])
    monkeypatch.setattr(nc, "PACKED_TEXTS", blocks[2])
    docs = documents(spark, [*ODD_TEXTS, *varied(4)])
    assert sorted(str((r.id, r.class_id, r.n_links)) for r in nc.near_copies(docs).collect()) == all_pairs(docs.collect())


def test_pruning_bounds():
    bounds = nc.least_matches()
    assert bounds[-1][0] == 150 and all(0 < m < 0.8 * n for n, m in bounds) and bounds[-1][1] > 80


def test_one_of_each_class_stays(spark):
    docs = documents(spark, varied(6))
    kept = nc.keep_one_of_near_copies(docs)
    assert kept.schema == docs.schema and kept.exceptAll(docs).count() == 0
    classes = {r.class_id for r in nc.near_copies(docs.where("doc_id is not null")).collect()}
    rows = kept.where("doc_id is not null").collect()
    assert len(rows) == len(classes) and max(Counter(r.text for r in rows).values()) == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nc.near_copies(empty).count() == nc.keep_one_of_near_copies(empty).count() == 0


def test_large_class_with_odd_texts(spark, monkeypatch):
    """Most texts of the class differ from each other in a word or two; some are at its edge."""
    monkeypatch.setattr(nc, "BLOCK_TEXTS", 16)
    r, base = random.Random(3), [f"w{i}" for i in range(200)]
    texts = []
    for k in range(150):
        words = list(base)
        for _ in range(r.choice([1, 1, 1, 2, 3, 5, 6])):
            words[r.randrange(200)] = f"x{r.randrange(40)}"
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    assert sorted(str((r.id, r.class_id, r.n_links)) for r in nc.near_copies(docs).collect()) == all_pairs(docs.collect())
