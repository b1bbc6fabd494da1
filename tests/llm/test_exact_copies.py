"""Exact copies against grouping in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from llm.rows import ODD_TEXTS, SCHEMA, documents, made_up_texts
from tillpoint.llm.exact_copies import exact_copies


def test_equals_grouping_by_text(spark):
    texts = [*ODD_TEXTS, *made_up_texts(30), *made_up_texts(10), *["copied text"] * 40, "copied texu"]
    docs = documents(spark, texts)
    got = exact_copies(docs, every_digest=True, carry=["source", "row"]).collect()
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    want = sorted(
        (str(i), max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids)
    assert sorted((str(r.id), r.keep_id, r.group_size, r.digest) for r in got) == want
    kept = [r.digest for r in got if r.kept]
    assert len(kept) == len(set(kept)) == len(groups)
    assert all(r.id == r.keep_id for r in got if r.kept)


def test_full_filter_changes_nothing(spark):
    docs = documents(spark, [*made_up_texts(60), *made_up_texts(20)])
    rows = lambda **kw: sorted((str(r.id), r.keep_id, r.group_size, r.kept) for r in exact_copies(docs, **kw).collect())
    assert rows(filter_bits=6) == rows()


def test_only_copies_are_shuffled(spark):
    texts = ["the same beginning " * 5 + f"{i:03}" for i in range(100)]

    def judged(texts: list[str]) -> tuple[list, str]:
        found = exact_copies(documents(spark, texts).where("doc_id is not null").dropDuplicates(["doc_id"]), carry=["text"])
        rows = found.collect()
        return rows, found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]

    rows, plan = judged(texts)
    assert len(rows) == 100 and all(r.kept and r.group_size == 1 and r.keep_id == r.id for r in rows)
    assert "hashpartitioning(digest" not in plan
    rows, plan = judged([*texts, texts[7]])
    assert [(r.id, r.keep_id, r.group_size) for r in rows if not r.kept] == [(7, 100, 2)] and len(rows) == 101
    assert {r.doc.text for r in rows} == set(texts)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
