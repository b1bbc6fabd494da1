"""Manifests against one tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from llm.rows import ODD_TEXTS, SCHEMA, documents, made_up_texts
from tillpoint.llm import merkle_manifest as mm

FIELDS = ("doc_id", "source", "text")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encoded(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], proofs: list[list[str]], members: list[list[int]]) -> str:
    """The node above all ``nodes``; each leaf's proof grows by its siblings."""
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    proofs[leaf] += [nodes[k] for k in run if k != own]
        nodes, members = [sha("".join(nodes[k] for k in run)) for run in runs], [[m for k in run for m in members[k]] for run in runs]
    return nodes[0]


def one_tree(rows) -> list[tuple]:
    keyed = sorted(((r.source is not None, r.source or "", r.doc_id is not None, r.doc_id or 0, encoded(r.doc_id, r.source, r.text)), r) for r in rows)
    proofs, subroots, members = [[] for _ in keyed], [], []
    for tree in sorted({k[:2] for k, _ in keyed}):
        own = [i for i, (k, _) in enumerate(keyed) if k[:2] == tree]
        subroots.append(climb([keyed[i][0][4] for i in own], proofs, [[i] for i in own]))
        members.append(own)
    root = climb(subroots, proofs, members)
    top = {i: node for node, own in zip(subroots, members, strict=True) for i in own}
    return sorted((str(r.doc_id), k[4], top[i], root, "".join(proofs[i])) for i, (k, r) in enumerate(keyed))


@pytest.mark.parametrize("height", [1, 2, 4])
def test_equals_one_tree(spark, height):
    docs = documents(spark, [*ODD_TEXTS, *made_up_texts(190)])
    changed = docs.withColumn("now", mm.F.when(mm.F.col("doc_id") % 3 == 0, mm.F.upper("text")).otherwise(mm.F.col("text")))
    got = mm.merkle_manifest(changed, FIELDS, tree_column="source", received={"text": "now"}, height=height).collect()
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, r.siblings) for r in got) == one_tree(docs.collect())
    tampered = {r.doc_id for r in changed.where("not (text <=> now)").collect()}
    assert tampered and {r.id for r in got if not r.verified} == tampered
    assert all((r.folded_root == r.root) == r.verified for r in got)


@pytest.mark.parametrize("count", [1, 8, 9, 64, 65])
def test_sizes_of_a_single_tree(spark, count):
    docs = spark.range(count).selectExpr("id as doc_id", "'x' as source", "cast(id as string) as text")
    got = mm.merkle_manifest(docs, FIELDS, tree_column="source").collect()
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, r.siblings) for r in got) == one_tree(docs.collect())
    assert all(r.verified and r.subroot == r.root for r in got)


def test_empty_table(spark):
    assert mm.merkle_manifest(spark.createDataFrame([], SCHEMA), FIELDS, tree_column="source").count() == 0
