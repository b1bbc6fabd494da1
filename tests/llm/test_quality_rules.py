"""Measures against plain Python, and verdicts on hosts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from llm.rows import ODD_TEXTS, SCHEMA, documents, made_up_texts
from tillpoint.llm.quality_rules import host_verdicts, judged_documents, keep_good_documents, measured

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain(text: str | None):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts(spark):
    made = made_up_texts(25)
    texts = [*ODD_TEXTS, *made, made[0] + made[1] + made[0], "a b c d e f g h i " * 3, "q " * 40, "*** | <b> $5 & 10%", "ab\n", "ab", "a b c d e f g h", "a b c d e f g h"]
    docs = documents(spark, texts)
    got = sorted(str((r[0], tuple(r[1:]))) for r in measured(docs, "text", ["doc_id"]).collect())
    assert got == sorted(str((r.doc_id, plain(r.text))) for r in docs.collect())


@pytest.fixture(scope="module")
def hosts(spark):
    """Host "bad" repeats itself in nine of ten texts, host "tiny" in its only one."""
    good, junk = made_up_texts(400, 3), "one two three four five six seven eight " * 9
    good = [g + " a few more words so that nobody could call this text too short to be of any use at all today" for g in good]
    rows = [(i, junk if i % 10 and i < 100 else good[i], "bad" if i < 100 else f"host{i % 6}", *[None] * 4) for i in range(400)]
    return spark.createDataFrame([*rows, (400, junk, "tiny", *[None] * 4), (401, good[1], None, *[None] * 4)], SCHEMA)


def test_bad_host_falls_and_sparse_host_does_not(spark, hosts):
    rates = {r.host: r for r in host_verdicts(measured(hosts, "text", [F.col("source").alias("host")]), "host").collect()}
    assert [h for h, r in rates.items() if r.host_failed] == ["bad"]
    assert 0 < rates["tiny"].repeats_rate < 1 and rates["host1"].repeats_rate < 0.1
    judged = {r.id: r for r in judged_documents(hosts).collect()}
    assert not judged[0].base_failed and not judged[0].kept
    assert judged[401].kept and judged[300].kept and not judged[400].kept


def test_verdicts_equal_plain_arithmetic(spark, hosts):
    """The prior of each rule from all hosts, by the method of moments, and its mean with each host's rate."""
    measures = measured(hosts, "text", [F.col("source").alias("host")]).where("host is not null").collect()
    got = {r.host: r for r in host_verdicts(spark.createDataFrame(measures), "host").collect()}
    sizes = Counter(r.host for r in measures)
    for name, failed in {"few_words": lambda r: r.n_words < 20, "repeats": lambda r: 100 * r.n_repeat_words > 30 * r.n_words}.items():
        bad, n = Counter(r.host for r in measures if failed(r)), len(measures)
        mean = sum(bad.values()) / n
        spread = sum(sizes[h] * (bad[h] / sizes[h] - mean) ** 2 for h in sizes) - (len(sizes) - 1) * mean * (1 - mean)
        variance = spread / (n - sum(k * k for k in sizes.values()) / n)
        weight = max(10.0, mean * (1 - mean) / variance - 1 if variance > 0 else 1e6)
        for h in sizes:
            assert got[h][f"{name}_rate"] == pytest.approx((bad[h] + mean * weight) / (sizes[h] + weight))


def test_kept_rows_are_unchanged(spark, hosts):
    kept = keep_good_documents(hosts)
    assert kept.schema == hosts.schema
    want = {r.id for r in judged_documents(hosts).collect() if r.kept}
    assert {r.doc_id for r in kept.collect()} == want
    assert kept.exceptAll(hosts).count() == 0


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert judged_documents(empty).count() == keep_good_documents(empty).count() == 0
