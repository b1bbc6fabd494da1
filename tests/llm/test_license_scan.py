"""License phrases against a search in plain Python, and merged diagonals."""

from __future__ import annotations

import random
import re

from llm.rows import ODD_TEXTS, SCHEMA, documents, made_up_texts
from tillpoint.llm.license_scan import LOWER, NOTICES, PHRASES, SHORT, UPPER, WORD, notice_words, scan_licenses

FOLD = str.maketrans(UPPER, LOWER)


def places(text: str | None):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i: i + len(phrase.split())] == phrase.split()]
    first = [i for i, _ in found]
    return len(words), len(found), min(first, default=None), max(first, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_equal_plain_search(spark):
    texts = [*ODD_TEXTS, *made_up_texts(10), "CC-BY, cc by; cc\nby. CC BY", "GNU General Public License general public license",
             "all rights reserved all rights all rights reserved", "K general public licence", "cc", "by cc"]
    docs = documents(spark, texts)
    got = sorted(str((r.id, (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels))) for r in scan_licenses(docs).collect())
    assert got == sorted(str((r.doc_id, places(r.text))) for r in docs.collect())


def test_altered_notice_is_one_span(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its associated"
              " documentation files (the Software), to deal in the Software without any restriction")
    docs = documents(spark, ["so it begins. " + notice, "permission is granted to any person", "Released under the MIT License."])
    got = {r.id: r for r in scan_licenses(docs).collect()}
    assert got[0].labels == "mit" and len(got[0].spans) == 1 and got[0].spans[0]["first"] == 3 and got[0].score > 0.6
    assert got[1].labels == "" and got[1].score == 0
    assert got[2].labels == "mit" and got[2].score == 1


def test_own_long_phrase_counts_only_whole(spark):
    docs = documents(spark, ["a b c d e", "a b c d x", "a b c d e a b c d e"])
    got = {r.id: (r.n_base, r.base_labels) for r in scan_licenses(docs, phrases={"a b c d e": "own"}).collect()}
    assert got[0] == (1, "own") and got[1] == (0, "") and got[2] == (2, "own")


def plain_labels(text: str | None, max_shift: int = 2, min_share: float = 0.6) -> str:
    """Labels found by holding every notice against every place of the text."""
    words = re.findall(WORD, (text or "").translate(FOLD))
    found = {label for phrase, label in PHRASES.items() for i in range(len(words)) if words[i: i + len(phrase.split())] == phrase.split()}
    for label, wording in NOTICES:
        notice = notice_words(wording)
        runs = {i: notice[i: i + 3] for i in range(len(notice) - 2)}
        hits = sorted((at - i, i, at) for i, run in runs.items() for at in range(len(words) - 2) if words[at: at + 3] == run)
        spans: list[list] = []
        for hit in hits:
            if not spans or hit[0] - spans[-1][-1][0] > max_shift:
                spans.append([])
            spans[-1].append(hit)
        for span in spans:
            matched = {i for _, i, _ in span}
            covered = {k for i in matched for k in (i, i + 1, i + 2)}
            numbers = {i for i, run in runs.items() if re.search("[0-9]", "".join(run))}
            length = max(at for *_, at in span) - min(at for *_, at in span)
            if len(covered) >= (min_share if len(notice) >= SHORT else 1) * len(notice) and numbers <= matched and length <= 2 * len(runs) + max_shift:
                found.add(label)
    return ",".join(sorted(found))


def test_labels_equal_plain_search(spark):
    r = random.Random(2)
    texts = [*ODD_TEXTS]
    for _, wording in NOTICES * 3:
        words = wording.split()
        for _ in range(r.randint(0, 3)):
            at = r.randrange(len(words))
            words[at: at + r.randint(0, 2)] = r.choice([["added"], [], ["2", "0"]])
        texts.append(f"{' '.join(made_up_texts(1, len(texts))[0].split()[:20])} {' '.join(words)} and more {r.choice(NOTICES)[1]}")
    docs = documents(spark, texts)
    got = sorted(str((r.id, r.labels)) for r in scan_licenses(docs).collect())
    assert got == sorted(str((r.doc_id, plain_labels(r.text))) for r in docs.collect())


def test_versions_are_told_apart(spark):
    cases = {
        "GNU General Public License version 2": "gpl,gpl-2.0", "GNU General Public License, version 3 or later": "gpl,gpl-3.0",
        "Creative Commons Attribution 3.0": "cc-by-3.0", "Apache License, Version 1.1": "apache-1.1", "under the Apache License, Version 2.0": "apache-2.0",
        "Apache License": "",
    }
    got = {r.id: r.labels for r in scan_licenses(documents(spark, list(cases))).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
