"""Token ids against the tokenizer, and sequences that lose nothing."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from llm.rows import ODD_TEXTS, SCHEMA, documents, made_up_texts
from tillpoint.llm.packing import TokenIds, best_two_fit, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_tokenizer():
    with open(PATH, encoding="utf-8") as f:
        ours = TokenIds(f.read(), limit=50)
    library = Tokenizer.from_file(PATH)
    for text in [*ODD_TEXTS, *made_up_texts(20), "It's 2024's BEST—naïve ﬁ ½ Ⅷ ǅ ' x 'S they'LL"]:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text or ""), "<u4").tolist() == want, text


def test_other_vocabularies_are_left_to_the_library():
    library = Tokenizer.from_file(PATH)
    library.normalizer = None
    ours = TokenIds(library.to_str())
    assert not ours.by_words
    assert np.frombuffer(ours.encode("Some Words HERE"), "<u4").tolist() == library.encode("Some Words HERE", add_special_tokens=False).ids


def test_pieces_restore_documents(spark):
    texts = [*ODD_TEXTS, *made_up_texts(40), " ".join(made_up_texts(9, 5))]
    docs = documents(spark, texts).coalesce(1)
    library = Tokenizer.from_file(PATH)
    rows = pack_documents(docs, PATH, capacity=64, pieces_at_once=50).collect()
    found, places = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.id].append((r.start, r.piece, np.frombuffer(r.ids, "<u4").tolist()))
        places[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for r in docs.dropDuplicates().collect():
        pieces = sorted(found[r.doc_id])
        pieces = pieces[::2] if pieces[0] == pieces[-1 if len(pieces) == 1 else 1] and len(pieces) > 1 else pieces  # the row that is there twice
        want = [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
        assert [i for _, _, ids in pieces for i in ids] == want
        assert [(s, k) for s, k, _ in pieces] == [(64 * k, k) for k in range(-(-len(want) // 64))]
    for inside in places.values():
        at = 0
        for offset, length in sorted(inside):
            assert offset == at
            at += length
        assert at <= 64


def test_few_sequences():
    r = random.Random(2)
    lengths = [min(2048, int(r.expovariate(1 / 500)) + 1) for _ in range(5000)]
    bins = best_two_fit(lengths, 2048)
    assert sorted(i for b in bins for i in b) == list(range(5000))
    assert max(sum(lengths[i] for i in b) for b in bins) <= 2048
    assert len(bins) <= 1.002 * -(-sum(lengths) // 2048) + 1


def test_two_pieces_replace_the_shortest():
    bins = best_two_fit([6, 3, 2, 2], 10)
    assert sorted(sorted(b) for b in bins) == [[0, 2, 3], [1]]


def test_tables_sorted_by_length_fill_sequences(spark):
    texts = ["the " * 10] * 300 + ["the " * 4] * 300
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string").coalesce(4)
    rows = pack_documents(docs, PATH, capacity=18).select("length", "sequence_id").collect()
    together = len(best_two_fit([r.length for r in rows], 18))
    assert len({r.sequence_id for r in rows}) <= 1.1 * together


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), PATH).count() == 0
