"""Segmentation against a plain search and against the library, and round trips."""

from __future__ import annotations

import os
import struct

import numpy as np
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from llm.rows import ODD_TEXTS, SCHEMA, documents, made_up_texts
from tillpoint.llm.piece_viterbi import Pieces, decode_pieces, encode_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def unigram_model(scores: dict[str, float]) -> bytes:
    """A small made-up unigram model in SentencePiece's file format."""
    part = lambda field, kind, value: bytes([field << 3 | kind]) + value
    data = lambda field, value: part(field, 2, bytes([len(value)]) + value)
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((p, s, 1) for p, s in scores.items())]
    out = b"".join(data(1, data(1, p.encode()) + part(2, 5, struct.pack("<f", s)) + part(3, 0, bytes([k]))) for p, s, k in pieces)
    normal = data(1, b"identity") + part(3, 0, b"\x01") + part(4, 0, b"\x00") + part(5, 0, b"\x01")
    return out + data(2, part(3, 0, b"\x01")) + data(3, normal)


def test_equals_the_library_on_a_unigram_model():
    letters = {c: -6.0 - i / 7 for i, c in enumerate("▁aeioulnrst.,\n")}
    longer = {p: -3.0 - i / 5 for i, p in enumerate(["▁a", "▁st", "an", "ten", "is", "lur", "ra", "▁▁", "ent", "re", "on", "sta", "▁ro", "ss"])}
    model = unigram_model(letters | longer)
    library, ours = SentencePieceProcessor(model_proto=model), Pieces(model)
    texts = [*made_up_texts(40), "a  ten", " stone"]
    assert [np.frombuffer(x, "<i4").tolist() for x in ours.encode(texts)] == library.encode(texts)


def test_equals_the_library_on_a_bpe_model():
    with open(PATH, "rb") as f:
        model = f.read()
    library, ours = SentencePieceProcessor(model_proto=model), Pieces(model)
    sentence = "The committee approved additional information yesterday"
    long = ["committee" * 40 + "日本" + "é" * 99, " " * 301 + "x", "a" * 70_001]
    texts = [sentence, *long, *made_up_texts(40), *(t for t in ODD_TEXTS if t and "▁" not in t)]
    got = [np.frombuffer(x, "<i4").tolist() for x in ours.encode(texts)]
    assert got == library.encode(texts) and len(got[0]) == 6


def test_best_score_of_all_segmentations():
    with open(PATH, "rb") as f:
        model = ModelProto.FromString(f.read())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    ours = Pieces(model.SerializeToString())
    score = dict(zip(ours.ids.tolist(), ours.scores.tolist(), strict=True))
    by_text = {ours.texts[i].decode(): s for i, s in score.items() if i >= 0}

    def best(text: str) -> float:
        total = [0.0] + [-np.inf] * len(text)
        for j in range(1, len(text) + 1):
            total[j] = max(total[i] + by_text.get(text[i:j], ours.unknown_score if j == i + 1 else -np.inf) for i in range(j))
        return total[-1]

    for text in ["thanding", "Überraschung", "a  b", "xylophon", "onshbleing"]:
        ids = np.frombuffer(ours.encode([text])[0], "<i4").tolist()
        assert sum(score[i] for i in ids) == best(" " + text)


def test_texts_come_back(spark):
    docs = documents(spark, [*ODD_TEXTS, *made_up_texts(20)])
    rows = decode_pieces(encode_pieces(docs, PATH, keep=("doc_id", "text")), PATH).collect()
    assert all(r.decoded == (r.text or "") for r in rows) and len(rows) == docs.count()
    library = SentencePieceProcessor(model_file=PATH)
    assert all(library.decode(r.ids) == r.text for r in rows if r.text)


def test_empty_table(spark):
    assert encode_pieces(spark.createDataFrame([], SCHEMA), PATH).count() == 0
