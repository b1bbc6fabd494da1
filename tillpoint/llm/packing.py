"""Token ids of documents, and packing them into sequences of fixed length.

Documents are dealt over tasks by a hash. A task tokenises its rows and packs
them as they come, some thousands of pieces at a time. The packing is
best-two-fit: a sequence is filled greedily with the longest piece that fits;
then its shortest piece gives way to two waiting pieces if they fill the gap
more tightly.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tillpoint.llm.storage import small_batches

#: How the tokenizer splits lower-case text before it merges.
_PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Texts with these are left to the tokenizer as a whole: special tokens, letters whose lower case depends on
#: their neighbours, and separators on whose being white space libraries differ.
_UNUSUAL = regex.compile("<\\||[Σİ\x1c-\x1f]")
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level vocabularies write printed bytes as themselves and the others as characters from 256 on.
_BYTE_LETTER = {b: chr(b) for b in _PRINTED} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}

#: Text that another way of splitting or folding would give other ids.
_PROBE = "It's MY_word, don't! 123 Ünïcode\u0301 été\n\t x+y=z 日本語 😀 A.B 'S \u00a0 end"

PIECES = "piece int, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"


class _Remembered(dict):
    """Values of ``make`` by key, up to ``limit`` of them."""

    def __init__(self, make: Callable[[str], bytes], limit: int) -> None:
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


class TokenIds:
    """Ids of texts as little-endian unsigned 32-bit numbers. The ids of words
    between white space, and of their parts, are remembered: up to ``limit`` words and twice as many parts, some 300 MB
    in all by default. Nothing here refers back to the encoder, so that this memory is free as soon as its task ends."""

    def __init__(self, tokenizer_json: str, limit: int = 500_000) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenize = self.tokenizer.model.tokenize

        def part_ids(part: str) -> bytes:
            letters = part if part.isascii() else "".join(map(_BYTE_LETTER.__getitem__, part.encode()))
            return np.array([t.id for t in tokenize(letters)], "<u4").tobytes()

        parts = _Remembered(part_ids, 2 * limit)
        self.words = _Remembered(lambda word: b"".join(map(parts.__getitem__, _PRETOKEN.findall(word))), limit)
        # A vocabulary that splits texts in another way is left to the library as a whole.
        self.by_words = True
        self.by_words = self.encode(_PROBE) == self._whole(_PROBE)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_words or _UNUSUAL.search(text):
            return self._whole(text)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        return b"".join(map(self.words.__getitem__, text.lower().split()))


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indexes into ``lengths``, none over ``capacity`` in total.

    Lengths in waiting are the bits of one number (and, mirrored, of another),
    so that the longest piece below a gap and the best pair for it are found
    without a search through the pieces.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i, n in enumerate(lengths):
        waiting[n].append(i)
    have = sum(1 << n for n in range(capacity + 1) if waiting[n])
    mirror = sum(1 << (capacity - n) for n in range(capacity + 1) if waiting[n])

    def take(n: int) -> int:
        nonlocal have, mirror
        i = waiting[n].pop()
        if not waiting[n]:
            have ^= 1 << n
            mirror ^= 1 << (capacity - n)
        return i

    def put(i: int) -> None:
        nonlocal have, mirror
        waiting[n := lengths[i]].append(i)
        have |= 1 << n
        mirror |= 1 << (capacity - n)

    def pair(least: int, most: int) -> tuple[int, int] | None:
        """Two waiting lengths with the largest sum above ``least`` and up to ``most``."""
        for total in range(most, least, -1):
            both = have & (mirror >> (capacity - total))
            while both:
                a = both.bit_length() - 1
                if 2 * a != total or len(waiting[a]) > 1:
                    return a, total - a
                both ^= 1 << a
        return None

    bins = []
    while have:
        chosen, gap = [], capacity
        while fitting := have & ((2 << gap) - 1):
            n = fitting.bit_length() - 1
            chosen.append(take(n))
            gap -= n
        smallest = lengths[chosen[-1]]
        if gap and have and (found := pair(smallest, smallest + gap)):
            put(chosen.pop())
            chosen += [take(found[0]), take(found[1])]
        bins.append(chosen)
    return bins


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = 2048,
    end_id: int = 0, pieces_at_once: int = 16_384,
) -> DataFrame:
    """One row per piece: ``id``, ``piece`` (from 0), ``start`` (tokens of its
    document before it), ``length``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``ids`` (unsigned 32-bit, little-endian).

    Every document ends in ``end_id``; a NULL text has only that. Documents of
    more than ``capacity`` tokens are cut into pieces of that length, the last
    one shorter. Ids may be NULL or repeated, and other columns are not read.
    Sequences never mix rows of two tasks. Documents are dealt and ordered by a
    hash, so that every task meets all lengths however the table is sorted, and
    a task that is run again packs the same sequences.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())  # one file of a few MB
    rows = small_batches(docs).select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.withColumn("spread", F.xxhash64("id", "text")).repartition("spread").sortWithinPartitions("spread").select("id", "text")
    ending = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def packed(ids: list[pa.Scalar], pieces: list[tuple[int, int, bytes]], first: int, kind: pa.DataType) -> tuple[pa.RecordBatch, int]:
        bins = best_two_fit([len(p[2]) // 4 for p in pieces], capacity)
        columns: list[list] = [[] for _ in range(7)]
        for n, members in enumerate(bins):
            offset = 0
            for i in members:
                piece, start, tokens = pieces[i]
                for column, value in zip(columns, (ids[i], piece, start, len(tokens) // 4, first + n, offset, tokens), strict=True):
                    column.append(value)
                offset += len(tokens) // 4
        kinds = (kind, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            names=["id", "piece", "start", "length", "sequence_id", "offset", "ids"]), first + len(bins)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenIds(vocabulary.value).encode
        ids, pieces, number, kind = [], [], TaskContext.get().partitionId() << 32, None
        for batch in batches:
            kind = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = encode(text.as_py() or "") + ending
                for k, at in enumerate(range(0, len(tokens), width)):
                    ids.append(key)
                    pieces.append((k, at // 4, tokens[at: at + width]))
                if len(pieces) >= pieces_at_once:
                    out, number = packed(ids, pieces, number, kind)
                    ids, pieces = [], []
                    yield out
        if pieces:
            yield packed(ids, pieces, number, kind)[0]

    return rows.mapInArrow(run, T.StructType([rows.schema["id"], *T.StructType.fromDDL(PIECES).fields]))
