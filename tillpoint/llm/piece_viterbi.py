"""SentencePiece ids of texts as the library gives them, and back.

Distinct words are segmented together, all words of one length at once, with
the hashes of their substrings looked up in the sorted keys of the vocabulary.
For unigram vocabularies they advance through the Viterbi recursion, and array
maxima keep the back pointers. BPE scores are merge ranks and do not add up, so
there each step joins the neighbours of the best rank in every word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tillpoint.llm.storage import small_batches
from tillpoint.llm.text import mixed

MARK = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Stands for a mark that is part of the text itself, which must not be read as a space.
_OWN_MARK = 0x110000
#: A run of spaces and the word behind it.
_UNIT = re.compile(" +[^ ]*")
#: What a character outside the vocabulary costs below the lowest score.
UNKNOWN_PENALTY = 10.0
#: Longer words are merged one by one with a heap: steps over a whole row would take the square of its length.
LONG_WORD = 64


def _hash(codes: np.ndarray, h: np.ndarray | np.uint64) -> np.ndarray:
    return h * _BASE + codes + np.uint64(1)


class Pieces:
    """A vocabulary with remembered segmentations, up to ``limit`` words."""

    def __init__(self, model: bytes, limit: int = 800_000) -> None:
        sp = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.merges = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if self.merges and any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("BPE vocabularies with user-defined or unused pieces are not supported")
        names = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        plain = [i for i in range(len(names)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(len(names)) if sp.is_byte(i)}
        self.unknown = sp.unk_id()
        # Every beginning of a piece has a key, so that a search stops where no piece goes on.
        found: dict[int, int] = {}
        for i in plain:
            h = 0
            for c in names[i]:
                h = (h * int(_BASE) + ord(c) + 1) % (1 << 64)
                found.setdefault(h, -1)
            found[h] = i
        keys = mixed(np.fromiter(found, np.uint64, len(found)))
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.fromiter(found.values(), np.int32, len(found))[order]
        self.scores = np.array([sp.get_score(i) if i >= 0 else -np.inf for i in self.ids.tolist()])
        self.unknown_score = min(sp.get_score(i) for i in plain) - UNKNOWN_PENALTY
        # Words can be segmented one by one if no piece reaches from a word into the next.
        self.by_word = not any(MARK in names[i].lstrip(MARK) for i in plain)
        self.texts = {i: names[i].replace(MARK, " ").encode() for i in plain} | {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.by_text = {names[i].replace(MARK, " "): (-sp.get_score(i), i) for i in plain} if self.merges else {}
        self.cache: dict[str, bytes] = {}
        self.limit = limit

    def segment(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words of equal length (rows of code points): the piece that ends
        at each place of the best segmentation, and where it starts; pieces not
        used are left at start -1, unknown characters have piece -1."""
        words, n = codes.shape
        best = np.full((n + 1, words), -np.inf)
        best[0] = 0
        piece, back = np.full((n + 1, words), -1, np.int32), np.zeros((n + 1, words), np.int32)
        for i in range(n):
            rows, h = np.arange(words), np.zeros(words, np.uint64)
            for j in range(i + 1, n + 1):
                h = _hash(codes[rows, j - 1], h)
                key = mixed(h)
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                known = self.keys[at] == key
                score, ids = np.where(known, self.scores[at], -np.inf), np.where(known, self.ids[at], -1)
                if j == i + 1:
                    score[ids < 0] = self.unknown_score
                score += best[i, rows]
                better = score > best[j, rows]
                to = rows[better]
                best[j, to], piece[j, to], back[j, to] = score[better], ids[better], i
                rows, h = rows[known], h[known]
                if not len(rows):
                    break
        starts = np.full((n + 1, words), -1, np.int32)
        place, row = np.full(words, n), np.arange(words)
        while (open_ := place > 0).any():
            at, r = place[open_], row[open_]
            starts[at, r] = back[at, r]
            place[open_] = back[at, r]
        return piece, starts

    def _found(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the pieces with these hashes; -inf and -1 for none."""
        key = mixed(h)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[at] == key
        return np.where(known, self.scores[at], -np.inf), np.where(known, self.ids[at], -1)

    def merge(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``segment``, but by merges: the two neighbours whose joint piece
        has the highest score become one, the leftmost of equals first, until
        no two neighbours form a piece."""
        words, n = codes.shape
        sums, powers = np.zeros((words, n + 1), np.uint64), np.full(n + 1, _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        for i in range(n):
            sums[:, i + 1] = _hash(codes[:, i], sums[:, i])
        # By where a piece starts: its id and end, and score and id of its union with the next one.
        piece = self._found(codes + np.uint64(1))[1]
        ends = np.tile(np.arange(1, n + 1), (words, 1))
        score, joint = np.full((words, n), -np.inf), np.full((words, n), -1, np.int32)
        score[:, :-1], joint[:, :-1] = self._found(sums[:, 2:] - sums[:, :-2] * _BASE * _BASE)
        # By where a piece ends: its start.
        starts = np.tile(np.arange(-1, n), (words, 1))
        rows = np.arange(words)
        while len(rows):
            left = score.argmax(1)
            going = score[np.arange(len(rows)), left] > -np.inf
            if not going.all():
                rows, score, left = rows[going], score[going], left[going]
            own = np.arange(len(rows))
            middle = ends[rows, left]
            end = ends[rows, middle]
            piece[rows, left], ends[rows, left] = joint[rows, left], end
            starts[rows, middle], starts[rows, end] = -1, left
            score[own, left] = score[own, middle] = -np.inf
            after, before = np.flatnonzero(end < n), np.flatnonzero(left > 0)
            at = np.concatenate((after, before))
            lo = np.concatenate((left[after], starts[rows[before], left[before]]))
            hi = np.concatenate((ends[rows[after], end[after]], end[before]))
            score[at, lo], joint[rows[at], lo] = self._found(sums[rows[at], hi] - sums[rows[at], lo] * powers[hi - lo])
        starts[:, 0] = -1
        by_end = np.full((n + 1, words), -1, np.int32)
        row, end = np.nonzero(starts >= 0)
        by_end[end, row] = piece[row, starts[row, end]]
        return by_end, starts.T

    def merge_long(self, unit: str) -> bytes:
        """The ids of one word by the same merges, in time near its length."""
        n, find = len(unit), self.by_text.get
        piece = [find(c, (0.0, -1))[1] for c in unit]
        ends, starts = list(range(1, n + 1)), list(range(-1, n))
        open_ = [(found[0], i, i + 1, i + 2, found[1]) for i in range(n - 1) if (found := find(unit[i: i + 2]))]
        heapify(open_)
        while open_:
            _, left, middle, end, i = heappop(open_)
            if ends[left] != middle or ends[middle] != end:
                continue
            piece[left], ends[left], ends[middle], starts[end] = i, end, -1, left
            if end < n and (found := find(unit[left: ends[end]])):
                heappush(open_, (found[0], left, end, ends[end], found[1]))
            if left and (found := find(unit[starts[left]: end])):
                heappush(open_, (found[0], starts[left], left, end, found[1]))
        begins, at = [], 0
        while at < n:
            begins.append(at)
            at = ends[at]
        return self._spelled(unit, np.array([piece[b] for b in begins]), np.array(begins)).astype("<i4").tobytes()

    def learn(self, units: set[str]) -> None:
        """Segment ``units`` and remember their ids."""
        by_length = defaultdict(list)
        for u in units:
            by_length[len(u)].append(u)
        for n, same in by_length.items():
            if self.merges and n > LONG_WORD:
                self.cache.update((u, self.merge_long(u)) for u in same)
                continue
            step = max(1, 2_000_000 // n)
            for lo in range(0, len(same), step):
                part = same[lo: lo + step]
                codes = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(part), n).astype(np.uint64)
                codes[codes == ord(MARK)] = _OWN_MARK
                codes[codes == 32] = ord(MARK)
                piece, starts = self.merge(codes) if self.merges else self.segment(codes)
                used = starts.T >= 0
                ids, ends = piece.T[used], np.cumsum(used.sum(1))
                stored, cuts = ids.astype("<i4").tobytes(), [0, *(4 * ends).tolist()]
                self.cache.update(zip(part, map(stored.__getitem__, map(slice, cuts[:-1], cuts[1:])), strict=True))
                for k in np.flatnonzero((used & (piece.T < 0)).any(1)).tolist():
                    found = ids[cuts[k] // 4: cuts[k + 1] // 4]
                    self.cache[part[k]] = self._spelled(part[k], found, starts[:, k]).astype("<i4").tobytes()

    def _spelled(self, unit: str, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Characters outside the vocabulary as their UTF-8 bytes."""
        out: list[int] = []
        for i, start in zip(ids.tolist(), starts[starts >= 0].tolist(), strict=True):
            out += [i] if i >= 0 else [self.byte_ids.get(b, self.unknown) for b in unit[start].encode("utf-8", "replace")]
        return np.array(out)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        units = [(_UNIT.findall(" " + t) if self.by_word else [" " + t]) if t else [] for t in texts]
        new = set().union(*units) - self.cache.keys()
        if len(self.cache) + len(new) > self.limit:
            self.cache.clear()
            new = set().union(*units)
        self.learn(new)
        return [b"".join(map(self.cache.__getitem__, u)) for u in units]

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.texts.get(i, b"") for i in ids]).decode("utf-8", "replace")[1:]


def _model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model_path: str, text_column: str = "text", keep: Sequence[Column | str] = ("doc_id",),
                  texts_at_once: int = 500) -> DataFrame:
    """``keep`` with ``ids``, the piece ids of each text; a NULL or empty text
    has none. Characters outside the vocabulary become bytes."""
    chosen = small_batches(docs).select(*keep, F.col(text_column).cast("string").alias("text_to_read"))
    model = docs.sparkSession.sparkContext.broadcast(_model(model_path))  # one file of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for whole in batches:
            for lo in range(0, whole.num_rows, texts_at_once):
                batch = whole.slice(lo, texts_at_once)
                found = pieces.encode(batch.column(batch.num_columns - 1).to_pylist())
                edges = np.cumsum([0, *(len(x) // 4 for x in found)])
                ids = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], names=[*batch.schema.names[:-1], "ids"])

    return chosen.mapInArrow(run, T.StructType([*chosen.schema.fields[:-1], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_pieces(rows: DataFrame, model_path: str, ids_column: str = "ids", name: str = "decoded") -> DataFrame:
    """``rows`` with the text that ``ids_column`` stands for; NULL ids give an empty text."""
    model = rows.sparkSession.sparkContext.broadcast(_model(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for batch in batches:
            column = pc.fill_null(batch.column(ids_column), [])
            flat, cuts = column.flatten().to_numpy(), np.cumsum([0, *pc.list_value_length(column).to_pylist()]).tolist()
            texts = [pieces.decode(flat[lo:hi].tolist()) for lo, hi in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, name])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(name, T.StringType())]))
