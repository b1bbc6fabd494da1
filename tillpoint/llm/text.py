"""Reading words and lines of whole Arrow string columns with numpy.

Texts are taken as one run of UTF-8 bytes. Any stretch of bytes gets a 64-bit
hash from running sums, so words, lines and windows of words cost a few array
operations, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm.storage import small_batches

#: Bytes of text that are worked on at a time.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(count, _BASE, np.uint64), np.full(count, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(29))


def counted(mask: np.ndarray) -> np.ndarray:
    """Running count with a leading zero, so that differences count stretches."""
    return np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))


@dataclass
class Words:
    """Words of some texts: byte places, hashes, and where each text's begin."""

    text: np.ndarray
    edges: np.ndarray
    solid: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    def hashed(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    @property
    def hashes(self) -> np.ndarray:
        return self.hashed(self.starts, self.ends)

    @property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, and their first words."""
        if len(hashes) < size:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = hashes[: len(hashes) - size + 1].copy()
        for k in range(1, size):
            total = total * _STEP + hashes[k: len(hashes) - size + 1 + k]
        last = np.repeat(self.rows[1:], np.diff(self.rows))[: len(total)]
        first = np.flatnonzero(np.arange(len(total)) + size <= last)
        return mixed(total[first]), first


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), edges


def slices(edges: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of at most ``limit`` bytes; a longer text stands alone."""
    row = 0
    while row < len(edges) - 1:
        last = max(row + 1, int(np.searchsorted(edges, edges[row] + limit, "right")) - 1)
        yield row, last
        row = last


def read_words(data: np.ndarray, edges: np.ndarray) -> Words:
    """Words are runs of anything but ASCII white space."""
    text, edges = data[edges[0]: edges[-1]], edges - edges[0]
    n = len(text)
    solid = ~SPACE[text]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    inner = edges[:-1][edges[:-1] < edges[1:]]
    begins[inner] = solid[inner]
    last = edges[1:][edges[:-1] < edges[1:]] - 1
    stops[last] = solid[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    powers, inverse = _powers(1 << max(SLICE_BYTES, n).bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUE[text] * powers[:n], out=sums[1:])
    return Words(text, edges, solid, starts, ends, np.searchsorted(starts, edges), sums, inverse)


def with_text_columns(
    docs: DataFrame, text_column: str, keep: Sequence[Column], fields: str,
    compute: Callable[[pa.Array], dict[str, np.ndarray]],
) -> DataFrame:
    """The columns ``keep`` and those that ``compute`` makes of the texts of
    each Arrow batch; ``fields`` declares the latter."""
    chosen = small_batches(docs).select(*keep, F.col(text_column).cast("string").alias("text_to_read"))
    made = T.StructType.fromDDL(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = compute(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(columns[f.name]) for f in made.fields)],
                names=[*batch.schema.names[:-1], *made.names])

    return chosen.mapInArrow(run, T.StructType([*chosen.schema.fields[:-1], *made.fields]))
