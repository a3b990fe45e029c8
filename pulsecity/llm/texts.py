"""Words of whole text batches as NumPy arrays, and helpers the operators share."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsecity.session import scratch_path

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = {}

#: The bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a row, never null.  Rows with the same id and text share it."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row is in one of ``folds`` by the CRC-32 of its id as text; a null id is empty."""
    text = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every range, from one running polynomial sum.

    Equal ranges have equal hashes wherever they stand; values must not be zero.
    """
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    inverse = _power(pow(_BASE, -1, 2**64), len(values) + 1)
    return mix((total[ends] - total[starts]) * inverse[starts])


class Words(NamedTuple):
    """The words of rows ``first`` to ``last`` (exclusive) of a batch."""

    first: int
    last: int
    data: np.ndarray  # the texts' bytes
    start: np.ndarray  # of each word in data
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray  # row i has words bounds[i] to bounds[i + 1]

    def take(self, index: np.ndarray) -> pa.Array:
        """The bytes of the words at ``index``."""
        ends = np.stack([self.start, self.end], axis=1).reshape(-1).astype(np.int32)
        ends = np.append(ends, ends[-1:] if len(ends) else 0).astype(np.int32)
        both = pa.Array.from_buffers(pa.binary(), len(ends) - 1,  # words and the gaps after them
                                     [None, pa.py_buffer(ends), pa.py_buffer(self.data)])
        return both.take(pa.array(2 * index))

    def rows(self) -> np.ndarray:
        """Each word's row, counted from ``first``."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.bounds))


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one after another."""
    skipped = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return skipped + np.arange(len(skipped))


def word_chunks(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Iterator[Words]:
    """Split whole texts at white space, or at the bytes that ``between`` marks; a null has no words.

    ``lower`` folds A-Z first.
    """
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = data[offsets[first]: offsets[last]]
        part = LOWER[part] if lower else part
        rows = offsets[first: last + 1] - offsets[first]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[rows] = True
        gap = np.concatenate([[True], between[part], [True]])
        start = np.flatnonzero(~gap[1:-1] & (gap[:-2] | edge[:-1]))
        end = np.flatnonzero(~gap[1:-1] & (gap[2:] | edge[1:])) + 1
        yield Words(first, last, part, start, end,
                    range_hashes(part.astype(np.uint64) + np.uint64(1), start, end),
                    np.searchsorted(start, rows))
        first = last


class Backoff:
    """Interpolated symbol probabilities in sorted arrays, looked up from long contexts to short.

    ``grams`` holds the keys of seen context-and-symbol pairs with their probability, ``contexts``
    the keys of contexts with the weight that falls to the next shorter context.
    """

    def __init__(self, grams: np.ndarray, p: np.ndarray, contexts: np.ndarray, rest: np.ndarray,
                 floor: float):
        by, to = np.argsort(grams), np.argsort(contexts)
        self.grams, self.p = grams[by], p[by]
        self.contexts, self.rest = contexts[to], rest[to]
        self.floor = floor

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float):
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        hit = keys[at] == wanted
        return np.where(hit, values[at], default), hit

    def log(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
        """Natural logarithms.  ``levels``, longest context first: pairs, contexts, which exist."""
        weight = np.ones(len(levels[0][0]))
        out = np.zeros(len(weight))
        open_ = np.arange(len(weight))
        for grams, contexts, exists in levels:
            here = open_[exists[open_]]
            p, hit = self._find(self.grams, self.p, grams[here], 0.0)
            out[here[hit]] = weight[here[hit]] * p[hit]
            miss = here[~hit]
            weight[miss] *= self._find(self.contexts, self.rest, contexts[miss], 1.0)[0]
            open_ = np.concatenate([open_[~exists[open_]], miss])
        out[open_] = weight[open_] * self.floor
        return np.log(out)


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
         for c, f in zip(columns, schema)], schema=schema)
