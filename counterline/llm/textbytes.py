"""Arrow text columns as flat byte arrays: words, stable 64-bit hashes and hashed word sequences.

Everything here works on one Arrow batch inside a Spark task.  A batch of texts becomes one
``uint8`` array plus the offset of each text, and words become start and end positions in it, so
the operators handle millions of words with array operations instead of Python loops.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

# A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xBF58476D1CE4E5B9)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


@dataclass
class Texts:
    """Texts laid end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a batch in order; ``first[i]:first[i + 1]`` are the words of text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def flatten(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The UTF-8 bytes of a string column; NULL becomes the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    spans = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[spans[0]: spans[-1]], spans - spans[0])


def runs(texts: Texts, inside: np.ndarray) -> Words:
    """Maximal runs of marked bytes, never across two texts."""
    n = len(texts.data)
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    before[texts.offsets[:-1][texts.offsets[:-1] < n]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    lasts = texts.offsets[1:] - 1
    after[lasts[lasts >= 0]] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def words(texts: Texts) -> Words:
    """Words between white space."""
    return runs(texts, ~SPACE[texts.data])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values * _MULTIPLY
    values ^= values >> np.uint64(29)
    values *= _STIR
    values ^= values >> np.uint64(32)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes give equal hashes in every task."""
    left = (ends - starts).astype(np.int64)
    out = left.astype(np.uint64) * _STIR + np.uint64(seed)
    if len(out) == 0:
        return out
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    at = np.minimum(starts, len(data))
    out = mix(out ^ (eight[at] & _MASKS[np.minimum(left, 8)]))
    live = np.flatnonzero(left > 8)
    at, left = at[live] + 8, left[live] - 8
    while len(live):
        out[live] = mix(out[live] ^ (eight[at] & _MASKS[np.minimum(left, 8)]))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def ngram_hashes(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` consecutive items of one text, and the position where each begins.

    Built by doubling: a sequence of length 2k is named from its two halves, so the work per item
    grows with log n.
    """
    total = len(hashes)
    size = np.diff(first)
    starts_ok = np.ones(total, dtype=bool)
    tail = np.minimum(size, n - 1)
    ends = np.repeat(first[1:], tail)
    if len(ends):
        back = np.arange(len(ends)) - np.repeat(np.cumsum(tail) - tail, tail) + 1
        starts_ok[ends - back] = False
    at = np.flatnonzero(starts_ok)
    if not len(at):
        return np.zeros(0, np.uint64), at
    power, have, out, filled = hashes, 1, None, 0
    while True:
        if n & have:
            part = power[at + filled]
            out = part if out is None else mix(out ^ (part + np.uint64(have)))
            filled += have
        if filled == n:
            return out, at
        longer = power.copy()
        longer[: total - have] = mix(power[: total - have] * np.uint64(3) ^ power[have:])
        power, have = longer, have * 2


def pieces(texts: Texts, size: int = 2 << 20):
    """Cut a batch between texts into parts of about ``size`` bytes: (first text, part)."""
    begin, last = 0, len(texts)
    while begin < last:
        end = int(np.searchsorted(texts.offsets, texts.offsets[begin] + size, "right")) - 1
        end = min(max(end, begin + 1), last)
        offsets = texts.offsets[begin: end + 1]
        yield begin, Texts(texts.data[offsets[0]: offsets[-1]], offsets - offsets[0])
        begin = end


def schema_with(frame: DataFrame, column: str, kind: T.DataType) -> T.StructType:
    """The frame's schema with one more column at the end."""
    return T.StructType([*frame.schema.fields, T.StructField(column, kind)])


def with_own_columns(documents: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` returns, with just the columns of ``documents``.

    Steps name their own columns with a leading underscore.  Input columns named that way are renamed
    before the step and get their names back after it.
    """
    aside = {c: f"own {c}" if c.startswith("_") else c for c in documents.columns}
    done = step(documents.withColumnsRenamed(aside))
    return done.select([F.col(f"`{name}`").alias(c) for c, name in aside.items()])


def map_texts(frame: DataFrame, function, schema) -> DataFrame:
    """``mapInArrow`` with batches of at most 16 MB, so that long texts don't fill a task's memory."""
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")
    return frame.mapInArrow(function, schema)
