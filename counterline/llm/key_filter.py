"""A compact filter of keys that occur in more than one document.

It answers "perhaps" or "surely not" for a 64-bit key.  Operators use it to leave out text that can't
repeat anywhere before they compare the rest exactly, so a wrong "perhaps" costs time, never results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from counterline.llm.scratch import stored
from counterline.llm.textbytes import mix

# Keys are kept in blocks of 2**16 bits.  The whole filter has at most 2**30 bits (128 MB), which is
# what bounds its broadcast; a larger corpus gets more "perhaps".
BLOCK = 16
LARGEST = 30
PROBES = 3


@dataclass(frozen=True)
class KeyFilter:
    bits: np.ndarray
    log2: int

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        block, spots = _places(keys, self.log2)
        out = np.ones(len(keys), bool)
        for spot in spots:
            at = (block << BLOCK) + spot
            out &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 != 0
        return out


def _places(keys: np.ndarray, log2: int) -> tuple[np.ndarray, list[np.ndarray]]:
    spread = mix(keys ^ np.uint64(0x5DEECE66D))
    block = (mix(spread) >> np.uint64(64 - (log2 - BLOCK))).astype(np.int64) if log2 > BLOCK else np.zeros(len(keys), np.int64)
    return block, [((spread >> np.uint64(BLOCK * i)) & np.uint64((1 << BLOCK) - 1)).astype(np.int64) for i in range(PROBES)]


def repeated_counts(keys: DataFrame) -> DataFrame:
    """Those keys in (key, n) rows whose ``n`` sum to two or more, with the sums; added up before the shuffle."""
    return stored(keys.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"), "repeated-keys")


def repeated_keys(keys: DataFrame) -> KeyFilter:
    """Filter of those keys in (key, n) rows whose ``n`` sum to two or more."""
    return filter_of(repeated_counts(keys))


def filter_of(keys: DataFrame) -> KeyFilter:
    """Filter of the ``key`` column.  Each block of the filter is made where its keys meet."""
    keys = keys.select("key")
    log2 = int(np.clip(np.ceil(np.log2(max(1, keys.count()) * 12)), BLOCK, LARGEST))
    shift = log2 - BLOCK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, np.ndarray] = {}
        for batch in batches:
            block, spots = _places(batch.column("key").to_numpy().view(np.uint64), log2)
            for b in np.unique(block):
                bits = made.setdefault(int(b), np.zeros(1 << BLOCK, bool))
                for spot in spots:
                    bits[spot[block == b]] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(made), pa.int64()), pa.array([np.packbits(x, bitorder="little").tobytes() for x in made.values()], pa.binary())],
            names=["block", "bits"])

    out = np.zeros((1 << shift, 1 << (BLOCK - 3)), np.uint8)
    for row in keys.mapInArrow(place, "block long, bits binary").toLocalIterator():
        out[row["block"]] |= np.frombuffer(row["bits"], np.uint8)
    return KeyFilter(out.ravel(), log2)


def range_max(size: int, width: int, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each position, the largest value among the ranges [low, high] that cover it (0: none).

    Ranges are at most ``width`` long.  Each is written as two overlapping ranges whose length is a
    power of two; longer ones are then passed on to shorter ones.
    """
    levels = max(1, int(width).bit_length())
    table = np.zeros((levels, size + (1 << levels)), np.uint64)
    level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
    for k in range(levels):
        mine = level == k
        np.maximum.at(table[k], low[mine], value[mine])
        np.maximum.at(table[k], high[mine] - (1 << k) + 1, value[mine])
    for k in range(levels - 1, 0, -1):
        half = 1 << (k - 1)
        np.maximum(table[k - 1], table[k], out=table[k - 1])
        np.maximum(table[k - 1][half:], table[k][:-half], out=table[k - 1][half:])
    return table[0][:size]
