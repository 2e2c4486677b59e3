"""Remove long word sequences that appeared earlier in the corpus, found by recompression.

Recompression shortens a text in rounds.  A round first names each run of one repeated symbol, then
names neighbouring pairs.  Names are hashes of what they stand for, and whether two neighbours merge
depends on these two alone, so equal text gets equal symbols everywhere, except near its ends, and no
round needs a shared dictionary.

For each symbol the words that determined it are known.  Every window of words is represented by the
highest symbol that is determined inside it: wherever the window's text repeats, so does that symbol.
Windows whose symbol occurs in no other document are left out; the others are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from counterline.llm.key_filter import KeyFilter, range_max, repeated_keys
from counterline.llm.textbytes import (
    Texts, Words, flatten, hash_spans, map_texts, mix, ngram_hashes, pieces, schema_with,
    with_own_columns, words,
)

WINDOW = 20
ROUNDS = 2
_BASE = 0x2545F4914F6CDD1D
_FAR = 1 << 40


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _combine(low, high, name, owner, heads, named, alone_left, alone_right):
    """Replace groups of neighbouring symbols, beginning at ``heads``, by one symbol each.

    ``alone_left`` and ``alone_right`` mark groups whose shape also depends on the symbol before or
    after them; at the end of a text that is something unknown.
    """
    lows, highs = np.minimum.reduceat(low, heads), np.maximum.reduceat(high, heads)
    tails = np.append(heads[1:], len(name)) - 1
    own = owner[heads]
    before, after = np.maximum(heads - 1, 0), np.minimum(tails + 1, len(name) - 1)
    left = np.where((heads > 0) & (owner[before] == own), low[before], -_FAR)
    right = np.where((tails < len(name) - 1) & (owner[after] == own), high[after], _FAR)
    return (np.where(alone_left, np.minimum(lows, left), lows), np.where(alone_right, np.maximum(highs, right), highs),
            named, own)


def window_symbols(names: np.ndarray, found: Words, window: int, at: np.ndarray) -> np.ndarray:
    """For each window, given by its first word in ``at``, the key of the symbol that represents it."""
    n = len(names)
    odd = powers(_BASE, n + 1)
    back = powers(pow(_BASE, -1, 1 << 64), n + 1)
    prefix = np.append(np.uint64(0), np.cumsum(names * odd[:n]))
    low, high = np.arange(n), np.arange(1, n + 1)
    name, owner = names, found.owner()
    levels = [(name, low, high)]
    for level in range(1, ROUNDS + 1):
        # Runs of one symbol.  Where they end depends on both neighbours.
        new = np.ones(len(name), bool)
        new[1:] = (name[1:] != name[:-1]) | (owner[1:] != owner[:-1])
        heads = np.flatnonzero(new)
        times = np.diff(np.append(heads, len(name))).astype(np.uint64)
        named = np.where(times > 1, mix(name[heads] * np.uint64(7) + times), name[heads])
        low, high, name, owner = _combine(low, high, name, owner, heads, named, True, True)
        # Pairs.  A hash makes each symbol a left or a right one; a left one merges with a right one after it.
        right = mix(name + np.uint64(level)) >> np.uint64(63) == 1
        joined = np.zeros(len(name), bool)
        joined[1:] = ~right[:-1] & right[1:] & (owner[1:] == owner[:-1])
        heads = np.flatnonzero(~joined)
        paired = np.append(joined[1:], False)[heads]
        second = name[np.minimum(heads + 1, len(name) - 1)]
        named = np.where(paired, mix(name[heads] * np.uint64(3) ^ second), name[heads])
        low, high, name, owner = _combine(low, high, name, owner, heads, named, ~paired & right[heads], ~paired & ~right[heads])
        levels.append((name, low, high))
    out = np.zeros(n, np.uint64)
    open_ = np.zeros(n, bool)
    open_[at] = True
    while levels and open_.any():
        name, low, high = levels.pop()
        inside = high - low <= window
        if len(levels) < ROUNDS:
            # Only symbols inside windows that no higher symbol represents.
            count = np.append(0, np.cumsum(open_))
            a, b = np.clip(high - window, 0, n), np.clip(low + 1, 0, n)
            inside &= count[b] > count[np.minimum(a, b)]
        inside = np.flatnonzero(inside)
        a, b = low[inside], high[inside]
        # The key covers all words that determined the symbol, which tells common pairs apart.
        key = mix((prefix[b] - prefix[a]) * back[a] ^ name[inside]) | np.uint64(1)
        best = range_max(n, window, np.maximum(b - window, 0), a, key)
        out[open_] = best[open_]
        open_ &= best == 0
    return out[at]


def _windows(part: Texts, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, and for each window its first word, the hash of its words and its symbol."""
    found = words(part)
    names = hash_spans(part.data, found.starts, found.ends)
    hashes, at = ngram_hashes(names, found.first, window)
    return found, at, hashes, window_symbols(names, found, window, at) if len(at) else at.astype(np.uint64)


def merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of equal length, sorted by owner and start, with those that touch or overlap made one."""
    if not len(start):
        return owner, start, end
    new = np.ones(len(start), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] > end[:-1])
    head = np.flatnonzero(new)
    return owner[head], start[head], end[np.append(head[1:], len(start)) - 1]


def _rows(ids: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray, symbol: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
         pa.array(hashes.view(np.int64)), pa.array(symbol.view(np.int64))], names=["doc_id", "start", "end", "hash", "symbol"])


def repeated_ranges(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges (doc_id, start, end) covered by windows whose words also start earlier.

    Earlier means in a document with a smaller doc_id, or further up in the same one.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in pieces(flatten(batch.column("text"))):
                found, at, _, symbol = _windows(part, window)
                owner = found.owner()[at]
                # Once per document: repeats inside one document are seen when it is read again.
                for _ in range(2):
                    new = np.ones(len(symbol), bool)
                    new[1:] = (symbol[1:] != symbol[:-1]) | (owner[1:] != owner[:-1])
                    symbol, owner = symbol[new], owner[new]
                    order = np.lexsort((owner, symbol))
                    symbol, owner = symbol[order], owner[order]
                key, number = np.unique(symbol, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(number)], names=["key", "n"])

    shared = repeated_keys(map_texts(documents.select("text"), symbols, "key long, n long"))
    shipped = documents.sparkSession.sparkContext.broadcast((shared.bits, shared.log2))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = KeyFilter(*shipped.value)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for begin, part in pieces(flatten(batch.column("text"))):
                found, at, hashes, symbol = _windows(part, window)
                if not len(at):
                    continue
                owner = found.owner()[at]
                name, start = ids[begin + owner], at - found.first[owner]
                order = np.argsort(hashes)
                same = hashes[order[1:]] == hashes[order[:-1]]
                twice = order[np.append(same, False) | np.append(False, same)]
                twice = twice[np.lexsort((start[twice], name[twice], hashes[twice]))]
                new = np.ones(len(twice), bool)
                new[1:] = hashes[twice[1:]] != hashes[twice[:-1]]
                first = twice[np.maximum.accumulate(np.where(new, np.arange(len(twice)), 0))]
                # A window that came before in this part is surely a repeat; one row each is left to compare.
                sure = np.sort(twice[(name[twice] != name[first]) | (start[twice] != start[first])])
                rows, a, b = merged(owner[sure], start[sure], start[sure] + window)
                yield _rows(ids[begin + rows], a, b, mix((ids[begin + rows] ^ a).astype(np.uint64)), np.zeros(len(a), np.uint64))
                left = shared.may_hold(symbol)
                left[sure] = False
                yield _rows(name[left], start[left], start[left] + window, hashes[left], symbol[left])

    found = map_texts(documents, candidates, "doc_id long, start int, end int, hash long, symbol long")
    turn = F.rank().over(Window.partitionBy("hash", "symbol").orderBy("doc_id", "start"))
    return found.withColumn("turn", turn).where("symbol = 0 or turn > 1").select("doc_id", "start", "end")


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` plus ``_kept`` (remaining words, joined by one space), ``_words`` and ``_removed``.

    A word goes if any window of ``window`` words that covers it also starts earlier; the first
    occurrence stays.  Windows are judged on the texts as given.  A NULL text has no words.  Documents
    without a doc_id take no part and keep all words; rows that repeat a doc_id and its text count as
    one document.
    """
    ranges = repeated_ranges(documents, window).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("start", "end")).alias("_ranges"))
    joined = documents.drop("_doc", "_ranges", "_kept", "_words", "_removed").join(ranges, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    names = [c for c in joined.columns if c != "_ranges"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column("_ranges")
            for begin, part in pieces(flatten(batch.column("text"))):
                mine = ranges.slice(begin, len(part))
                found = words(part)
                size = mine.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                flat = mine.flatten()
                zero = np.repeat(found.first[:-1], size)
                edges = np.bincount(flat.field("start").to_numpy() + zero, minlength=len(found.starts) + 1) - np.bincount(
                    flat.field("end").to_numpy() + zero, minlength=len(found.starts) + 1)
                kept = np.cumsum(edges)[: len(found.starts)] == 0
                starts, length = found.starts[kept], found.ends[kept] - found.starts[kept] + 1
                ends = np.cumsum(length)
                text = np.append(part.data, np.uint8(0x20))[np.arange(int(length.sum())) + np.repeat(starts - ends + length, length)]
                text[ends - 1] = 0x20
                text = text.tobytes()
                upto = np.append(0, np.cumsum(kept))[found.first]
                bounds = np.append(0, ends)[upto].tolist()
                texts = [text[a: max(a, b - 1)].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                total = np.diff(found.first)
                columns = [batch.column(c).slice(begin, len(part)) for c in names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(texts, pa.string()), pa.array(total), pa.array(total - np.diff(upto))],
                    names=[*names, "_kept", "_words", "_removed"])

    schema = schema_with(joined.select(names), "_kept", T.StringType()).add("_words", "long").add("_removed", "long")
    return map_texts(joined, cut, schema)


def repeated_word_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from each document because 20 in a row appeared earlier, and what is left as SHA-256.

    doc_id, n_words, n_removed, kept_sha256.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(documents).select("doc_id", F.col("_words").alias("n_words"), F.col("_removed").alias("n_removed"),
                                             F.sha2("_kept", 256).alias("kept_sha256"))


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with repeated words taken out of ``text``; texts without repeats stay as they are.

    Every row and column stays; ``n_chars``, if present, is brought up to date.
    """

    def cut(docs: DataFrame) -> DataFrame:
        left = without_repeats(docs, window).withColumn("text", F.when(F.col("_removed") > 0, F.col("_kept")).otherwise(F.col("text")))
        if "n_chars" in docs.columns:
            left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        return left

    return with_own_columns(documents, cut)
