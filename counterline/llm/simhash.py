"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints at most ``r`` bits apart have a common neighbour at most half of ``r`` bits from each.
So every fingerprint is sent to all values within half the radius, and those that meet there are
compared.  For a 64-bit fingerprint and four bits that would be 2,081 values each.  Cutting it into two
halves keeps the ball small: one half must then agree within two bits, which takes 33 values per half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from xxhash import xxh64_intdigest

from counterline.llm.components import connected_components
from counterline.llm.scratch import stored
from counterline.llm.textbytes import LOWER, SPACE, Texts, flatten, map_texts, pieces, words

SHINGLE = 4
DISTANCE = 4
# Fingerprints that meet in one value are compared in one task up to this many; beyond it they are
# linked by balls around the whole fingerprint, where meeting is proof enough.
MEET = 20_000


def fingerprints(texts: Texts, shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of each text: a bit is set if it is set in over half of the hashes of its word shingles.

    A-Z count as lower case.  A text with fewer words than a shingle is one shingle; without words the
    result is zero.  Repeated shingles count each time.
    """
    out = np.zeros(len(texts), np.uint64)
    for begin, part in pieces(texts, 1 << 20):
        found = words(part)
        size = np.diff(found.first)
        if not len(found.starts):
            continue
        space = SPACE[part.data]
        kept = ~space
        kept[found.ends[found.ends < len(space)]] = True
        lower = LOWER[part.data]
        lower[space] = 0x20
        plain = lower[kept].tobytes()
        at = np.cumsum(kept) - kept
        heads, tails = at[found.starts], at[found.ends - 1] + 1
        number = np.where(size > 0, np.maximum(size - shingle + 1, 1), 0)
        text = np.repeat(np.arange(len(size)), number)
        first = found.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
        last = np.minimum(first + shingle, found.first[text + 1]) - 1
        hashes = np.fromiter((xxh64_intdigest(plain[a:b], 42) for a, b in
                              zip(heads[first].tolist(), tails[last].tolist(), strict=True)), np.uint64, len(first))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        full = np.flatnonzero(number)
        votes = np.add.reduceat(bits, (np.cumsum(number) - number)[full], axis=0, dtype=np.int32)
        packed = np.packbits(2 * votes > number[full][:, None], axis=1, bitorder="little")
        out[begin + full] = np.ascontiguousarray(packed).view(np.uint64)[:, 0]
    return out


def _ball(bits: int, radius: int) -> list[int]:
    """All patterns of up to ``radius`` set bits among ``bits``, as signed 64-bit numbers."""
    masks = [sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _join_runs(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every two fingerprints of one key that are close enough, one less than members.

    Rows are compared with the one after, then the one after that, and so on within their key; two
    that are connected already give no further link.
    """
    parent = np.arange(len(keys))

    def root(x):
        r = parent[x]
        while True:
            up = parent[r]
            if (up == r).all():
                return r
            r = up

    live, step = np.arange(len(keys) - 1), 1
    left, right = [], []
    while len(live):
        live = live[live + step < len(keys)]
        live = live[keys[live] == keys[live + step]]
        close = live[np.bitwise_count(prints[live] ^ prints[live + step]) <= distance]
        a, b = close, close + step
        while len(a):
            ra, rb = root(a), root(b)
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            if not len(a):
                break
            high, low = np.maximum(ra, rb), np.minimum(ra, rb)
            parent[high] = low
            won = parent[high] == low
            left.append(prints[a[won]])
            right.append(prints[b[won]])
        step += 1
    empty = [np.zeros(0, np.uint64)]
    return np.concatenate(left or empty), np.concatenate(right or empty)


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all those at most ``distance`` bits apart.

    ``prints`` has one row per distinct ``fingerprint``.  Not every close pair is listed: a group of
    close fingerprints gives enough pairs to connect it, so the output grows with the fingerprints.
    ``distance`` must be even: then all who meet within half of it are close enough.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    masks = F.array(*[F.lit(m).cast("long") for m in _ball(32, (distance // 2 + 1) // 2)])
    halves = F.array(low, high.bitwiseOR(F.lit(1 << 32)))
    values = F.flatten(F.transform(halves, lambda h: F.transform(masks, lambda m: h.bitwiseXOR(m))))
    sent = prints.select("fingerprint", F.explode(values).alias("key"))
    met = sent.withColumn("met", F.count("*").over(Window.partitionBy("key"))).where("met > 1")
    crowded = met.where(F.col("met") > MEET).select("fingerprint").distinct()
    groups = met.where(F.col("met") <= MEET).select("key", "fingerprint").sortWithinPartitions("key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, waiting = [], [], 0

        def flush(final: bool):
            k, v = np.concatenate(keys), np.concatenate(values)
            cut = len(k) if final else int(np.searchsorted(k, k[-1], "left"))
            a, b = _join_runs(k[:cut], v[:cut].view(np.uint64), distance)
            pairs = np.unique(np.stack([a, b], 1), axis=0)
            keys[:], values[:] = [k[cut:]], [v[cut:]]
            return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[:, i]).view(np.int64)) for i in (0, 1)],
                                              names=["a", "b"])

        for batch in batches:
            keys.append(batch.column("key").to_numpy())
            values.append(batch.column("fingerprint").to_numpy())
            waiting += len(batch)
            if waiting > 10 * MEET:
                yield flush(False)
                waiting = len(keys[0])
        if waiting:
            yield flush(True)

    whole = F.array(*[F.lit(m).cast("long") for m in _ball(64, (distance + 1) // 2)])
    around = crowded.select("fingerprint", F.explode(F.transform(whole, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("key"))
    stars = around.select("fingerprint", F.min("fingerprint").over(Window.partitionBy("key")).alias("hub"))
    return groups.mapInArrow(compare, "a long, b long").union(stars.where("fingerprint <> hub")).distinct()


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (signed 64-bit) and component_id of every document.

    Documents belong together if a chain of fingerprints at most ``distance`` bits apart connects
    them; ``component_id`` is the smallest doc_id of the chain.  NULL texts have fingerprint zero and
    are linked like any other.  Equal fingerprints are one node, so a large group of copies costs no
    more than one document.  Rows with a NULL doc_id get a component from the others, if any.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints(flatten(batch.column("text")), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    printed = stored(map_texts(documents.select(F.col("doc_id").cast("long"), "text"),
        run, "doc_id long, fingerprint long"), "fingerprints")
    nodes = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(nodes.select("fingerprint"), distance))
    rooted = nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return printed.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id, with its own columns.

    Rows that repeat a doc_id are kept or dropped together; rows without a doc_id are kept.
    """
    found = near_duplicates(documents, shingle, distance)
    first = found.where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(first, "doc_id", "left_semi").select(documents.columns).union(
        documents.where("doc_id is null"))
