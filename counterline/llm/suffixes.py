"""Remove byte passages that occur more than once, found with sorted suffixes.

Every window of ``length`` bytes is represented by the largest hash among the short grams inside it.
Equal windows have equal representatives, so only windows whose representative occurs twice or more can
repeat.  Neighbouring windows with one representative travel as one snippet to where that key meets.

There the snippets' suffixes are sorted in two stages: those smaller than the suffix after them are
sorted directly, all others follow from one scan over the buckets of first bytes.  Suffixes next to each
other in this order that share ``length`` bytes are repeats.

A passage that very many documents share, each with other text around it, would bring too much to one
key.  Windows with such a crowded key are sent one by one instead, as 128 bits of hash, and meet by these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from counterline.llm.key_filter import KeyFilter, filter_of, repeated_counts
from counterline.llm.recompression import merged, powers
from counterline.llm.textbytes import Texts, flatten, hash_spans, map_texts, mix, pieces, runs, schema_with

LENGTH = 200
GRAM = 32
PART = 2 << 20
BLOCK = 2 << 20
# A key that occurs more often than this is crowded: its snippets could be more than BLOCK bytes.
CROWDED = BLOCK // (2 * LENGTH - GRAM)
# Windows of crowded keys travel in groups of about this many.
GROUP = 1 << 16
WINDOW = np.dtype([("name", "<u8"), ("check", "<u8"), ("doc_id", "<i8"), ("start", "<i4")])
_BASE = 0x9E3779B97F4A7C15


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (maximum or minimum) over each stretch of ``width`` values, by doubling."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def _representatives(part: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows and their representatives; positions of chosen grams and their hashes."""
    n = len(part.data)
    size = np.diff(part.offsets)
    if size.max(initial=0) < length:
        none = np.zeros(0, np.int64)
        return none, none.view(np.uint64), none, none.view(np.uint64)
    odd, back = powers(_BASE, n + 1), powers(pow(_BASE, -1, 1 << 64), n + 1)
    prefix = np.append(np.uint64(0), np.cumsum((part.data + np.uint64(1)) * odd[:n]))
    gram = mix((prefix[GRAM:] - prefix[:-GRAM]) * back[: n - GRAM + 1]) | np.uint64(1)
    reach = length - GRAM + 1
    best = _slide(gram, reach, np.maximum)
    whole = np.ones(len(best), bool)
    cover = np.minimum(size, length - 1)
    inside = np.repeat(part.offsets[1:] - cover, cover) + np.arange(int(cover.sum())) - np.repeat(np.cumsum(cover) - cover, cover)
    whole[inside[inside < len(whole)]] = False
    # A gram is chosen if it is the largest of some window around it.
    framed = np.concatenate([np.full(reach - 1, ~np.uint64(0)), np.where(whole, best, ~np.uint64(0)), np.full(reach - 1, ~np.uint64(0))])
    chosen = np.flatnonzero(_slide(framed, reach, np.minimum)[: len(gram)] == gram)
    at = np.flatnonzero(whole)
    return at, best[at], chosen, gram[chosen]


def _words_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes from each position, as numbers that sort like the bytes; ``data`` has 8 spare bytes."""
    return np.ndarray((len(data) - 7,), dtype=">u8", buffer=data.data, strides=(1,))[at].astype(np.uint64)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, exact for the first ``depth`` bytes.

    A suffix is small if it is smaller than the one after it.  Small suffixes are compared byte by
    byte, eight at a time, and only while their group holds different texts.  A large suffix starts with
    a byte no smaller than the next one, so its successor is already placed when its bucket is scanned.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    differs = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    upto = differs[np.searchsorted(differs, np.arange(n))]
    small = padded[upto] < padded[upto + 1]
    small[upto == n - 1] = False
    order = np.flatnonzero(small)
    # A hash of everything up to the depth tells groups that are all equal, which need no more work.
    reach = np.minimum(order + depth, n)
    odd, back = powers(_BASE, n + 1), powers(pow(_BASE, -1, 1 << 64), n + 1)
    prefix = np.append(np.uint64(0), np.cumsum((text + np.uint64(1)) * odd[:n]))
    content = mix((prefix[reach] - prefix[order]) * back[order])
    place = np.arange(len(order))
    group = np.zeros(len(order), np.int64)
    for offset in range(0, depth, 8):
        key = _words_at(padded, order[place] + offset)
        rank = np.lexsort((key, group)) if offset else np.argsort(key, kind="stable")
        moved, key, group = order[place][rank], key[rank], group[rank]
        inner = content[place][rank]
        order[place], content[place] = moved, inner
        new = np.ones(len(place), bool)
        new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        group = np.cumsum(new) - 1
        heads = np.flatnonzero(new)
        if not len(heads):
            break
        mixed = np.minimum.reduceat(inner, heads) != np.maximum.reduceat(inner, heads)
        live = mixed[group]
        place, group = place[live], group[live]
        if not len(place):
            break
    first = text[order]
    bounds = np.searchsorted(first, np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        turn = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        large = []
        while len(turn):
            large.append(turn)
            turn = turn[turn > 0] - 1
            turn = turn[(text[turn] == byte) & ~small[turn]]
        bucket = np.concatenate([*large, order[bounds[byte]: bounds[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0].astype(np.int64) - 1
        before = before[text[before] > byte]
        target = text[before]
        sort = np.argsort(target, kind="stable")
        before, target = before[sort], target[sort]
        if not len(target):
            continue
        cuts = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        for a, b in zip(cuts, [*cuts[1:], len(target)], strict=True):
            waiting[target[a]].append(before[a:b])
    return np.concatenate(out).astype(np.int64)


def repeated_starts(text: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Marks valid positions whose next ``length`` bytes also start at another valid position."""
    order = suffix_order(text, length)
    order = order[valid[order]]
    left, right = order[:-1], order[1:]
    padded = np.concatenate([text, np.zeros(length + 16, np.uint8)])
    live = np.arange(len(left))
    for offset in [*range(0, length - 7, 8), length - 8]:
        live = live[_words_at(padded, left[live] + offset) == _words_at(padded, right[live] + offset)]
    out = np.zeros(len(text), bool)
    out[left[live]] = out[right[live]] = True
    return out


def _copies(key: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For snippets with their keys and content hashes: how often each content occurs, and one of each."""
    _, first, which, count = np.unique(np.stack([key, name], 1), axis=0, return_index=True, return_inverse=True, return_counts=True)
    return count[which.ravel()], first


RANGES = "doc_id long, start int, end int"


def _ranges(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                                      names=["doc_id", "start", "end"])


def _snippets(ids, start, end, key, text=None) -> pa.RecordBatch:
    """Ranges on their way to where their key meets; those without text are known to repeat."""
    text = pa.nulls(len(ids), pa.binary()) if text is None else pa.array(text, pa.binary())
    return pa.RecordBatch.from_arrays([*_ranges(ids, start, end).columns, pa.array(key.view(np.int64)), text],
                                      names=["doc_id", "start", "end", "key", "text"])


def _by_content(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows with equal ones side by side; marks at the first of each content; how often each occurs."""
    windows = windows[np.lexsort((windows["check"], windows["name"]))]
    name, check = windows["name"], windows["check"]
    new = np.ones(len(windows), bool)
    new[1:] = (name[1:] != name[:-1]) | (check[1:] != check[:-1])
    return windows, new, np.diff(np.append(np.flatnonzero(new), len(windows)))[np.cumsum(new) - 1]


def _covered(windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ranges (doc_id, start, end) that windows cover together."""
    windows = windows[np.lexsort((windows["start"], windows["doc_id"]))]
    start = windows["start"].astype(np.int64)
    return merged(windows["doc_id"].astype(np.int64), start, start + length)


def _grouped(windows: np.ndarray, groups: int) -> pa.RecordBatch:
    """Windows, sorted by name, as one row without a doc_id for each group that they belong to."""
    group = ((windows["name"] >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
    cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
    raw, at = windows.tobytes(), (cuts * WINDOW.itemsize).tolist()
    none, zero = pa.nulls(len(cuts) - 1, pa.int64()), pa.array(np.zeros(len(cuts) - 1, np.int32))
    return pa.RecordBatch.from_arrays(
        [none, zero, zero, pa.array(mix(group[cuts[:-1]]).view(np.int64)),
         pa.array([raw[a:b] for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())],
        names=["doc_id", "start", "end", "key", "text"])


def meeting_rows(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """What has to be compared, by the ``key`` where it meets: snippets, or windows of crowded keys."""
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in pieces(flatten(batch.column("text")), PART):
                key, number = np.unique(_representatives(part, length)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(number)], names=["key", "n"])

    counts = repeated_counts(map_texts(documents.select("text"), grams, "key long, n long"))
    shared, crowd = filter_of(counts), counts.where(F.col("n") > CROWDED)
    crowded = filter_of(crowd)
    groups = (crowd.agg(F.sum("n")).first()[0] or 0) * (length - GRAM + 1) // GROUP + 1
    shipped = documents.sparkSession.sparkContext.broadcast(((shared.bits, shared.log2), (crowded.bits, crowded.log2)))

    def snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, crowded = (KeyFilter(*x) for x in shipped.value)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for begin, part in pieces(flatten(batch.column("text")), PART):
                at, best, _, _ = _representatives(part, length)
                if not len(at):
                    continue
                new = np.append(True, (best[1:] != best[:-1]) | (at[1:] != at[:-1] + 1))
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(at)) - 1
                may = shared.may_hold(best[head])
                key, start, end = best[head][may], at[head][may], at[tail][may] + length
                if not len(key):
                    continue
                owner = np.searchsorted(part.offsets, start, "right") - 1
                times, one = _copies(key, hash_spans(part.data, start, end))
                zero = part.offsets[owner]
                # Copies met in this part are repeats already; one of each is left to compare with others.
                sure = times > 1
                yield _snippets(ids[begin + owner[sure]], (start - zero)[sure], (end - zero)[sure], mix(start[sure].view(np.uint64)))
                many = crowded.may_hold(key[one])
                if many.any():
                    row, one = one[many], one[~many]
                    number = end[row] - start[row] - length + 1
                    at = np.repeat(start[row] - np.cumsum(number) + number, number) + np.arange(int(number.sum()))
                    windows = np.empty(len(at), WINDOW)
                    windows["name"] = hash_spans(part.data, at, at + length)
                    windows["check"] = hash_spans(part.data, at, at + length, 1)
                    windows["doc_id"] = np.repeat(ids[begin + owner[row]], number)
                    windows["start"] = at - np.repeat(zero[row], number)
                    windows, new, times = _by_content(windows)
                    doc, low, high = _covered(windows[times > 1], length)
                    yield _snippets(doc, low, high, mix((doc ^ low).view(np.uint64)))
                    # One of each goes on; a negative start says that it is known to repeat.
                    windows["start"][times > 1] = -1
                    yield _grouped(windows[new], groups)
                raw = part.data.tobytes()
                yield _snippets(ids[begin + owner[one]], (start - zero)[one], (end - zero)[one], key[one],
                                  [raw[a:b] for a, b in zip(start[one].tolist(), end[one].tolist(), strict=True)])

    return map_texts(documents, snippets, RANGES + ", key long, text binary")


def repeated_bytes(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (doc_id, start, end) covered by strings of ``length`` bytes that also start elsewhere."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def settle(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            single = rows["doc_id"].is_null()
            windows = np.frombuffer(b"".join(rows.filter(single)["text"].to_pylist()), WINDOW)
            if len(windows):
                windows, _, times = _by_content(windows)
                yield _ranges(*_covered(windows[(times > 1) & (windows["start"] >= 0)], length))
                rows = rows.filter(pc.invert(single))
            known = rows["text"].is_null()
            yield from rows.filter(known).select(["doc_id", "start", "end"]).combine_chunks().to_batches()
            rows = rows.filter(pc.invert(known))
            key = rows["key"].to_numpy().view(np.uint64)
            ids, start = rows["doc_id"].to_numpy(), rows["start"].to_numpy()
            end = rows["end"].to_numpy()
            texts = flatten(rows["text"].combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
            times, one = _copies(key, hash_spans(texts.data, texts.offsets[:-1], texts.offsets[1:]))
            yield _ranges(ids[times > 1], start[times > 1], end[times > 1])
            # If all snippets of a key are copies of one text, nothing is left to find.
            name, number = np.unique(key[one], return_counts=True)
            left = np.sort(one[(number[np.searchsorted(name, key[one])] > 1) | (times[one] == 1)])
            size = np.diff(texts.offsets)[left]
            for a, b in _blocks(key[left], size):
                lengths = size[a:b] + 1
                begins = np.cumsum(lengths) - lengths
                source = np.repeat(texts.offsets[left[a:b]] - begins, lengths) + np.arange(int(lengths.sum()))
                text = np.append(texts.data, np.uint8(0))[source]
                text[begins + lengths - 1] = 0
                windows = size[a:b] - length + 1
                at = np.repeat(begins - np.cumsum(windows) + windows, windows) + np.arange(int(windows.sum()))
                valid = np.zeros(len(text), bool)
                valid[at] = True
                hit = np.flatnonzero(repeated_starts(text, valid, length))
                row = np.searchsorted(begins, hit, "right") - 1
                row, low, high = merged(row, hit - begins[row], hit - begins[row] + length)
                mine = left[a:b][row]
                yield _ranges(ids[mine], start[mine] + low, start[mine] + high)

        for batch in batches:
            if len(batch):
                held.append(pa.Table.from_batches([batch]))
            if sum(x.nbytes for x in held) > 8 * BLOCK:
                rows = pa.concat_tables(held)
                last = rows["key"][-1].as_py()
                cut = int(np.flatnonzero(rows["key"].to_numpy() != last)[-1:].sum()) + 1 if rows["key"][0].as_py() != last else 0
                if cut:
                    yield from settle(rows.slice(0, cut))
                held = [rows.slice(cut)]
        if held:
            yield from settle(pa.concat_tables(held))

    return meeting_rows(documents, length).repartition("key").sortWithinPartitions("key").mapInArrow(compare, RANGES)


def _blocks(key: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut snippets, sorted by key, between keys into blocks of about BLOCK bytes."""
    ends = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key)) if len(key) else []
    total, begin = np.append(0, np.cumsum(size)), 0
    for end in ends:
        if total[end] - total[begin] >= BLOCK or end == len(key):
            yield begin, int(end)
            begin = int(end)


def without_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` plus ``_kept`` (remaining bytes), ``_bytes`` and ``_removed`` (ranges taken out).

    A byte goes if any string of ``length`` bytes that covers it also starts anywhere else, in another
    document or the same one; no copy stays.  Matches never cross documents and are judged on the texts
    as given.  NULL is the empty text.  Documents without a doc_id take no part and stay whole.
    """
    ranges = repeated_bytes(documents, length).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("start", "end")).alias("_ranges"))
    joined = documents.drop("_doc", "_ranges", "_kept", "_bytes", "_removed").join(
        ranges, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    names = [c for c in joined.columns if c != "_ranges"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            texts = flatten(batch.column("text"))
            for begin, part in pieces(texts):
                mine = batch.column("_ranges").slice(begin, len(part))
                size = mine.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                flat, zero, n = mine.flatten(), np.repeat(part.offsets[:-1], size), len(part.data)
                depth = np.cumsum(np.bincount(flat.field("start").to_numpy() + zero, minlength=n + 1)
                                  - np.bincount(flat.field("end").to_numpy() + zero, minlength=n + 1))[:n]
                gone = runs(part, depth > 0)
                left = part.data[depth == 0].tobytes()
                upto = np.append(0, np.cumsum(depth == 0))[part.offsets].tolist()
                kept += [left[a:b] for a, b in zip(upto[:-1], upto[1:], strict=True)]
                zero = part.offsets[gone.owner()]
                removed += np.split(np.stack([gone.starts - zero, gone.ends - zero], 1), gone.first[1:-1])
            spans = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum([len(x) for x in removed])).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(np.concatenate([x[:, i] for x in removed] or [np.zeros(0, np.int64)]))
                                            for i in (0, 1)], names=["start", "end"]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(kept, pa.binary()), pa.array(np.diff(texts.offsets)), spans],
                names=[*names, "_kept", "_bytes", "_removed"])

    spans = T.ArrayType(T.StructType().add("start", "long").add("end", "long"))
    schema = schema_with(joined.select(names), "_kept", T.BinaryType()).add("_bytes", "long").add("_removed", spans)
    return map_texts(joined, cut, schema)


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes removed from each document because 200 in a row occur elsewhere, and what is left as SHA-256.

    doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    gone = F.aggregate("_removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return without_passages(documents).select(
        "doc_id", F.col("_bytes").alias("n_bytes"), gone.alias("n_removed"),
        F.size("_removed").cast("long").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"))
