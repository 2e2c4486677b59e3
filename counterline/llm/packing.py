"""Pack tokenized documents into training sequences of fixed length with little padding.

Each task keeps a fixed number of sequences open.  A document goes where it leaves the smallest gap.
If it fits nowhere, the fullest open sequence is filled with its beginning and closed, and the rest
starts afresh.  What is still open at the end of the tasks is merged by the same rule.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from counterline.llm.scratch import stored
from counterline.llm.textbytes import SPACE, Texts, flatten, hash_spans, map_texts, pieces

LENGTH = 2048
OPEN = 16
END = 1
MERGE = 64
# How byte-level tokenizers of this family cut text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# First bytes of the UTF-8 characters that are white space outside ASCII.
WIDE_SPACE = [0xC2, 0xE1, 0xE2, 0xE3]


def load_tokenizer(content: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from the text of its ``tokenizer.json``.

    The file writes each byte as a printable character: bytes that print stand for themselves, the
    others follow in order from character 256 on.
    """
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(kept)))}
    parsed = json.loads(content)
    special = {token["content"]: token["id"] for token in parsed.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in parsed["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(texts: Texts, tokenizer: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by the end id, and where each text begins.

    No token holds a space followed by a visible character, except at its start.  So texts are cut
    there, and each distinct part is encoded once.
    """
    data = texts.data
    cut = np.zeros(len(data) + 1, bool)
    after = SPACE.copy()
    after[WIDE_SPACE] = True
    if len(data):
        cut[: len(data) - 1] = (data[:-1] == 0x20) & ~after[data[1:]]
    cut[texts.offsets] = True
    starts = np.flatnonzero(cut)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    _, example, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    known = [tokenizer.encode(raw[a:b].decode(), allowed_special="all")
             for a, b in zip(starts[example].tolist(), ends[example].tolist(), strict=True)]
    known.append([END])
    sizes = np.fromiter(map(len, known), np.int64, len(known))
    ids = np.fromiter(chain.from_iterable(known), np.uint32, int(sizes.sum()))
    place = np.searchsorted(starts, texts.offsets[1:])
    which = np.insert(which, place, len(known) - 1)
    length = sizes[which]
    begins = np.cumsum(length) - length
    out = ids[np.arange(int(length.sum())) + np.repeat((np.cumsum(sizes) - sizes)[which] - begins, length)]
    return out, np.append(0, (begins + length)[place + np.arange(len(place))])


class Packer:
    """Open sequences and the pieces in them; closed ones come out as rows."""

    def __init__(self, first: int, length: int, open_: int):
        self.next, self.length, self.most = first, length, open_
        self.open: dict[int, tuple[int, list]] = {}
        self.rows: list[tuple] = []

    def put(self, doc: int | None, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids):
            fits = [(used, key) for key, (used, _) in self.open.items() if used + len(ids) <= self.length]
            if fits:
                used, key = max(fits)
            elif len(self.open) < self.most or len(ids) >= self.length:
                used, key = 0, self.next
                self.next += 1
                self.open[key] = (0, [])
            else:
                used, key = max((used, key) for key, (used, _) in self.open.items())
            head = ids[: self.length - used]
            self.open[key][1].append((doc, start, head.tobytes(), total, key, used))
            self.open[key] = (used + len(head), self.open[key][1])
            if used + len(head) == self.length:
                self.rows += self.open.pop(key)[1]
            start, ids = start + len(head), ids[len(head):]

    def take(self, unfinished: int | None = None) -> pa.RecordBatch:
        """Rows of closed sequences; with ``unfinished``, those of open ones marked with that group."""
        rows = self.rows if unfinished is None else list(chain.from_iterable(x[1] for x in self.open.values()))
        self.rows = []
        columns = list(zip(*rows, strict=True)) or [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([unfinished] * len(rows), pa.int64())],
                                          names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "unfinished"])


ROWS = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, unfinished long"


def pack(documents: DataFrame, tokenizer: str, length: int = LENGTH, open_sequences: int = OPEN) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a byte-level ``tokenizer.json``; its text travels with the tasks.  Per
    piece: doc_id, start (tokens of the document before it), ids (little-endian unsigned 32-bit
    numbers), doc_tokens, sequence_id and offset in that sequence.  A NULL text is an empty one, which
    still has its end token.  Every token is in exactly one piece.  Only the last sequence of each
    merged group of tasks is shorter than ``length``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shipped = documents.sparkSession.sparkContext.broadcast(file.read())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        packer, encoding = Packer(task << 32, length, open_sequences), None
        for batch in batches:
            encoding = encoding or load_tokenizer(shipped.value)
            names = batch.column("doc_id").to_pylist()
            for begin, part in pieces(flatten(batch.column("text")), 8 << 20):
                ids, first = encode(part, encoding)
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                    packer.put(names[begin + i], 0, ids[a:b], b - a)
                yield packer.take()
        yield packer.take(task // MERGE)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, group = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["unfinished"] != group:
                    if packer:
                        yield packer.take(-1)
                    group = row["unfinished"]
                    packer = Packer((1 << 62) + (group << 32), length, 1)
                packer.put(row["doc_id"], row["start"], np.frombuffer(row["ids"], np.uint32), row["doc_tokens"])
            yield packer.take()
        if packer:
            yield packer.take(-1)

    placed = stored(map_texts(documents.select(F.col("doc_id").cast("long"), "text"), place, ROWS), "packed")
    rest = placed.where("unfinished is not null").repartition("unfinished").sortWithinPartitions(
        "unfinished", "sequence_id", "offset")
    return placed.where("unfinished is null").union(rest.mapInArrow(merge, ROWS)).drop("unfinished")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return piece_checksums(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)


def piece_checksums(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``pack`` with the length and CRC-32 of each piece's ids in place of the ids."""
    packed = pack(documents, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
