"""Count the tokens of texts, merging all words of a batch at the same time.

The words of a batch lie end to end in one array of symbols.  In each round every word joins its pair of
lowest rank wherever it occurs, and words without a pair left drop out with the number of their symbols.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from tokenizers import Tokenizer

from counterline.llm.textbytes import SPACE, Texts, flatten, map_texts, pieces

LIMIT = 1024
NO_RANK = np.int32(2**31 - 1)
# First bytes of the UTF-8 characters that are white space outside ASCII.
WIDE_SPACE = [0xC2, 0xE1, 0xE2, 0xE3]


class Merges:
    """The merge rules of a byte-level BPE tokenizer, from the text of its ``tokenizer.json``."""

    def __init__(self, content: str):
        parsed = json.loads(content)
        vocabulary, rules = parsed["model"]["vocab"], parsed["model"]["merges"]
        rules = [rule.split(" ") if isinstance(rule, str) else rule for rule in rules]
        made = dict.fromkeys((token for token in vocabulary if len(token) == 1), -1)
        for rank, (left, right) in enumerate(rules):
            # Joining every occurrence at once is right only if a new symbol can't take part in an earlier rule.
            if left not in made or right not in made or left + right in made:
                raise ValueError(f"merge rule {rank} makes or uses a symbol out of order")
            made[left + right] = rank
        self.size = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in rules], np.int64)
        self.rank = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.rank]
        self.result = np.array([vocabulary[a + b] for a, b in rules], np.int64)
        self.symbol = np.zeros(max(map(ord, (t for t in vocabulary if len(t) == 1))) + 1, np.int64)
        for token, number in vocabulary.items():
            if len(token) == 1:
                self.symbol[ord(token)] = number
        # Two characters that no token holds side by side are never joined, so a word can be cut between them.
        self.touching = np.zeros((len(self.symbol), len(self.symbol)), bool)
        characters = np.frombuffer("\0".join(made).encode("utf-32-le"), np.uint32)
        self.touching[characters[:-1], characters[1:]] = True

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not len(self.pairs):
            return np.full(len(left), NO_RANK)
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.rank[at], NO_RANK)

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word; a word is written in the vocabulary's characters."""
        total = np.zeros(len(words), np.int64)
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        if not len(characters):
            return total
        size = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.zeros(len(characters), bool)
        begins[(np.cumsum(size) - size)[size > 0]] = True
        begins[1:] |= ~self.touching[characters[:-1], characters[1:]]
        first = np.flatnonzero(begins)
        owner = np.repeat(np.arange(len(words)), size)[first]
        symbols = self.symbol[characters]
        rank = np.full(len(symbols), NO_RANK)
        inner = np.flatnonzero(~begins[1:])
        rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        while len(first):
            size = np.diff(first, append=len(symbols))
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == NO_RANK
            if done.any():
                np.add.at(total, owner[done], size[done])
                kept = np.repeat(~done, size)
                symbols, rank = symbols[kept], rank[kept]
                owner, lowest, size = owner[~done], lowest[~done], size[~done]
                first = np.cumsum(size) - size
                if not len(first):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, size))
            # In a run such as "aaaa" pairs overlap: every second one counts, from the left.
            new_run = np.diff(hit, prepend=-2) != 1
            place = np.arange(len(hit))
            hit = hit[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            symbols[hit] = self.result[rank[hit]]
            last = np.zeros(len(symbols), bool)
            last[first[1:] - 1] = last[-1] = True
            last[hit] = last[hit + 1]
            kept = np.ones(len(symbols), bool)
            kept[hit + 1] = False
            moved = hit - np.arange(len(hit))
            first = first - np.searchsorted(hit + 1, first)
            symbols, rank, last = symbols[kept], rank[kept], last[kept]
            before = moved[moved > 0] - 1
            changed = np.concatenate([moved, before])
            rank[changed] = NO_RANK
            changed = changed[~last[changed]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        return total


class Counter:
    """Counts tokens as the tokenizer does that the text of a ``tokenizer.json`` describes."""

    def __init__(self, content: str):
        self.merges = Merges(content)
        self.split = Tokenizer.from_str(content).pre_tokenizer.pre_tokenize_str
        self.special = {token["content"] for token in json.loads(content).get("added_tokens", [])}
        listed = sorted((s.encode() for s in self.special), key=len, reverse=True)
        self.find_special = re.compile(b"|".join(map(re.escape, listed))).finditer if listed else lambda _: ()

    def specials(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Where special tokens begin and end, never across two texts."""
        spans = np.array([m.span() for m in self.find_special(texts.data.tobytes())], np.int64).reshape(-1, 2)
        text = np.searchsorted(texts.offsets, spans[:, 0], "right")
        spans = spans[spans[:, 1] <= texts.offsets[np.minimum(text, len(texts))]]
        return spans[:, 0], spans[:, 1]

    def count(self, texts: Texts) -> np.ndarray:
        """The number of tokens of each text.

        No token holds a space followed by a visible character, except at its start.  So texts are cut
        there, and each distinct part and each distinct word in it is looked at once.
        """
        data = texts.data
        if not len(data):
            return np.zeros(len(texts), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        after = SPACE.copy()
        after[WIDE_SPACE] = True
        cut[: len(data) - 1] = (data[:-1] == 0x20) & ~after[data[1:]]
        begin, end = self.specials(texts)
        cut[begin[begin > 0] - 1] = False  # a special token ends the white space before it
        cut[begin] = cut[end] = cut[texts.offsets] = True
        places = np.flatnonzero(cut)
        parts = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int64)),
                                                 pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        known = parts.dictionary.to_pylist()
        split = [[] if part in self.special else [word for word, _ in self.split(part)] for part in known]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        words = pa.array(chain.from_iterable(split), pa.large_string()).dictionary_encode()
        tokens = self.merges.count(words.dictionary.to_pylist())[words.indices.to_numpy()]
        running = np.append(0, np.cumsum(tokens))
        ends = np.cumsum(sizes)
        each = running[ends] - running[ends - sizes]
        each[[i for i, part in enumerate(known) if part in self.special]] = 1
        running = np.append(0, np.cumsum(each[parts.indices.to_numpy()]))
        return np.diff(running[np.searchsorted(places, texts.offsets)])


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every text, one row for each row of ``documents``.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``, read once; its text travels with the
    tasks.  Strings of special tokens inside a text count as that one token; none are added around it.  A NULL text
    counts as empty: no bytes, no tokens.  Other columns are not looked at.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shipped = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or Counter(shipped.value)
            texts = flatten(batch.column("text"))
            found = [counter.count(part) for _, part in pieces(texts, 8 << 20)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(texts.offsets)),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], names=["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    return map_texts(documents.select("doc_id", "text"), count, schema)


def document_lengths(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 1,024 tokens.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
