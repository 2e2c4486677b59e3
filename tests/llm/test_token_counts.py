"""Token counts against the tokenizer library, on texts made up here."""

import os
import random

import pytest
from tokenizers import Tokenizer

from counterline.llm import token_counts

PIECES = ["a", "b", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "日本", "<|endoftext|>", "'s", "'", "123", "٣", "!",
          " ", "…", "😀", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts():
    draw = random.Random(1)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 30))) for _ in range(1500)]
    long = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=30_000))
    return [*texts, "a" * 5001, "ab" * 3000, long, "日本語 " * 90, "", "word", "word", None]


def test_counts_equal_the_library(spark, path):
    texts = _texts()
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long").repartition(3)
    found = token_counts.count_tokens(rows, path)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens"]
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    want = {i: (len((t or "").encode()), len(e.ids)) for i, (t, e) in enumerate(zip(texts, encoded, strict=True))}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found.collect()} == want


def test_missing_ids_repeated_rows_and_empty_tables(spark, path):
    rows = spark.createDataFrame([(None, "one two"), (7, "x"), (7, "x"), (7, None)], "doc_id long, text string")
    found = sorted(tuple(r) for r in token_counts.count_tokens(rows.where("doc_id = 7"), path).collect())
    assert found == [(7, 0, 0), (7, 1, 1), (7, 1, 1)]
    assert token_counts.count_tokens(rows, path).where("doc_id is null").first().n_tokens == 2
    assert token_counts.count_tokens(rows.limit(0), path).collect() == []


def test_rules_out_of_order_are_refused():
    rules = '{"model": {"vocab": {"a": 0, "b": 1, "aab": 2, "ab": 3}, "merges": ["a ab", "a b"]}}'
    with pytest.raises(ValueError, match="out of order"):
        token_counts.Merges(rules)
