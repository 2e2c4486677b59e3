"""Quality classifier: hashed word n-grams, follow-the-regularised-leader training, sparse dot products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from counterline.llm import ftrl
from counterline.llm.ftrl import count_buckets
from counterline.llm.textbytes import (
    LOWER, Texts, flatten, hash_spans, map_texts, mix, pieces, schema_with, with_own_columns, words,
)

BITS = 18
SAMPLE = 12_000
SETTINGS = ftrl.Settings(alpha=1.0, beta=1.0, l1=0.02, l2=0.0, epochs=3)
# Lower-case letters (and all bytes of non-ASCII letters) count as "a", capitals as "A", digits as "0";
# punctuation stands for itself.
KIND = np.arange(256, dtype=np.uint8)
KIND[ord("a"): ord("z") + 1] = ord("a")
KIND[128:] = ord("a")
KIND[ord("A"): ord("Z") + 1] = ord("A")
KIND[ord("0"): ord("9") + 1] = ord("0")


def _ngrams(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Words, their shapes and pairs of each, as (text, bucket).

    A shape is how a word is written (its first two and last three kinds of character, and whether it
    repeats the word before), so that words never seen in training still tell tables, shouting and
    symbol noise from prose.
    """
    found = words(part)
    if not len(found.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    name = hash_spans(LOWER[part.data], found.starts, found.ends)
    kind = KIND[part.data].astype(np.uint64)
    shape = np.zeros(len(name), np.uint64)
    last = found.ends - 1
    for at in (found.starts, np.minimum(found.starts + 1, last), np.maximum(last - 2, found.starts),
               np.maximum(last - 1, found.starts), last):
        shape = (shape << np.uint64(8)) | kind[at]
    owner = found.owner()
    follows = np.zeros(len(name), bool)
    follows[1:] = owner[1:] == owner[:-1]
    same = follows.copy()
    same[1:] &= name[1:] == name[:-1]
    shape = mix((shape << np.uint64(1)) | same)
    at = np.flatnonzero(follows)
    hashes = [name, shape, mix(name[at - 1] * np.uint64(3) ^ name[at]), mix(shape[at - 1] * np.uint64(5) ^ shape[at])]
    return np.concatenate([owner, owner, owner[at], owner[at]]), np.concatenate(hashes) >> np.uint64(64 - BITS)


def _features(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return count_buckets(*_ngrams(part), BITS)


def _scale(counts: np.ndarray) -> np.ndarray:
    """Each text weighs the same however long it is: counts become shares (times four n-gram kinds)."""
    return 4.0 * counts / max(1, counts.sum())


def train_quality(documents: DataFrame, labels: DataFrame, keep=None, sample: int = SAMPLE) -> ftrl.Model:
    """Learn ``labels.quality`` from at most ``sample`` labelled documents for which ``keep`` holds."""
    rows = ftrl.labelled_sample(documents, labels, "quality", F.lit(True) if keep is None else keep, sample)
    return ftrl.train(rows, _features, _scale, 1 << BITS, SETTINGS)


def quality_scores(documents: DataFrame, model: ftrl.Model, column: str = "score") -> DataFrame:
    """``documents`` plus ``column`` (0 to 1): the chance that a text is of good quality.

    Only ``text`` is read.  NULL and empty texts get the score of the constant term.  All columns are
    kept; an input column of that name is replaced.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model.weights)
    rest = documents.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shipped.value
        for batch in batches:
            texts = flatten(batch.column("text"))
            margin = np.full(len(texts), float(weights[-1]))
            for begin, part in pieces(texts):
                owner, buckets = _ngrams(part)
                total = np.bincount(owner, weights[buckets.astype(np.int64)], len(part))
                margin[begin: begin + len(part)] += 4.0 * total / np.maximum(1, np.bincount(owner, minlength=len(part)))
            values = pa.array(1 / (1 + np.exp(-np.clip(margin, -35, 35))))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, column])

    return map_texts(rest, score, schema_with(rest, column, T.DoubleType()))


def held_out_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is never learned from.

    doc_id, held_out, score, predicted (1 from a score of 0.3 on).
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = ftrl.remainder("doc_id", 5) == 0
    model = train_quality(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"), keep=~held_out)
    scored = quality_scores(documents, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with their own columns."""
    model = train_quality(documents, labels)
    return with_own_columns(documents, lambda docs: quality_scores(docs, model, "_quality").where(F.col("_quality") >= threshold))
