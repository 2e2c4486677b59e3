"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from counterline.llm import ftrl
from counterline.llm.ftrl import count_buckets
from counterline.llm.textbytes import LOWER, Texts, flatten, hash_spans, map_texts, mix, pieces, runs, schema_with

BITS = 20
SAMPLE = 12_000
SETTINGS = ftrl.Settings(alpha=1.0, beta=1.0, l1=4.0, l2=0.0, epochs=3)
# Words are runs of letters, so punctuation around an insult doesn't hide it.  Every byte of a
# non-ASCII character counts as a letter.
LETTER = np.zeros(256, dtype=bool)
LETTER[ord("A"): ord("Z") + 1] = LETTER[ord("a"): ord("z") + 1] = LETTER[128:] = True


def _ngrams(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Single words, neighbouring pairs and pairs with one word skipped, as (text, bucket)."""
    lower = LOWER[part.data]
    found = runs(part, LETTER[part.data])
    name = hash_spans(lower, found.starts, found.ends)
    owner = found.owner()
    owners, hashes = [owner], [name]
    for gap in (1, 2):
        at = gap + np.flatnonzero(owner[gap:] == owner[:-gap])
        owners.append(owner[at])
        hashes.append(mix(name[at - gap] * np.uint64(2 * gap + 1) ^ name[at]))
    return np.concatenate(owners), np.concatenate(hashes) >> np.uint64(64 - BITS)


def _features(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return count_buckets(*_ngrams(part), BITS)


def train_toxicity(documents: DataFrame, labels: DataFrame, keep=None, sample: int = SAMPLE) -> ftrl.Model:
    """Learn ``labels.toxic`` from at most ``sample`` labelled documents for which ``keep`` holds."""
    rows = ftrl.labelled_sample(documents, labels, "toxic", F.lit(True) if keep is None else keep, sample)
    return ftrl.train(rows, _features, lambda counts: np.ones(len(counts)), 1 << BITS, SETTINGS)


def toxicity_scores(documents: DataFrame, model: ftrl.Model, column: str = "score") -> DataFrame:
    """``documents`` plus ``column`` (0 to 1): the chance that a text is toxic.

    A feature counts once however often it occurs in a text.  Only ``text`` is read; NULL and empty
    texts get the score of the constant term.  An input column of that name is replaced.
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
                used = weights[buckets.astype(np.int64)] != 0
                owner, buckets, _ = count_buckets(owner[used], buckets[used], BITS)
                margin[begin: begin + len(part)] += np.bincount(owner, weights[buckets], len(part))
            values = pa.array(1 / (1 + np.exp(-np.clip(margin, -35, 35))))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, column])

    return map_texts(rest, score, schema_with(rest, column, T.DoubleType()))


def held_out_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is never learned from.

    doc_id, held_out, score, predicted (1 from a score of 0.3 on).
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = ftrl.remainder("doc_id", 4) == 2
    model = train_toxicity(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"), keep=~held_out)
    scored = toxicity_scores(documents, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
