"""Logistic regression over hashed features, trained with follow-the-regularised-leader updates.

The learner keeps two numbers per coordinate: ``z`` (gradients seen, less what the weights already
account for) and ``n`` (squared gradients).  A weight is non-zero only where ``|z|`` exceeds the L1
strength, so a trained model is a short list of buckets and weights that is cheap to ship to tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from counterline.llm.textbytes import Texts, flatten, pieces

# texts -> (text of each feature, bucket, number of times it occurs there)
Features = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Settings:
    """Learning rate, regularisation and passes over the sample."""

    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    epochs: int = 3


@dataclass(frozen=True)
class Model:
    """Weights by bucket; the last entry is the constant term."""

    weights: np.ndarray


def count_buckets(owner: np.ndarray, buckets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum repeated (text, bucket) pairs."""
    pairs, counts = np.unique((owner.astype(np.uint64) << np.uint64(bits)) | buckets, return_counts=True)
    return (pairs >> np.uint64(bits)).astype(np.int64), (pairs & np.uint64((1 << bits) - 1)).astype(np.int64), counts


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, settings: Settings) -> Model:
    """Weights after ``epochs`` passes over sparse examples (buckets, values), in a fixed shuffled order."""
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    alpha, beta, l1, l2 = settings.alpha, settings.beta, settings.l1, settings.l2

    def weights(at):
        zs = z[at]
        out = -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        out[np.abs(zs) <= l1] = 0.0
        return out

    order = np.random.default_rng(7)
    for _ in range(settings.epochs):
        for i in order.permutation(len(examples)):
            at, values = examples[i]
            w = weights(at)
            margin = float(np.clip(w @ values, -35, 35))
            gradient = (1 / (1 + np.exp(-margin)) - labels[i]) * values
            root = np.sqrt(n[at])
            n[at] += gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - root) / alpha * w
    return Model(weights(np.arange(size + 1)).astype(np.float32))


def train(sample: DataFrame, features: Features, scale: Callable[[np.ndarray], np.ndarray], size: int,
          settings: Settings) -> Model:
    """Fit on a sample of (text, label) whose size the caller has bounded; one task learns, and only
    the weights come back.  Without any labelled row the model scores every text 0.5."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            for _, part in pieces(flatten(batch.column("text"))):
                owner, buckets, counts = features(part)
                cuts = np.searchsorted(owner, np.arange(len(part) + 1))
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    examples.append((np.append(buckets[a:b], size).astype(np.int32),
                                     np.append(scale(counts[a:b]), 1.0).astype(np.float32)))
        weights = fit(examples, np.array(labels, dtype=float), size, settings).weights
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(weights[used])],
                                         names=["bucket", "weight"])

    ordered = sample.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    # A shuffle, so that many tasks look for the sample and only its rows go to the one that learns.
    rows = ordered.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label").mapInArrow(
        learn, "bucket int, weight float").toArrow()
    weights = np.zeros(size + 1, np.float32)
    weights[rows["bucket"].to_numpy()] = rows["weight"].to_numpy()
    return Model(weights)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, keep, limit: int) -> DataFrame:
    """At most ``limit`` labelled documents (text, label), chosen by a hash of their id.

    The chosen ids are bounded by ``limit``, so they are broadcast and the documents are read once
    without a shuffle.  Rows with a NULL id or label are not learned from.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & keep)
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def remainder(column: str, divisor: int):
    """CRC-32 of an id written as text, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
