"""Prepare a document corpus for training: filter, de-duplicate, mix and pack.

Each stage is a function of (spark, docs, folder) and reads what the stage before it has written.  All
but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterline.llm import mixing, packing, quality, recompression, simhash
from counterline.session import scratch_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def no_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more that appeared earlier."""
    return recompression.remove_repeats(docs)


def even_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with more even shares of sources, languages and topics."""
    return mixing.sample_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.piece_checksums(docs)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", no_repeats),
    ("mix", even_mix),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
