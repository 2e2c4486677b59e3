"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

Every paragraph hashes to a vector of 16-bit numbers and a document's fingerprint is the sum of its
paragraphs' vectors modulo 2**16.  The order of paragraphs doesn't matter, and adding or taking away
a paragraph adds or subtracts its vector, without reading the rest of the text.

The first lanes are uniform hashes of the whole paragraph: they decide equality.  The other lanes are
signed counts of the paragraph's three-word sequences, each in one lane: the difference of two
fingerprints there measures how much text two documents share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from counterline.llm.textbytes import (
    Texts, flatten, hash_spans, map_texts, mix, ngram_hashes, pieces, schema_with, words,
)

EQUAL_LANES = 32
SHARED_LANES = 256
SHINGLE = 3


def fingerprints(texts: Texts) -> np.ndarray:
    """One row of unsigned 16-bit lanes per text; the empty text is all zeros."""
    out = np.zeros((len(texts), EQUAL_LANES + SHARED_LANES), np.uint16)
    for begin, part in pieces(texts):
        breaks = np.flatnonzero(part.data == 0x0A)
        full = np.flatnonzero(np.diff(part.offsets))
        starts = np.sort(np.concatenate([part.offsets[full], breaks + 1]))
        ends = np.sort(np.concatenate([part.offsets[full + 1], breaks]))
        if not len(starts):
            continue
        names = hash_spans(part.data, starts, ends, 11)
        owner = full[np.searchsorted(part.offsets[full + 1], ends, "left")]
        lanes = np.stack([mix(names + np.uint64(k)) for k in range(1, EQUAL_LANES // 4 + 1)], 1).view(np.uint16)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        out[begin + owner[first], :EQUAL_LANES] = np.add.reduceat(lanes, first, axis=0, dtype=np.uint16)
        found = words(part)
        # Word sequences stay inside their paragraph; a shorter paragraph counts as one sequence.
        paragraph = np.searchsorted(starts, found.starts, "right") - 1
        cuts = np.searchsorted(paragraph, np.arange(len(starts) + 1))
        shingles, at = ngram_hashes(hash_spans(part.data, found.starts, found.ends), cuts, SHINGLE)
        short = np.flatnonzero((np.diff(cuts) > 0) & (np.diff(cuts) < SHINGLE))
        shingles = np.concatenate([shingles, names[short]])
        text = owner[np.concatenate([paragraph[at], short])]
        lane = (shingles >> np.uint64(8)).astype(np.int64) % SHARED_LANES
        sign = 1.0 - 2.0 * (shingles & np.uint64(1)).astype(np.float64)
        sums = np.bincount(text * SHARED_LANES + lane, sign, len(part) * SHARED_LANES)
        out[begin: begin + len(part), EQUAL_LANES:] = sums.reshape(len(part), -1).astype(np.int64).astype(np.uint16)
    return out


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprint of two texts' paragraphs together."""
    return left + right


def subtract(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprint after taking the paragraphs of ``right`` out of ``left``."""
    return left - right


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated share of common three-word sequences, 0 to 1; equal fingerprints give exactly 1."""
    a = left[:, EQUAL_LANES:].view(np.int16).astype(np.float64)
    b = right[:, EQUAL_LANES:].view(np.int16).astype(np.float64)
    total = (a * a).sum(1) + (b * b).sum(1)
    shared = np.clip(2 * (a * b).sum(1) / np.maximum(total, 1), 0, 1)
    return np.where((left == right).all(1), 1.0, shared)


def as_text(prints: np.ndarray) -> pa.Array:
    """Fingerprints as lower-case hexadecimal."""
    return pa.array([row.tobytes().hex() for row in prints], pa.string())


def document_fingerprints(documents: DataFrame, column: str = "fingerprint") -> DataFrame:
    """``documents`` plus the fingerprint of each whole ``text`` as hexadecimal text.

    NULL counts as the empty text.  An input column of the same name is replaced.
    """
    rest = documents.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, as_text(fingerprints(flatten(batch.column("text"))))],
                                             names=[*batch.schema.names, column])

    return map_texts(rest, run, schema_with(rest, column, T.StringType()))


def _with_successors(documents: DataFrame) -> DataFrame:
    """Rows in runs of ascending doc_id; each run ends with a copy of the row that follows it.

    Ranges of ids are cut at quantiles, so a run is about one partition.  The only rows that are sent
    twice are the first of each run.  The run after the last is the first.  NULL ids come last.
    """
    runs = max(1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = documents.approxQuantile("doc_id", [i / runs for i in range(1, runs)], 0.1 / runs) if runs > 1 else []
    splits = [float("-inf"), *sorted(set(cuts or [0.0])), float("inf")]
    numbered = Bucketizer(splits=splits, inputCol="_id", outputCol="_run", handleInvalid="keep").transform(
        documents.select("doc_id", "text", F.col("doc_id").cast("double").alias("_id"))).drop("_id") \
        .withColumn("_run", F.coalesce("_run", F.lit(float(len(splits)))))
    heads = sorted(numbered.groupBy("_run").agg(F.min("doc_id").alias("head")).collect())
    before = [(row["head"], heads[i - 1]["_run"]) for i, row in enumerate(heads)]
    sent = documents.sparkSession.createDataFrame(before, "head long, before double")
    joined = numbered.join(F.broadcast(sent), F.col("doc_id").eqNullSafe(F.col("head")), "left")
    places = F.array_compact(F.array(
        F.struct(F.col("_run").alias("run"), F.lit(False).alias("copy")),
        F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("run"), F.lit(True).alias("copy")))))
    placed = joined.select("doc_id", "text", F.explode(places).alias("_at")).select("doc_id", "text", "_at.*")
    return placed.repartition(runs, "run").sortWithinPartitions("run", "copy", F.asc_nulls_last("doc_id"), "text")


def edit_likeness(documents: DataFrame) -> DataFrame:
    """How fingerprints react to an edit that replaces the last quarter of each text.

    The last quarter of a text's characters makes way for as many characters from the start of the
    next document by doc_id (after the last comes the first).  Per document: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness to the edited
    text and to the next document).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row seen: its successor comes with the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if held is not None:
                rows = pa.concat_tables([held, rows]).combine_chunks()
            held = rows.slice(rows.num_rows - 1)
            texts = rows["text"].to_pylist()
            texts = [text or "" for text in texts]
            where, copy = rows["run"].to_pylist(), rows["copy"].to_pylist()
            own = [i for i in range(len(texts) - 1) if not copy[i] and where[i] == where[i + 1]]
            if not own:
                continue
            edited = []
            for i in own:
                cut = len(texts[i]) // 4
                edited.append(texts[i][: len(texts[i]) - cut] + texts[i + 1][:cut])
            prints = fingerprints(flatten(pa.array(texts, pa.large_string())))
            after = fingerprints(flatten(pa.array(edited, pa.large_string())))
            at = np.array(own)
            yield pa.RecordBatch.from_arrays([
                rows["doc_id"].combine_chunks().take(pa.array(at)),
                pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
                as_text(prints[at]), as_text(after),
                pa.array(likeness(prints[at], after)), pa.array(likeness(prints[at], prints[at + 1])),
            ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return map_texts(
        _with_successors(documents), run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def fingerprint_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``edit_likeness`` of all documents."""
    return edit_likeness(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
