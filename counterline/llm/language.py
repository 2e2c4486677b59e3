"""Language identification of whole texts and of spans inside mixed-language texts.

Each word gets a score per language from hashed counts of the word, its beginning and its end.  The
script a word is written in narrows the languages it can belong to.  A Viterbi pass then labels the
words of a text, where every switch of language costs a penalty, so a lone foreign-looking word does
not break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from counterline.llm.ftrl import remainder
from counterline.llm.textbytes import (
    LOWER, SPACE, Texts, Words, flatten, hash_spans, map_texts, pieces, runs, schema_with,
)

BITS = 17
SAMPLE = 6_000
SWITCH = 6.0
UNKNOWN = "und"

# First bytes of UTF-8 characters by script: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic and
# its neighbours, South and South-East Asian, Chinese and Japanese, Korean, and everything beyond.
SCRIPTS = [(0x00, 0xCC), (0xCD, 0xCF), (0xD0, 0xD3), (0xD4, 0xD7), (0xD8, 0xDF), (0xE0, 0xE2), (0xE3, 0xE9),
           (0xEA, 0xED), (0xEE, 0xFF)]
SCRIPT = np.zeros(256, dtype=np.uint8)
for _number, (_low, _high) in enumerate(SCRIPTS):
    SCRIPT[_low: _high + 1] = _number

# Digits and ASCII punctuation end a word.
LETTER = np.zeros(256, dtype=bool)
LETTER[ord("A"): ord("Z") + 1] = LETTER[ord("a"): ord("z") + 1] = LETTER[128:] = True


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability ratios per bucket and language, and the languages each script is used for."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


def _words(part: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
    """Letter runs, three buckets for each (whole word, first three bytes, last three) and its script."""
    lower = LOWER[part.data]
    found = runs(part, LETTER[part.data] & ~SPACE[part.data])
    spans = ((found.starts, found.ends), (found.starts, np.minimum(found.starts + 3, found.ends)),
             (np.maximum(found.ends - 3, found.starts), found.ends))
    buckets = np.stack([hash_spans(lower, a, b, seed) >> np.uint64(64 - BITS) for seed, (a, b) in enumerate(spans)], 1)
    script = np.maximum.reduceat(SCRIPT[part.data], found.starts) if len(found.starts) else np.zeros(0, np.uint8)
    return found, buckets.astype(np.int64), script


def train_language(documents: DataFrame, keep=None, sample: int = SAMPLE) -> LanguageModel:
    """Learn from at most ``sample`` documents that have a text and a ``lang`` and for which ``keep`` holds."""
    usable = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
                             & (F.lit(True) if keep is None else keep))
    chosen = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = usable.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = flatten(batch.column("text"))
            for begin, part in pieces(texts):
                found, buckets, script = _words(part)
                lang = names[begin: begin + len(part)][found.owner()]
                for name in sorted(set(lang)):
                    mine = lang == name
                    cells = np.concatenate([buckets[mine].ravel(), script[mine].astype(np.int64) + (1 << BITS)])
                    cell, number = np.unique(cells, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(cell), pa.string()), pa.array(cell), pa.array(number)],
                        names=["lang", "cell", "number"])

    counts = rows.mapInArrow(count, "lang string, cell long, number long").groupBy("lang", "cell").agg(
        F.sum("number").alias("number")).toArrow()
    names = counts["lang"].to_pylist()
    languages = sorted(set(names))
    place = {name: i for i, name in enumerate(languages)}
    table = np.zeros(((1 << BITS) + len(SCRIPTS), len(languages)))
    table[counts["cell"].to_numpy(), [place[x] for x in names]] = counts["number"].to_numpy()
    seen, script = table[: 1 << BITS] + 0.1, table[1 << BITS:]
    share = np.log(seen / seen.sum(0, keepdims=True)) if languages else seen
    scores = share - share.mean(1, keepdims=True) if languages else share
    allowed = script >= 0.01 * np.maximum(1, script.sum(1, keepdims=True))
    allowed[~allowed.any(1)] = True
    return LanguageModel(languages, np.clip(scores, -6, 6).astype(np.float32), allowed)


def _viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word when each switch costs ``penalty``; all texts advance together."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begins, size = first[:-1][order], size[order]
    if not len(size) or size[0] == 0:
        return np.zeros(len(scores), np.int64)
    active = np.searchsorted(-size, -np.arange(size[0]), "left")
    languages = scores.shape[1]
    came = np.empty((len(scores), languages), dtype=np.int16)
    own = np.arange(languages, dtype=np.int16)
    best = scores[begins[: active[0]]].copy()
    for step in range(1, size[0]):
        n = active[step]
        here = begins[:n] + step
        before = best[:n]
        top = before.argmax(1)
        leap = before[np.arange(n), top][:, None] - penalty
        stay = before >= leap
        came[here] = np.where(stay, own, top[:, None].astype(np.int16))
        best[:n] = np.where(stay, before, leap) + scores[here]
    label = np.empty(len(scores), np.int64)
    now = best.argmax(1)
    for step in range(size[0] - 1, -1, -1):
        n = active[step]
        here = begins[:n] + step
        label[here] = now[:n]
        if step:
            now[:n] = came[here, now[:n]]
    return label


def _label(part: Texts, model: LanguageModel, penalty: float) -> tuple[Words, np.ndarray]:
    found, buckets, script = _words(part)
    scores = model.scores[buckets].sum(1)
    scores[~model.allowed[script]] -= 12
    return found, _viterbi(scores, found.first, penalty)


def language_spans(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH) -> DataFrame:
    """One row per span of one language: doc_id, start and end byte of the span in the text, lang.

    Texts that are NULL or have no letter give no rows.
    """
    shipped = documents.sparkSession.sparkContext.broadcast((model.languages, model.scores, model.allowed))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shipped.value)
        for batch in batches:
            ids = batch.column("doc_id")
            for begin, part in pieces(flatten(batch.column("text")), 16 << 20):
                found, label = _label(part, model, penalty)
                owner = found.owner()
                new = np.ones(len(label), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (label[1:] != label[:-1])
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(label)) - 1
                zero = part.offsets[owner[head]]
                names = np.array(model.languages, dtype=object)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner[head] + begin)), pa.array(found.starts[head] - zero),
                     pa.array(found.ends[tail] - zero), pa.array(names[label[head]] if len(head) else [], pa.string())],
                    names=["doc_id", "start", "end", "lang"])

    if not model.languages:
        return documents.sparkSession.createDataFrame([], "doc_id long, start long, end long, lang string")
    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"),
        spans, "doc_id long, start long, end long, lang string")


def predict_language(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH) -> DataFrame:
    """``documents`` plus ``lang_pred``, the language with the most words, and ``score``, its share of them.

    A text that is NULL or has no letter is ``und`` with score 0; so is every text if the model has
    learned no language.  Input columns with those two names are replaced.
    """
    shipped = documents.sparkSession.sparkContext.broadcast((model.languages, model.scores, model.allowed))
    rest = documents.drop("lang_pred", "score").withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shipped.value)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = flatten(batch.column("text"))
            winner, share = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for begin, part in pieces(texts, 16 << 20) if model.languages else ():
                found, label = _label(part, model, penalty)
                votes = np.bincount(found.owner() * len(model.languages) + label,
                                    minlength=len(part) * len(model.languages)).reshape(len(part), -1)
                total = votes.sum(1)
                winner[begin: begin + len(part)] = np.where(total > 0, votes.argmax(1), len(names) - 1)
                share[begin: begin + len(part)] = votes.max(1) / np.maximum(1, total)
            letters = batch.column("_letters").to_numpy(zero_copy_only=False)
            winner[~letters], share[~letters] = len(names) - 1, 0.0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[winner], pa.string()), pa.array(share)],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    schema = schema_with(rest, "lang_pred", T.StringType()).add("score", T.DoubleType())
    return map_texts(rest, predict, schema).drop("_letters")


def held_out_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is never learned from.

    doc_id, held_out, lang_pred, score.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = remainder("doc_id", 3) == 1
    model = train_language(documents, keep=~held_out)
    return predict_language(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
