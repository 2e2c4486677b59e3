"""Mix a corpus to target shares of source, language and topic by iterative proportional fitting.

Tokens are counted per cell (source, language, topic).  Weights are then scaled to each target in turn
until all of them hold, and a document is sampled with the weight of its cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from counterline.llm.scratch import stored
from counterline.llm.textbytes import LOWER, flatten, hash_spans, map_texts, pieces, schema_with, with_own_columns, words

KEEP = 0.7
TEMPER = 0.7
ROUNDS = 20
TOLERANCE = 0.001
DIMENSIONS = ("source", "lang", "topic")
COLUMNS = ("source", "lang", "_topic")


def with_topics(documents: DataFrame) -> DataFrame:
    """``documents`` plus ``_tokens`` (words) and ``_topic`` (0 to 7).

    A topic is the side of three fixed random planes on which a text's longer words lie, so texts with
    similar vocabulary share one without any training.  Texts without words have topic 7 and no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = flatten(batch.column("text"))
            tokens, topic = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for begin, part in pieces(texts):
                found = words(part)
                tokens[begin: begin + len(part)] = np.diff(found.first)
                long = found.ends - found.starts >= 6
                name = hash_spans(LOWER[part.data], found.starts[long], found.ends[long])
                owner = found.owner()[long]
                for bit in range(3):
                    side = 1.0 - 2.0 * ((name >> np.uint64(20 + bit)) & np.uint64(1))
                    topic[begin: begin + len(part)] += (np.bincount(owner, side, len(part)) >= 0).astype(np.int64) << bit
            topic[tokens == 0] = 7
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens), pa.array(topic)],
                                             names=[*batch.schema.names, "_tokens", "_topic"])

    rest = documents.drop("_tokens", "_topic")
    return map_texts(rest, run, schema_with(rest, "_tokens", T.LongType()).add("_topic", T.LongType()))


def _keyed(documents: DataFrame) -> DataFrame:
    """``documents`` plus their cell: source, lang and topic as text.  NULL is a category of its own, named ``""``."""
    return documents.withColumns({f"_in_{d}": F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
                                  for d, c in zip(DIMENSIONS, COLUMNS, strict=True)})


def _wanted(cells: DataFrame, targets: dict[str, dict[str | None, float]], keep: float) -> DataFrame:
    """Tokens to draw from each category: dimension, name, tokens, wanted, factor (a first guess).

    A category that has fewer tokens than its share is wanted whole, and the others make up for it.  The
    sums are the same in every dimension.
    """
    given = cells.sparkSession.createDataFrame(
        [(d, "" if name is None else f"={name}", float(share)) for d, shares in targets.items() for name, share in shares.items()],
        "dimension string, name string, share double")
    sizes = [cells.groupBy(F.lit(d).alias("dimension"), F.col(f"_in_{d}").alias("name")).agg(F.sum("tokens").alias("tokens"))
             for d in DIMENSIONS]
    share = F.when(F.col("dimension").isin(list(targets)), F.coalesce("share", F.lit(0.0))).otherwise(F.pow("tokens", F.lit(TEMPER)))
    categories = stored(reduce(DataFrame.union, sizes).join(given, ["dimension", "name"], "left").withColumn("share", share),
                        "mixing-categories")
    present = categories.groupBy("dimension").agg(
        F.sum("tokens").alias("tokens"), F.sum(F.when(F.col("share") > 0, F.col("tokens"))).alias("reachable"),
        F.sum("share").alias("share")).collect()
    total = min([keep * row.tokens for row in present] + [row.reachable or 0 for row in present], default=0)
    level = {row.dimension: total / row.share if row.share else 0.0 for row in present}
    while True:
        scale = F.lit(0.0)
        for dimension, value in level.items():
            scale = F.when(F.col("dimension") == dimension, value).otherwise(scale)
        whole = F.col("tokens") <= scale * F.col("share")
        sums = categories.groupBy("dimension").agg(F.sum(F.when(whole, F.col("tokens")).otherwise(0)).alias("taken"),
                                                   F.sum(F.when(~whole, F.col("share")).otherwise(0)).alias("share")).collect()
        higher = {row.dimension: (total - row.taken) / row.share if row.share else level[row.dimension] for row in sums}
        if all(higher[d] <= level[d] * (1 + 1e-9) for d in level):
            break
        level = higher
    rate = max([total / row.tokens for row in present if row.tokens], default=1.0) or 1.0
    wanted = F.least(F.col("tokens").cast("double"), scale * F.col("share"))
    guess = F.when(F.col("tokens") > 0, wanted / F.col("tokens") / F.when(F.col("dimension") == DIMENSIONS[0], 1.0).otherwise(rate))
    return categories.select("dimension", "name", "tokens", wanted.alias("wanted"), F.coalesce(guess, F.lit(1.0)).alias("factor"))


def _weighted(cells: DataFrame, factors: dict[str, DataFrame]) -> DataFrame:
    """``cells`` plus ``weight``, the product of the factors of their three categories, 1 at most."""
    for dimension, table in factors.items():
        cells = cells.join(table.select(F.col("name").alias(f"_in_{dimension}"), F.col("factor").alias(f"_by_{dimension}")),
                           f"_in_{dimension}")
    weight = reduce(lambda a, b: a * b, [F.col(f"_by_{d}") for d in factors])
    return cells.select(*[f"_in_{d}" for d in DIMENSIONS], "tokens", F.least(F.lit(1.0), weight).alias("weight"))


def rake(cells: DataFrame, targets: dict[str, dict[str | None, float]] | None = None, keep: float = KEEP,
         rounds: int = ROUNDS) -> DataFrame:
    """``cells`` (``_in_source``, ``_in_lang``, ``_in_topic``, tokens) plus ``weight``, the share of its tokens to draw.

    Each round scales the factors of one dimension after the other, so that its categories get the tokens
    they want.  Every category is a row of a Spark table, however many there are.  Fitting ends when all
    are within 0.1 % of their targets, or after ``rounds`` rounds, as with targets that contradict each
    other.  Sources are scaled last and fit best.
    """
    wanted = stored(_wanted(cells, targets or {}, keep), "mixing-wanted")
    factors = {d: wanted.where(F.col("dimension") == d) for d in DIMENSIONS}
    for _ in range(rounds):
        off = []
        for dimension in reversed(DIMENSIONS):
            now = _weighted(cells, factors).groupBy(F.col(f"_in_{dimension}").alias("name")).agg(
                F.sum(F.col("tokens") * F.col("weight")).alias("now"))
            scaled = factors[dimension].drop("now").join(now, "name").withColumn(
                "factor", F.when(F.col("now") > 0, F.col("factor") * F.col("wanted") / F.col("now")).otherwise(F.col("factor")))
            factors[dimension] = stored(scaled, f"mixing-{dimension}")
            off.append(factors[dimension].select((F.abs(F.col("now") - F.col("wanted")) / F.greatest("wanted", F.lit(1.0))).alias("off")))
        if (reduce(DataFrame.union, off).agg(F.max("off")).first()[0] or 0) < TOLERANCE:
            break
    return _weighted(cells, factors)


def sampling_probabilities(documents: DataFrame, targets: dict[str, dict[str | None, float]] | None = None,
                           keep: float = KEEP) -> DataFrame:
    """``documents`` plus ``_tokens``, ``_topic``, ``_probability`` and ``_sampled``.

    ``targets`` gives shares per category of source, lang and topic (None stands for NULL); a category
    that they leave out is not sampled.  A missing dimension is evened out: its shares are the present
    ones to the power 0.7.  ``keep`` is the share of tokens to draw; less is drawn if the categories with a
    target don't have as many.  A document's draw is a hash of its id and text, so a repeated run samples
    the same documents.
    """
    keyed = _keyed(with_topics(documents.drop("_probability", "_sampled")))
    cell = [f"_in_{d}" for d in DIMENSIONS]
    cells = stored(keyed.groupBy(*cell).agg(F.sum("_tokens").alias("tokens")), "mixing-cells")
    weights = stored(rake(cells, targets, keep).select(*cell, F.col("weight").alias("_probability")), "mixing-weights")
    draw = F.pmod(F.xxhash64(F.lit("mixing"), "doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    return keyed.join(weights, cell).drop(*cell).withColumn("_sampled", draw < F.col("_probability"))


def mixed_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sampling decision for every document: doc_id, source, lang, topic, tokens, probability, sampled."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    return sampling_probabilities(documents).select(
        "doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_tokens").alias("tokens"),
        F.col("_probability").alias("probability"), F.col("_sampled").alias("sampled"))


def sample_mix(documents: DataFrame, targets: dict[str, dict[str | None, float]] | None = None,
               keep: float = KEEP) -> DataFrame:
    """The sampled documents, with their own columns."""
    return with_own_columns(documents, lambda docs: sampling_probabilities(docs, targets, keep).where("_sampled"))
