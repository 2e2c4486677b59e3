"""Exact top-k search by inner product with an M-tree.

The tree has three levels.  Upper nodes are vectors from a bounded sample; each vector belongs to the
nearest one.  Below them, pages hold up to 256 vectors around a routing vector, with the page's
covering radius, its distance to the upper node and each vector's distance to the routing vector.

Inner products become distances by one extra coordinate that gives every stored vector the same
length: the largest product is then the nearest vector.  A query visits nodes best first.  The stored
distances and the triangle inequality rule out pages, and vectors within them, before any product is
computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from counterline.llm.scratch import stored

PAGE = 256
UPPER = 64
GROUP = 8192
BLOCK = 1024


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix, padded with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return values.reshape(len(sizes), width).astype(np.float64)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _lifted(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with the coordinate that makes all of them ``length`` long."""
    rest = np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0))
    return np.concatenate([vectors, rest[:, None]], 1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0))


class Page:
    """A leaf of the tree: vectors sorted by distance to the routing vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, upper: np.ndarray, length: float):
        points = _lifted(vectors, length)
        self.router = points[_distances(points.mean(0)[None], points)[0].argmin()]
        away = _distances(self.router[None], points)[0]
        order = np.argsort(away)
        self.ids, self.vectors, self.away = ids[order], vectors[order], away[order]
        self.radius = away.max()
        self.parent = _distances(self.router[None], upper[None])[0, 0]


class Best:
    """The k best candidates of each query so far, best first, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score = np.full((queries, k), -np.inf)
        self.id = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        score = np.concatenate([self.score[rows], scores], 1)
        name = np.concatenate([self.id[rows], np.broadcast_to(ids, scores.shape)], 1)
        order = np.lexsort((name, -score), axis=1)[:, : self.k]
        self.score[rows], self.id[rows] = np.take_along_axis(score, order, 1), np.take_along_axis(name, order, 1)


def search(tree: dict[int, tuple[np.ndarray, list[Page]]], length: float, own: np.ndarray, queries: np.ndarray,
           k: int) -> Best:
    """The k best vectors of ``tree`` for each query, other than those with the query's own id."""
    points = np.concatenate([queries, np.zeros((len(queries), 1))], 1)
    squares = (queries**2).sum(1)
    best = Best(len(queries), k)
    nodes = list(tree.values())
    to_upper = _distances(points, np.stack([upper for upper, _ in nodes]))

    def reach(rows: np.ndarray) -> np.ndarray:
        """How far a vector may be from its query and still enter the list; scores are whole numbers."""
        worst = best.score[rows, -1]
        return np.sqrt(np.maximum(squares[rows] + length**2 - 2 * np.where(np.isinf(worst), -1e300, worst), 0)) + 1e-6 * (1 + length)

    near = np.stack([np.min([np.abs(to_upper[:, n] - page.parent) - page.radius for page in pages], 0)
                     for n, (_, pages) in enumerate(nodes)], 1)
    order = np.argsort(near, axis=1)
    for turn in range(len(nodes)):
        for n in np.unique(order[:, turn]):
            rows = np.flatnonzero(order[:, turn] == n)
            for page in nodes[n][1]:
                # First by the distance to the upper node alone, then by the distance to the page.
                left = rows[np.abs(to_upper[rows, n] - page.parent) - page.radius <= reach(rows)]
                if not len(left):
                    continue
                away = _distances(points[left], page.router[None])[:, 0]
                left, away = left[away - page.radius <= reach(left)], away[away - page.radius <= reach(left)]
                if not len(left):
                    continue
                limit = reach(left)
                low = np.searchsorted(page.away, (away - limit).min())
                high = np.searchsorted(page.away, (away + limit).max(), "right")
                ids = page.ids[low:high]
                scores = queries[left] @ page.vectors[low:high].T
                scores[own[left][:, None] == ids] = -np.inf
                best.offer(left, ids, scores)
    return best


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``: query_id, rank, vec_id, score.

    Both have ``vec_id`` and ``embedding``, an array of whole numbers; shorter ones count as padded with
    zeros.  The score is the inner product, ties go to the smaller id, and a query never finds its own
    id.  Rows where either column is NULL take no part.  Upper nodes come from a sample of 64 rows, but
    every row is indexed.

    Vectors are split into groups of about 8,192, each with a tree in one task, and queries pass each
    group in blocks of 1,024.  A common upper node is spread over groups, however many rows it has.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors.select("vec_id", "embedding").where("vec_id is not null and embedding is not null"), "vectors")
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    shape = vectors.agg(F.count("*"), F.max(F.size("embedding")), F.max(square)).first()
    wide = queries.agg(F.max(F.size("embedding"))).first()[0]
    width, length = max(shape[1] or 0, wide or 0, 1), float(np.sqrt(shape[2] or 0.0))
    groups = max(1, -(-shape[0] // GROUP))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(UPPER).select("embedding").toArrow()
    upper = _lifted(_matrix(sample["embedding"].combine_chunks(), width), length) if sample.num_rows else np.zeros((1, width + 1))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_lifted(_matrix(batch.column("embedding"), width), length), upper)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away.argmin(1).astype(np.int32)), pa.array(away.min(1))],
                                             names=["vec_id", "embedding", "node", "away"])

    placed = vectors.mapInArrow(nearest, "vec_id long, embedding array<long>, node int, away double")
    placed = placed.withColumn("part", F.pmod(F.hash("vec_id"), F.lit(groups)))
    asked = queries.where("vec_id is not null and embedding is not null").select(
        "vec_id", "embedding", F.lit(None).cast("int").alias("node"), F.lit(None).cast("double").alias("away"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    both = placed.union(asked).repartition(groups, "part").sortWithinPartitions(
        "part", F.asc_nulls_last("node"), "away", "vec_id")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, waiting, tree, part = [], [], {}, None

        def ask():
            ids = np.concatenate([x[0] for x in waiting])
            asked = np.concatenate([x[1] for x in waiting])
            waiting.clear()
            for i in range(0, len(ids), BLOCK) if tree else ():
                best = search(tree, length, ids[i: i + BLOCK], asked[i: i + BLOCK], k)
                row, column = np.nonzero(best.score > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[i + row]), pa.array(best.id[row, column]),
                     pa.array(best.score[row, column].astype(np.int64))], names=["query_id", "vec_id", "score"])

        def plant():
            for node in {x[2] for x in rows}:
                ids = np.concatenate([x[0] for x in rows if x[2] == node])
                found = np.concatenate([x[1] for x in rows if x[2] == node])
                tree[node] = (upper[node], [Page(ids[i: i + PAGE], found[i: i + PAGE], upper[node], length)
                                            for i in range(0, len(ids), PAGE)])
            rows.clear()

        for batch in batches:
            parts = batch.column("part").to_numpy()
            for now in np.unique(parts):
                if now != part:
                    if waiting:
                        yield from ask()
                    tree.clear()
                    rows.clear()
                    part = now
                mine = batch.filter(pa.array(parts == now))
                node = mine.column("node").fill_null(-1).to_numpy()
                ids, found = mine.column("vec_id").to_numpy(), _matrix(mine.column("embedding"), width)
                for n in np.unique(node):
                    if n >= 0:
                        rows.append((ids[node == n], found[node == n], int(n)))
                if (node < 0).any():
                    if rows:
                        plant()
                    waiting.append((ids[node < 0], found[node < 0]))
                    if sum(len(x[0]) for x in waiting) >= BLOCK:
                        yield from ask()
        if waiting:
            yield from ask()

    found = both.mapInArrow(answer, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and ``embedding`` as whole numbers, floor(scale * x); rows with missing or infinite parts go."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & good).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("embedding"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
