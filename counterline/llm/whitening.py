"""Whiten embeddings: rotate them onto their principal components and scale each to unit variance.

Spark sums the vectors and their centred products; what reaches the driver is one square matrix of the
vectors' length.  A Cholesky factorisation with pivots turns it into a triangular factor, and rotating pairs of
the factor's columns until all are at right angles leaves the components as columns: their lengths
squared are the variances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from counterline.llm.scratch import stored

STEPS = 256
COMPONENTS = 4
SWEEPS = 60


@dataclass
class Whitening:
    """What whitening needs besides a vector, in units of 1 / steps."""

    count: int  # distinct vectors
    sums: np.ndarray  # whole number per dimension
    components: np.ndarray  # one unit vector per column, most variance first
    variances: np.ndarray
    total: float  # variance over all dimensions
    error: float | None = None  # largest difference between the whitened vectors' covariance and the identity

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates on each component; NaN where a component has no variance."""
        spread = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return (vectors - self.sums / max(self.count, 1)) @ self.components / spread


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor`` and ``order`` with ``matrix[order][:, order] = factor @ factor.T``.

    The largest remaining diagonal entry goes first.  Columns end where only rounding errors remain, so
    the factor of a matrix of lower rank is narrower.
    """
    rest, order = matrix.astype(float), np.arange(len(matrix))
    factor = np.zeros_like(rest)
    least = len(rest) * np.finfo(float).eps * max(rest.diagonal().max(initial=0), 0)
    for k in range(len(rest)):
        best = k + int(np.argmax(rest.diagonal()[k:]))
        if rest[best, best] <= least:
            return factor[:, :k], order
        for rows in (order, factor, rest, rest.T):
            rows[[k, best]] = rows[[best, k]]
        factor[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k + 1:, k + 1:] -= np.outer(factor[k + 1:, k], factor[k + 1:, k])
    return factor, order


def rotate_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until every two are at right angles.

    Each step of a sweep takes disjoint pairs, as in a tournament where everyone meets everyone once.
    """
    columns = factor.shape[1]
    out = np.zeros((factor.shape[0], columns + columns % 2))
    out[:, :columns] = factor
    seats = np.arange(out.shape[1])
    for _ in range(SWEEPS):
        largest = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[::-1][: len(seats) // 2]
            left, right = out[:, a], out[:, b]
            aa, bb, ab = (left**2).sum(0), (right**2).sum(0), (left * right).sum(0)
            scale = np.sqrt(aa * bb)
            angle = np.divide(np.abs(ab), scale, out=np.zeros_like(ab), where=scale > 0)
            turn = angle > 1e-15
            largest = max(largest, angle.max())
            slope = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            out[:, a], out[:, b] = cosine * (left - tangent * right), cosine * (right + tangent * left)
            seats[1:] = np.roll(seats[1:], 1)
        if largest < 1e-14:
            break
    return out[:, :columns]


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors (columns) and eigenvalues of a symmetric matrix without negative ones, largest first."""
    factor, order = pivoted_cholesky(scatter)
    rotated = rotate_columns(factor)
    lengths = np.sqrt((rotated**2).sum(0))
    by_size = np.argsort(-lengths, kind="stable")
    vectors = np.zeros((len(scatter), len(lengths)))
    vectors[order] = rotated[:, by_size] / lengths[by_size]
    return vectors, lengths[by_size] ** 2


def in_steps(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """vec_id and ``x``: every entry of ``embedding`` as a whole number of 1 / ``steps``, rounded down.

    Vectors that are NULL or hold NULL, infinite or NaN entries take no part.
    """
    def usable(entry):
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))

    entries = F.col("embedding").cast("array<double>")
    return (vectors.select("vec_id", entries.alias("_entries")).where(F.forall("_entries", usable))
            .select("vec_id", F.transform("_entries", lambda c: F.floor(c * steps)).alias("x")))


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, products) -> np.ndarray:
    """The sum over all rows of ``products(matrix)``, a square matrix: each task adds up its own rows, then
    each line of the matrix is added up over the tasks."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = products(_matrix(batch.column("x")))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist())], names=["line", "entries"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, entries in zip(batch.column("line").to_pylist(), _matrix(batch.column("entries")), strict=True):
                lines[line] = lines[line] + entries if line in lines else entries
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(lines), pa.int64()), pa.array([v.tolist() for v in lines.values()], pa.list_(pa.float64()))],
            names=["line", "entries"])

    shape = "line long, entries array<double>"
    lines = rows.select("x").mapInArrow(part, shape).repartition("line").mapInArrow(add, shape).collect()
    return np.array([row.entries for row in sorted(lines)])


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of ``x`` (see ``in_steps``) from each distinct vector once.

    All vectors must have the same length.  None if there is no vector, or only empty ones.
    """
    distinct = stored(vectors.select("x").where(F.size("x") > 0).distinct(), "distinct-vectors")
    sums = distinct.select(F.posexplode("x").alias("place", "entry")).groupBy("place").agg(
        F.sum("entry").alias("total"), F.count("entry").alias("n")).orderBy("place").collect()
    if not sums:
        return None
    if len({row.n for row in sums}) > 1:
        raise ValueError("vectors differ in length")
    count, sums = sums[0].n, np.array([row.total for row in sums], np.int64)
    mean = sums / count

    def spread(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _summed(distinct, spread) / count
    found, variances = principal_components(covariance)
    # Directions without variance follow the others, so that every row has the same components.
    wanted = min(components, len(sums))
    space = np.zeros((len(sums), wanted))
    space[:, : found.shape[1]] = found[:, :wanted]
    model = Whitening(count, sums, space, np.pad(variances[:wanted], (0, max(0, wanted - len(variances)))),
                      float(covariance.trace()))
    live = model.variances > 0

    def whitened(x: np.ndarray) -> np.ndarray:
        coordinates = model.whiten(x)[:, live]
        with_one = np.column_stack([np.ones(len(x)), coordinates])
        return with_one.T @ with_one

    moments = _summed(distinct, whitened) / count
    check = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) - np.eye(int(live.sum()))
    model.error = float(np.abs(check).max()) if live.any() else None
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row per vector of ``vectors`` (vec_id, x) and component: vec_id, component (from 1), ``whitened`` and
    ``deviation``, the squared distance of n * x from the sum of all n vectors, as an exact decimal.

    Repeated rows are whitened each on their own.  A component without variance has whitened NULL.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x")) if batch.num_rows else np.zeros((0, len(model.sums)), np.int64)
            names = ["vec_id", "coordinates", "square", "product"]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(model.whiten(x).tolist(), pa.list_(pa.float64())),
                 pa.array((x * x).sum(1)), pa.array(x @ model.sums)], names=names)

    rows = vectors.where(F.size("x") > 0).mapInArrow(
        project, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, coordinates array<double>, square long, product long")
    own = sum(int(s) ** 2 for s in model.sums)
    wide = "decimal(38,0)"
    deviation = F.expr(f"cast(cast({model.count**2} as decimal(25,0)) * square as {wide})"
                       f" - cast(cast({2 * model.count} as decimal(19,0)) * product as {wide}) + cast({own} as {wide})")
    return rows.select("vec_id", deviation.cast(wide).alias("deviation"),
                       F.posexplode("coordinates").alias("component", "whitened")).select(
        "vec_id", (F.col("component") + 1).cast("int").alias("component"), "deviation",
        F.when(~F.isnan("whitened"), F.col("whitened")).alias("whitened"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four strongest components of every embedding, with how much of the variance each explains."""
    vectors = in_steps(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    model = fit(vectors)
    if model is None:
        model = Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    explained = [float(v / model.total) if model.total else None for v in model.variances]
    shares = F.array(*[F.lit(v).cast("double") for v in explained]).cast("array<double>")
    return whiten(vectors, model).select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(model.error).cast("double").alias("identity_error"))
