"""Skew-safe running sums ("sum of earlier rows with the same key").

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to one
task; a best-selling item can hold a third of all basket lines.  Here rows are
cut into blocks of consecutive ``order`` values, each block sums per key, the
block totals (one row per key and block) get their own running sum, and the
final value is that block offset plus the running sum inside the block.  No task
holds more than one block of one key.

Blocks come from approximate quantiles of the order column (a bounded list of
``blocks`` numbers) and a deterministic bucketizer, so every consumer of the same
rows sees the same block numbers, also when a stage is recomputed.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


ROWS_PER_BLOCK = 100_000


def choose_blocks(df: DataFrame, rows_per_block: int | None = None) -> int:
    """Enough blocks for about ``rows_per_block`` rows each."""
    rows_per_block = rows_per_block or ROWS_PER_BLOCK
    return max(1, -(-df.count() // rows_per_block))


def block_bounds(df: DataFrame, order: str, blocks: int) -> list[float]:
    """Split points cutting ``order`` into about ``blocks`` equally filled ranges."""
    if blocks <= 1:
        return [float("-inf"), float("inf")]
    probs = [i / blocks for i in range(1, blocks)]
    cuts = sorted(set(df.approxQuantile(order, probs, 1.0 / (4 * blocks))))
    return [float("-inf"), *cuts, float("inf")]


def with_blocks(df: DataFrame, order: str, bounds: list[float], out: str = "_blk") -> DataFrame:
    """Add the block number of each row (monotone in ``order``)."""
    if len(bounds) <= 2:
        return df.withColumn(out, F.lit(0))
    tmp = f"{out}_src"
    b = Bucketizer(splits=bounds, inputCol=tmp, outputCol=out)
    return b.transform(df.withColumn(tmp, F.col(order).cast("double"))).drop(tmp).withColumn(out, F.col(out).cast("int"))


def sum_before(df: DataFrame, keys: list[str], order: str, values: dict[str, str],
               block_col: str | None = None, blocks: int | None = None) -> DataFrame:
    """Add, for each ``out: value`` pair, the sum of ``value`` over rows with the same ``keys``
    and a strictly smaller ``order`` (an integral column).  Rows tied on ``order`` do not
    count each other.  ``block_col`` names precomputed block numbers; otherwise they
    are derived here."""
    if block_col is None:
        n = blocks or choose_blocks(df)
        df = with_blocks(df, order, block_bounds(df, order, n), "_blk")
        block_col, drop_block = "_blk", True
    else:
        drop_block = False
    block_totals = df.groupBy(block_col, *keys).agg(*[F.sum(v).alias(f"_bt_{o}") for o, v in values.items()])
    across = Window.partitionBy(*keys).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_totals.select(
        block_col, *keys, *[F.sum(f"_bt_{o}").over(across).alias(f"_off_{o}") for o in values]
    )
    inside = Window.partitionBy(block_col, *keys).orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    within = df.select("*", *[F.sum(v).over(inside).alias(f"_in_{o}") for o, v in values.items()])
    off = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in [block_col, *keys]],
                         *[f"_off_{o}" for o in values])
    cond = within[block_col] == off[f"_o_{block_col}"]
    for k in keys:
        cond = cond & within[k].eqNullSafe(off[f"_o_{k}"])
    joined = within.join(off, cond, "left")
    keep = [c for c in df.columns if not (drop_block and c == block_col)]
    return joined.select(
        *keep,
        *[(F.coalesce(F.col(f"_off_{o}"), F.lit(0)) + F.coalesce(F.col(f"_in_{o}"), F.lit(0))).alias(o) for o in values],
    )


def last_before(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the latest non-NULL ``value`` among rows with the same ``keys`` and a smaller ``order``.

    An as-of lookup on one table: rows that ask carry a NULL ``value``.  Each block looks among its own
    rows first and otherwise takes what the blocks before it ended with, so a hot key is split too.
    """
    df = with_blocks(df, order, block_bounds(df, order, choose_blocks(df)))
    ends = df.groupBy("_blk", *keys).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select("_blk", *keys, F.last("_end", ignorenulls=True).over(earlier).alias("_start"))
    inside = Window.partitionBy("_blk", *keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    found = df.withColumn("_here", F.last(value, ignorenulls=True).over(inside))
    starts = starts.select("_start", *[F.col(c).alias(f"_k_{c}") for c in ["_blk", *keys]])
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in ["_blk", *keys]]
    return found.join(starts, same).select(*[c for c in df.columns if c != "_blk"], F.coalesce("_here", "_start").alias(out))
