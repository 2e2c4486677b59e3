"""Numbering the rows of a sorted DataFrame without gathering it into one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def number_rows(sorted_df: DataFrame, name: str = "row_no", start: int = 1) -> DataFrame:
    """Add consecutive numbers following the DataFrame's current order (partition by partition).

    Each partition's row count is computed (one small row per partition), turned
    into offsets, and added to the row's position inside its partition.  The data
    is never moved to a single task.  The tagged rows are checkpointed first: a
    recomputed sort could place rows in other partitions and break the numbering.
    """
    tagged = sorted_df.select("*", F.spark_partition_id().alias("_part"),
                              F.monotonically_increasing_id().alias("_mid")).checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("_off")
    )
    within = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    out = tagged.join(F.broadcast(offsets), "_part").select(
        *sorted_df.columns, (F.col("_off") + within + F.lit(start)).cast("bigint").alias(name)
    )
    return out
