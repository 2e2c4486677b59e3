"""Heavy keys of a table too large to count each key: a fixed number of counters per task, merged.

When there are more keys than counters, all counters lose as much as the largest one left out, and empty ones
go.  Every such loss is shared by more keys than there are counters, so together a key loses at most the
total weight divided by the number of counters, also after merging.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

COUNTERS = 4000


def heavy_keys(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` keys of ``rows`` (key string, weight bigint above 0) with their weights.

    A weight is never too high, and too low by at most the total weight divided by ``counters``.  Keys that
    are missing weigh no more than that.  No task holds or sends more than ``counters`` keys.
    """
    shape = "key string, weight bigint"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"key": pa.array([], pa.string()), "weight": pa.array([], pa.int64())})
        for batch in batches:
            both = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(held.schema)])
            held = both.group_by("key").aggregate([("weight", "sum")]).rename_columns(["key", "weight"])
            if held.num_rows > counters:
                weights = held["weight"].to_numpy()
                left_out = int(np.partition(weights, -counters - 1)[-counters - 1])
                held = held.set_column(1, "weight", pa.array(weights - left_out)).filter(pc.greater(pa.array(weights), left_out))
        yield from held.combine_chunks().to_batches()

    # Tasks merge in two steps, so that the last one reads the counters of few others.
    some = math.ceil(math.sqrt(rows.sparkSession.sparkContext.defaultParallelism))
    found = rows.select("key", "weight").mapInArrow(count, shape)
    return found.repartition(some).mapInArrow(count, shape).repartition(1).mapInArrow(count, shape)
