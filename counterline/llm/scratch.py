"""Intermediate tables of a job, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from counterline.session import scratch_path


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The rows of ``frame``, computed once, written to the shared checkpoint folder and read back.

    Later steps then start from files instead of repeating the work, also after executors are lost.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
