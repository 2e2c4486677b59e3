"""Tables kept in buckets of their ids, so that a change rewrites only the buckets it touches.

    stock = BucketedTable(spark, "/data/stock", schemas.TABLES["stock_items"])
    touched = stock.holding(requests.select("target_id"))
    result = changes.items_patch(stock.read(touched), requests)
    stock.replace(touched, result.table)

Files are never changed.  New buckets go to a folder of their own, and a log that says which folder holds
each bucket then gets one more file.  A change that fails before that leaves the table as it was, and a
reader sees all of a change or nothing of it.  One job at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

LOG = "version long, bucket int, folder string"


@dataclass(frozen=True)
class BucketedTable:
    """A table below ``path``, cut by a hash of ``key`` into ``buckets`` (the number it was created with)."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: str = "id"
    buckets: int = 200

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key).cast(self.schema[self.key].dataType)), F.lit(self.buckets)).cast("int")

    def create(self, rows: DataFrame) -> None:
        """Write the first version.  Rows without a key are kept; they share a bucket."""
        self._add(1, range(self.buckets), rows)

    def _log(self) -> DataFrame:
        return self.spark.read.schema(LOG).parquet(f"{self.path}/log")

    def folders(self) -> dict[int, str | None]:
        """The folder of each bucket; None for a bucket without rows."""
        newest = self._log().groupBy("bucket").agg(F.max(F.struct("version", "folder")).alias("newest"))
        return {row.bucket: row.newest.folder for row in newest.collect()}

    def holding(self, keys: DataFrame) -> set[int]:
        """The buckets in which the keys (the only column of ``keys``) are, if they are in the table at all."""
        name = keys.columns[0]
        return {row[0] for row in keys.where(F.col(name).isNotNull()).select(self._bucket(name)).distinct().collect()}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of the whole table or of some buckets; the files of others are not opened."""
        folders = self.folders()
        wanted = [folders[b] for b in (sorted(folders) if buckets is None else sorted(buckets)) if folders[b]]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in wanted])

    def replace(self, buckets: Iterable[int], rows: DataFrame) -> None:
        """Make ``rows`` the whole content of ``buckets``."""
        buckets = set(buckets)
        if buckets:
            self._add(self._log().agg(F.max("version")).first()[0] + 1, buckets, rows)

    def _add(self, version: int, buckets: Iterable[int], rows: DataFrame) -> None:
        folder = f"rows-{version:08d}-{uuid.uuid4().hex[:8]}"
        placed = rows.select(*self.schema.names, self._bucket(self.key).alias("_bucket"))
        placed.repartition("_bucket").write.partitionBy("_bucket").parquet(f"{self.path}/{folder}")
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("_bucket", T.IntegerType())]))
        filled = {row[0] for row in written.parquet(f"{self.path}/{folder}").select("_bucket").distinct().collect()}
        if not filled <= set(buckets):
            raise ValueError(f"rows belong to other buckets than those replaced: {sorted(filled - set(buckets))[:5]}")
        entries = [(version, b, f"{folder}/_bucket={b}" if b in filled else None) for b in buckets]
        self.spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
