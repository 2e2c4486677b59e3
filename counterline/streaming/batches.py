"""Stream sources and idempotent per-batch outputs.

Every ``foreachBatch`` writer here follows one rule: batch ``N`` writes only into
places named by ``N`` (overwritten on a retry) and reads state only from batches
before ``N``.  A small parquet log records which batches finished; it is read
through Spark, so the layout works on any file system Spark can write to.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from counterline import schemas
from counterline.session import apply_required_settings, is_local_path, local_path
from counterline.sources.ingest import check_files
from counterline.sources.tables import table_path


def _stream_path(source: str, name: str) -> str:
    """``source/<name>.parquet`` if that is a folder, else all files ``source/<name>*.parquet``."""
    path = table_path(source, name)
    if is_local_path(path) and os.path.isdir(local_path(path)):
        return path
    return f"{source.rstrip('/')}/{name}*.parquet"


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one shop table with its declared schema.

    ``source/<name>.parquet`` may be a folder that receives new files, or the files
    ``source/<name>*.parquet`` side by side.  A column that a file lacks reads as NULL: give ``start_batches``
    a ``FileCheck`` to stop instead.
    """
    apply_required_settings(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(source, name))


class FileCheck:
    """Compares the files of a table stream with the declared schema, each file once per run.

    Called before a batch is written, it has seen every file that the batch can hold.
    """

    def __init__(self, spark: SparkSession, source: str, name: str):
        self.spark, self.source, self.name = spark, source, name
        self.seen: set[str] = set()

    def __call__(self) -> None:
        files = self.spark.read.schema(schemas.TABLES[self.name]).parquet(_stream_path(self.source, self.name)).inputFiles()
        new = sorted(set(files) - self.seen)
        check_files(self.spark, new, schemas.TABLES[self.name])
        self.seen.update(new)


def start_batches(stream: DataFrame, step, checkpoint: str, available_now: bool = True, mode: str = "append",
                  check: FileCheck | None = None):
    """Start the stream with ``step(batch, batch_id)`` as its writer; ``check`` runs before each batch."""
    def checked(batch: DataFrame, batch_id: int) -> None:
        if check:
            check()
        step(batch, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(checked).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


class BatchLog:
    """Finished batch ids of one streaming job, kept as a parquet table.

    ``full`` and ``keys`` belong to the job's ``KeyedTable``, if it has one.
    """

    SCHEMA = "batch long, full long, keys array<string>"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/_batches"

    def finished(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.SCHEMA).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.SCHEMA)

    def entry_before(self, batch_id: int) -> Row | None:
        newest = F.max_by(F.struct("batch", "full", "keys"), "batch")
        return self.finished().where(F.col("batch") < batch_id).agg(newest.alias("entry")).first().entry

    def last_before(self, batch_id: int) -> int | None:
        entry = self.entry_before(batch_id)
        return entry and entry.batch

    def last(self) -> int | None:
        return self.last_before(2**62)

    def record(self, batch_id: int, full: int | None = None, keys: list[str] | None = None) -> None:
        self.spark.createDataFrame([(batch_id, full, keys)], self.SCHEMA).write.mode("append").parquet(self.path)

    def committed(self) -> DataFrame:
        return self.finished().select("batch").distinct()


class KeyedTable:
    """A table that a stream keeps current: each batch writes only its changed rows, and every ``every``
    batches one writes all of them.

    A reader takes the last full copy and puts the rows of at most ``every`` later batches over it.
    """

    def __init__(self, log: BatchLog, folder: str, name: str, keys: list[str] | None = None, every: int = 20):
        self.log, self.folder, self.name, self.keys, self.every = log, folder, name, keys, every

    def _over(self, rows: DataFrame | None, changed: DataFrame, keys: list[str]) -> DataFrame:
        """``rows`` with the newest version of every changed row in place of its old one."""
        columns = [c for c in changed.columns if c != "batch"]
        newest = changed.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max_by(F.struct(*columns), "batch").alias("_row"))
        if rows is None:
            return newest.select("_row.*")
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        return rows.join(newest, same, "left_anti").unionByName(newest.select("_row.*"))

    def _changed(self, batches: list[int]) -> DataFrame:
        """The changed rows of some batches, each with the number of its batch."""
        parts = [self.log.spark.read.parquet(per_batch_path(self.folder, self.name, b)).withColumn("batch", F.lit(b)) for b in batches]
        return reduce(DataFrame.unionByName, parts)

    def before(self, batch_id: int = 2**62) -> DataFrame | None:
        """The table as the batches before ``batch_id`` left it; None before the first one."""
        last = self.log.entry_before(batch_id)
        if last is None:
            return None
        rows = None if last.full is None else self.log.spark.read.parquet(version_path(self.folder, self.name, last.full))
        since = self._since(last.full, batch_id)
        return self._over(rows, self._changed(since), last["keys"]) if since else rows

    def _since(self, full: int | None, batch_id: int) -> list[int]:
        later = (F.col("batch") < batch_id) & (F.col("batch") > (-1 if full is None else full))
        return sorted(r.batch for r in self.log.committed().where(later).collect())

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Write the rows that batch ``batch_id`` changed, and record the batch as finished."""
        changed.write.mode("overwrite").parquet(per_batch_path(self.folder, self.name, batch_id))
        last = self.log.entry_before(batch_id)
        full = last and last.full
        if len(self._since(full, batch_id)) + 1 >= self.every:
            whole = self._over(self.before(batch_id), self._changed([batch_id]), self.keys)
            whole.write.mode("overwrite").parquet(version_path(self.folder, self.name, batch_id))
            full = batch_id
        self.log.record(batch_id, full, self.keys)


def version_path(folder: str, name: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{name}/v={batch_id}"


def per_batch_path(folder: str, name: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{name}/batch={batch_id}"


def read_batches(spark: SparkSession, folder: str, name: str, log: BatchLog, schema) -> DataFrame:
    """All per-batch parts of ``name`` that belong to finished batches."""
    try:
        parts = spark.read.schema(schema).option("basePath", f"{folder.rstrip('/')}/{name}").parquet(
            f"{folder.rstrip('/')}/{name}/batch=*")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    done = log.committed()
    return parts.join(done, "batch", "left_semi").drop("batch")
