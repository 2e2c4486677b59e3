"""Continuous ingest of the sales feed into the date-partitioned sales table.

Copies are dropped with streaming ``dropDuplicates(["id"])``, whose state spans
batches, so a copy arriving long after its original is still dropped.  Each
batch writes its rows under ``sale_date=<d>/batch=<N>`` with dynamic partition
overwrite: a retried batch replaces exactly its own files, so no sale id is
written twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from counterline import schemas
from counterline.sources.ingest import INGESTED_COLUMNS, basket_ok
from counterline.streaming.batches import BatchLog, FileCheck, start_batches


INGESTED_SCHEMA = T.StructType([*schemas.SALES.fields, T.StructField("sale_date", T.DateType()),
                                T.StructField("basket_ok", T.BooleanType())])


def run_sales_ingest_stream(spark: SparkSession, sales_stream: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True, check: FileCheck | None = None):
    log = BatchLog(spark, out)
    deduped = sales_stream.dropDuplicates(["id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Range-partitioned on (sale_date, id) so each day of the batch lands in one or two files.
        prepared = batch.select("*", F.to_date("created_at").alias("sale_date"),
                                basket_ok(F.col("items")).alias("basket_ok"),
                                F.lit(batch_id).cast("bigint").alias("batch")).repartitionByRange(
            n, "sale_date", "id").persist()
        (prepared.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("sale_date", "batch").parquet(f"{out}/sales"))
        (prepared.where(~F.col("basket_ok")).select("id", "created_at", F.col("items").alias("raw_items"), "batch")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(f"{out}/quarantine"))
        prepared.unpersist()
        log.record(batch_id)

    return start_batches(deduped, write, checkpoint, available_now, check=check)


def ingested_table(spark: SparkSession, out: str) -> DataFrame:
    """The written table restricted to finished batches, in the declared column order."""
    log = BatchLog(spark, out)
    if log.last() is None:
        return spark.createDataFrame([], INGESTED_SCHEMA)
    stored = T.StructType([*INGESTED_SCHEMA.fields, T.StructField("batch", T.LongType())])
    try:
        table = spark.read.schema(stored).parquet(f"{out}/sales")
    except AnalysisException:
        return spark.createDataFrame([], INGESTED_SCHEMA)
    return table.join(log.committed(), "batch", "left_semi").select(*INGESTED_COLUMNS)
