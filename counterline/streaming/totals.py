"""Live aggregates over the sales feed: totals per day, method and bank; units per product and month.

Each sale id counts once.  Without a watermark every id seen stays in the state store, and a sale counts however
late it comes (a RocksDB state store keeps that state on disk).  With one, such as ``"30 days"``, ids and
groups older than that are forgotten, and sales that come later than that are left out: the state then depends on the sales
of those days, not of all time.

The aggregate runs in update mode, and each batch writes the groups that it changed, so a restart resumes from the
checkpoint without double counting and readers always see a complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterline.functions.baskets import basket_lines
from counterline.streaming.batches import BatchLog, FileCheck, KeyedTable, start_batches


def _each_once(sales_stream: DataFrame, columns: list[str], watermark: str | None) -> DataFrame:
    sales = sales_stream.select("id", "created_at", *columns)
    if watermark is None:
        return sales.dropDuplicates(["id"])
    return sales.withWatermark("created_at", watermark).dropDuplicatesWithinWatermark(["id"])


def sales_totals(sales_stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming count and revenue per (UTC day, payment_method, payment_bank)."""
    s = _each_once(sales_stream, ["payment_method", "payment_bank", "total"], watermark)
    keys = [F.to_date("created_at").alias("day")] if watermark is None else [F.window("created_at", "1 day")]
    totals = s.groupBy(*keys, "payment_method", "payment_bank").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("total").cast("decimal(22,2)").alias("revenue")
    )
    if watermark is not None:
        totals = totals.withColumn("day", F.to_date("window.start"))
    return totals.select("day", "payment_method", "payment_bank", "transaction_count", "revenue")


def product_month_sales(sales_stream: DataFrame) -> DataFrame:
    """Streaming units and revenue per (month, product_id, product_name) from basket lines."""
    lines = basket_lines(_each_once(sales_stream, ["items"], None), "items", keep=["created_at"])
    return lines.groupBy(
        F.trunc(F.to_date("created_at"), "month").alias("month"), "product_id", "product_name"
    ).agg(
        F.sum("qty").cast("bigint").alias("total_sold"),
        F.sum(F.col("qty") * F.col("price")).cast("decimal(38,6)").alias("revenue"),
    )


def run_merged_aggregate(spark: SparkSession, agg: DataFrame, keys: list[str], out: str, checkpoint: str,
                         available_now: bool = True, check: FileCheck | None = None):
    """Run a streaming aggregate in update mode; ``latest_snapshot`` reads the table that its batches make up."""
    table = KeyedTable(BatchLog(spark, out), out, "snapshot", keys)
    return start_batches(agg, table.write, checkpoint, available_now, "update", check)


def latest_snapshot(spark: SparkSession, out: str, schema=None) -> DataFrame:
    """All groups as the last finished batch left them; an empty frame of ``schema`` when there is none."""
    found = KeyedTable(BatchLog(spark, out), out, "snapshot").before()
    if found is None:
        if schema is None:
            raise RuntimeError(f"no finished batch under {out}")
        return spark.createDataFrame([], schema)
    return found
