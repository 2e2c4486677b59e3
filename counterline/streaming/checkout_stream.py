"""Checkout and catalogue changes run continuously as change requests arrive.

Batch ``N`` reads the stock (or catalogue) left by the last finished
batch before it, decides its own requests with the bulk operator, and writes the stock
that it changed (or its catalogue), its sales, decisions, rejections (and low-stock alerts) into places named
by ``N``.  Re-running batch ``N`` after a failure therefore repeats the same
decision from the same input and overwrites the same files: a request is never
applied twice, and stock carries forward in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterline.operators import changes, checkout
from counterline.operators.scan import sum_before
from counterline.streaming.batches import (
    BatchLog, FileCheck, KeyedTable, per_batch_path, read_batches, start_batches, version_path,
)

DECISION_SCHEMA = "seq bigint, status string, line_pos int, item_id bigint, available bigint, requested bigint"
ALERT_SCHEMA = "id bigint, first_seq bigint"


def _low(q, threshold):
    return (q > 0) & (q < threshold)


def low_stock_alerts(before: DataFrame, result: checkout.CheckoutResult, threshold) -> DataFrame:
    """Per item that turned low in this batch: the seq of the accepted request after which
    its stock first had 0 < quantity < threshold.  Items already low before are not alerted."""
    per_req = result.accepted_lines.groupBy("seq", "item_id").agg(F.sum("qty").alias("d"))
    running = sum_before(per_req, ["item_id"], "seq", {"taken_before": "d"})
    start = before.select(F.col("id").alias("item_id"), F.col("quantity").alias("q0"))
    r = running.join(start, "item_id").withColumn("q_after", F.col("q0") - F.col("taken_before") - F.col("d"))
    crossed = r.where(~F.coalesce(_low(F.col("q0"), threshold), F.lit(False))
                      & F.coalesce(_low(F.col("q_after"), threshold), F.lit(False)))
    return crossed.groupBy(F.col("item_id").alias("id")).agg(F.min("seq").alias("first_seq"))


def run_checkout_stream(spark: SparkSession, requests_stream: DataFrame, items: DataFrame, id_base: int,
                        out: str, checkpoint: str, threshold=None, available_now: bool = True,
                        check: FileCheck | None = None):
    """Start the streaming checkout.  ``threshold`` (a literal or Column) also writes low-stock alerts.

    A batch writes one row of stock per item that it sells.
    """
    quantities = _quantities(spark, out)
    sales_requests = requests_stream.where(F.col("kind") == checkout.SALE_KIND)

    def step(batch: DataFrame, batch_id: int) -> None:
        stock = _with_quantities(items, quantities.before(batch_id))
        result = checkout.checkout(stock, batch, id_base=id_base)
        result.sales.write.mode("overwrite").parquet(per_batch_path(out, "sales", batch_id))
        decisions = checkout.checkout_decisions(result)
        decisions.write.mode("overwrite").parquet(per_batch_path(out, "decisions", batch_id))
        checkout.checkout_rejections(decisions).write.mode("overwrite").parquet(
            per_batch_path(out, "rejected", batch_id))
        if threshold is not None:
            low_stock_alerts(stock, result, threshold).write.mode("overwrite").parquet(
                per_batch_path(out, "alerts", batch_id))
        sold = result.accepted_lines.select(F.col("item_id").alias("id")).distinct()
        quantities.write(result.stock.select("id", "quantity").join(sold, "id", "left_semi"), batch_id)

    return start_batches(sales_requests, step, checkpoint, available_now, check=check)


def _quantities(spark: SparkSession, out: str) -> KeyedTable:
    """Stock of the items that the stream has sold."""
    return KeyedTable(BatchLog(spark, out), out, "stock", ["id"])


def _with_quantities(items: DataFrame, changed: DataFrame | None) -> DataFrame:
    if changed is None:
        return items
    new = changed.select(F.col("id").alias("_id"), F.col("quantity").alias("_quantity"))
    quantity = F.when(F.col("_id").isNotNull(), F.col("_quantity")).otherwise(F.col("quantity"))
    return items.join(new, items["id"] == new["_id"], "left").withColumn("quantity", quantity).select(*items.columns)


def final_stock(spark: SparkSession, out: str, items: DataFrame) -> DataFrame:
    """The catalogue ``items`` with the stock that the stream has left."""
    return _with_quantities(items, _quantities(spark, out).before())


def all_decisions(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, "decisions", BatchLog(spark, out), f"{DECISION_SCHEMA}, batch bigint")


def current_alerts(spark: SparkSession, out: str, items: DataFrame, threshold) -> DataFrame:
    """Items now low, with the seq after which each first became low (NULL: low before any request)."""
    stock = final_stock(spark, out, items)
    alerts = read_batches(spark, out, "alerts", BatchLog(spark, out), f"{ALERT_SCHEMA}, batch bigint")
    first = alerts.groupBy("id").agg(F.min("first_seq").alias("first_seq"))
    low = stock.where(_low(F.col("quantity"), threshold)).select("id", "name", "quantity", "price")
    return low.join(first, "id", "left")


def run_item_changes_stream(spark: SparkSession, requests_stream: DataFrame, items: DataFrame, id_base: int,
                            out: str, checkpoint: str, available_now: bool = True, check: FileCheck | None = None):
    """Apply item creations, edits and deletions continuously, one catalogue version per batch."""
    log = BatchLog(spark, out)
    item_requests = requests_stream.where(F.col("kind").isin(changes.ITEM_KINDS))

    def step(batch: DataFrame, batch_id: int) -> None:
        prev = log.last_before(batch_id)
        catalogue = items if prev is None else spark.read.parquet(version_path(out, "catalogue", prev))
        result = changes.item_changes(catalogue, batch, id_base=id_base)
        result.table.write.mode("overwrite").parquet(version_path(out, "catalogue", batch_id))
        result.rejected.write.mode("overwrite").parquet(per_batch_path(out, "rejected", batch_id))
        log.record(batch_id)

    return start_batches(item_requests, step, checkpoint, available_now, check=check)


def final_catalogue(spark: SparkSession, out: str, items: DataFrame) -> DataFrame:
    last = BatchLog(spark, out).last()
    return items if last is None else spark.read.parquet(version_path(out, "catalogue", last))
