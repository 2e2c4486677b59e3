"""Working shifts from the sales feed: who sold from when to when, how much, however late a sale arrives.

No streaming state is kept.  Each batch joins its own sales into shifts, puts those together with the written
shifts of the same people, and writes what changed.  Copies of a sale carry its time, so a batch looks
for ids that it has seen only among the days of its own sales.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from counterline.streaming.batches import BatchLog, FileCheck, KeyedTable, start_batches

SHIFT = "staff_id bigint, started_at timestamp, ended_at timestamp, sales bigint, revenue decimal(22,2)"


def join_shifts(shifts: DataFrame, gap_hours: int) -> DataFrame:
    """Shifts of one person that lie at most ``gap_hours`` apart become one.

    Also returns ``absorbed``: the starts of shifts that are now part of one with an earlier start.
    """
    in_order = Window.partitionBy("staff_id").orderBy("started_at", "ended_at")
    so_far = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("started_at") > so_far + F.make_interval(hours=F.lit(gap_hours)), F.lit(True))
    numbered = shifts.withColumn("_apart", apart.cast("int")).withColumn("_shift", F.sum("_apart").over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("staff_id", "_shift").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("sales").alias("sales"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.max("is_new").alias("is_new"),
        F.collect_set(F.when(~F.col("is_new"), F.col("started_at"))).alias("_old"))
    return joined.withColumn("absorbed", F.array_remove("_old", F.col("started_at"))).drop("_shift", "_old")


def _seen(spark: SparkSession, out: str, log: BatchLog, batch_id: int) -> DataFrame:
    """Ids, by day, of the sales that finished batches before this one have counted."""
    kept = "id bigint, day date, batch bigint"
    try:
        ids = spark.read.schema(kept).parquet(f"{out}/ids")
    except AnalysisException:
        return spark.createDataFrame([], kept)
    return ids.where(F.col("batch") < batch_id).join(log.committed(), "batch", "left_semi")


def run_staff_shifts_stream(spark: SparkSession, sales_stream: DataFrame, out: str, checkpoint: str, gap_hours: int = 4,
                            available_now: bool = True, check: FileCheck | None = None):
    """Keep the shifts of everyone who sells current.  A sale belongs to who served, else to the till's account."""
    log = BatchLog(spark, out)
    table = KeyedTable(log, out, "shifts", ["staff_id", "started_at"])

    def step(batch: DataFrame, batch_id: int) -> None:
        own = batch.select("id", F.to_date("created_at").alias("day"), F.coalesce("served_by_cashier_id", "cashier_id").alias("staff_id"),
                           "created_at", "total").distinct().persist()
        days = [r.day for r in own.select("day").distinct().collect()]
        seen = _seen(spark, out, log, batch_id).where(F.col("day").isin(days)).select("id", "day")
        new = own.join(seen, ["id", "day"], "left_anti").checkpoint()
        own.unpersist()
        (new.select("id", "day", F.lit(batch_id).cast("bigint").alias("batch")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{out}/ids"))

        session = F.session_window("created_at", f"{gap_hours} hours")
        shifts = new.groupBy("staff_id", session).agg(
            F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("sales"),
            F.sum("total").cast("decimal(22,2)").alias("revenue")).drop("session_window").withColumn("is_new", F.lit(True))
        old = table.before(batch_id)
        if old is not None:
            people = shifts.select("staff_id").distinct()
            shifts = shifts.unionByName(old.where("sales > 0").join(people, "staff_id", "left_semi").withColumn("is_new", F.lit(False)))
        changed = join_shifts(shifts, gap_hours).where("is_new").checkpoint()
        columns = ["staff_id", "started_at", "ended_at", "sales", "revenue"]
        # A shift that became part of another stays as a row without sales, which readers leave out.
        gone = changed.select("staff_id", F.explode("absorbed").alias("started_at"), F.lit(None).cast("timestamp").alias("ended_at"),
                              F.lit(0).cast("bigint").alias("sales"), F.lit(0).cast("decimal(22,2)").alias("revenue"))
        table.write(changed.select(*columns).unionByName(gone), batch_id)

    return start_batches(sales_stream, step, checkpoint, available_now, check=check)


def current_shifts(spark: SparkSession, out: str) -> DataFrame:
    """All shifts as the last finished batch left them."""
    found = KeyedTable(BatchLog(spark, out), out, "shifts").before()
    return spark.createDataFrame([], SHIFT) if found is None else found.where("sales > 0")
