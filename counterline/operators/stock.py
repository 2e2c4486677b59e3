"""What the call log did to stock: a ledger of every movement, and the sales that missing stock cost.

Both take the outcome of one replay of item changes and sales (``plans.replay.catalogue_and_sales``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterline.functions import jsonfields as J
from counterline.operators.changes import CatalogueChanges
from counterline.operators.checkout import SALE_KIND, CheckoutResult
from counterline.operators.requests import request_ingest
from counterline.operators.scan import last_before, sum_before


def stock_ledger(items: DataFrame, calls: DataFrame, catalogue: CatalogueChanges, sold: CheckoutResult) -> DataFrame:
    """One row per accepted call and item whose stock it touched: the change and the balance after it.

    Sales take units; creations, deletions and quantity edits set the stock, whatever it was.  A balance is
    therefore what was last set less what was sold since.
    """
    none = F.lit(None)
    taken = sold.accepted_lines.groupBy("item_id", "seq").agg(F.sum("qty").alias("taken"))
    quantity = F.when(F.col("exists"), F.coalesce("quantity", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    sets = catalogue.events.where("restocks").select(F.col("id").alias("item_id"), "seq", quantity.alias("set_to"))
    moves = taken.withColumn("set_to", none.cast("bigint")).unionByName(sets.withColumn("taken", F.lit(0).cast("bigint")))
    moves = sum_before(moves.checkpoint(), ["item_id"], "seq", {"taken_before": "taken"}).withColumn(
        "stand", F.when(F.col("set_to").isNotNull(), F.struct("set_to", "taken_before"))).checkpoint()
    moves = last_before(moves, ["item_id"], "seq", "stand", "last")
    start = items.select(F.col("id").alias("item_id"), F.coalesce("quantity", F.lit(0)).cast("bigint").alias("start"))
    before = (F.coalesce("last.set_to", "start", F.lit(0))
              - (F.col("taken_before") - F.coalesce("last.taken_before", F.lit(0))))
    balance = F.coalesce(F.col("set_to"), F.col("before") - F.col("taken"))
    return (moves.join(start, "item_id", "left").withColumn("before", before).withColumn("balance", balance)
            .join(calls.select("seq", "ts", "kind", "actor_id"), "seq")
            .select("item_id", "seq", "ts", "kind", "actor_id", (F.col("balance") - F.col("before")).alias("change"), "balance"))


def first_attempts(calls: DataFrame) -> DataFrame:
    """seq and ``first``: for each call that repeats another, the first call of its chain of repetitions.

    Every round doubles how far a call looks back, so a customer's thousand retries take ten rounds.
    """
    links = request_ingest(calls).where("duplicate_of IS NOT NULL").select("seq", F.col("duplicate_of").alias("first")).checkpoint()
    while True:
        further = links.select(F.col("seq").alias("first"), F.col("first").alias("_earlier"))
        joined = links.join(further, "first", "left").select("seq", F.coalesce("_earlier", "first").alias("first"),
                                                             F.col("_earlier").isNotNull().alias("_moved")).checkpoint()
        links = joined.drop("_moved")
        if joined.where("_moved").isEmpty():
            return links


def lost_sales(calls: DataFrame, sold: CheckoutResult) -> DataFrame:
    """Per item, the sales that failed for want of its stock: their number, revenue and missing units.

    Repetitions of a call count as one attempt, which is lost only if none of them succeeded.
    """
    attempts = first_attempts(calls.where(F.col("kind") == SALE_KIND))
    total = J.decimal_from_text(J.text(J.field(F.col("v"), "total")), "decimal(12,2)")
    decided = sold.decisions.select("seq", "status", "item_id", (F.col("requested") - F.col("available")).alias("short"),
                                    total.alias("total"))
    saved = (decided.where("status = 'accepted'").join(attempts, "seq").select(F.col("first").alias("seq")).distinct())
    firsts = decided.where("status = 'insufficient_stock'").join(attempts, "seq", "left_anti")
    return firsts.join(saved, "seq", "left_anti").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lost_sales"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(22,2)").alias("lost_revenue"),
        F.sum("short").alias("units_short"))
