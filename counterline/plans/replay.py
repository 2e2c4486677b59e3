"""Replaying a log of calls of every kind, in one arrival order, against all shop tables.

Each call is judged by the rules of its kind against the tables as all earlier accepted calls left them.
Which kinds depend on which others sets the order of the steps, not of the calls:

* items depend on nothing else, so their lives, restocks and moves are settled first;
* sales then find, line by line, the stock of their own moment;
* a store can be deleted only while no sale or item uses it, which sales and item moves tell;
* store names and staff emails are claimed and freed among themselves;
* an offer can be decided once it was made; settings stand alone.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterline.operators import changes, checkout
from counterline.operators.scan import last_before, sum_before

KINDS = ["sale_create", "item_create", "item_update", "item_delete", "offer_create", "offer_decide", "user_create",
         "user_register", "user_update", "user_delete", "location_create", "location_rename", "location_delete",
         "settings_update"]


@dataclass
class Replay:
    tables: dict[str, DataFrame]  # final state of each shop table
    outcomes: DataFrame  # seq, kind, code (NULL: accepted) of every call
    rejected: DataFrame  # seq, status, reason


def catalogue_and_sales(items: DataFrame, calls: DataFrame, item_base: int,
                        sale_base: int) -> tuple[changes.CatalogueChanges, checkout.CheckoutResult]:
    """Item changes and sales in one order: each sale meets the catalogue of its own moment."""
    catalogue = changes.item_changes(items, calls, id_base=item_base)
    catalogue = replace(catalogue, events=catalogue.events.checkpoint())
    return catalogue, checkout.checkout(items, calls, id_base=sale_base, catalogue=catalogue)


def stores_in_use(calls: DataFrame, sales: DataFrame, new_sales: DataFrame, items: DataFrame, events: DataFrame) -> DataFrame:
    """Store deletions (seq, reason) whose store a sale or an item uses when they arrive.

    ``new_sales``: seq and location_id of the sales that the log adds; ``events``: the item changes.
    """
    asked = calls.where((F.col("kind") == "location_delete") & F.col("target_id").isNotNull()).select(
        "seq", F.col("target_id").alias("location_id"))
    stores = asked.select("location_id").distinct()
    first = (sales.select(F.lit(None).cast("bigint").alias("seq"), "location_id").distinct()
             .unionByName(new_sales.select("seq", "location_id")).join(stores, "location_id", "left_semi")
             .groupBy("location_id").agg(F.min("seq").alias("since"), F.max(F.col("seq").isNull()).alias("always")))
    by_sales = F.coalesce(F.col("always") | (F.col("since") < F.col("seq")), F.lit(False))

    # Each move takes an item out of the store that its last move, or the stored row, put it in.
    moves = events.where("moves").select("id", "seq", F.struct("location_id").alias("to"))
    moves = last_before(moves, ["id"], "seq", "to", "from").join(items.select("id", F.col("location_id").alias("stored")), "id", "left")
    left = F.when(F.col("from").isNull(), F.col("stored")).otherwise(F.col("from.location_id"))
    steps = (moves.select("seq", F.col("to.location_id").alias("location_id"), F.lit(1).alias("n"))
             .unionByName(moves.select("seq", left.alias("location_id"), F.lit(-1).alias("n")))
             .join(stores, "location_id", "left_semi").withColumn("asks", F.lit(False))
             .unionByName(asked.select("seq", "location_id", F.lit(0).alias("n"), F.lit(True).alias("asks"))))
    held = items.join(stores, "location_id", "left_semi").groupBy("location_id").agg(F.count(F.lit(1)).alias("held"))
    then = sum_before(steps.checkpoint(), ["location_id"], "seq", {"moved": "n"}).where("asks")
    by_items = F.coalesce("held", F.lit(0)) + F.col("moved") > 0
    reason = F.when(by_sales, F.lit("used_by_sales")).when(by_items, F.lit("used_by_items"))
    return (then.join(first, "location_id", "left").join(held, "location_id", "left")
            .select("seq", reason.alias("reason")).where("reason IS NOT NULL"))


def replay(sales: DataFrame, items: DataFrame, users: DataFrame, locations: DataFrame, offers: DataFrame,
           settings: DataFrame, calls: DataFrame, id_base: int | None = None) -> Replay:
    """Apply every call one by one in ``seq`` order.

    A row that a call creates has id ``id_base + seq``; None numbers each table from its own highest id.
    Codes: 400, 403, 404 or 409 by the rules of the call's kind; an unknown kind is 404.
    """
    def base(table: DataFrame) -> int:
        return id_base if id_base is not None else table.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    sale_base = base(sales)
    catalogue, sold = catalogue_and_sales(items, calls, base(items), sale_base)
    refused = checkout.checkout_rejections(sold.decisions)
    code = F.when(F.col("status") == "forbidden", 403).when(F.col("status") == "unknown_item", 404).otherwise(400)
    refused = refused.select("seq", code.alias("status"), F.col("status").alias("reason"))

    new_sales = sold.sales.select((F.col("id") - sale_base).alias("seq"), "location_id")
    # Sales are most of the log; the steps below each go through the rest of it several times.
    others = calls.where(F.col("kind") != checkout.SALE_KIND).checkpoint()
    in_use = stores_in_use(others, sales, new_sales, items, catalogue.events).checkpoint()
    stores = changes.location_changes(locations, others, base(locations), in_use)
    staff = changes.staff_changes(users, others, base(users))
    offer_base = base(offers)
    made = changes.offers_insert(offers, others, offer_base)
    decided = changes.offers_decide(made.table, others, offer_base)
    shop = changes.settings_upsert(settings, others, base(settings))

    rejected = refused
    for part in (catalogue, stores, staff, made, decided, shop):
        rejected = rejected.unionByName(part.rejected)
    unknown = calls.where(~F.col("kind").isin(KINDS)).select("seq", F.lit(404).alias("status"), F.lit("unknown_kind").alias("reason"))
    rejected = rejected.unionByName(unknown).checkpoint()
    outcomes = calls.select("seq", "kind").join(rejected.select("seq", F.col("status").alias("code")), "seq", "left")
    tables = {"pos_sales": sales.unionByName(sold.sales), "stock_items": sold.stock, "staff": staff.table,
              "shop_locations": stores.table, "shop_offers": decided.table, "shop_settings": shop.table}
    return Replay(tables=tables, outcomes=outcomes, rejected=rejected)
