"""What the baskets say about products: profit, reordering, joint purchases, stale prices and till totals.

Baskets name products by text; a line belongs to the stock item whose id, in plain digits, is that text.
Lines are summed per product before they meet the catalogue, so best sellers are combined first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterline.functions.baskets import basket_texts, line_fields
from counterline.operators.changes import price_edits
from counterline.operators.reports import sale_lines
from counterline.operators.sales import as_date, distinct_sales, in_range, midnight
from counterline.operators.scan import last_before

# Item ids that fit into every task's memory many times over.
BROADCAST_ROWS = 1_000_000


def _catalogue(items: DataFrame, *columns: str) -> DataFrame:
    return items.select(F.col("id").cast("string").alias("product_id"), F.col("id").alias("item_id"), *columns)


def item_margins(sales: DataFrame, items: DataFrame, start, end) -> DataFrame:
    """Units, revenue, purchase cost and profit per item over a date range.

    Only lines with a quantity and a price count.  Lines of products that the catalogue doesn't hold form
    one row with a NULL item_id, so that revenue adds up; their cost and margin are unknown.
    """
    sold = sale_lines(sales.where(in_range(start, end))).where("qty IS NOT NULL AND price IS NOT NULL")
    per_product = sold.groupBy("product_id").agg(F.sum("qty").alias("units"),
                                                 F.sum(F.col("qty") * F.col("price")).alias("revenue"))
    per_item = (per_product.join(_catalogue(items, "initial_cost"), "product_id", "left").groupBy("item_id")
                .agg(F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
                     F.max("initial_cost").alias("unit_cost")))
    cost = F.when(F.col("item_id").isNotNull(), F.col("units") * F.col("unit_cost")).cast("decimal(38,2)")
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(38,6)")
    rate = F.when(F.col("revenue") != 0, F.col("margin").cast("double") / F.col("revenue").cast("double"))
    return (per_item.withColumn("cost", cost).withColumn("margin", margin)
            .select("item_id", "units", "revenue", "cost", "margin", rate.alias("margin_rate")))


def reorder_plan(sales: DataFrame, items: DataFrame, as_of, window_days: int = 28, cover_days: int = 14) -> DataFrame:
    """Per item: how long its stock lasts at the pace of the last ``window_days``, and the units to order
    so that it lasts ``cover_days``.  Items that did not sell are listed too."""
    end = as_date(as_of)
    recent = sales.where((F.col("created_at") >= midnight(end - dt.timedelta(days=window_days)))
                         & (F.col("created_at") < midnight(end)))
    sold = sale_lines(recent).groupBy("product_id").agg(F.sum("qty").alias("sold"))
    stock = _catalogue(items, F.coalesce("quantity", F.lit(0)).alias("quantity")).join(sold, "product_id", "left")
    stock = stock.select(F.col("item_id").alias("id"), "quantity", F.coalesce("sold", F.lit(0)).alias("units_sold"))
    quantity, units = F.col("quantity").cast("bigint"), F.col("units_sold")
    days_left = F.when(units > 0, F.greatest(quantity, F.lit(0)) * window_days / units)
    # Whole-number arithmetic: the need in item-days, rounded up to full units.
    missing = F.greatest(units * cover_days - quantity * window_days, F.lit(0))
    order = F.expr("(missing + window_days - 1) div window_days")
    return (stock.withColumn("missing", missing).withColumn("window_days", F.lit(window_days))
            .select("id", "quantity", "units_sold", days_left.alias("days_left"), order.alias("order_units")))


def bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that some basket holds, how often, and its lift over chance.

    A request body limits how long a basket gets, so pairs are made inside each row and counted before
    they are shuffled.
    """
    named = F.transform(basket_texts(F.col("items")), lambda line: line_fields(line)["product_id"])
    products = F.array_sort(F.array_distinct(F.filter(named, lambda p: p.isNotNull())))
    baskets = distinct_sales(sales, ["items"]).select(products.alias("p")).where(F.size("p") > 0).checkpoint()
    held = baskets.select(F.explode("p").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (baskets.select("p", F.posexplode("p").alias("i", "product_a"))
             .select("product_a", F.explode(F.expr("slice(p, i + 2, size(p))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sales_both")))
    lift = (F.col("sales_both").cast("double") * F.lit(baskets.count())
            / (F.col("sales_a").cast("double") * F.col("sales_b")))
    return (pairs.join(held.select(F.col("product").alias("product_a"), F.col("n").alias("sales_a")), "product_a")
            .join(held.select(F.col("product").alias("product_b"), F.col("n").alias("sales_b")), "product_b")
            .select("product_a", "product_b", "sales_both", "sales_a", "sales_b", lift.alias("lift")))


def sale_total_audit(sales: DataFrame) -> DataFrame:
    """Sales whose till total is not the sum of their basket's lines, or whose basket has no such sum.

    Each sale is judged by its own row; only those listed are compared to drop copies.
    """
    def amount(line):
        fields = line_fields(line)
        return (fields["qty"] * fields["price"]).cast("decimal(38,6)")

    lines_total = F.aggregate(F.transform(basket_texts(F.col("items")), amount), F.lit(0).cast("decimal(38,6)"),
                              lambda total, x: (total + x).cast("decimal(38,6)"))
    judged = sales.select("id", "created_at", "cashier_id", "location_id", "total", lines_total.alias("lines_total"))
    return (judged.where(F.col("lines_total").isNull() | (F.col("lines_total") != F.col("total"))).distinct()
            .withColumn("difference", (F.col("total") - F.col("lines_total")).cast("decimal(38,6)")))


def catalogue_price_drift(sales: DataFrame, items: DataFrame, requests: DataFrame) -> DataFrame:
    """Per item, how many basket lines were charged at another price than the catalogue's at that time.

    The price in force is that of the latest accepted price edit at or before the sale, else the stored
    one.  Lines without a price, and times without a catalogue price, are not compared.

    Only lines of items with a price edit are put in order of time; the others meet the stored price.
    """
    edits = (price_edits(items, requests).groupBy("item_id", (F.unix_micros("ts") * 2).alias("at"))
             .agg(F.max_by(F.struct("price"), "seq").alias("edit")).checkpoint())
    edited = edits.select("item_id", F.lit(True).alias("edited")).distinct()
    if edits.count() <= BROADCAST_ROWS:
        edited = F.broadcast(edited)
    lines = (sale_lines(sales).where(F.col("price").isNotNull())
             .join(_catalogue(items, F.col("price").alias("stored")), "product_id").join(edited, "item_id", "left")
             .select("item_id", "created_at", "sale_id", "pos", "price", "stored", "edited").checkpoint())
    asked = lines.where("edited").withColumn("at", F.unix_micros("created_at") * 2 + 1)
    timeline = last_before(asked.unionByName(edits, allowMissingColumns=True), ["item_id"], "at", "edit", "last")
    in_force = F.when(F.col("last").isNotNull(), F.col("last.price")).otherwise(F.col("stored"))
    columns = ["item_id", "created_at", "sale_id", "pos", "price"]
    compared = (lines.where("edited IS NULL").select(*columns, F.col("stored").alias("in_force"))
                .unionByName(timeline.select(*columns, in_force.alias("in_force")))
                .where("sale_id IS NOT NULL AND in_force IS NOT NULL"))
    stale = F.col("price") != F.col("in_force")
    latest = F.max(F.struct("created_at", "sale_id", "pos", "price", "in_force"))
    return (compared.groupBy(F.col("item_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("compared_lines"), F.count_if(stale).alias("stale_lines"), latest.alias("l"),
                 F.max(F.when(stale, F.col("created_at"))).alias("last_stale_at"))
            .select("id", "compared_lines", "stale_lines", F.col("l.price").alias("last_price"),
                    F.col("l.in_force").alias("last_catalogue_price"), "last_stale_at"))


def store_sales_forecast(sales: DataFrame, locations: DataFrame, as_of, days: int = 28, weeks: int = 8) -> DataFrame:
    """Expected number of sales per store and day for the ``days`` from ``as_of`` on.

    Each store's average day over the last ``weeks`` weeks, times how busy that weekday is across all
    stores.  Single stores have too few sales a day for a weekday pattern of their own.
    """
    first = as_date(as_of)
    past = distinct_sales(sales.where((F.col("created_at") < midnight(first))
                                      & (F.col("created_at") >= midnight(first - dt.timedelta(weeks=weeks)))),
                          ["created_at", "location_id"])
    counts = past.groupBy("location_id", F.weekday("created_at").alias("weekday")).agg(F.count(F.lit(1)).alias("n"))
    per_store = counts.groupBy("location_id").agg((F.sum("n") / (7 * weeks)).alias("a_day"))
    busy = counts.where("location_id IS NOT NULL").groupBy("weekday").agg(F.sum("n").alias("n"))
    share = busy.select("weekday", (7 * F.col("n") / busy.agg(F.sum("n")).scalar()).alias("share"))
    dates = F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=days - 1)))
    wanted = locations.select(F.col("id").alias("location_id"), F.explode(dates).alias("date"))
    expected = F.coalesce(F.col("a_day") * F.col("share"), F.lit(0.0))
    return (wanted.withColumn("weekday", F.weekday("date")).join(per_store, "location_id", "left")
            .join(share, "weekday", "left").select("location_id", "date", expected.alias("expected_sales")))


def price_periods(items: DataFrame, requests: DataFrame, start, end) -> DataFrame:
    """item_id, valid_from, valid_to, price: the stretches in which an item's price stayed the same.

    They cover the time from ``start`` to just before ``end`` for every item.
    """
    first, last = F.unix_micros(midnight(start)), F.unix_micros(midnight(end))
    # Whatever held before the start holds from then on; of several edits at one moment the latest call counts.
    at = F.greatest(F.unix_micros("ts"), first)
    edits = price_edits(items, requests).where(F.unix_micros("ts") < last).select("item_id", at.alias("at"), F.struct("ts", "seq").alias("edit"), "price")
    stored = items.select(F.col("id").alias("item_id"), first.alias("at"), F.lit(None).cast("struct<ts:timestamp,seq:bigint>").alias("edit"), "price")
    prices = edits.unionByName(stored).groupBy("item_id", "at").agg(F.max(F.struct("edit", F.struct("price").alias("now"))).alias("m"))
    prices = last_before(prices.select("item_id", "at", F.col("m.now").alias("now")).checkpoint(), ["item_id"], "at", "now", "before")
    changed = prices.where(F.col("before").isNull() | ~F.col("now.price").eqNullSafe(F.col("before.price")))
    changed = changed.select("item_id", (-F.col("at")).alias("back"), F.col("at").alias("from"), F.col("now.price").alias("price")).checkpoint()
    # Backwards in time, the change before is the next one.
    periods = last_before(changed, ["item_id"], "back", "from", "to")
    return periods.select("item_id", F.timestamp_micros("from").alias("valid_from"),
                          F.timestamp_micros(F.coalesce("to", last)).alias("valid_to"), "price")


def price_effects(sales: DataFrame, items: DataFrame, requests: DataFrame, start, end) -> DataFrame:
    """Every price that an item has had between two dates: how long it held, and the units sold under it."""
    periods = price_periods(items, requests, start, end).checkpoint()
    inside = sales.where((F.col("created_at") >= midnight(start)) & (F.col("created_at") < midnight(end)))
    micros = 2 * F.unix_micros("created_at") + 1
    sold = sale_lines(inside).where("qty IS NOT NULL").join(_catalogue(items), "product_id").groupBy(
        "item_id", micros.alias("at")).agg(F.sum("qty").alias("qty"))
    starts = periods.select("item_id", (2 * F.unix_micros("valid_from")).alias("at"), "valid_from")
    timeline = last_before(sold.unionByName(starts, allowMissingColumns=True).checkpoint(), ["item_id"], "at", "valid_from", "period")
    units = timeline.where("qty IS NOT NULL").groupBy("item_id", F.col("period").alias("valid_from")).agg(F.sum("qty").alias("units"))
    days = (F.unix_micros("valid_to") - F.unix_micros("valid_from")) / F.lit(86_400_000_000.0)
    return periods.join(units, ["item_id", "valid_from"], "left").withColumn("units", F.coalesce("units", F.lit(0))).select(
        "item_id", "valid_from", "valid_to", "price", "units", (F.col("units") / days).alias("units_per_day"))
