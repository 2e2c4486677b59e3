"""The reporting mart: sale lines whose revenue adds up to the till totals, and look-up tables for their ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterline.functions import jsonfields as J
from counterline.functions.baskets import basket_texts, line_fields
from counterline.operators.sales import distinct_sales

SALE_KEYS = ["cashier_id", "served_by_cashier_id", "location_id", "payment_method", "payment_bank"]
LINE_COLUMNS = ["sale_id", "pos", "sale_date", "item_id", "qty", *SALE_KEYS, "revenue"]
WHOLE = "decimal(38,0)"


def _share(total: Column, part: Column, whole: Column) -> Column:
    """``total`` times ``part`` by ``whole`` in cents, rounded half away from zero, in exact whole numbers."""
    cents, part, whole = (total * 100).cast("decimal(14,0)"), (part * 1_000_000).cast("decimal(24,0)"), (whole * 1_000_000).cast("decimal(24,0)")
    twice = (2 * F.abs(cents * part)).cast(WHOLE) + F.abs(whole)
    rounded = F.call_function("div", twice.cast(WHOLE), (2 * F.abs(whole)).cast(WHOLE))
    return (F.signum(cents) * F.signum(part) * F.signum(whole)).cast("int") * rounded


def mart_lines(sales: DataFrame) -> DataFrame:
    """One row per basket line, with its share of the sale's total by value (``revenue``).

    Shares are differences of rounded running sums, so they add up to the total to the cent.  Where a basket has no value
    to share by, its lines get 0 and one more row without a position carries the total.
    """
    def line(element, pos):
        fields = line_fields(element)
        value = F.coalesce((fields["qty"] * fields["price"]).try_cast("decimal(24,6)"), F.lit(0)).cast("decimal(24,6)")
        return F.struct(pos.cast("int").alias("pos"), fields["product_id"].alias("product_id"), fields["qty"].alias("qty"), value.alias("value"))

    each = distinct_sales(sales, ["created_at", "total", "items", *SALE_KEYS]).select(
        F.col("id").alias("sale_id"), F.to_date("created_at").alias("sale_date"), *SALE_KEYS, "total", "items")
    each = J.with_computed(each, texts=basket_texts(F.col("items")))
    each = J.with_computed(each, lines=F.coalesce(F.transform("texts", line), F.array()))
    each = J.with_computed(each, value=F.aggregate("lines", F.lit(0).cast("decimal(24,6)"), lambda sum_, x: (sum_ + x["value"]).cast("decimal(24,6)")))
    rest = F.array(F.lit(None).cast(each.schema["lines"].dataType.elementType))
    each = each.withColumn("lines", F.when(F.col("value") == 0, F.concat("lines", rest)).otherwise(F.col("lines")))
    rows = each.select("sale_id", "sale_date", *SALE_KEYS, "total", F.col("value").alias("whole"), F.explode("lines").alias("line"))
    so_far = Window.partitionBy("sale_id").orderBy("line.pos").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum("line.value").over(so_far).cast("decimal(24,6)"))
    before = F.col("upto") - F.col("line.value")
    cents = F.when(F.col("whole") != 0, _share(F.col("total"), F.col("upto"), F.col("whole")) - _share(F.col("total"), before, F.col("whole")))
    revenue = F.coalesce(cents * F.lit("0.01").cast("decimal(3,2)"), F.when(F.col("line.pos").isNull(), F.col("total")), F.lit(0))
    number = F.col("line.product_id").try_cast("bigint")
    return rows.select("sale_id", F.col("line.pos").alias("pos"), "sale_date",
                       F.when(number.cast("string") == F.col("line.product_id"), number).alias("item_id"),
                       F.col("line.qty").alias("qty"), *SALE_KEYS, revenue.cast("decimal(38,2)").alias("revenue"))


def lookup(table: DataFrame, used: DataFrame) -> DataFrame:
    """``table`` with one more row, with ``known`` false, for every id of ``used`` that it lacks."""
    ids = used.toDF("id").where("id IS NOT NULL").distinct()
    return table.withColumn("known", F.lit(True)).unionByName(
        ids.join(table, "id", "left_anti").withColumn("known", F.lit(False)), allowMissingColumns=True)


def lookups(lines: DataFrame, items: DataFrame, users: DataFrame, locations: DataFrame) -> dict[str, DataFrame]:
    """The look-up tables that belong to ``mart_lines``; deleted items, staff and stores are in them by their id."""
    staff = lines.select("cashier_id").union(lines.select("served_by_cashier_id"))
    return {"items": lookup(items, lines.select("item_id")), "staff": lookup(users, staff),
            "stores": lookup(locations, lines.select("location_id"))}
