"""Purchase offers from other shops, judged by what they would bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterline.functions import jsonfields as J
from counterline.functions.baskets import basket_elements, basket_lines

AMOUNT = "decimal(38,6)"


def _discount(basket_value: Column) -> Column:
    """The discount asked for, in money: a percentage, an amount, or the total of discounts per item."""
    v = J.parse(F.col("requested_discount"))
    kind = J.text(J.field(v, "type"))

    def number(name: str, dtype: str) -> Column:
        return J.decimal_from_text(J.text(J.field(v, name)), dtype)

    # Narrow enough types keep the product exact, so it is rounded only once.
    share = basket_value.try_cast("decimal(21,6)") * number("value", "decimal(12,8)") * F.lit("0.01").cast("decimal(2,2)")
    return (F.when(F.col("requested_discount").isNull() | (F.trim("requested_discount") == "null"), F.lit(0).cast(AMOUNT))
            .when(kind == "percentage", F.round(share, 6).cast(AMOUNT))
            .when(kind == "manual", number("value", AMOUNT))
            .when(kind.isNull(), number("total", AMOUNT)))


def offer_review(offers: DataFrame, items: DataFrame) -> DataFrame:
    """Every undecided offer with its basket's value, the discount asked for, cost, profit and missing units.

    An amount is NULL when a line lacks a number that it needs.  Offers are judged each on its own: one does not
    take stock from another.
    """
    open_offers = offers.where(~F.coalesce(F.col("status").isin("approved", "rejected"), F.lit(False))).select(
        "id", "items", "requested_discount")
    stock = items.select(F.col("id").cast("string").alias("product_id"), "initial_cost",
                         F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).alias("in_stock"))
    products = basket_lines(open_offers, "items", keep=["id"]).groupBy("id", "product_id").agg(
        F.sum("qty").alias("qty"), F.sum(F.col("qty") * F.col("price")).cast(AMOUNT).alias("value"),
        F.count_if(F.col("qty").isNull()).alias("no_qty"), F.count_if(F.col("qty").isNull() | F.col("price").isNull()).alias("no_value"))
    short = F.greatest(F.col("qty") - F.coalesce("in_stock", F.lit(0)), F.lit(0))
    baskets = products.join(stock, "product_id", "left").groupBy("id").agg(
        F.when(F.sum("no_value") == 0, F.sum("value")).cast(AMOUNT).alias("basket_value"),
        F.when((F.sum("no_qty") == 0) & (F.count_if(F.col("initial_cost").isNull()) == 0),
               F.sum(F.col("qty") * F.col("initial_cost"))).cast("decimal(38,2)").alias("cost"),
        F.when(F.sum("no_qty") == 0, F.sum(short)).cast("bigint").alias("units_short"))
    # An empty basket has no lines to add up.
    empty = F.coalesce(F.size(basket_elements(F.col("items"))) == 0, F.lit(False))
    judged = open_offers.join(baskets, "id", "left").withColumns(
        {c: F.when(empty, F.lit(0).cast(baskets.schema[c].dataType)).otherwise(F.col(c)) for c in ("basket_value", "cost", "units_short")})
    judged = judged.withColumn("discount", _discount(F.col("basket_value")))
    profit = (F.col("basket_value") - F.col("discount") - F.col("cost")).cast(AMOUNT)
    return judged.select("id", "basket_value", "discount", "cost", profit.alias("profit"), "units_short")
