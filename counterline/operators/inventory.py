"""Stock views: inventory value, low and out-of-stock lists, current settings, store usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterline.operators.sales import distinct_sales
from counterline.schemas import SETTINGS

# Settings used when the settings table has no row (the shop's built-in defaults).
DEFAULT_SHOP_NAME = "My Shop"
DEFAULT_TAX_RATE = 0
DEFAULT_CURRENCY = "GEL"
DEFAULT_RECEIPT_HEADER = "Thank you for shopping with us!"
DEFAULT_RECEIPT_FOOTER = "Please come again"
DEFAULT_LOW_STOCK_THRESHOLD = 5
DEFAULT_LOCATIONS = "[]"


def inventory_value(items: DataFrame) -> DataFrame:
    """total_value: sum of quantity x selling price over items having both; 0 when none; one row."""
    return items.agg(
        F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0)).cast("decimal(33,2)").alias("total_value")
    )


def settings_current(settings: DataFrame, default_shop_name: str = DEFAULT_SHOP_NAME) -> DataFrame:
    """Exactly one row: the settings row with the highest id as stored, or the defaults when empty.

    A global ``max_by`` aggregate keeps one candidate per partition, so the table
    is never sorted or gathered.
    """
    cols = [f.name for f in SETTINGS.fields]
    latest = settings.agg(F.max_by(F.struct(*cols), F.col("id")).alias("s"))
    defaults = {
        "id": F.lit(None).cast("bigint"),
        "shop_name": F.lit(default_shop_name),
        "tax_rate": F.lit(DEFAULT_TAX_RATE).cast("decimal(7,4)"),
        "currency": F.lit(DEFAULT_CURRENCY),
        "receipt_header": F.lit(DEFAULT_RECEIPT_HEADER),
        "receipt_footer": F.lit(DEFAULT_RECEIPT_FOOTER),
        "low_stock_threshold": F.lit(DEFAULT_LOW_STOCK_THRESHOLD).cast("int"),
        "locations": F.lit(DEFAULT_LOCATIONS),
        "updated_at": F.lit(None).cast("timestamp"),
    }
    return latest.select(
        *[F.when(F.col("s").isNull(), defaults[f.name]).otherwise(F.col("s")[f.name]).cast(f.dataType).alias(f.name)
          for f in SETTINGS.fields]
    )


def current_threshold(settings: DataFrame) -> Column:
    """The current low-stock threshold as a scalar subquery (one value, broadcast by Spark)."""
    return settings_current(settings).select("low_stock_threshold").scalar()


def _low(items: DataFrame, threshold) -> DataFrame:
    t = current_threshold(threshold) if isinstance(threshold, DataFrame) else F.lit(threshold)
    return items.where((F.col("quantity") > 0) & (F.col("quantity") < t))


def low_order() -> list[Column]:
    return [F.col("quantity").asc(), F.col("id").asc()]


def items_low_stock(items: DataFrame, locations: DataFrame, settings: DataFrame) -> DataFrame:
    """Every item with 0 < quantity < current threshold, plus location_name, lowest stock first.

    The threshold is the current settings row's (5 when there is no row); a NULL
    threshold matches nothing.
    """
    loc = locations.select(F.col("id").alias("_loc_id"), F.col("name").alias("location_name"))
    low = _low(items, settings)
    return low.join(loc, low["location_id"] == loc["_loc_id"], "left").drop("_loc_id").orderBy(*low_order())


def items_out_of_stock(items: DataFrame) -> DataFrame:
    """Items with quantity exactly 0: id, name, quantity, price; by name (NULLs last), then id."""
    return (
        items.where(F.col("quantity") == 0)
        .select("id", "name", "quantity", "price")
        .orderBy(F.col("name").asc_nulls_last(), F.col("id").asc())
    )


def low_stock_top(items: DataFrame, settings: DataFrame, threshold: int | None = None, limit: int = 10) -> DataFrame:
    """The ``limit`` items with the least stock above zero and under the threshold, ranked from 1."""
    low = _low(items, settings if threshold is None else threshold).select("id", "name", "quantity", "price")
    top = low.orderBy(*low_order()).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*low_order())).cast("int").alias("rank"),
                      "id", "name", "quantity", "price")


def items_for_role(listing: DataFrame, role: str | None) -> DataFrame:
    """A listing as ``role`` may see it: cashiers do not see purchase cost (initial_cost)."""
    return listing.drop("initial_cost") if role == "cashier" else listing


def location_usage(locations: DataFrame, sales: DataFrame, items: DataFrame) -> DataFrame:
    """Per location: sales_count (distinct sale ids) and items_count; 0 when none.

    Both sides are aggregated per location before joining, so the joins see one row
    per location however skewed the stores are.
    """
    s = distinct_sales(sales.where(F.col("location_id").isNotNull()), ["location_id"])
    sc = s.groupBy(F.col("location_id").alias("_sl")).agg(F.count(F.lit(1)).alias("sales_count"))
    ic = (items.where(F.col("location_id").isNotNull())
          .groupBy(F.col("location_id").alias("_il")).agg(F.count(F.lit(1)).alias("items_count")))
    loc = locations.select("id", "name")
    j = loc.join(sc, loc["id"] == sc["_sl"], "left").join(ic, loc["id"] == ic["_il"], "left")
    return j.select(
        "id",
        "name",
        F.coalesce("sales_count", F.lit(0)).cast("bigint").alias("sales_count"),
        F.coalesce("items_count", F.lit(0)).cast("bigint").alias("items_count"),
    )
