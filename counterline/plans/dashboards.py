"""Nested one-row reports: the shop dashboard and the sales report for a date range.

The range report takes all its parts from one pass over the sales, by grouping sets.  The dashboard's
panels over different tables are small aggregates of their own, stacked with ``unionByName`` and folded
into one row, so no join is needed.  Lists inside the row
are built from bounded inputs (top-k lists, one entry per day or payment pair),
except out_of_stock, which by definition lists every item at zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterline.operators import inventory, reports
from counterline.operators.sales import distinct_sales, in_range, month_start, on_day, since, week_start

REVENUE = "decimal(22,2)"


def _stack(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def _sorted_list(df: DataFrame, order: list[str], fields: list[str], name: str) -> DataFrame:
    """One row holding the rows of ``df`` as an array of structs, sorted by ``order``."""
    keyed = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)], F.struct(*fields).alias("row"))
    return df.agg(F.array_sort(F.collect_list(keyed)).alias("_l")).select(
        F.transform("_l", lambda x: x["row"]).alias(name)
    )


def _listed(chosen: Column, order: list[str], row: Column) -> Column:
    """Aggregate: ``row`` of the chosen rows as a list, by ``order`` with NULLs last."""
    keys = [key.alias(f"k{i}{j}") for i, c in enumerate(order) for j, key in enumerate((F.col(c).isNull(), F.col(c)))]
    return F.transform(F.array_sort(F.collect_list(F.when(chosen, F.struct(*keys, row.alias("row"))))), lambda x: x["row"])


def _sorted_list_nulls_last(df: DataFrame, order: list[str], fields: list[str], name: str) -> DataFrame:
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"{c}_isnull"), F.col(c).alias(f"{c}_v")]
    keyed = F.struct(*parts, F.struct(*fields).alias("row"))
    return df.agg(F.array_sort(F.collect_list(keyed)).alias("_l")).select(
        F.transform("_l", lambda x: x["row"]).alias(name)
    )


def dashboard(sales: DataFrame, items: DataFrame, settings: DataFrame, as_of, top_limit: int = 5) -> DataFrame:
    """One nested row: today/week/month totals, inventory value, low-stock top 10, all
    out-of-stock items, today's payment mix and the month's top products.
    """
    start = min(week_start(as_of), month_start(as_of))
    s = distinct_sales(sales.where(since(start)), ["created_at", "total", "payment_method", "payment_bank"])
    periods = {"today": on_day(as_of), "week": since(week_start(as_of)), "month": since(month_start(as_of))}
    # One pass over the sales: every period per payment pair first, then the pairs together.
    pairs = s.groupBy("payment_method", "payment_bank").agg(
        *[F.count_if(inside).alias(f"{p}_transactions") for p, inside in periods.items()],
        *[F.sum(F.when(inside, F.col("total"))).alias(f"{p}_revenue") for p, inside in periods.items()])
    paid = F.struct("payment_method", "payment_bank", F.col("today_transactions").alias("count"),
                    F.col("today_revenue").cast(REVENUE).alias("total"))
    totals = pairs.agg(
        *[F.coalesce(F.sum(f"{p}_transactions"), F.lit(0)).alias(f"{p}_transactions") for p in periods],
        *[F.coalesce(F.sum(f"{p}_revenue"), F.lit(0)).cast(REVENUE).alias(f"{p}_revenue") for p in periods],
        _listed(F.col("today_transactions") > 0, ["payment_method", "payment_bank"], paid).alias("payment_methods"))
    value = inventory.inventory_value(items).select(F.col("total_value").alias("inventory_value"))
    low = _sorted_list(inventory.low_stock_top(items, settings), ["rank"], ["id", "name", "quantity", "price"],
                       "low_stock")
    zero = items.where(F.col("quantity") == 0)
    out = _sorted_list_nulls_last(zero, ["name", "id"], ["id", "name", "quantity", "price"], "out_of_stock")
    top = _sorted_list(reports.top_products(sales, as_of, top_limit), ["rank"],
                       ["product_name", "product_id", "total_sold", "revenue"], "top_products")
    columns = ["today_transactions", "today_revenue", "week_transactions", "week_revenue", "month_transactions",
               "month_revenue", "inventory_value", "low_stock", "out_of_stock", "payment_methods", "top_products"]
    row = _stack([totals, value, low, out, top], columns)
    empty = {
        "low_stock": "array<struct<id:bigint,name:string,quantity:int,price:decimal(12,2)>>",
        "out_of_stock": "array<struct<id:bigint,name:string,quantity:int,price:decimal(12,2)>>",
        "payment_methods": "array<struct<payment_method:string,payment_bank:string,count:bigint,total:decimal(22,2)>>",
        "top_products": "array<struct<product_name:string,product_id:string,total_sold:bigint,revenue:decimal(38,6)>>",
    }
    return row.select(*[F.coalesce(F.col(c), F.array().cast(empty[c])).alias(c) if c in empty else F.col(c)
                        for c in columns])


def sales_report(sales: DataFrame, start, end, whole_end_day: bool = False) -> DataFrame:
    """One nested row for a range: summary, daily series and payment breakdown (all parts agree)."""
    if start is None or end is None:
        raise ValueError("sales_report needs both start and end")
    s = distinct_sales(sales.where(in_range(start, end, whole_end_day)), ["created_at", "payment_method", "payment_bank", "total"])
    keys = [F.to_date("created_at").alias("date"), F.col("payment_method"), F.col("payment_bank")]
    cells = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("total"))
    # All parts come from one pass over the sales, so they agree; ``part`` has a bit for each key that is summed over.
    sums = cells.groupingSets([["date"], ["payment_method", "payment_bank"], []], "date", "payment_method", "payment_bank").agg(
        F.grouping_id().alias("part"), F.sum("n").alias("n"), F.sum("total").cast(REVENUE).alias("total"))
    by_day, by_payment, overall = F.col("part") == 0b011, F.col("part") == 0b100, F.col("part") == 0b111
    day = F.struct("date", F.col("n").alias("transaction_count"), F.col("total").alias("revenue"))
    payment = F.struct("payment_method", "payment_bank", F.col("n").alias("count"), "total")
    row = sums.agg(
        F.coalesce(F.sum(F.when(overall, F.col("n"))), F.lit(0)).alias("total_transactions"),
        F.coalesce(F.sum(F.when(overall, F.col("total"))), F.lit(0)).cast(REVENUE).alias("total_revenue"),
        _listed(by_day, ["date"], day).alias("daily"),
        _listed(by_payment, ["payment_method", "payment_bank"], payment).alias("payment_breakdown"))
    average = F.when(F.col("total_transactions") > 0, F.col("total_revenue").cast("double") / F.col("total_transactions"))
    return row.select("total_transactions", "total_revenue", F.coalesce(average, F.lit(0.0)).alias("avg_order_value"),
                      "daily", "payment_breakdown")
