"""Sales reports: period totals, payment mixes, daily series, product rankings, staff performance.

Each report filters by time first (pushed to the parquet scan), prunes to the
columns it needs, counts each sale id once, then aggregates with Spark's partial
(map-side) aggregation, so hot keys such as a shared till account are combined
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterline.functions.baskets import basket_lines
from counterline.operators.frequent import COUNTERS, heavy_keys
from counterline.operators.sales import distinct_sales, in_range, month_start, on_day, since, week_start

REVENUE = "decimal(22,2)"


def _totals(sales: DataFrame, cond: Column) -> DataFrame:
    s = distinct_sales(sales.where(cond), ["total"])
    return s.agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(REVENUE).alias("total_revenue"),
    )


def sales_today(sales: DataFrame, as_of) -> DataFrame:
    """Number of sales and revenue on the UTC date ``as_of``; one row, zeros when none."""
    return _totals(sales, on_day(as_of))


def sales_week(sales: DataFrame, as_of) -> DataFrame:
    """Sales from Monday 00:00 of ``as_of``'s week onward (no upper bound); one row."""
    return _totals(sales, since(week_start(as_of)))


def sales_month(sales: DataFrame, as_of) -> DataFrame:
    """Sales from the first of ``as_of``'s month onward (no upper bound); one row."""
    return _totals(sales, since(month_start(as_of)))


def _payment_mix(sales: DataFrame, cond: Column) -> DataFrame:
    s = distinct_sales(sales.where(cond), ["payment_method", "payment_bank", "total"])
    return s.groupBy("payment_method", "payment_bank").agg(
        F.count(F.lit(1)).alias("count"), F.sum("total").cast(REVENUE).alias("total")
    )


def payment_mix_today(sales: DataFrame, as_of) -> DataFrame:
    """Count and total per exact (payment_method, payment_bank) on one day; a NULL bank is a group."""
    return _payment_mix(sales, on_day(as_of))


def payment_mix_range(sales: DataFrame, start, end, whole_end_day: bool = False) -> DataFrame:
    """As ``payment_mix_today`` over start 00:00 <= created_at <= end 00:00."""
    return _payment_mix(sales, in_range(start, end, whole_end_day))


def sales_daily(sales: DataFrame, start, end, whole_end_day: bool = False) -> DataFrame:
    """Per UTC date with sales in range: transaction_count and revenue, ascending by date."""
    s = distinct_sales(sales.where(in_range(start, end, whole_end_day)), ["created_at", "total"])
    return (
        s.groupBy(F.to_date("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("total").cast(REVENUE).alias("revenue"))
        .orderBy("date")
    )


def sales_summary(sales: DataFrame, start, end, whole_end_day: bool = False) -> DataFrame:
    """total_transactions, total_revenue and avg_order_value over a range; one row, zeros when none.

    Every sale counts, including those whose cashier, server or store is unknown.
    """
    t = _totals(sales, in_range(start, end, whole_end_day))
    return t.select(
        F.col("transaction_count").alias("total_transactions"),
        F.col("total_revenue"),
        F.when(F.col("transaction_count") > 0, F.col("total_revenue").cast("double") / F.col("transaction_count"))
        .otherwise(F.lit(0.0))
        .alias("avg_order_value"),
    )


def sale_lines(sales: DataFrame) -> DataFrame:
    """Every sale's basket unnested: sale_id, created_at, pos, product_id, product_name, qty, price."""
    s = distinct_sales(sales, ["created_at", "items"]).withColumnRenamed("id", "sale_id")
    return basket_lines(s, "items", keep=["sale_id", "created_at"])


def _product_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.sum("qty").cast("bigint").alias("total_sold"),
        F.sum(F.col("qty") * F.col("price")).cast("decimal(38,6)").alias("revenue"),
    )


def product_sales(sales: DataFrame, as_of) -> DataFrame:
    """Units and revenue per (product_name, product_id) text pair since the first of the month.

    The basket's own text is used: a renamed item forms two groups, and the
    catalogue is not consulted.  revenue sums qty x price over lines having both.
    """
    lines = sale_lines(sales.where(since(month_start(as_of))))
    return _product_totals(lines, ["product_name", "product_id"]).select(
        "product_name", "product_id", "total_sold", "revenue"
    )


def resolve_limit(limit, default: int = 10) -> int:
    """A missing, zero or non-numeric limit means ``default``; a negative one is an error."""
    try:
        n = int(str(limit).strip()) if limit is not None else 0
    except ValueError:
        n = 0
    if n < 0:
        raise ValueError(f"limit must not be negative: {limit!r}")
    return n or default


def top_order() -> list[Column]:
    return [
    F.col("total_sold").desc_nulls_first(),
    F.col("product_id").asc_nulls_last(),
    F.col("product_name").asc_nulls_last(),
]


def top_products(sales: DataFrame, as_of, limit=10) -> DataFrame:
    """The best sellers by units since the first of ``as_of``'s month, ranked from 1.

    Ties break by product_id then product_name.  The top-k runs as a distributed
    ordered take; only the k winners are numbered.
    """
    k = resolve_limit(limit)
    top = product_sales(sales, as_of).orderBy(*top_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*top_order())).cast("int").alias("rank"),
        "product_id",
        "product_name",
        "total_sold",
        "revenue",
    )


def cashier_performance(users: DataFrame, sales: DataFrame, start, end, role: str | None = None,
                        whole_end_day: bool = False, credit: str = "cashier_id") -> DataFrame:
    """Per staff member: transactions, revenue, average, first and last sale over a range.

    Credit follows ``credit`` (cashier_id by default: the logged-in till account;
    served_by_cashier_id credits the person who served).  Sales are aggregated per cashier before the join
    (partial aggregation absorbs a hot till account), so the join sees one row per
    cashier.  Idle staff get zeros and NULL times.
    """
    s = distinct_sales(sales.where(in_range(start, end, whole_end_day)), [credit, "total", "created_at"])
    per_cashier = s.where(F.col(credit).isNotNull()).groupBy(F.col(credit).alias("cashier_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total").alias("rev"),
        F.min("created_at").alias("first_sale"),
        F.max("created_at").alias("last_sale"),
    )
    u = users.select("id", "email", "role")
    if role is not None:
        u = u.where(F.col("role") == role)
    j = u.join(per_cashier, u["id"] == per_cashier["cashier_id"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    rev = F.coalesce(F.col("rev"), F.lit(0)).cast(REVENUE)
    return j.select(
        "id",
        "email",
        "role",
        n.alias("total_transactions"),
        rev.alias("total_revenue"),
        F.when(n > 0, rev.cast("double") / n).otherwise(F.lit(0.0)).alias("avg_transaction_value"),
        "first_sale",
        "last_sale",
    ).orderBy(F.col("total_revenue").desc(), F.col("id").asc())


def store_daily_sales(sales: DataFrame, locations: DataFrame, start, end, whole_end_day: bool = False) -> DataFrame:
    """Per (location_id, UTC date) in range: store name, transaction_count and revenue.

    Aggregates first, then attaches the store name; a NULL location_id is its own group.
    """
    s = distinct_sales(sales.where(in_range(start, end, whole_end_day)), ["location_id", "created_at", "total"])
    agg = s.groupBy("location_id", F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("total").cast(REVENUE).alias("revenue")
    )
    loc = locations.select(F.col("id").alias("_lid"), F.col("name").alias("location_name"))
    return agg.join(loc, agg["location_id"] == loc["_lid"], "left").select(
        "location_id", "date", "location_name", "transaction_count", "revenue"
    )


def top_products_approx(sales: DataFrame, k: int = 10, counters: int = COUNTERS) -> DataFrame:
    """Best sellers by units over the whole history: product_id, product_name, est_sold.

    Each task counts with a fixed number of counters, so the shuffle doesn't grow with the number of
    products.  An estimate is off by at most the units of all lines divided by ``counters``; with fewer products than
    counters it is exact.
    """
    product, taken = F.struct("product_id", "product_name"), F.col("qty") > 0
    # Returned units have counters of their own.
    key = F.to_json(F.struct(product.alias("product"), taken.alias("taken")))
    lines = sale_lines(sales).where("qty <> 0").select(key.alias("key"), F.abs(F.col("qty").cast("bigint")).alias("weight"))
    read = F.from_json("key", "product struct<product_id:string,product_name:string>, taken boolean")
    counted = heavy_keys(lines, counters).select(read.alias("key"), "weight")
    per_product = counted.groupBy("key.product").agg(
        F.sum(F.when(F.col("key.taken"), F.col("weight")).otherwise(-F.col("weight"))).alias("est_sold"))
    return per_product.select("product.*", "est_sold").orderBy(
        F.col("est_sold").desc(), F.col("product_id").asc_nulls_last(), F.col("product_name").asc_nulls_last()).limit(k)


def served_by_performance(users: DataFrame, sales: DataFrame, start, end, whole_end_day: bool = False) -> DataFrame:
    """Staff performance credited to the serving cashier instead of the logged-in till account.

    A shared till account takes a large share of sales under cashier_id; crediting
    served_by_cashier_id shows who actually served.  Sales without a server are left out.
    """
    return cashier_performance(users, sales, start, end, whole_end_day=whole_end_day, credit="served_by_cashier_id")


def offers_summary(offers: DataFrame) -> DataFrame:
    """Offers per other shop and status: count, units requested in their baskets, first and last offer.

    The shop is matched ignoring case and surrounding spaces (shop_key), since the
    same partner is typed several ways; a NULL status is its own group.
    """
    o = offers.select("id", "items", "status", "created_at",
                      F.lower(F.trim(F.col("from_shop"))).alias("shop_key"))
    units = basket_lines(o.select("id", "items"), "items", keep=["id"]).groupBy("id").agg(
        F.sum("qty").alias("units"))
    j = o.join(units, "id", "left")
    return j.groupBy("shop_key", "status").agg(
        F.count(F.lit(1)).alias("offers"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.min("created_at").alias("first_offer"),
        F.max("created_at").alias("last_offer"),
    )
