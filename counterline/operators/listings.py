"""Joined listings: sales with their staff and store, offers with their cashier, lookups.

Dimension joins are left to Spark's size-checked planning: a dimension under the
broadcast threshold is broadcast, a larger one is shuffle-joined, and AQE splits
a skewed key such as a shared till account.  Filters on sale columns are applied
before the joins so they reach the parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterline.operators.inventory import items_for_role, items_low_stock
from counterline.operators.sales import distinct_sales, midnight
from counterline.schemas import SALE_COLUMNS

def newest_sale_first() -> list[Column]:
    return [F.col("created_at").desc_nulls_first(), F.col("id").desc()]


def _person(users: DataFrame, role: str) -> DataFrame:
    return users.select(
        F.col("id").alias(f"_{role}_id"),
        F.col("email").alias(f"{role}_email"),
        F.col("name").alias(f"{role}_name"),
        F.col("surname").alias(f"{role}_surname"),
    )


def _enrich(s: DataFrame, users: DataFrame, locations: DataFrame) -> DataFrame:
    cashier, server, partner = _person(users, "cashier"), _person(users, "served_by"), _person(users, "partner")
    loc = locations.select(F.col("id").alias("_loc_id"), F.col("name").alias("location_name"))
    j = (
        s.join(cashier, s["cashier_id"] == cashier["_cashier_id"], "inner")
        .join(server, s["served_by_cashier_id"] == server["_served_by_id"], "inner")
        .join(partner, s["partner_cashier_id"] == partner["_partner_id"], "left")
        .join(loc, s["location_id"] == loc["_loc_id"], "inner")
    )
    people = [f"{r}_{f}" for r in ("cashier", "served_by", "partner") for f in ("email", "name", "surname")]
    return j.select(*SALE_COLUMNS, *people, "location_name")


def sales_enriched(sales: DataFrame, users: DataFrame, locations: DataFrame) -> DataFrame:
    """Every sale whose cashier, server and store exist, with their names, emails and store name.

    An unknown or NULL partner keeps the sale with NULL partner fields.  Newest first.
    """
    return _enrich(distinct_sales(sales), users, locations).orderBy(*newest_sale_first())


def sales_search(sales: DataFrame, users: DataFrame, locations: DataFrame, *, payment_method=None,
                 cashier_id=None, location_id=None, served_by_cashier_id=None, partner_cashier_id=None,
                 start=None, end=None) -> DataFrame:
    """``sales_enriched`` narrowed by any of seven optional filters (all ANDed).

    Equality filters never match a NULL column; ``start`` keeps created_at >= start
    00:00 and ``end`` keeps created_at <= end 00:00 UTC.
    """
    s = sales
    for col, value in (("payment_method", payment_method), ("cashier_id", cashier_id),
                       ("location_id", location_id), ("served_by_cashier_id", served_by_cashier_id),
                       ("partner_cashier_id", partner_cashier_id)):
        if value is not None:
            s = s.where(F.col(col) == F.lit(value))
    if start is not None:
        s = s.where(F.col("created_at") >= midnight(start))
    if end is not None:
        s = s.where(F.col("created_at") <= midnight(end))
    return sales_enriched(s, users, locations)


def _keys_frame(spark, keys, name: str, dtype: str) -> DataFrame:
    return spark.createDataFrame([(k,) for k in dict.fromkeys(keys)], f"{name} {dtype}")


def _restrict(df: DataFrame, col: str, keys, dtype: str) -> DataFrame:
    """Rows whose ``col`` is in ``keys``: a small literal set becomes a pushed-down IN filter,
    a DataFrame of keys a left-semi join (so key sets of any size stay distributed)."""
    if isinstance(keys, DataFrame):
        k = keys.select(F.col(keys.columns[0]).cast(dtype).alias("_key")).distinct()
        return df.join(k, df[col] == k["_key"], "left_semi")
    keys = list(dict.fromkeys(keys))
    return df.where(F.col(col).isin(keys)) if keys else df.where(F.lit(False))


def sale_detail(sales: DataFrame, users: DataFrame, locations: DataFrame, ids: Iterable | DataFrame,
                legacy: bool = False) -> DataFrame:
    """Enriched rows for the given sale ids; ids not found or dropped by the joins give no row.

    ``legacy=True`` gives the older detail view: only the cashier is joined (inner)
    and only cashier_email is added.
    """
    picked = _restrict(sales, "id", ids, "bigint")
    if legacy:
        s = distinct_sales(picked)
        u = users.select(F.col("id").alias("_uid"), F.col("email").alias("cashier_email"))
        return s.join(u, s["cashier_id"] == u["_uid"], "inner").select(*SALE_COLUMNS, "cashier_email")
    return sales_enriched(picked, users, locations)


def sales_history(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Older-style history: id, total, payment_method, created_at, items, cashier_email; all sales kept."""
    s = distinct_sales(sales, ["total", "payment_method", "created_at", "items", "cashier_id"])
    u = users.select(F.col("id").alias("_uid"), F.col("email").alias("cashier_email"))
    return (
        s.join(u, s["cashier_id"] == u["_uid"], "left")
        .select("id", "total", "payment_method", "created_at", "items", "cashier_email")
        .orderBy(*newest_sale_first())
    )


def orphan_sales_audit(sales: DataFrame, users: DataFrame, locations: DataFrame) -> DataFrame:
    """Sales that the enriched listing drops but totals count, with the reason flags.

    missing_cashier / missing_server / missing_location tell which join fails;
    in_export is false only when the cashier is missing (the export drops just those).
    """
    s = distinct_sales(sales, ["created_at", "total", "cashier_id", "served_by_cashier_id", "location_id"])
    c = users.select(F.col("id").alias("_c"))
    v = users.select(F.col("id").alias("_v"))
    loc = locations.select(F.col("id").alias("_l"))
    j = (
        s.join(c, s["cashier_id"] == c["_c"], "left")
        .join(v, s["served_by_cashier_id"] == v["_v"], "left")
        .join(loc, s["location_id"] == loc["_l"], "left")
    )
    out = j.select(
        "id",
        "created_at",
        "total",
        F.col("_c").isNull().alias("missing_cashier"),
        F.col("_v").isNull().alias("missing_server"),
        F.col("_l").isNull().alias("missing_location"),
    )
    return out.where(F.col("missing_cashier") | F.col("missing_server") | F.col("missing_location")).withColumn(
        "in_export", ~F.col("missing_cashier")
    )


def items_catalog(items: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """All items plus location_name (NULL when unknown), newest item first."""
    df = items
    if locations is not None:
        loc = locations.select(F.col("id").alias("_loc_id"), F.col("name").alias("location_name"))
        df = items.join(loc, items["location_id"] == loc["_loc_id"], "left").drop("_loc_id")
    return df.orderBy(F.col("created_at").desc_nulls_first(), F.col("id").asc())


def offers_enriched(offers: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """All offers plus cashier_name, cashier_surname, cashier_email, newest first."""
    df = offers
    if users is not None:
        u = users.select(
            F.col("id").alias("_uid"),
            F.col("name").alias("cashier_name"),
            F.col("surname").alias("cashier_surname"),
            F.col("email").alias("cashier_email"),
        )
        df = offers.join(u, offers["cashier_id"] == u["_uid"], "left").drop("_uid")
    return df.orderBy(F.col("created_at").desc_nulls_first(), F.col("id").asc())


def users_list(users: DataFrame) -> DataFrame:
    """All staff: id, email, role, name, surname, created_at; newest first (NULL times first)."""
    return users.select("id", "email", "role", "name", "surname", "created_at").orderBy(
        F.col("created_at").desc_nulls_first(), F.col("id").asc()
    )


def cashier_directory(users: DataFrame) -> DataFrame:
    """Staff for choosing serving and partner cashiers, admins included, by name, surname, email."""
    return users.select("id", "email", "role", "name", "surname").orderBy(
        F.col("name").asc_nulls_last(),
        F.col("surname").asc_nulls_last(),
        F.col("email").asc_nulls_last(),
        F.col("id").asc(),
    )


def locations_list(locations: DataFrame) -> DataFrame:
    """All store locations by name (binary order), then id."""
    return locations.select("id", "name").orderBy(F.col("name").asc_nulls_last(), F.col("id").asc())


def location_by_id(locations: DataFrame, ids: Iterable | DataFrame) -> DataFrame:
    """Locations whose id is in ``ids``; repeats ignored, misses give no row."""
    return _restrict(locations.select("id", "name"), "id", ids, "bigint")


def user_by_email(users: DataFrame, emails: Iterable | DataFrame) -> DataFrame:
    """Staff whose email equals one of ``emails`` exactly (case, spaces and form all matter)."""
    return _restrict(users, "email", emails, "string").select("id", "email", "role", "name", "surname")


def items_view(items: DataFrame, locations: DataFrame, settings: DataFrame, role: str | None,
               low_stock: bool = False) -> DataFrame:
    """The catalogue, or only the items running low, as ``role`` may see it."""
    listing = items_low_stock(items, locations, settings) if low_stock else items_catalog(items, locations)
    return items_for_role(listing, role)
