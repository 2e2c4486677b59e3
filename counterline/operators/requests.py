"""The change-request log: typed intake, retry detection and role checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterline.functions import jsonfields as J
from counterline.operators.sales import distinct_sales

# Which request kinds a role may send (admin may send every kind; anyone may register).
OPEN_KINDS = ["user_register"]
CASHIER_KINDS = ["sale_create", "offer_create"]
RETRY_WINDOW_SECONDS = 60


def requests_authorize(requests: DataFrame) -> DataFrame:
    """seq, kind, actor_role, allowed: open kinds pass, admin passes, cashier only for sales and offers.

    Role text is compared exactly; a NULL or differently cased role is not allowed.
    """
    role = F.col("actor_role")
    allowed = (
        F.col("kind").isin(OPEN_KINDS)
        | F.coalesce(role == "admin", F.lit(False))
        | (F.coalesce(role == "cashier", F.lit(False)) & F.col("kind").isin(CASHIER_KINDS))
    )
    return requests.select("seq", "kind", "actor_role", F.coalesce(allowed, F.lit(False)).alias("allowed"))


def request_ingest(requests: DataFrame, window_seconds: int = RETRY_WINDOW_SECONDS) -> DataFrame:
    """Typed request table: parsed_ok, sorted top-level ``fields``, and ``duplicate_of``.

    duplicate_of is the seq of the most recent earlier request with equal kind,
    actor_id, target_id (NULL equal to NULL) and body whose ts lies within
    ``window_seconds``.  That is nearly always the previous equal request.  Only where that one
    is further away in time (late arrivals) are earlier ones looked up by time bucket, so many
    retries within a minute are never compared pairwise.
    """
    parsed_ok = J.is_object_text(F.col("body"))
    typed = requests.select(
        "seq", "ts", "kind", "actor_id", "actor_role", "target_id",
        parsed_ok.alias("parsed_ok"),
        F.when(parsed_ok, F.array_sort(F.array_distinct(F.json_object_keys(F.col("body"))))).alias("fields"),
        "body",
    )
    same = ["kind", "actor_id", "target_id", "body"]
    in_order = Window.partitionBy(F.xxhash64("body"), *same).orderBy("seq")
    apart = F.abs(F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(in_order))) <= window_seconds * 1_000_000
    chained = requests.select("seq", "ts", *same, F.lag("seq").over(in_order).alias("prev"), apart.alias("near"))
    direct = chained.where("near").select("seq", F.col("prev").alias("duplicate_of"))
    bucket = F.floor(F.unix_seconds(F.col("ts")) / window_seconds)
    later = chained.where("prev is not null and not near").select(
        F.col("seq").alias("l_seq"), F.col("ts").alias("l_ts"), F.col("kind").alias("l_kind"),
        F.col("actor_id").alias("l_actor"), F.col("target_id").alias("l_target"), F.col("body").alias("l_body"),
        bucket.alias("l_bucket"),
    )
    earlier = requests.select(
        F.col("seq").alias("e_seq"), F.col("ts").alias("e_ts"), F.col("kind").alias("e_kind"),
        F.col("actor_id").alias("e_actor"), F.col("target_id").alias("e_target"), F.col("body").alias("e_body"),
        F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("e_bucket"),
    )
    cond = (
        (later["l_kind"] == earlier["e_kind"])
        & (later["l_body"] == earlier["e_body"])
        & later["l_actor"].eqNullSafe(earlier["e_actor"])
        & later["l_target"].eqNullSafe(earlier["e_target"])
        & (later["l_bucket"] == earlier["e_bucket"])
        & (earlier["e_seq"] < later["l_seq"])
        & (F.abs(F.unix_micros(later["l_ts"]) - F.unix_micros(earlier["e_ts"])) <= window_seconds * 1_000_000)
    )
    dups = later.join(earlier, cond).groupBy(F.col("l_seq").alias("seq")).agg(F.max("e_seq").alias("duplicate_of"))
    dups = dups.union(direct)
    return typed.join(dups, "seq", "left").select(
        "seq", "ts", "kind", "actor_id", "actor_role", "target_id", "parsed_ok", "fields", "duplicate_of", "body"
    )


def payment_normalize(sales: DataFrame) -> DataFrame:
    """Older tills' payment folding: exactly ``card`` stays card, anything else is cash;
    the bank is upper-cased for card when it is neither NULL nor '', else NULL."""
    s = distinct_sales(sales, ["payment_method", "payment_bank"])
    card = F.coalesce(F.col("payment_method") == "card", F.lit(False))
    bank = F.when(card & F.col("payment_bank").isNotNull() & (F.col("payment_bank") != ""), F.upper("payment_bank"))
    return s.select("id", F.when(card, F.lit("card")).otherwise(F.lit("cash")).alias("payment_method"),
                    bank.alias("payment_bank"))
