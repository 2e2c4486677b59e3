"""Product image intake: declared type and size checks, stable object keys, item image URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Image types accepted on upload (declared type, compared exactly) and the size cap in bytes.
ACCEPTED_TYPES = ["image/jpeg", "image/jpg", "image/png", "image/gif", "image/webp"]
MAX_BYTES = 5 * 1024 * 1024
SUFFIX_CHARS = 10


def images_validate(uploads: DataFrame) -> DataFrame:
    """seq, item_id, accepted, reason: bad_type, then too_large (5 MiB passes); content is not inspected."""
    bad_type = ~F.coalesce(F.col("mime_type").isin(ACCEPTED_TYPES), F.lit(False))
    too_large = ~F.coalesce(F.col("size_bytes") <= MAX_BYTES, F.lit(False))
    reason = F.when(bad_type, F.lit("bad_type")).when(too_large, F.lit("too_large"))
    return uploads.select("seq", "item_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def image_key(ts, original_name, seq, path) -> F.Column:
    """``items/<epoch ms>-<suffix>.<ext>``; the suffix is a hash prefix of the upload, so reruns agree."""
    ext = F.substring_index(original_name, ".", -1)
    suffix = F.substring(F.sha2(F.concat_ws("|", seq.cast("string"), path, original_name), 256), 1, SUFFIX_CHARS)
    return F.concat(F.lit("items/"), F.unix_millis(ts).cast("string"), F.lit("-"), suffix, F.lit("."), ext)


def image_intake(uploads: DataFrame, items: DataFrame, base_url: str) -> dict[str, DataFrame]:
    """Accept uploads by type, size (0 to 5 MiB) and known item; key each accepted file; point
    each item's image_url at its newest accepted upload.

    Returns ``items`` (the new catalogue), ``accepted`` (seq, item_id, key) and
    ``rejected`` (seq, reason: bad_type, too_large or unknown_item).
    """
    known = items.select(F.col("id").alias("_item"))
    u = uploads.join(known, uploads["item_id"] == known["_item"], "left")
    bad_type = ~F.coalesce(F.col("mime_type").isin(ACCEPTED_TYPES), F.lit(False))
    size_ok = F.coalesce((F.col("size_bytes") >= 0) & (F.col("size_bytes") <= MAX_BYTES), F.lit(False))
    reason = (F.when(bad_type, F.lit("bad_type")).when(~size_ok, F.lit("too_large"))
              .when(F.col("_item").isNull(), F.lit("unknown_item")))
    u = u.withColumn("reason", reason)
    accepted = u.where(F.col("reason").isNull()).select(
        "seq", "item_id", image_key(F.col("ts"), F.col("original_name"), F.col("seq"), F.col("path")).alias("key")
    )
    newest = accepted.groupBy(F.col("item_id").alias("_key")).agg(F.max_by("key", "seq").alias("_newest"))
    j = items.join(newest, items["id"] == newest["_key"], "left")
    url = F.when(F.col("_newest").isNotNull(), F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("_newest")))
    new_items = j.select(*[F.coalesce(url, F.col("image_url")).alias("image_url") if c == "image_url" else F.col(c)
                           for c in items.columns])
    return {
        "items": new_items,
        "accepted": accepted,
        "rejected": u.where(F.col("reason").isNotNull()).select("seq", "reason"),
    }


def image_files(spark, folder: str) -> DataFrame:
    """The uploaded files under ``folder`` as (path, length, content) via Spark's binaryFile source."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        "path", "length", "content")


def attach_image_bytes(accepted: DataFrame, uploads: DataFrame, files: DataFrame) -> DataFrame:
    """Accepted uploads with their file bytes: seq, item_id, key, content (NULL when the file is missing).

    Files are matched on their path (``file:`` prefixes ignored) by a distributed join;
    the bytes land in a binary column ready to be written with the image key.
    """
    def plain(c):
        return F.regexp_replace(c, "^file:(//)?", "")

    f = files.select(plain(F.col("path")).alias("_path"), "content")
    a = accepted.join(uploads.select("seq", plain(F.col("path")).alias("_path")), "seq")
    return a.join(f, "_path", "left").select("seq", "item_id", "key", "content")
