"""Tables in buckets: changes equal those to a plain table and leave other buckets' files alone."""

import pytest
from pyspark.sql import functions as F

from counterline import jobs, schemas
from counterline.operators import changes
from counterline.sources.buckets import BucketedTable
from counterline.sources.tables import Shop
from tests.conftest import folder, norm_rows

ITEMS = schemas.TABLES["stock_items"]


def _same(a, b):
    return sorted(norm_rows(a.collect()), key=repr) == sorted(norm_rows(b.collect()), key=repr)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_edits_and_deletes_equal_those_of_a_plain_table(spark, workdir, data):
    shop = Shop(spark, folder(data))
    table = BucketedTable(spark, f"{workdir}/stock", ITEMS, buckets=16)
    table.create(shop.items)
    assert _same(table.read(), shop.items)
    plain = shop.items
    for kind, change in (("item_update", changes.items_patch), ("item_delete", changes.items_delete)):
        touched = table.holding(shop.requests.where(F.col("kind") == kind).select("target_id"))
        want, found = change(plain, shop.requests), change(table.read(touched), shop.requests)
        assert _same(found.rejected, want.rejected) and _same(found.returning, want.returning)
        table.replace(touched, found.table)
        plain = want.table
        assert _same(table.read(), plain)


def test_the_job_gives_the_same_items_as_edits_to_a_plain_table(spark):
    assert _same(jobs.items_patch_buckets_job(spark, folder("sf0.001")), jobs.items_patch_job(spark, folder("sf0.001")))


def _numbers(spark, n):
    return spark.range(n).select("id", F.lit(0).alias("value"))


def test_ten_edits_rewrite_at_most_ten_buckets(spark, workdir):
    rows = _numbers(spark, 5000)
    table = BucketedTable(spark, f"{workdir}/numbers", rows.schema, buckets=64)
    table.create(rows)
    before = table.folders()
    keys = spark.createDataFrame([(i * 401,) for i in range(10)] + [(None,)], "target int")
    touched = table.holding(keys)
    edited = table.read(touched).withColumn("value", F.when(F.col("id") % 401 == 0, 1).otherwise(F.col("value")))
    table.replace(touched, edited.where("id < 4010"))
    changed = {b for b, path in table.folders().items() if path != before[b]}
    assert changed == touched and 0 < len(touched) <= 10
    assert table.read().where("value = 1").count() == 10
    assert table.read().where("id < 4010").count() == 4010


def test_a_bucket_can_lose_all_rows_and_a_failed_change_leaves_no_trace(spark, workdir):
    rows = _numbers(spark, 40)
    table = BucketedTable(spark, f"{workdir}/numbers", rows.schema, buckets=4)
    table.create(rows)
    gone = table.read({2}).count()
    table.replace({2}, rows.limit(0))
    assert gone and table.read({2}).count() == 0 and table.read().count() == 40 - gone
    broken = table.read({1}).withColumn("value", F.raise_error(F.lit("lost")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        table.replace({1}, broken)
    with pytest.raises(ValueError, match="other buckets"):
        table.replace({1}, table.read({3}))
    assert table.read().count() == 40 - gone
    table.replace(set(), rows)
    assert table.read().count() == 40 - gone
