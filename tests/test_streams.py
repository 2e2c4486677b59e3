"""Streams split into several files and restarted midway end equal to their batch jobs."""

import datetime as dt
import json
import os
import time
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from counterline import schemas
from counterline.operators import changes, checkout
from counterline.sources.ingest import prepare_sales
from counterline.sources.tables import Shop
from counterline.streaming import batches, checkout_stream, ingest_stream, shifts, totals
from tests import serial_model as M
from tests.conftest import folder


def _split(df, order, parts, target_dir, name):
    """Write ``df`` as ``parts`` files under target_dir/<name>.parquet/ in ``order``; returns the file list."""
    rows = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(target_dir, f"part{i}")
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(src_parts, stream_dir, upto):
    """Move the first ``upto`` prepared parts into the stream folder (one file each, in order)."""
    os.makedirs(stream_dir, exist_ok=True)
    for i, p in enumerate(src_parts[:upto]):
        target = os.path.join(stream_dir, f"f{i}.parquet")
        if os.path.exists(target):
            continue
        part = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
        os.link(os.path.join(p, part), target)
        time.sleep(1.1)


@pytest.fixture()
def shop(spark):
    return Shop(spark, folder("odd"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _two_runs(run, src_parts, stream_dir):
    _feed(src_parts, stream_dir, 2)
    run().awaitTermination()
    _feed(src_parts, stream_dir, len(src_parts))
    run().awaitTermination()


def test_sales_totals_stream_equals_batch(spark, shop, workdir):
    parts = _split(shop.sales.orderBy(F.rand(7)), F.col("created_at"), 3, workdir, "src")
    stream_dir = os.path.join(workdir, "in", "pos_sales.parquet")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")

    def run():
        s = batches.table_stream(spark, os.path.join(workdir, "in"), "pos_sales", max_files_per_trigger=1)
        return totals.run_merged_aggregate(spark, totals.sales_totals(s), ["day", "payment_method", "payment_bank"],
                                           out, ck)

    _two_runs(run, parts, stream_dir)
    got = _rows(totals.latest_snapshot(spark, out))
    want = _rows(shop.sales.dropDuplicates(["id"]).groupBy(F.to_date("created_at").alias("day"), "payment_method",
                                                           "payment_bank")
                 .agg(F.count(F.lit(1)).alias("transaction_count"),
                      F.sum("total").cast("decimal(22,2)").alias("revenue")))
    assert got == want


def test_sales_ingest_stream_equals_batch(spark, shop, workdir):
    parts = _split(shop.sales, F.col("created_at"), 3, workdir, "src")
    stream_dir = os.path.join(workdir, "in", "pos_sales.parquet")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")

    def run():
        s = batches.table_stream(spark, os.path.join(workdir, "in"), "pos_sales", max_files_per_trigger=1)
        return ingest_stream.run_sales_ingest_stream(spark, s, out, ck)

    _two_runs(run, parts, stream_dir)
    got = ingest_stream.ingested_table(spark, out)
    assert got.count() == got.select("id").distinct().count()
    assert _rows(got) == _rows(prepare_sales(shop.sales))


def test_checkout_stream_equals_batch(spark, shop, workdir):
    parts = _split(shop.requests, F.col("seq"), 3, workdir, "src")
    stream_dir = os.path.join(workdir, "in", "change_requests.parquet")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")

    def run():
        s = batches.table_stream(spark, os.path.join(workdir, "in"), "change_requests", max_files_per_trigger=1)
        return checkout_stream.run_checkout_stream(spark, s, shop.items, 0, out, ck)

    _two_runs(run, parts, stream_dir)
    got = _rows(checkout_stream.all_decisions(spark, out))
    want = _rows(checkout.checkout_decisions(checkout.checkout(shop.items, shop.requests)))
    assert got == want
    final = {r.id: r.quantity for r in checkout_stream.final_stock(spark, out, shop.items).collect()}
    batch = {r.id: r.quantity for r in checkout.checkout(shop.items, shop.requests).stock.collect()}
    assert final == batch


def test_item_changes_equal_serial_replay(spark, shop):
    items = {r["id"]: r.asDict() for r in shop.items.collect()}
    base = max(items)
    res = changes.item_changes(shop.items, shop.requests, id_base=base)
    want, rej = M.serial_item_changes(items, [r.asDict() for r in shop.requests.collect()], changes.ITEM_FIELDS,
                                      base)
    got = {r["id"]: r.asDict() for r in res.table.collect()}
    assert set(got) == set(want)
    for k in want:
        for f in changes.ITEM_FIELDS:
            assert got[k][f] == want[k][f], (k, f)
    assert {r.seq: r.status for r in res.rejected.collect()} == rej


def test_item_changes_stream_equals_batch(spark, shop, workdir):
    parts = _split(shop.requests, F.col("seq"), 3, workdir, "src")
    stream_dir = os.path.join(workdir, "in", "change_requests.parquet")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    base = shop.items.agg(F.max("id")).first()[0]

    def run():
        s = batches.table_stream(spark, os.path.join(workdir, "in"), "change_requests", max_files_per_trigger=1)
        return checkout_stream.run_item_changes_stream(spark, s, shop.items, base, out, ck)

    _two_runs(run, parts, stream_dir)
    got = _rows(checkout_stream.final_catalogue(spark, out, shop.items))
    want = _rows(changes.item_changes(shop.items, shop.requests, id_base=base).table)
    assert got == want


def test_low_stock_alerts_equal_brute_force(spark, shop, workdir):
    """first_seq is the accepted request after which an item first sat in (0, threshold)."""
    from counterline.operators import inventory

    parts = _split(shop.requests, F.col("seq"), 2, workdir, "src")
    stream_dir = os.path.join(workdir, "in", "change_requests.parquet")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    threshold = inventory.current_threshold(shop.settings)

    def run():
        s = batches.table_stream(spark, os.path.join(workdir, "in"), "change_requests", max_files_per_trigger=1)
        return checkout_stream.run_checkout_stream(spark, s, shop.items, 0, out, ck, threshold=threshold)

    _two_runs(run, parts, stream_dir)
    got = {r.id: (r.quantity, r.first_seq) for r in checkout_stream.current_alerts(spark, out, shop.items, threshold)
           .collect()}

    thr = inventory.settings_current(shop.settings).first().low_stock_threshold
    reqs = [r.asDict() for r in shop.requests.where("kind = 'sale_create'").collect()]
    stock = {r.id: r.quantity for r in shop.items.collect()}
    decisions, _ = M.serial_checkout(reqs, stock)
    q = dict(stock)
    first = {}
    low = (lambda v: v is not None and thr is not None and 0 < v < thr)
    for r in sorted(reqs, key=lambda r: r["seq"]):
        if decisions[r["seq"]][0] != "accepted":
            continue
        for line in M.parse(r["body"])["items"]:
            iid = M.whole(line["id"])
            before = q[iid]
            q[iid] = before - M.whole(line["qty"])
        for iid in {M.whole(line["id"]) for line in M.parse(r["body"])["items"]}:
            if low(q[iid]) and not low(stock[iid]) and iid not in first:
                first[iid] = r["seq"]
    want = {i: (v, first.get(i)) for i, v in q.items() if low(v)}
    assert got == want


def test_product_sales_stream_ranks_like_the_report(spark, shop, workdir):
    """Filtering the streamed month totals to as_of's month and ranking them gives top_products."""
    from counterline.operators import reports

    parts = _split(shop.sales, F.col("created_at"), 2, workdir, "src")
    stream_dir = os.path.join(workdir, "in", "pos_sales.parquet")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")

    def run():
        s = batches.table_stream(spark, os.path.join(workdir, "in"), "pos_sales", max_files_per_trigger=1)
        return totals.run_merged_aggregate(spark, totals.product_month_sales(s),
                                           ["month", "product_id", "product_name"], out, ck)

    _two_runs(run, parts, stream_dir)
    last_month = shop.sales.agg(F.max("created_at")).first()[0].date().replace(day=1)
    snap = totals.latest_snapshot(spark, out).where(F.col("month") >= F.lit(last_month))
    ranked = (snap.groupBy("product_id", "product_name")
              .agg(F.sum("total_sold").cast("bigint").alias("total_sold"),
                   F.sum("revenue").cast("decimal(38,6)").alias("revenue"))
              .orderBy(*reports.top_order()).limit(10))
    want = reports.top_products(shop.sales, last_month.isoformat(), 10)
    assert [tuple(r) for r in ranked.collect()] == [tuple(r)[1:] for r in want.collect()]


def _sales(spark, rows):
    """Made-up sales of 5.00 each: (id, time)."""
    return spark.createDataFrame([(i, 1, "[]", Decimal(5), "cash", None, 1, 1, None, dt.datetime.fromisoformat(at)) for i, at in rows],
                                 schemas.SALES).coalesce(1)


def _one_file_each(frames, stream_dir):
    for i, frame in enumerate(frames):
        path = os.path.join(stream_dir, f".{i}")
        frame.write.parquet(path)
        os.makedirs(stream_dir, exist_ok=True)
        os.link(os.path.join(path, next(f for f in os.listdir(path) if f.endswith(".parquet"))), os.path.join(stream_dir, f"f{i}.parquet"))
        time.sleep(1.1)


@pytest.mark.parametrize("watermark", [None, "2 days"])
def test_a_watermark_forgets_old_days_and_late_sales(spark, workdir, watermark):
    feed = [_sales(spark, [(1, "2025-01-01 10:00:00"), (2, "2025-01-01 11:00:00"), (1, "2025-01-01 10:00:00")]),
            _sales(spark, [(3, "2025-03-01 10:00:00")]), _sales(spark, [(4, "2025-03-02 10:00:00")]),
            _sales(spark, [(5, "2025-01-01 12:00:00"), (6, "2025-02-28 12:00:00"), (3, "2025-03-01 10:00:00")])]
    _one_file_each(feed, os.path.join(workdir, "in", "pos_sales.parquet"))
    stream = batches.table_stream(spark, os.path.join(workdir, "in"), "pos_sales", max_files_per_trigger=1)
    out = os.path.join(workdir, "out")
    query = totals.run_merged_aggregate(spark, totals.sales_totals(stream, watermark), ["day", "payment_method", "payment_bank"],
                                        out, os.path.join(workdir, "ck"))
    query.awaitTermination()
    found = {str(r.day): (r.transaction_count, r.revenue) for r in totals.latest_snapshot(spark, out).collect()}
    first_day = 3 if watermark is None else 2
    assert found == {"2025-01-01": (first_day, 5 * first_day), "2025-02-28": (1, 5), "2025-03-01": (1, 5), "2025-03-02": (1, 5)}
    kept = [sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress]
    assert kept[-1] == (10 if watermark is None else 6)


def test_a_batch_writes_only_changed_rows_and_now_and_then_all(spark, workdir):
    log = batches.BatchLog(spark, workdir)
    table, rows = batches.KeyedTable(log, workdir, "t", ["a", "b"], every=3), {}
    assert table.before() is None
    for n in range(8):
        changed = {(n % 3, None): n, (9, "x"): n, (n, "y"): n}
        frame = spark.createDataFrame([(*k, v) for k, v in changed.items()], "a int, b string, v int")
        table.write(frame, n)
        if n == 4:  # made up: the stream failed after writing and repeats the batch
            table.write(frame, n)
        rows |= changed
        assert {(r.a, r.b): r.v for r in table.before().collect()} == rows
        assert spark.read.parquet(batches.per_batch_path(workdir, "t", n)).count() == len(changed)
    assert sorted(os.listdir(os.path.join(workdir, "t"))) == [*[f"batch={n}" for n in range(8)], "v=2", "v=5"]


def test_a_stream_stops_at_a_file_without_a_column(spark, workdir):
    _one_file_each([_sales(spark, [(1, "2025-01-01 10:00:00")]), _sales(spark, [(2, "2025-01-01 10:00:00")]).drop("items")],
                   os.path.join(workdir, "in", "pos_sales.parquet"))
    source, out = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    query = ingest_stream.run_sales_ingest_stream(spark, batches.table_stream(spark, source, "pos_sales"), out, os.path.join(workdir, "ck"),
                                                  check=batches.FileCheck(spark, source, "pos_sales"))
    with pytest.raises(StreamingQueryException, match="items: expected string, found nothing"):
        query.awaitTermination()
    assert ingest_stream.ingested_table(spark, out).count() == 0


def test_a_checkout_batch_writes_the_stock_it_sells(spark, workdir):
    """Made-up requests: the first sells three of five items, the second asks for more than there is."""
    items = spark.createDataFrame([(i, f"item {i}", 10) for i in range(1, 6)], "id long, name string, quantity int")
    at = dt.datetime(2025, 10, 1)

    def sale(seq, lines):
        body = {"items": [{"id": i, "qty": q} for i, q in lines], "total": 5, "payment_method": "cash", "payment_bank": "TBC",
                "location_id": 1, "served_by_cashier_id": 1}
        return seq, at, "sale_create", 1, "admin", None, json.dumps(body)

    feed = [spark.createDataFrame([sale(n, lines)], schemas.REQUESTS).coalesce(1) for n, lines in
            enumerate([[(1, 1), (2, 2), (3, 3)], [(5, 11)], [(1, 9), (4, 1)]], 1)]
    _one_file_each(feed, os.path.join(workdir, "in", "change_requests.parquet"))
    out = os.path.join(workdir, "out")
    stream = batches.table_stream(spark, os.path.join(workdir, "in"), "change_requests", max_files_per_trigger=1)
    checkout_stream.run_checkout_stream(spark, stream, items, 0, out, os.path.join(workdir, "ck")).awaitTermination()
    written = [sorted(map(tuple, spark.read.parquet(batches.per_batch_path(out, "stock", n)).collect())) for n in range(3)]
    assert written == [[(1, 9), (2, 8), (3, 7)], [], [(1, 0), (4, 9)]]
    assert [tuple(r) for r in checkout_stream.final_stock(spark, out, items).orderBy("id").collect()] == [
        (1, "item 1", 0), (2, "item 2", 8), (3, "item 3", 7), (4, "item 4", 9), (5, "item 5", 10)]


def _plain_shifts(sales, gap):
    people = {}
    for r in {r.id: r for r in sales}.values():
        people.setdefault(r.served_by_cashier_id or r.cashier_id, []).append((r.created_at, r.total))
    shifts = {}
    for person, own in people.items():
        last = None
        for at, total in sorted(own):
            if last is None or at - last > gap:
                key = (person, at)
                shifts[key] = [at, 0, 0]
            shifts[key] = [at, shifts[key][1] + 1, shifts[key][2] + total]
            last = at
    return {k: tuple(v) for k, v in shifts.items()}


def test_staff_shifts_stream_joins_shifts_that_late_sales_connect(spark, shop, workdir):
    parts = _split(shop.sales, F.xxhash64("id", "created_at"), 3, workdir, "src")
    stream_dir = os.path.join(workdir, "in", "pos_sales.parquet")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")

    def run():
        s = batches.table_stream(spark, os.path.join(workdir, "in"), "pos_sales", max_files_per_trigger=1)
        return shifts.run_staff_shifts_stream(spark, s, out, ck, gap_hours=72)

    _two_runs(run, parts, stream_dir)
    got = {(r.staff_id, r.started_at): tuple(r)[2:] for r in shifts.current_shifts(spark, out).collect()}
    assert got == _plain_shifts(shop.sales.collect(), dt.timedelta(hours=72))


def test_a_gap_of_exactly_four_hours_stays_one_shift_and_copies_count_once(spark, workdir):
    """Made-up sales: the third file brings a copy, and a late sale that closes the gap between two shifts."""
    feed = [_sales(spark, [(1, "2025-01-01 08:00:00"), (2, "2025-01-01 12:00:00"), (3, "2025-01-01 20:00:00")]),
            _sales(spark, [(4, "2025-01-01 20:00:00.000001"), (5, "2025-01-02 00:00:00.000002")]),
            _sales(spark, [(1, "2025-01-01 08:00:00"), (6, "2025-01-01 16:00:00")])]
    _one_file_each(feed, os.path.join(workdir, "in", "pos_sales.parquet"))
    stream = batches.table_stream(spark, os.path.join(workdir, "in"), "pos_sales", max_files_per_trigger=1)
    out = os.path.join(workdir, "out")
    shifts.run_staff_shifts_stream(spark, stream, out, os.path.join(workdir, "ck")).awaitTermination()
    assert sorted((str(r.started_at), str(r.ended_at), r.sales) for r in shifts.current_shifts(spark, out).collect()) == [
        ("2025-01-01 08:00:00", "2025-01-01 20:00:00.000001", 5), ("2025-01-02 00:00:00.000002", "2025-01-02 00:00:00.000002", 1)]
