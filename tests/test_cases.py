"""Hand-made cases for the shop's easy-to-get-wrong rules, on small rows built here.

All names, emails and bodies below are made up for the tests.
"""

import csv
import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from counterline import schemas
from counterline.functions import jsonfields
from counterline.functions.baskets import basket_lines, basket_pack
from counterline.operators import changes, checkout, frequent, images, inventory, listings, reports
from counterline.plans import dashboards, exports
from counterline.sources import ingest
from counterline.sources.tables import Shop
from tests.conftest import folder


def ts(s):
    return dt.datetime.fromisoformat(s)


def sales_df(spark, rows):
    """rows: (id, created_at, total, items, payment_method, payment_bank, cashier, location, server)."""
    full = [(i, c, it, Decimal(str(t)), m, b, loc, srv, None, ts(at))
            for i, at, t, it, m, b, c, loc, srv in rows]
    return spark.createDataFrame(full, schemas.SALES)


def test_end_date_counts_only_its_first_instant(spark):
    s = sales_df(spark, [(1, "2024-01-31 00:00:00", 10, "[]", "cash", None, 1, 1, 1),
                         (2, "2024-01-31 00:00:01", 10, "[]", "cash", None, 1, 1, 1)])
    assert reports.sales_summary(s, "2024-01-01", "2024-01-31").first().total_transactions == 1
    assert reports.sales_summary(s, "2024-01-01", "2024-01-31", whole_end_day=True).first().total_transactions == 2


def test_week_and_month_have_no_upper_bound(spark):
    s = sales_df(spark, [(i, d, 1, "[]", "cash", None, 1, 1, 1) for i, d in
                         enumerate(["2024-01-28 12:00:00", "2024-01-29 12:00:00", "2024-02-01 12:00:00",
                                    "2024-03-05 12:00:00"])])
    assert reports.sales_today(s, "2024-02-01").first().transaction_count == 1
    assert reports.sales_week(s, "2024-02-01").first().transaction_count == 3
    assert reports.sales_month(s, "2024-02-01").first().transaction_count == 2


def test_products_group_by_basket_text_and_quoted_numbers_count(spark):
    baskets = [
        '[{"id":1,"name":"Tee","price":"10","qty":1}]',
        '[{"id":1,"name":"Shirt","price":10,"qty":"2"}]',
        '[{"id":2,"name":"Cap","qty":3}]',
        '[{"id":5,"qty":2},{"id":"5","qty":"3"}]',
        '{"id":9,"qty":1}',
        '[{"id":1,"name":"Tee","price":10,"qty":1.5}]',
    ]
    s = sales_df(spark, [(i, "2024-02-02 10:00:00", 1, b, "cash", None, 1, 1, 1) for i, b in enumerate(baskets)])
    got = {(r.product_name, r.product_id): (r.total_sold, r.revenue) for r in reports.product_sales(s, "2024-02-10")
           .collect()}
    assert got[("Tee", "1")] == (1, Decimal("10.000000"))
    assert got[("Shirt", "1")] == (2, Decimal("20.000000"))
    assert got[("Cap", "2")] == (3, None)
    assert got[(None, "5")] == (5, None)
    assert len(got) == 4


def test_client_total_is_trusted(spark):
    s = sales_df(spark, [(1, "2024-02-02 10:00:00", 10, '[{"id":1,"price":30,"qty":2}]', "cash", None, 1, 1, 1)])
    assert reports.sales_summary(s, "2024-02-01", "2024-03-01").first().total_revenue == Decimal("10.00")
    assert reports.product_sales(s, "2024-02-10").first().revenue == Decimal("60.000000")


def test_listing_drops_sale_with_unknown_store_but_totals_keep_it(spark):
    users = spark.createDataFrame([(1, "a@x.test", "cashier", "A", None, ts("2024-01-01 00:00:00"))], schemas.USERS)
    locs = spark.createDataFrame([(1, "Main")], schemas.LOCATIONS)
    s = sales_df(spark, [(1, "2024-02-02 10:00:00", 5, "[]", "cash", None, 1, None, 1)])
    assert listings.sales_enriched(s, users, locs).count() == 0
    assert listings.sales_history(s, users).count() == 1
    audit = listings.orphan_sales_audit(s, users, locs).first()
    assert audit.missing_location and audit.in_export and not audit.missing_cashier


def test_directory_sorts_nulls_last(spark):
    users = spark.createDataFrame([(i, f"u{i}@x.test", "cashier", n, None, ts("2024-01-01 00:00:00"))
                                   for i, n in [(1, "B"), (2, None), (3, "A")]], schemas.USERS)
    assert [r.name for r in listings.cashier_directory(users).collect()] == ["A", "B", None]


def _items(spark, quantities):
    return spark.createDataFrame([(i, f"item{i}", "", Decimal("1.00"), q, None, None, None, None,
                                   ts("2024-01-01 00:00:00")) for i, q in enumerate(quantities, 1)], schemas.ITEMS)


def test_threshold_defaults_only_without_settings_row(spark):
    items = _items(spark, [-1, 0, 4, 5])
    empty = spark.createDataFrame([], schemas.SETTINGS)
    null_row = spark.createDataFrame([(1, "S", None, None, None, None, None, None, None)], schemas.SETTINGS)
    assert [r.quantity for r in inventory.low_stock_top(items, empty).collect()] == [4]
    assert [r.quantity for r in inventory.items_out_of_stock(items).collect()] == [0]
    assert inventory.low_stock_top(items, null_row).count() == 0
    assert inventory.settings_current(empty).first().low_stock_threshold == 5


def test_limit_rules():
    assert reports.resolve_limit(0) == 10
    assert reports.resolve_limit("x") == 10
    assert reports.resolve_limit(None) == 10
    assert reports.resolve_limit(3) == 3
    with pytest.raises(ValueError):
        reports.resolve_limit(-1)


def _req(seq, kind, body, role="admin", target=None):
    return (seq, ts("2025-10-01 00:00:00") + dt.timedelta(seconds=seq), kind, 1, role, target,
            body if isinstance(body, str) else json.dumps(body))


def test_zero_price_is_missing_but_quoted_zero_is_not(spark):
    reqs = spark.createDataFrame([_req(1, "item_create", {"name": "a", "price": 0}),
                                  _req(2, "item_create", {"name": "b", "price": "0"})], schemas.REQUESTS)
    res = changes.items_insert(_items(spark, [1]), reqs)
    assert {r.seq: r.status for r in res.rejected.collect()} == {1: 400}
    assert [r.name for r in res.returning.collect()] == ["b"]


def test_patch_fields_have_three_states(spark):
    items = spark.createDataFrame([(1, "old", "", Decimal("1.00"), 1, "M", None, None, None,
                                    ts("2024-01-01 00:00:00"))], schemas.ITEMS)
    reqs = spark.createDataFrame([_req(1, "item_update", {"size": None}, target=1),
                                  _req(2, "item_update", {"name": "x"}, target=1),
                                  _req(3, "item_update", {}, target=1)], schemas.REQUESTS)
    res = changes.items_patch(items, reqs)
    row = res.table.first()
    assert (row.size, row.name, row.description) == (None, "x", "")
    assert {r.seq: r.status for r in res.rejected.collect()} == {3: 400}


def test_store_names_compare_exactly(spark):
    locs = spark.createDataFrame([], schemas.LOCATIONS)
    reqs = spark.createDataFrame([_req(1, "location_create", {"name": "Main"}),
                                  _req(2, "location_create", {"name": "Main"}),
                                  _req(3, "location_create", {"name": "Main "}),
                                  _req(4, "location_create", {"name": "\t"})], schemas.REQUESTS)
    res = changes.locations_insert(locs, reqs)
    assert sorted(r.name for r in res.table.collect()) == ["Main", "Main "]
    assert {r.seq: r.status for r in res.rejected.collect()} == {2: 409, 4: 400}


def test_offer_decisions_have_no_state_machine(spark):
    offers = spark.createDataFrame([(7, "Shop", "[]", None, None, None, "pending", ts("2024-01-01 00:00:00"),
                                     ts("2024-01-01 00:00:00"))], schemas.OFFERS)
    reqs = spark.createDataFrame([_req(1, "offer_decide", {"offer_id": 7, "status": "approved"}),
                                  _req(2, "offer_decide", {"offer_id": 7, "status": "rejected"}),
                                  _req(3, "offer_decide", {"offer_id": 7, "status": "pending"})], schemas.REQUESTS)
    res = changes.offers_decide(offers, reqs)
    assert res.table.first().status == "rejected"
    assert {r.seq: r.status for r in res.rejected.collect()} == {3: 400}


def test_export_prints_missing_names_as_undefined(spark, workdir):
    users = spark.createDataFrame([(1, "a@x.test", "cashier", None, None, ts("2024-01-01 00:00:00"))], schemas.USERS)
    s = sales_df(spark, [(1, "2024-02-02 10:00:00.123456", 7.5, '[{"id":1,"qty":2},{"id":2,"name":null,"qty":1},'
                          '{"id":3,"name":"Say \\"hi\\", now","qty":"4"}]', "cash", "", 1, 1, 1)])
    rows = exports.sales_export_rows(s, users, "2024-02-01", "2024-02-03")
    r = rows.first()
    assert r.Items == 'undefined (2); null (1); Say "hi", now (4)'
    assert (r.Bank, r.Total, r.Date) == ("N/A", "7.50", "2024-02-02T10:00:00.123Z")
    path = exports.sales_export_csv(rows, workdir, "2024-02-01", "2024-02-03")
    assert os.path.basename(path) == "sales_2024-02-01_to_2024-02-03.csv"
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .schema("ID long, Date string, Cashier string, `Payment Method` string, Bank string, Total string, "
                    "Items string").csv(path))
    assert [tuple(x) for x in back.collect()] == [tuple(x) for x in rows.collect()]
    lines = exports.verbatim_lines(rows)
    os.makedirs(os.path.join(workdir, "v"))
    text_path = exports.sales_export_verbatim(lines, os.path.join(workdir, "v"), "2024-02-01", "2024-02-03")
    content = open(text_path, encoding="utf-8").read()
    assert content == ("ID,Date,Cashier,Payment Method,Bank,Total,Items\n"
                       '1,2024-02-02T10:00:00.123Z,a@x.test,cash,N/A,7.50,"undefined (2); null (1); Say "hi", now (4)"')


def test_numbers_keep_the_text_of_the_basket(spark):
    basket = ('[{"id":1.0,"name":2.50,"qty":1e3,"price":-0.10} , {"id":"1.50","name":"a \\"5\\", 7.0","qty":"02","price":1E2},'
              ' {"id":{"a":[1.0,"x"]},"name":true,"qty":3}, 4.0, {"id":12345678901234567890123456789012345678901.0}]')
    broken = ['[{"id":01}]', '[{"id":1.}]', '[1 2]', '[{"id":1.0}', '[{"id":1.0}] 2', '[1.0"a"]', '[{1:2}]', '["a]', "7.0"]
    s = sales_df(spark, [(i, "2024-02-02 10:00:00", 1, b, "cash", None, 1, 1, 1) for i, b in enumerate([basket, *broken])])
    lines = reports.sale_lines(s).orderBy("pos").collect()
    assert [(r.product_id, r.product_name, r.qty, r.price) for r in lines] == [
        ("1.0", "2.50", None, Decimal("-0.1")), ("1.50", 'a "5", 7.0', 2, Decimal(100)),
        ('{"a":[1.0,"x"]}', "true", 3, None), (None, None, None, None),
        ("12345678901234567890123456789012345678901.0", None, None, None)]
    users = spark.createDataFrame([(1, "a@x.test", "cashier", None, None, ts("2024-01-01 00:00:00"))], schemas.USERS)
    row = exports.sales_export_rows(s.where("id = 0"), users, "2024-02-01", "2024-02-03").first()
    assert row.Items.startswith('2.50 (1e3); a "5", 7.0 (02); true (3); undefined (undefined);')


def test_long_export_is_written_in_parts_that_follow_each_other(spark, workdir):
    users = spark.createDataFrame([(1, "a@x.test", "cashier", None, None, ts("2024-01-01 00:00:00"))], schemas.USERS)
    names = ["plain", "two\nlines", " padded ", "comma, quote \"", ""]
    s = sales_df(spark, [(i, f"2024-02-02 10:{i % 60:02}:00", 7.5, json.dumps([{"name": names[i % 5], "qty": i}]), "cash", None, 1, 1, 1)
                         for i in range(300)]).repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = exports.sales_export_rows(s, users, "2024-02-01", "2024-02-03")
        path = exports.sales_export_csv(rows, workdir, "2024-02-01", "2024-02-03")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    listed = [r.value for r in spark.read.text(f"{path}.parts.order").collect()]
    assert len(listed) > 3
    with open(path, encoding="utf-8", newline="") as file:
        text = file.read()
    assert text == "".join(open(os.path.join(f"{path}.parts", name), encoding="utf-8", newline="").read() for name in listed)
    header, *read = csv.reader(text.splitlines(keepends=True))
    assert header == exports.HEADER and read == [[str(v) for v in r] for r in rows.collect()]


def test_few_counters_keep_their_error_bound(spark):
    """Made-up counts: a few heavy keys among thousands of light ones."""
    rows = [(f"heavy {i}", 1000 + 100 * i) for i in range(8)] + [(f"light {i}", 1 + i % 3) for i in range(4000)]
    rows = spark.createDataFrame([(k, w // 4 + (n < w % 4)) for k, w in rows for n in range(4)], "key string, weight long")
    rows = rows.where("weight > 0").repartition(6)
    truth = {r.key: r.w for r in rows.groupBy("key").agg(F.sum("weight").alias("w")).collect()}
    found = {r.key: r.weight for r in frequent.heavy_keys(rows, 50).collect()}
    allowed = sum(truth.values()) / 50
    assert len(found) <= 50 and all(truth[k] - allowed <= w <= truth[k] for k, w in found.items())
    assert set(found) >= {k for k, w in truth.items() if w > allowed}
    shuffled = frequent.heavy_keys(rows, 50)._jdf.queryExecution().executedPlan().toString()
    assert shuffled.count("Exchange") == 3 and "HashAggregate" not in shuffled


def test_returned_units_count_against_a_product(spark):
    lines = [[{"id": 1, "name": "A", "qty": 5}], [{"id": 1, "name": "A", "qty": -2}, {"id": 2, "qty": 4}], [{"name": None, "qty": 0}]]
    s = sales_df(spark, [(i, "2024-02-02 10:00:00", 1, json.dumps(b), "cash", None, 1, 1, 1) for i, b in enumerate(lines)])
    assert [tuple(r) for r in reports.top_products_approx(s).collect()] == [("2", None, 4), ("1", "A", 3)]


def test_added_offers_hold_what_was_asked(spark):
    body = {"from_shop": " Shop ", "items": [{"id": 1, "qty": 2}], "requested_discount": {"type": "manual", "value": 5}, "payment_method": "cash"}
    requests = spark.createDataFrame([_req(4, "offer_create", body), _req(5, "offer_create", {"from_shop": "", "items": []})], schemas.REQUESTS)
    added = changes.offers_insert(spark.createDataFrame([], schemas.OFFERS), requests, id_base=100)
    r = added.returning.first()
    assert (r.id, r.from_shop, r.payment_method, r.status) == (104, " Shop ", "cash", "pending")
    assert (json.loads(r["items"]), json.loads(r.requested_discount)) == (body["items"], body["requested_discount"])
    assert added.table.count() == 1 and [x.seq for x in added.rejected.collect()] == [5]


def test_stock_before_less_units_sold_is_stock_after(spark):
    items = spark.createDataFrame([(1, "a", 9), (2, "b", 4), (3, "c", 7)], "id long, name string, quantity int")

    def sale(seq, lines):
        return _req(seq, "sale_create", {"items": [{"id": i, "qty": q} for i, q in lines], "total": 1, "payment_method": "cash",
                                         "location_id": 1, "served_by_cashier_id": 1})

    requests = spark.createDataFrame([sale(1, [(1, 2), (2, 1)]), sale(2, [(1, 3), (1, 1)]), sale(3, [(1, 9)])], schemas.REQUESTS)
    found = checkout.stock_reconciliation(items, checkout.checkout(items, requests)).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, 9, 6, 3, 2), (2, 4, 1, 3, 1)]


def test_sale_detail_names_everyone(spark):
    users = spark.createDataFrame([(i, f"{i}@x.test", "cashier", f"N{i}", f"S{i}", ts("2024-01-01 00:00:00")) for i in (1, 2, 3)],
                                  schemas.USERS)
    locs = spark.createDataFrame([(1, "Main")], schemas.LOCATIONS)
    s = spark.createDataFrame([(9, 1, "[]", Decimal(5), "cash", None, 1, 2, 3, ts("2024-02-02 10:00:00"))], schemas.SALES)
    r = listings.sale_detail(s, users, locs, [9, 9, 4]).first()
    assert (r.cashier_name, r.cashier_surname, r.served_by_name, r.served_by_surname, r.partner_name, r.partner_surname) == (
        "N1", "S1", "N2", "S2", "N3", "S3")


def test_a_line_without_an_id_is_invalid_and_takes_no_stock(spark):
    items = spark.createDataFrame([(0, 9), (1, 3)], "id long, quantity int")
    lines = [{"qty": 1}, {"id": None, "qty": 1}, {"id": "", "qty": 1}, {"id": False, "qty": 1}, {"id": 0, "qty": 1},
             {"id": "0", "qty": 9}, {"id": "0", "qty": 1}, {"id": 1, "qty": "2"}, {"id": 1, "qty": 2}, {"id": 8, "qty": 1}]
    found = checkout.stock_check(spark.createDataFrame([_req(1, "sale_create", {"items": lines})], schemas.REQUESTS), items)
    assert [(r.result, r.available) for r in found.orderBy("pos").collect()] == [
        *[("invalid_line", None)] * 5, ("ok", 9), ("insufficient_stock", 0), ("ok", 3), ("insufficient_stock", 1), ("unknown_item", None)]


def test_pack_then_unnest_gives_the_same_lines(spark):
    baskets = ['[{"id":1,"name":"A","price":1.5,"qty":2},{"id":"x","qty":"3"}]', '[{"name":"only name"}]']
    s = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "sale_id long, items string")
    lines = basket_lines(s, "items", keep=["sale_id"])
    again = basket_lines(basket_pack(lines), "items", keep=["sale_id"])
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, lines.collect()), key=repr)


def test_ingest_fails_on_schema_mismatch_and_reruns_identically(spark, workdir):
    bad = os.path.join(workdir, "bad")
    spark.createDataFrame([(1, 2.5)], "id long, total double").write.parquet(bad)
    with pytest.raises(ingest.SchemaMismatch):
        ingest.read_declared(spark, bad, schemas.SALES)
    src = os.path.join(workdir, "src")
    sales_df(spark, [(1, "2024-02-02 10:00:00", 1, "[", "cash", None, 1, 1, 1),
                     (1, "2024-02-02 10:00:00", 1, "[", "cash", None, 1, 1, 1),
                     (2, "2024-02-03 10:00:00", 1, "[]", "cash", None, 1, 1, 1)]).write.parquet(src)
    first = ingest.sales_ingest(spark, src, os.path.join(workdir, "t"), os.path.join(workdir, "q")).collect()
    second = ingest.sales_ingest(spark, src, os.path.join(workdir, "t"), os.path.join(workdir, "q")).collect()
    assert sorted(first) == sorted(second)
    assert {(r.id, r.basket_ok) for r in first} == {(1, False), (2, True)}
    assert spark.read.parquet(os.path.join(workdir, "q")).count() == 1


@pytest.mark.parametrize("short", ["a", "z"])
def test_ingest_fails_if_any_file_lacks_a_column(spark, workdir, short):
    src = os.path.join(workdir, "with space")
    sales = sales_df(spark, [(1, "2024-02-02 10:00:00", 1, "[]", "cash", None, 1, 1, 1)]).coalesce(1)
    sales.write.parquet(os.path.join(src, "m"))
    sales.write.parquet(os.path.join(src, "n"))
    files = os.path.join(src, "*")
    assert ingest.read_declared(spark, files, schemas.SALES).count() == 2
    sales.drop("items").write.parquet(os.path.join(src, short))
    with pytest.raises(ingest.SchemaMismatch, match="items: expected string, found nothing"):
        ingest.read_declared(spark, files, schemas.SALES)


def test_image_rules(spark):
    uploads = spark.createDataFrame([
        (1, ts("2025-10-01 00:00:00"), 1, "/u/1", "a.b.png", "image/png", 5 * 1024 * 1024),
        (2, ts("2025-10-01 00:00:01"), 1, "/u/2", "noext", "image/jpeg", 0),
        (3, ts("2025-10-01 00:00:02"), 1, "/u/3", "big.png", "image/png", 5 * 1024 * 1024 + 1),
        (4, ts("2025-10-01 00:00:03"), 1, "/u/4", "x.PNG", "IMAGE/PNG", 10),
        (5, ts("2025-10-01 00:00:04"), 99, "/u/5", "y.gif", "image/gif", 10),
    ], schemas.UPLOADS)
    v = {r.seq: (r.accepted, r.reason) for r in images.images_validate(uploads).collect()}
    assert v == {1: (True, None), 2: (True, None), 3: (False, "too_large"), 4: (False, "bad_type"),
                 5: (True, None)}
    out = images.image_intake(uploads, _items(spark, [1]), "https://img.example")
    url = out["items"].first().image_url
    assert url.startswith("https://img.example/items/1759276801000-") and url.endswith(".noext")
    assert {r.seq: r.reason for r in out["rejected"].collect()} == {3: "too_large", 4: "bad_type", 5: "unknown_item"}


def test_range_report_parts_agree(spark):
    s = sales_df(spark, [(i, f"2024-02-0{1 + i % 3} 10:00:00", i + 1, "[]", "cash" if i % 2 else "card",
                          None if i % 3 else "TBC", 1, 1, 1) for i in range(9)])
    row = dashboards.sales_report(s, "2024-02-01", "2024-02-05").first()
    assert sum(d.transaction_count for d in row.daily) == row.total_transactions == 9
    assert sum(p.total for p in row.payment_breakdown) == row.total_revenue
    empty = dashboards.sales_report(s, "2030-01-01", "2030-01-02").first()
    assert (empty.total_transactions, empty.total_revenue, empty.daily, empty.payment_breakdown) == (0, 0, [], [])


def test_no_sales(spark):
    s = spark.createDataFrame([], schemas.SALES)
    users = spark.createDataFrame([(1, "a@x.test", "admin", None, None, ts("2024-01-01 00:00:00")),
                                   (2, "b@x.test", "cashier", None, None, ts("2024-01-01 00:00:00"))], schemas.USERS)
    for op in (reports.sales_today, reports.sales_week, reports.sales_month):
        assert tuple(op(s, "2024-02-01").first()) == (0, Decimal("0.00"))
    assert tuple(reports.sales_summary(s, "2024-01-01", "2024-02-01").first()) == (0, Decimal("0.00"), 0.0)
    assert reports.payment_mix_today(s, "2024-02-01").count() == 0
    assert reports.payment_mix_range(s, "2024-01-01", "2024-02-01").count() == 0
    assert reports.sales_daily(s, "2024-01-01", "2024-02-01").count() == 0
    perf = reports.cashier_performance(users, s, "2024-01-01", "2024-02-01").collect()
    assert [(r.id, r.total_transactions, r.first_sale) for r in perf] == [(1, 0, None), (2, 0, None)]


def test_image_bytes_are_attached_by_path(spark, workdir):
    folder_ = os.path.join(workdir, "uploads")
    os.makedirs(folder_)
    for name, data in (("a", b"\x89PNG fake bytes for the test"), ("b", b"GIF89a fake")):
        with open(os.path.join(folder_, name), "wb") as fh:
            fh.write(data)
    uploads = spark.createDataFrame([
        (1, ts("2025-10-01 00:00:00"), 1, os.path.join(folder_, "a"), "a.png", "image/png", 29),
        (2, ts("2025-10-01 00:00:01"), 1, os.path.join(folder_, "missing"), "m.gif", "image/gif", 5),
    ], schemas.UPLOADS)
    out = images.image_intake(uploads, _items(spark, [1]), "https://img.example")
    got = {r.seq: r.content for r in images.attach_image_bytes(out["accepted"], uploads,
                                                               images.image_files(spark, folder_)).collect()}
    assert got == {1: bytearray(b"\x89PNG fake bytes for the test"), 2: None}


def test_dashboard_equals_its_parts(spark):

    shop = Shop(spark, folder("odd"))
    as_of = "2025-12-18"
    row = dashboards.dashboard(shop.sales, shop.items, shop.settings, as_of).first()
    assert (row.today_transactions, row.today_revenue) == tuple(reports.sales_today(shop.sales, as_of).first())
    assert (row.week_transactions, row.week_revenue) == tuple(reports.sales_week(shop.sales, as_of).first())
    assert (row.month_transactions, row.month_revenue) == tuple(reports.sales_month(shop.sales, as_of).first())
    assert row.inventory_value == inventory.inventory_value(shop.items).first().total_value
    assert [r.id for r in row.out_of_stock] == [r.id for r in inventory.items_out_of_stock(shop.items).collect()]
    assert [r.id for r in row.low_stock] == [r.id for r in inventory.low_stock_top(shop.items, shop.settings).collect()]
    top = reports.top_products(shop.sales, as_of, 5).collect()
    assert [(p.product_id, p.total_sold) for p in row.top_products] == [(t.product_id, t.total_sold) for t in top]


@pytest.mark.parametrize("text", ['{"a":1} junk', '{"a":1}}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "", "1],[2", "{}]"])
def test_text_after_a_json_value_is_refused(spark, text):
    """Made-up broken bodies."""
    row = spark.createDataFrame([(text,)], "t string").select(
        jsonfields.parse(F.col("t")).isNull(), jsonfields.is_object_text(F.col("t"))).first()
    assert tuple(row) == (True, False)


def test_item_view_hides_cost_from_cashiers_in_both_listings(spark):
    shop = Shop(spark, folder("sf0.001"))
    for low, source in ((False, listings.items_catalog(shop.items, shop.locations)),
                        (True, inventory.items_low_stock(shop.items, shop.locations, shop.settings))):
        seen = listings.items_view(shop.items, shop.locations, shop.settings, "cashier", low)
        assert "initial_cost" not in seen.columns
        assert [r.id for r in seen.collect()] == [r.id for r in source.collect()]
        assert "initial_cost" in listings.items_view(shop.items, shop.locations, shop.settings, "admin", low).columns
