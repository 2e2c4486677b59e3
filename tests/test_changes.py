"""Each bulk change operator equals a serial, one-request-at-a-time replay of the same requests."""

import pytest

from counterline.operators import changes
from counterline.sources.tables import Shop
from tests.conftest import folder
from tests import serial_model as M

DATA = ["sf0.001", "odd"]


def _reqs(shop):
    return [r.asDict() for r in shop.requests.collect()]


def _table(df):
    return {r["id"]: r.asDict() for r in df.collect()}


def _rejected(res):
    return {r.seq: r.status for r in res.rejected.collect()}


def _max_id(rows):
    return max(rows) if rows else 0


@pytest.mark.parametrize("data", DATA)
def test_items_insert(spark, data):
    shop = Shop(spark, folder(data))
    res = changes.items_insert(shop.items, shop.requests)
    items = _table(shop.items)
    want, rej = M.serial_items_insert(items, _reqs(shop), changes.ITEM_FIELDS, _max_id(items))
    got = _table(res.table)
    assert set(got) == set(want)
    for k, row in want.items():
        for f in ("name", "description", "price", "quantity", "size", "image_url", "location_id", "initial_cost"):
            assert got[k][f] == row[f], (k, f)
    assert _rejected(res) == rej


@pytest.mark.parametrize("data", DATA)
def test_items_patch(spark, data):
    shop = Shop(spark, folder(data))
    res = changes.items_patch(shop.items, shop.requests)
    want, rej = M.serial_patch(_table(shop.items), _reqs(shop), "item_update", changes.ITEM_FIELDS)
    assert _table(res.table) == want
    assert _rejected(res) == rej
    assert {r.id for r in res.returning.collect()} <= set(want)


@pytest.mark.parametrize("data", DATA)
def test_items_delete(spark, data):
    shop = Shop(spark, folder(data))
    res = changes.items_delete(shop.items, shop.requests)
    want, rej = M.serial_delete(_table(shop.items), _reqs(shop), "item_delete")
    assert set(_table(res.table)) == set(want)
    assert _rejected(res) == rej


@pytest.mark.parametrize("data", DATA)
@pytest.mark.parametrize("kind,open_reg", [("user_create", False), ("user_register", True)])
def test_users_add(spark, data, kind, open_reg):
    shop = Shop(spark, folder(data))
    op = changes.users_register if open_reg else changes.users_insert
    res = op(shop.users, shop.requests)
    users = _table(shop.users)
    want, rej = M.serial_users_add(users, _reqs(shop), kind, _max_id(users), open_reg)
    got = _table(res.table)
    assert set(got) == set(want)
    for k, row in want.items():
        assert (got[k]["email"], got[k]["role"], got[k]["name"], got[k]["surname"]) == (
            row["email"], row["role"], row["name"], row["surname"])
    assert _rejected(res) == rej


@pytest.mark.parametrize("data", DATA)
def test_users_patch(spark, data):
    shop = Shop(spark, folder(data))
    res = changes.users_patch(shop.users, shop.requests)
    want, rej = M.serial_patch(_table(shop.users), _reqs(shop), "user_update", changes.USER_FIELDS, role_check=True)
    assert _table(res.table) == want
    assert _rejected(res) == rej


@pytest.mark.parametrize("data", DATA)
def test_users_delete(spark, data):
    shop = Shop(spark, folder(data))
    res = changes.users_delete(shop.users, shop.requests)
    want, rej = M.serial_delete(_table(shop.users), _reqs(shop), "user_delete")
    assert set(_table(res.table)) == set(want)
    assert _rejected(res) == rej


def _locs(shop):
    return {r.id: r.name for r in shop.locations.collect()}


@pytest.mark.parametrize("data", DATA)
def test_locations_insert(spark, data):
    shop = Shop(spark, folder(data))
    res = changes.locations_insert(shop.locations, shop.requests)
    locs = _locs(shop)
    want, rej = M.serial_locations_insert(locs, _reqs(shop), _max_id(locs))
    assert {r.id: r.name for r in res.table.collect()} == want
    assert _rejected(res) == rej


@pytest.mark.parametrize("data", DATA)
def test_locations_rename(spark, data):
    shop = Shop(spark, folder(data))
    res = changes.locations_rename(shop.locations, shop.requests)
    want, rej = M.serial_locations_rename(_locs(shop), _reqs(shop))
    assert {r.id: r.name for r in res.table.collect()} == want
    assert _rejected(res) == rej


@pytest.mark.parametrize("data", DATA)
def test_locations_delete(spark, data):
    shop = Shop(spark, folder(data))
    res = changes.locations_delete(shop.locations, shop.sales, shop.items, shop.requests)
    # A NULL target matches no sale or item, as in SQL.
    sale_locs = {r.location_id for r in shop.sales.select("location_id").distinct().collect()} - {None}
    item_locs = {r.location_id for r in shop.items.select("location_id").distinct().collect()} - {None}
    want, rej = M.serial_locations_delete(_locs(shop), sale_locs, item_locs, _reqs(shop))
    assert {r.id: r.name for r in res.table.collect()} == want
    assert _rejected(res) == rej


@pytest.mark.parametrize("data", DATA)
def test_offers_decide(spark, data):
    shop = Shop(spark, folder(data))
    res = changes.offers_decide(shop.offers, shop.requests)
    want, rej = M.serial_offers_decide(_table(shop.offers), _reqs(shop))
    assert _table(res.table) == want
    assert _rejected(res) == rej


def test_rename_frees_a_name_for_a_later_request(spark):
    from counterline.schemas import LOCATIONS, REQUESTS
    locs = spark.createDataFrame([(1, "Main"), (2, "Annex")], LOCATIONS)
    reqs = spark.createDataFrame([
        (1, None, "location_rename", 9, "admin", 2, '{"name":"Main"}'),
        (2, None, "location_rename", 9, "admin", 1, '{"name":"Old Main"}'),
        (3, None, "location_rename", 9, "admin", 2, '{"name":"Main"}'),
        (4, None, "location_rename", 9, "admin", 2, '{"name":"Main"}'),
        (5, None, "location_rename", 9, "admin", 7, '{"name":"Annex"}'),
        (6, None, "location_rename", 9, "admin", 7, '{"name":"Nowhere"}'),
        (7, None, "location_rename", 9, "admin", 1, '{"name":"\\t "}'),
        (8, None, "location_rename", 9, "admin", 7, '{"name":"Old Main"}'),
    ], REQUESTS)
    res = changes.locations_rename(locs, reqs)
    assert {r.id: r.name for r in res.table.collect()} == {1: "Old Main", 2: "Main"}
    assert _rejected(res) == {1: 409, 5: 404, 6: 404, 7: 400, 8: 409}


@pytest.mark.parametrize("data", DATA)
def test_settings_upsert(spark, data):
    import json

    shop = Shop(spark, folder(data))
    res = changes.settings_upsert(shop.settings, shop.requests)
    settings = _table(shop.settings)
    want, rej = M.serial_settings(settings, _reqs(shop), _max_id(settings))
    got = _table(res.table)
    assert set(got) == set(want)
    for k, row in want.items():
        for f in M.SETTINGS_TYPES:
            assert got[k][f] == row[f], (k, f)
        norm = (lambda t: json.loads(t) if t is not None else None)
        assert norm(got[k]["locations"]) == norm(row["locations"])
        assert got[k]["updated_at"] == row["updated_at"]
    assert _rejected(res) == rej


def test_settings_insert_into_empty_table(spark):
    from counterline.schemas import REQUESTS, SETTINGS

    empty = spark.createDataFrame([], SETTINGS)
    reqs = spark.createDataFrame([
        (1, None, "settings_update", 1, "admin", None, '{"low_stock_threshold":0,"currency":"USD"}'),
        (2, None, "settings_update", 1, "admin", None, '{"low_stock_threshold":0,"locations":null}'),
        (3, None, "settings_update", 1, "admin", None, "{}"),
    ], REQUESTS)
    res = changes.settings_upsert(empty, reqs)
    row = res.table.first()
    assert (row.id, row.currency, row.low_stock_threshold, row.locations, row.shop_name) == (
        1, "USD", 0, "null", "My Shop")
    assert _rejected(res) == {3: 400}


@pytest.mark.parametrize("data", DATA)
def test_locations_rename_in_small_blocks(spark, data, monkeypatch):
    """Claims that reach across many blocks end as they do one by one."""
    monkeypatch.setattr("counterline.operators.scan.ROWS_PER_BLOCK", 3)
    shop = Shop(spark, folder(data))
    res = changes.locations_rename(shop.locations, shop.requests)
    want, rej = M.serial_locations_rename(_locs(shop), _reqs(shop))
    assert {r.id: r.name for r in res.table.collect()} == want
    assert _rejected(res) == rej


def test_creation_and_registration_share_email_claims(spark):
    from counterline.schemas import REQUESTS, USERS

    users = spark.createDataFrame([], USERS)
    # Emails and passwords here are made up for the test.
    body = '{"email":"same@x.test","password":"p","role":"cashier"}'
    reqs = spark.createDataFrame([
        (1, None, "user_create", 1, "admin", None, body),
        (2, None, "user_register", None, None, None, body),
        (3, None, "user_register", None, None, None, '{"email":"m@x.test","password":"p","role":"manager"}'),
        (4, None, "user_create", 1, "admin", None, '{"email":"m2@x.test","password":"p","role":"manager"}'),
    ], REQUESTS)
    res = changes.users_add_all(users, reqs)
    assert sorted(r.email for r in res.table.collect()) == ["m@x.test", "same@x.test"]
    assert _rejected(res) == {2: 409, 4: 400}


@pytest.mark.parametrize("data", DATA)
def test_locations_create_and_rename_interleaved(spark, data):
    shop = Shop(spark, folder(data))
    requests = shop.requests.where("kind IN ('location_create', 'location_rename')")
    res = changes.location_changes(shop.locations, requests)
    locs = _locs(shop)
    want, rej = M.serial_locations_create_rename(locs, _reqs(shop), _max_id(locs))
    assert {r.id: r.name for r in res.table.collect()} == want
    assert _rejected(res) == rej


def test_first_settings_row_takes_defaults_for_empty_values(spark):
    from counterline.schemas import REQUESTS, SETTINGS

    reqs = spark.createDataFrame([(1, None, "settings_update", 1, "admin", None, '{"tax_rate":"","currency":"USD"}')], REQUESTS)
    res = changes.settings_upsert(spark.createDataFrame([], SETTINGS), reqs)
    assert (res.table.first().tax_rate, res.table.first().currency, _rejected(res)) == (0, "USD", {})
