"""The replay of a whole log equals applying its calls one at a time."""

import pytest

from counterline import jobs
from counterline.operators import changes
from counterline.plans import replay
from counterline.session import checkpoint_root
from counterline.sources.tables import Shop
from tests import serial_model as M
from tests.conftest import folder

TABLES = ["pos_sales", "stock_items", "staff", "shop_locations", "shop_offers", "shop_settings"]


def _rows(df):
    return {r["id"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("data, log, id_base, block", [
    ("sf0.001", "shop_calls", jobs.CALL_ID_BASE, 40), ("odd", "shop_calls", jobs.CALL_ID_BASE, 100_000),
    ("sf0.001", "change_requests", None, 100_000)])
def test_replay_equals_one_call_at_a_time(spark, data, log, id_base, block, monkeypatch):
    checkpoint_root(spark)
    monkeypatch.setattr("counterline.operators.scan.ROWS_PER_BLOCK", block)
    shop = Shop(spark, folder(data))
    stored = [shop.table(t) for t in TABLES]
    want = {t: _rows(df) for t, df in zip(TABLES, stored)}
    want["shop_locations"] = {i: r["name"] for i, r in want["shop_locations"].items()}
    base = {t: id_base or max(rows) for t, rows in want.items()}
    codes = M.serial_replay(want, [r.asDict() for r in shop.table(log).collect()], base, changes.ITEM_FIELDS, changes.USER_FIELDS)
    got = replay.replay(*stored, shop.table(log), id_base)
    outcomes = got.outcomes.collect()
    assert len(outcomes) == len(codes)
    wrong = [(r.seq, r.kind, r.code, codes[r.seq]) for r in outcomes if r.code != codes[r.seq]]
    assert not wrong, wrong[:10]
    tables = {t: _rows(df) for t, df in got.tables.items()}
    assert {t: set(rows) for t, rows in tables.items()} == {t: set(rows) for t, rows in want.items()}
    assert {i: r["name"] for i, r in tables["shop_locations"].items()} == want["shop_locations"]
    assert {i: r["email"] for i, r in tables["staff"].items()} == {i: r["email"] for i, r in want["staff"].items()}
    for column in ("price", "location_id", "name"):
        assert {i: r[column] for i, r in tables["stock_items"].items()} == {i: r[column] for i, r in want["stock_items"].items()}
    stock = {i: r["quantity"] or 0 for i, r in want["stock_items"].items()}
    assert {i: r["quantity"] or 0 for i, r in tables["stock_items"].items()} == stock
    assert {i: r["status"] for i, r in tables["shop_offers"].items()} == {i: r["status"] for i, r in want["shop_offers"].items()}
