"""Product reports equal plain-Python counts over the same baskets."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from counterline.operators import changes, products
from counterline.operators.reports import sale_lines
from counterline.schemas import ITEMS, REQUESTS, SALES
from counterline.session import checkpoint_root
from counterline.sources.tables import Shop
from tests import serial_model as M
from tests.conftest import folder

DATA = ["sf0.001", "odd"]


def _lines(shop):
    return sale_lines(shop.sales).collect()


@pytest.mark.parametrize("data", DATA)
def test_item_margins(spark, data):
    shop = Shop(spark, folder(data))
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    cost = {str(r.id): r.initial_cost for r in shop.items.collect()}
    units, revenue = Counter(), Counter()
    for x in _lines(shop):
        if start <= x.created_at <= end and x.qty is not None and x.price is not None:
            key = x.product_id if x.product_id in cost else None
            units[key] += x.qty
            revenue[key] += x.qty * x.price
    got = {r.item_id: r for r in products.item_margins(shop.sales, shop.items, "2025-01-01", "2026-01-01").collect()}
    assert set(got) == {None if k is None else int(k) for k in units}
    for k, n in units.items():
        r = got[None if k is None else int(k)]
        spent = None if cost.get(k) is None else n * cost[k]
        margin = None if spent is None else revenue[k] - spent
        assert (r.units, r.revenue, r.cost, r.margin) == (n, revenue[k], spent, margin)
        if margin is None or revenue[k] == 0:
            assert r.margin_rate is None
        else:
            assert r.margin_rate == pytest.approx(float(margin / revenue[k]))


@pytest.mark.parametrize("data", DATA)
def test_reorder_plan(spark, data):
    shop = Shop(spark, folder(data))
    start, end = dt.datetime(2025, 12, 4), dt.datetime(2026, 1, 1)
    sold = Counter()
    for x in _lines(shop):
        if start <= x.created_at < end:
            sold[x.product_id] += x.qty or 0
    got = {r.id: r for r in products.reorder_plan(shop.sales, shop.items, "2026-01-01").collect()}
    stock = {r.id: r.quantity or 0 for r in shop.items.collect()}
    assert set(got) == set(stock)
    for i, quantity in stock.items():
        n, r = sold[str(i)], got[i]
        assert (r.quantity, r.units_sold) == (quantity, n)
        assert r.days_left == (None if n <= 0 else pytest.approx(max(quantity, 0) * 28 / n))
        need = Decimal(n * 14) / 28
        assert quantity + r.order_units >= need and (r.order_units == 0 or quantity + r.order_units - 1 < need)


@pytest.mark.parametrize("data", DATA)
def test_bought_together(spark, data):
    checkpoint_root(spark)
    shop = Shop(spark, folder(data))
    baskets = defaultdict(set)
    for x in _lines(shop):
        if x.product_id is not None:
            baskets[x.sale_id].add(x.product_id)
    single = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b, key=str.encode), 2))
    got = {(r.product_a, r.product_b): r for r in products.bought_together(shop.sales).collect()}
    assert {k: r.sales_both for k, r in got.items()} == both
    for (a, b), r in got.items():
        assert (r.sales_a, r.sales_b) == (single[a], single[b])
        assert r.lift == pytest.approx(both[a, b] * len(baskets) / (single[a] * single[b]))


@pytest.mark.parametrize("data", DATA)
def test_sale_total_audit(spark, data):
    shop = Shop(spark, folder(data))
    sums = defaultdict(lambda: Decimal(0))
    for x in _lines(shop):
        known = sums[x.sale_id] is not None and x.qty is not None and x.price is not None
        sums[x.sale_id] = sums[x.sale_id] + x.qty * x.price if known else None
    want = {}
    for r in shop.sales.collect():
        total = sums[r.id] if isinstance(M.parse(r["items"]), list) else None
        if total is None or total != r.total:
            want[r.id] = (total, None if total is None else r.total - total)
    got = products.sale_total_audit(shop.sales).collect()
    assert len(got) == len(want)
    assert {r.id: (r.lines_total, r.difference) for r in got} == want


@pytest.mark.parametrize("data", DATA)
def test_catalogue_price_drift(spark, data, monkeypatch):
    checkpoint_root(spark)
    monkeypatch.setattr("counterline.operators.scan.ROWS_PER_BLOCK", 500)
    shop = Shop(spark, folder(data))
    stored = {r.id: r.price for r in shop.items.collect()}
    requests = [r.asDict() for r in shop.requests.collect()]
    _, refused = M.serial_patch({i: {} for i in stored}, requests, "item_update", changes.ITEM_FIELDS)
    edits = defaultdict(list)
    for r in requests:
        if r["kind"] == "item_update" and r["seq"] not in refused and "price" in M.parse(r["body"]):
            edits[r["target_id"]].append((r["ts"], r["seq"], M.cast(M.parse(r["body"])["price"], "decimal(12,2)")))
    compared = defaultdict(list)
    ids = {str(i): i for i in stored}
    for x in _lines(shop):
        if x.product_id in ids and x.price is not None:
            i = ids[x.product_id]
            earlier = [e for e in edits[i] if e[0] <= x.created_at]
            price = max(earlier, key=lambda e: e[:2])[2] if earlier else stored[i]
            if price is not None:
                compared[i].append((x.created_at, x.sale_id, x.pos, x.price, price))
    want = {}
    for i, rows in compared.items():
        stale = [r[0] for r in rows if r[3] != r[4]]
        want[i] = (len(rows), len(stale), *max(rows)[3:], max(stale, default=None))
    got = products.catalogue_price_drift(shop.sales, shop.items, shop.requests).collect()
    assert {r.id: tuple(r)[1:] for r in got} == want


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_only_lines_of_edited_items_are_put_in_order(spark, monkeypatch, broadcast_rows):
    # Two items and three sales made up for the test; only item 2 gets another price.
    day = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    items = spark.createDataFrame([{"id": i, "price": Decimal(5)} for i in (1, 2)], ITEMS)
    basket = '[{"id":1,"price":5,"qty":1},{"id":2,"price":5,"qty":1}]'
    sales = spark.createDataFrame([{"id": n, "items": basket, "created_at": day[n]} for n in (0, 2, 4)], SALES)
    edit = {"seq": 1, "ts": day[1], "kind": "item_update", "actor_role": "admin", "target_id": 2, "body": '{"price":4}'}
    ordered, last_before = set(), products.last_before
    monkeypatch.setattr(products, "last_before",
                        lambda df, *rest: ordered.update(r.item_id for r in df.collect()) or last_before(df, *rest))
    monkeypatch.setattr(products, "BROADCAST_ROWS", broadcast_rows)
    got = products.catalogue_price_drift(sales, items, spark.createDataFrame([edit], REQUESTS)).collect()
    assert {r.id: (r.compared_lines, r.stale_lines, r.last_catalogue_price) for r in got} == {1: (3, 0, 5), 2: (3, 2, 4)}
    assert ordered == {2}


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week(spark, data):
    shop = Shop(spark, folder(data))
    start = dt.date(2025, 10, 1)
    actual = Counter((r.location_id, r.created_at.date())
                     for r in shop.sales.select("id", "location_id", "created_at").distinct().collect())
    rows = products.store_sales_forecast(shop.sales, shop.locations, start).collect()
    assert len(rows) == 28 * shop.locations.count()
    error = naive = 0
    for r in rows:
        last_week = start - dt.timedelta(days=7) + dt.timedelta(days=(r.date - start).days % 7)
        error += (r.expected_sales - actual[r.location_id, r.date]) ** 2
        naive += (actual[r.location_id, last_week] - actual[r.location_id, r.date]) ** 2
    assert error <= naive
