"""Stock ledger, lost sales, offers, price periods, the mart and shifts equal plain-Python versions."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from counterline import jobs, schemas
from counterline.operators import changes, offers, products, stock
from counterline.operators.reports import sale_lines
from counterline.plans import mart, replay
from counterline.session import checkpoint_root
from counterline.sources.tables import Shop
from tests import serial_model as M
from tests.conftest import folder

DATA = ["sf0.001", "odd"]
CENT = Decimal("0.01")


def _basket(row):
    parsed = M.parse(row["items"])
    return parsed if isinstance(parsed, list) else None


@pytest.fixture(scope="module", params=DATA)
def replayed(request, spark):
    checkpoint_root(spark)
    shop = Shop(spark, folder(request.param))
    calls = [r.asDict() for r in shop.calls.collect()]
    tables = {t: {r["id"]: r.asDict() for r in shop.table(t).collect()}
              for t in ("pos_sales", "stock_items", "staff", "shop_locations", "shop_offers", "shop_settings")}
    tables["shop_locations"] = {i: r["name"] for i, r in tables["shop_locations"].items()}
    start = {i: r["quantity"] or 0 for i, r in tables["stock_items"].items()}
    codes = M.serial_replay(tables, calls, dict.fromkeys(tables, jobs.CALL_ID_BASE), changes.ITEM_FIELDS, changes.USER_FIELDS)
    return shop, sorted(calls, key=lambda c: c["seq"]), start, codes, replay.catalogue_and_sales(
        shop.items, shop.calls, jobs.CALL_ID_BASE, jobs.CALL_ID_BASE)


def test_ledger_explains_every_quantity(replayed):
    shop, calls, balance, codes, (catalogue, sold) = replayed
    want = {}
    for call in calls:
        if codes[call["seq"]] is not None or call["kind"] not in ("sale_create", "item_create", "item_update", "item_delete"):
            continue
        body, moved = M.parse(call["body"] or "null"), {}
        if call["kind"] == "sale_create":
            for line in body["items"]:
                item = M.whole(line["id"])
                moved[item] = moved.get(item, balance[item]) - M.whole(line["qty"])
        elif call["kind"] == "item_create":
            moved[jobs.CALL_ID_BASE + call["seq"]] = M.whole(body["quantity"]) if M.truthy(M.get(body, "quantity")) else 0
        elif call["kind"] == "item_delete":
            moved[call["target_id"]] = 0
        elif "quantity" in body:
            moved[call["target_id"]] = M.whole(body["quantity"]) or 0
        for item, now in moved.items():
            want[item, call["seq"]] = (call["ts"], call["kind"], call["actor_id"], now - balance.get(item, 0), now)
            balance[item] = now
    found = stock.stock_ledger(shop.items, shop.calls, catalogue, sold).collect()
    assert len(found) == len(want) and {(r.item_id, r.seq): tuple(r)[2:] for r in found} == want
    final = {r.id: r.quantity or 0 for r in sold.stock.collect()}
    assert final == {i: balance[i] for i in final}


def test_lost_sales_count_repeated_attempts_once(replayed):
    shop, calls, _, codes, (_, sold) = replayed
    first, earlier = {}, defaultdict(list)
    for call in (c for c in calls if c["kind"] == "sale_create"):
        same = earlier[call["actor_id"], call["target_id"], call["body"]]
        near = [c for c in same if abs(c["ts"] - call["ts"]) <= dt.timedelta(seconds=60)]
        first[call["seq"]] = first[near[-1]["seq"]] if near else call["seq"]
        same.append(call)
    decided = {r.seq: r for r in sold.decisions.collect()}
    saved = {first[seq] for seq, r in decided.items() if r.status == "accepted"}
    assert {seq for seq, r in decided.items() if r.status == "accepted"} == {s for s in decided if codes[s] is None}
    bodies = {c["seq"]: M.parse(c["body"]) for c in calls if c["seq"] in decided}
    want = defaultdict(lambda: [0, Decimal(0), 0])
    for seq, r in decided.items():
        if first[seq] == seq and r.status == "insufficient_stock" and seq not in saved:
            total = Decimal(str(M.text(bodies[seq]["total"]))).quantize(CENT, ROUND_HALF_UP)
            for i, n in enumerate((1, total, r.requested - r.available)):
                want[r.item_id][i] += n
    assert {r.item_id: list(r)[1:] for r in stock.lost_sales(shop.calls, sold).collect()} == want


def test_a_thousand_retries_are_one_attempt(spark):
    """Made-up calls, each a second after the last, and one of them from another till."""
    checkpoint_root(spark)
    at = dt.datetime(2025, 10, 1)
    calls = spark.createDataFrame([(i, at + dt.timedelta(seconds=i), "sale_create", 1 + (i == 700), "admin", None, "{}")
                                   for i in range(1, 1001)], schemas.REQUESTS)
    assert {(r.first, r.seq != r.first) for r in stock.first_attempts(calls).collect()} == {(1, True)}
    assert stock.first_attempts(calls).count() == 998


@pytest.mark.parametrize("data", DATA)
def test_offer_review(spark, data):
    shop = Shop(spark, folder(data))
    items = {str(r.id): r for r in shop.items.collect()}
    lines = defaultdict(list)
    for x in sale_lines(shop.offers.selectExpr("id", "created_at", "items")).collect():
        lines[x.sale_id].append(x)
    want = {}
    for r in shop.offers.collect():
        if r.status in ("approved", "rejected"):
            continue
        value = cost = short = None
        own, asked = lines[r.id], M.parse(r.requested_discount or "null")
        if _basket(r) is not None:
            units = Counter()
            for x in own:
                units[x.product_id] += x.qty or 0
            if all(x.qty is not None for x in own):
                short = sum(max(0, n - max(0, (items[p].quantity or 0) if p in items else 0)) for p, n in units.items())
                if all(x.price is not None for x in own):
                    value = sum((x.qty * x.price for x in own), Decimal(0))
                if all(x.product_id in items and items[x.product_id].initial_cost is not None for x in own):
                    cost = sum((x.qty * items[x.product_id].initial_cost for x in own), Decimal(0))
        if asked is None:
            discount = Decimal(0)
        elif M.get(asked, "type") == "percentage":
            discount = None if value is None else (value * Decimal(str(asked["value"])) / 100).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        else:
            discount = Decimal(str(asked["value" if "type" in asked else "total"]))
        profit = None if None in (value, discount, cost) else value - discount - cost
        want[r.id] = (value, discount, cost, profit, short)
    assert {r.id: tuple(r)[1:] for r in offers.offer_review(shop.offers, shop.items).collect()} == want


def test_offers_that_lack_numbers(spark):
    """Made-up offers for the rules that ordinary ones don't show."""
    at, items = dt.datetime(2025, 10, 1), spark.createDataFrame([(1, 5, Decimal(2)), (2, -3, None)], "id long, quantity int, initial_cost decimal(12,2)")
    asked = [('[{"id":1,"qty":4,"price":10},{"id":1,"qty":3,"price":10}]', '{"type":"percentage","value":"12.5"}'),
             ('[{"id":2,"qty":4,"price":1}]', '{"total":1.25,"item_discounts":[]}'), ("[]", "null"), ("[1]", None), ("{", '{"type":"gift","value":1}')]
    rows = [(i, "s", basket, discount, None, None, None, at, at) for i, (basket, discount) in enumerate(asked)]
    found = offers.offer_review(spark.createDataFrame(rows, schemas.OFFERS), items).orderBy("id").collect()
    assert [tuple(r)[1:] for r in found] == [
        (Decimal(70), Decimal("8.75"), Decimal(14), Decimal("47.25"), 2), (Decimal(4), Decimal("1.25"), None, None, 4),
        (0, 0, 0, 0, 0), (None, 0, None, None, None), (None, None, None, None, None)]


@pytest.mark.parametrize("data", DATA)
def test_price_effects(spark, data, monkeypatch):
    checkpoint_root(spark)
    monkeypatch.setattr("counterline.operators.scan.ROWS_PER_BLOCK", 300)
    shop = Shop(spark, folder(data))
    start, end = dt.datetime(2025, 10, 20), dt.datetime(2025, 12, 20)
    price = {r.id: r.price for r in shop.items.collect()}
    edits = sorted((r.ts, r.seq, r.item_id, r.price) for r in changes.price_edits(shop.items, shop.requests).collect())
    periods = {}
    for ts, _, item, new in edits:
        if ts <= start:
            price[item] = new
    for item, now in price.items():
        periods[item] = [[start, now]]
    for i, (ts, _, item, new) in enumerate(edits):
        last_then = not any(e[0] == ts and e[2] == item for e in edits[i + 1:])
        if start < ts < end and last_then and new != periods[item][-1][1]:
            periods[item].append([ts, new])
    sold = Counter()
    for x in sale_lines(shop.sales).collect():
        if start <= x.created_at < end and x.product_id in {str(i) for i in price}:
            item = int(x.product_id)
            sold[item, max(p[0] for p in periods[item] if p[0] <= x.created_at)] += x.qty or 0
    want = {}
    for item, own in periods.items():
        for (since, now), until in zip(own, [p[0] for p in own[1:]] + [end], strict=True):
            units = sold[item, since]
            want[item, since] = (until, now, units, pytest.approx(units / ((until - since) / dt.timedelta(days=1))))
    found = products.price_effects(shop.sales, shop.items, shop.requests, "2025-10-20", "2025-12-20").collect()
    assert {(r.item_id, r.valid_from): tuple(r)[2:] for r in found} == want


@pytest.mark.parametrize("data", DATA)
def test_mart_revenue_adds_up_to_the_till(spark, data):
    shop = Shop(spark, folder(data))
    sales = {r.id: r for r in shop.sales.collect()}
    lines = defaultdict(list)
    for x in sale_lines(shop.sales).orderBy("sale_id", "pos").collect():
        lines[x.sale_id].append(x)
    want = {}
    for i, r in sales.items():
        worth = [Decimal(x.qty * x.price) if None not in (x.qty, x.price) else Decimal(0) for x in lines[i]]
        whole, done = sum(worth), Decimal(0)
        for n, x in enumerate(lines[i]):
            upto = (r.total * sum(worth[: n + 1]) / whole).quantize(CENT, ROUND_HALF_UP) if whole else Decimal(0)
            want[i, x.pos] = (x.qty, upto - done)
            done = upto
        if not whole:
            want[i, None] = (None, r.total)
    found = mart.mart_lines(shop.sales).collect()
    assert len(found) == len(want) and {(r.sale_id, r.pos): (r.qty, r.revenue) for r in found} == want
    assert all(r.sale_date == sales[r.sale_id].created_at.date() and r.payment_bank == sales[r.sale_id].payment_bank for r in found)
    tables = mart.lookups(mart.mart_lines(shop.sales), shop.items, shop.users, shop.locations)
    known = {r.id: r.known for r in tables["staff"].collect()}
    assert set(known) >= {r.cashier_id for r in found} and {i for i, k in known.items() if k} == {r.id for r in shop.users.collect()}


def test_mart_rounds_half_cents_away_from_zero(spark):
    """Made-up sales: thirds and halves of a cent, a negative total, and product ids that are no plain numbers."""
    at = dt.datetime(2025, 10, 1)
    rows = [("0.01", [(1, 1), (1, 1)]), ("-0.01", [(1, 1), (1, 1)]), ("1.00", [(1, 1), (1, 1), (1, 1)]), ("5.00", [(1, 2), (-1, 2)]), ("3.00", [])]
    sales = [(i, 1, json.dumps([{"id": ["7", "07", 7][n], "qty": q, "price": p} for n, (q, p) in enumerate(own)]), Decimal(total), "cash",
              None, 1, 1, None, at) for i, (total, own) in enumerate(rows)]
    found = defaultdict(list)
    for r in mart.mart_lines(spark.createDataFrame(sales, schemas.SALES)).orderBy("sale_id", "pos").collect():
        found[r.sale_id].append((r.pos, r.item_id, str(r.revenue)))
    assert found == {0: [(0, 7, "0.01"), (1, None, "0.00")], 1: [(0, 7, "-0.01"), (1, None, "0.00")],
                     2: [(0, 7, "0.33"), (1, None, "0.34"), (2, 7, "0.33")],
                     3: [(None, None, "5.00"), (0, 7, "0.00"), (1, None, "0.00")], 4: [(None, None, "3.00")]}
