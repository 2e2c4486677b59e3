"""Bulk checkout equals a serial, one-request-at-a-time replay; hand-made contention cases."""

import json

import pytest

from counterline.operators import checkout as C
from counterline.schemas import ITEMS, REQUESTS
from counterline.sources.tables import Shop
from tests.conftest import folder
from tests.serial_model import serial_checkout


def _serial_for(shop):
    reqs = [r.asDict() for r in shop.requests.where("kind = 'sale_create'").select("seq", "actor_role", "body").collect()]
    stock = {r.id: r.quantity for r in shop.items.select("id", "quantity").collect()}
    return serial_checkout(reqs, stock)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_checkout_equals_serial_replay(spark, data):
    shop = Shop(spark, folder(data))
    result = C.checkout(shop.items, shop.requests, sales=shop.sales)
    got = {r.seq: (r.status, r.line_pos, r.item_id, r.available, r.requested)
           for r in C.checkout_decisions(result).collect()}
    want, left = _serial_for(shop)
    assert got == want
    new_stock = {r.id: r.quantity for r in result.stock.select("id", "quantity").collect()}
    for iid, q in new_stock.items():
        if q is not None:
            assert q == left[iid] or (left[iid] == 0 and q == 0)


def _items(spark, stock):
    rows = [(i, f"item {i}", None, None, q, None, None, None, None, None) for i, q in stock.items()]
    return spark.createDataFrame(rows, ITEMS)


def _sale(seq, lines, role="cashier"):
    # A sale request made up for the test.
    body = {"items": lines, "total": 10, "payment_method": "cash", "location_id": 1, "served_by_cashier_id": 2}
    return (seq, None, "sale_create", 7, role, None, json.dumps(body))


def _decide(spark, stock, reqs):
    result = C.checkout(_items(spark, stock), spark.createDataFrame(reqs, REQUESTS))
    rows = C.checkout_decisions(result).orderBy("seq").collect()
    return [(r.status, r.line_pos, r.available, r.requested) for r in rows], {
        r.id: r.quantity for r in result.stock.collect()}


def test_rejected_basket_consumes_nothing(spark):
    decided, stock = _decide(spark, {1: 5}, [_sale(1, [{"id": 1, "qty": 4}]), _sale(2, [{"id": 1, "qty": 3}]),
                                             _sale(3, [{"id": 1, "qty": 1}])])
    assert [d[0] for d in decided] == ["accepted", "insufficient_stock", "accepted"]
    assert stock == {1: 0}


def test_two_lines_of_one_item_add_up(spark):
    decided, stock = _decide(spark, {1: 5}, [_sale(1, [{"id": 1, "qty": 3}, {"id": "1", "qty": "3"}])])
    assert decided == [("insufficient_stock", 1, 2, 3)]
    assert stock == {1: 5}


def test_basket_ties_items_together(spark):
    decided, _ = _decide(spark, {1: 1, 2: 0}, [_sale(1, [{"id": 1, "qty": 1}, {"id": 2, "qty": 1}]),
                                               _sale(2, [{"id": 1, "qty": 1}])])
    assert [d[0] for d in decided] == ["insufficient_stock", "accepted"]


def test_short_first_line_outranks_invalid_second(spark):
    decided, _ = _decide(spark, {1: 1}, [_sale(1, [{"id": 1, "qty": 2}, {"id": 1, "qty": 0}])])
    assert decided[0][:2] == ("insufficient_stock", 0)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_rounds_equal_serial_replay(spark, data):
    shop = Shop(spark, folder(data))
    result = C.checkout(shop.items, shop.requests, sales=shop.sales)
    got = {r.seq: (r.status, r.line_pos, r.item_id, r.available, r.requested)
           for r in C.checkout_decisions(result).collect()}
    want, _ = _serial_for(shop)
    assert got == want
    assert result.rounds >= 1


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_stock_check_equals_line_by_line_model(spark, data):
    from tests.serial_model import serial_stock_check

    shop = Shop(spark, folder(data))
    got = {(r.seq, r.pos): (r.result, r.item_id, r.available, r.requested)
           for r in C.stock_check(shop.requests, shop.items).collect()}
    reqs = [r.asDict() for r in shop.requests.where("kind = 'sale_create'").collect()]
    stock = {r.id: r.quantity for r in shop.items.collect()}
    assert got == serial_stock_check(reqs, stock)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_legacy_checkout_equals_serial_replay(spark, data):
    from tests.serial_model import serial_checkout_legacy

    shop = Shop(spark, folder(data))
    result = C.checkout(shop.items, shop.requests, legacy=True, sales=shop.sales)
    got = {r.seq: (r.status, r.line_pos, r.item_id, r.stored_method) for r in C.legacy_decisions(result).collect()}
    reqs = [r.asDict() for r in shop.requests.where("kind = 'sale_create'").collect()]
    want, left = serial_checkout_legacy(reqs, {r.id: r.quantity for r in shop.items.collect()})
    assert got == want
    assert {r.id: r.quantity for r in result.stock.collect()} == left


def test_appended_sales_carry_the_request_values(spark):
    reqs = [_sale(1, [{"id": 1, "qty": 1}]), _sale(2, [{"id": 1, "qty": 9}])]
    body = json.loads(reqs[0][6])
    body.update({"payment_bank": "", "partner_cashier_id": 0, "total": "12.5"})
    reqs[0] = reqs[0][:6] + (json.dumps(body),)
    result = C.checkout(_items(spark, {1: 5}), spark.createDataFrame(reqs, REQUESTS), id_base=1000)
    rows = result.sales.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.id, r.cashier_id, r.total, r.payment_bank, r.partner_cashier_id, r.location_id) == (
        1001, 7, __import__("decimal").Decimal("12.50"), None, None, 1)
    assert json.loads(r.items) == [{"id": 1, "qty": 1}]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_many_small_blocks_equal_serial_replay(spark, data, monkeypatch):
    """Forcing many blocks of arrival order (as at scale) keeps the decisions."""
    from counterline.operators import scan

    monkeypatch.setattr(scan, "ROWS_PER_BLOCK", 40)
    shop = Shop(spark, folder(data))
    assert scan.choose_blocks(shop.requests) > 1
    result = C.checkout(shop.items, shop.requests, sales=shop.sales)
    got = {r.seq: (r.status, r.line_pos, r.item_id, r.available, r.requested)
           for r in C.checkout_decisions(result).collect()}
    want, _ = _serial_for(shop)
    assert got == want


def test_rejections_say_where_and_by_how_much(spark):
    result = C.checkout(_items(spark, {1: 2}), spark.createDataFrame(
        [_sale(1, [{"id": 1, "qty": 3}]), _sale(2, [{"id": 9, "qty": 1}]), _sale(3, [{"id": 1, "qty": 0}]),
         _sale(4, [{"id": 1, "qty": 1}], role="guest")], REQUESTS))
    got = {r.seq: (r.status, json.loads(r.reason)) for r in C.checkout_rejections(C.checkout_decisions(result)).collect()}
    assert got == {1: ("insufficient_stock", {"line": 0, "item": 1, "available": 2, "requested": 3}),
                   2: ("unknown_item", {"line": 0, "item": 9}), 3: ("invalid_line", {"line": 0, "item": 1}),
                   4: ("forbidden", {})}


def test_available_counts_baskets_accepted_in_the_same_round(spark):
    decided, _ = _decide(spark, {1: 10}, [_sale(1, [{"id": 1, "qty": 4}]), _sale(2, [{"id": 1, "qty": 12}])])
    assert decided[1] == ("insufficient_stock", 0, 6, 12)


def test_first_failing_line_is_the_sold_out_one(spark):
    decided, _ = _decide(spark, {1: 1, 2: 0}, [_sale(1, [{"id": 1, "qty": 1}]),
                                               _sale(2, [{"id": 1, "qty": 1}, {"id": 2, "qty": 1}])])
    assert decided[1][:2] == ("insufficient_stock", 0)


def test_long_chain_of_dependent_baskets(spark, monkeypatch):
    """Each basket's fate hangs on the one before it, over more baskets than one block holds."""
    from counterline.operators import scan

    monkeypatch.setattr(scan, "ROWS_PER_BLOCK", 400)
    n = 700
    baskets = [_sale(i + 1, [{"id": i, "qty": 1}, {"id": i + 1, "qty": 1}]) for i in range(1, n)]
    decided, _ = _decide(spark, {i: 1 for i in range(1, n + 1)}, baskets)
    assert [d[0] for d in decided] == ["accepted" if i % 2 == 0 else "insufficient_stock" for i in range(n - 1)]


def test_settled_baskets_leave_the_rounds(spark, monkeypatch):
    """Each round looks only at lines that the rounds before it left undecided."""
    monkeypatch.setattr("counterline.operators.scan.ROWS_PER_BLOCK", 10)
    seen, one_round = [], C._round
    monkeypatch.setattr(C, "_round", lambda work: seen.append(work.count()) or one_round(work))
    decided, _ = _decide(spark, {1: 15}, [_sale(i, [{"id": 1, "qty": 1}]) for i in range(1, 61)])
    assert [d[0] for d in decided] == ["accepted"] * 15 + ["insufficient_stock"] * 45
    assert len(seen) > 1 and all(later < earlier for earlier, later in zip(seen, seen[1:]))


def test_answers_and_sales_read_finished_verdicts(spark):
    """Whoever reads the results later doesn't go through the basket lines again."""
    reqs = [_sale(1, [{"id": 1, "qty": 4}]), _sale(2, [{"id": 1, "qty": 3}])]
    result = C.checkout(_items(spark, {1: 5}), spark.createDataFrame(reqs, REQUESTS))
    for df in (result.decisions, result.sales):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" not in plan and "Window" not in plan
