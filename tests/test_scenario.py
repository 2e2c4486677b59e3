"""End to end: add an item, edit it, sell it, then see it in stock, sales and the product report.

The requests and names below are made up for the test.
"""

import datetime as dt
import json
from decimal import Decimal

from counterline import schemas
from counterline.operators import changes, checkout, inventory, reports


def _req(seq, kind, body, role="admin", target=None, actor=5):
    return (seq, dt.datetime(2025, 11, 3, 9, 0) + dt.timedelta(minutes=seq), kind, actor, role, target,
            json.dumps(body))


def test_add_edit_sell_report(spark):
    items = spark.createDataFrame([(1, "Old Tee", "", Decimal("5.00"), 3, "M", None, 1, None,
                                    dt.datetime(2024, 1, 1))], schemas.ITEMS)
    sales = spark.createDataFrame([], schemas.SALES)
    settings = spark.createDataFrame([], schemas.SETTINGS)

    added = changes.items_insert(items, spark.createDataFrame(
        [_req(10, "item_create", {"name": "Linen Shirt", "price": "20", "quantity": 4})], schemas.REQUESTS))
    new_id = added.returning.first().id
    assert new_id == 11

    edited = changes.items_patch(added.table, spark.createDataFrame(
        [_req(20, "item_update", {"price": 25.5, "size": None}, target=new_id)], schemas.REQUESTS))
    row = edited.table.where(f"id = {new_id}").first()
    assert (row.price, row.size, row.quantity) == (Decimal("25.50"), None, 4)

    sale = {"items": [{"id": new_id, "name": "Linen Shirt", "price": 25.5, "qty": 3}], "total": 76.5,
            "payment_method": "cash", "location_id": 1, "served_by_cashier_id": 5}
    too_many = dict(sale, items=[{"id": new_id, "qty": 2}])
    reqs = spark.createDataFrame([_req(30, "sale_create", sale, role="cashier"),
                                  _req(31, "sale_create", too_many, role="cashier")], schemas.REQUESTS)
    result = checkout.checkout(edited.table, reqs, sales=sales)
    assert [r.status for r in checkout.checkout_decisions(result).orderBy("seq").collect()] == [
        "accepted", "insufficient_stock"]
    assert result.stock.where(f"id = {new_id}").first().quantity == 1
    appended = result.sales.collect()
    assert len(appended) == 1 and appended[0].id == 30 and appended[0].cashier_id == 5

    all_sales = sales.unionByName(result.sales)
    top = reports.top_products(all_sales, "2025-11-20", 5).collect()
    assert [(r.rank, r.product_id, r.product_name, r.total_sold) for r in top] == [(1, str(new_id), "Linen Shirt", 3)]
    low = inventory.items_low_stock(result.stock, spark.createDataFrame([(1, "Main")], schemas.LOCATIONS), settings)
    assert {r.id for r in low.collect()} == {1, new_id}
