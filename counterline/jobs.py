"""Runnable jobs: each takes (spark, folder) and returns a DataFrame over the shop tables there.

The folder holds one ``<table>.parquet`` per shop table.  Report parameters
default to the values below; call the operators directly for other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterline import schemas
from counterline.functions.baskets import basket_pack
from counterline.operators import changes, checkout, images, inventory, listings, offers, products, reports, stock
from counterline.operators import requests as requests_ops
from counterline.plans import dashboards, exports, mart, replay
from counterline.session import checkpoint_root, ensure_dir, scratch_path
from counterline.sources import ingest, sinks
from counterline.sources.buckets import BucketedTable
from counterline.sources.ingest import read_declared
from counterline.sources.tables import Shop, table_path
from counterline.streaming import batches, checkout_stream, ingest_stream, shifts, totals

# Default report parameters: the reporting day and the date range of range reports.
AS_OF = "2025-12-18"
START = "2025-10-01"
END = "2025-12-31"
SALE_IDS = [1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610, 987, 1597, 0, 10**12]
LOCATION_IDS = [1, 2, 2, 7, 11, 25, 999]
EMAILS = ["till.main@tillbox.test", " till.main@tillbox.test", "TILL.MAIN@TILLBOX.TEST", "nobody@example.com"]


def sales_today_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_today(Shop(spark, root).sales, AS_OF)


def sales_week_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_week(Shop(spark, root).sales, AS_OF)


def sales_month_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_month(Shop(spark, root).sales, AS_OF)


def inventory_value_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory.inventory_value(Shop(spark, root).items)


def payment_mix_today_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_mix_today(Shop(spark, root).sales, AS_OF)


def sales_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_daily(Shop(spark, root).sales, START, END)


def payment_mix_range_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_mix_range(Shop(spark, root).sales, START, END)


def sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_summary(Shop(spark, root).sales, START, END)


def product_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_sales(Shop(spark, root).sales, AS_OF)


def top_products_report_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products(Shop(spark, root).sales, AS_OF, 10)


def top_products_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_approx(Shop(spark, root).sales, 10)


def cashier_performance_report_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return reports.cashier_performance(shop.users, shop.sales, START, END)


def served_by_performance_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return reports.served_by_performance(shop.users, shop.sales, START, END)


def offers_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.offers_summary(Shop(spark, root).offers)


def store_daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return reports.store_daily_sales(shop.sales, shop.locations, START, END)


def sale_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.sale_lines(Shop(spark, root).sales)


def location_usage_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return inventory.location_usage(shop.locations, shop.sales, shop.items)


def settings_current_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory.settings_current(Shop(spark, root).settings)


def items_low_stock_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return inventory.items_low_stock(shop.items, shop.locations, shop.settings)


def items_out_of_stock_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory.items_out_of_stock(Shop(spark, root).items)


def low_stock_top_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return inventory.low_stock_top(shop.items, shop.settings)


def items_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return listings.items_catalog(shop.items, shop.locations)


def items_cashier_view_job(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue as a cashier sees it (no low-stock flag given, so the whole catalogue)."""
    shop = Shop(spark, root)
    return listings.items_view(shop.items, shop.locations, shop.settings, "cashier")


def offers_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return listings.offers_enriched(shop.offers, shop.users)


def sales_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return listings.sales_enriched(shop.sales, shop.users, shop.locations)


def sales_search_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return listings.sales_search(shop.sales, shop.users, shop.locations, payment_method="cash", start=START, end=END)


def sale_detail_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return listings.sale_detail(shop.sales, shop.users, shop.locations, SALE_IDS)


def sales_history_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return listings.sales_history(shop.sales, shop.users)


def orphan_sales_audit_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return listings.orphan_sales_audit(shop.sales, shop.users, shop.locations)


def users_list_job(spark: SparkSession, root: str) -> DataFrame:
    return listings.users_list(Shop(spark, root).users)


def cashier_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return listings.cashier_directory(Shop(spark, root).users)


def locations_list_job(spark: SparkSession, root: str) -> DataFrame:
    return listings.locations_list(Shop(spark, root).locations)


def location_by_id_job(spark: SparkSession, root: str) -> DataFrame:
    return listings.location_by_id(Shop(spark, root).locations, LOCATION_IDS)


def user_by_email_job(spark: SparkSession, root: str) -> DataFrame:
    return listings.user_by_email(Shop(spark, root).users, EMAILS)


# ---------------------------------------------------------------------------------------------
# Table changes and checkout: outcomes are written to a fresh folder under the session's
# checkpoint root, published together, and the returned frame is read back from it.

def _commit(spark: SparkSession, label: str, frames: dict[str, DataFrame]) -> dict[str, str]:
    return sinks.commit_together(frames, scratch_path(spark, label))


def _change_job(spark: SparkSession, label: str, result: changes.ChangeResult) -> DataFrame:
    paths = _commit(spark, label, {"table": result.table, "returning": result.returning, "rejected": result.rejected})
    return spark.read.parquet(paths["table"])


def items_insert_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return _change_job(spark, "items_insert", changes.items_insert(shop.items, shop.requests))


def items_patch_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return _change_job(spark, "items_patch", changes.items_patch(shop.items, shop.requests))


def items_patch_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    """Item edits on a table kept in buckets of item ids; only buckets that hold an edited item are written anew."""
    shop = Shop(spark, root)
    table = BucketedTable(spark, scratch_path(spark, "items_patch_buckets"), schemas.TABLES["stock_items"], buckets=32)
    table.create(shop.items)
    touched = table.holding(shop.requests.where(F.col("kind") == "item_update").select("target_id"))
    table.replace(touched, changes.items_patch(table.read(touched), shop.requests).table)
    return table.read()


def items_delete_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return _change_job(spark, "items_delete", changes.items_delete(shop.items, shop.requests))


def offers_insert_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return _change_job(spark, "offers_insert", changes.offers_insert(shop.offers, shop.requests))


def offers_decide_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return _change_job(spark, "offers_decide", changes.offers_decide(shop.offers, shop.requests))


def users_insert_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return _change_job(spark, "users_insert", changes.users_insert(shop.users, shop.requests))


def users_register_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return _change_job(spark, "users_register", changes.users_register(shop.users, shop.requests))


def users_patch_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return _change_job(spark, "users_patch", changes.users_patch(shop.users, shop.requests))


def users_delete_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return _change_job(spark, "users_delete", changes.users_delete(shop.users, shop.requests))


def locations_insert_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return _change_job(spark, "locations_insert", changes.locations_insert(shop.locations, shop.requests))


def locations_rename_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return _change_job(spark, "locations_rename", changes.locations_rename(shop.locations, shop.requests))


def locations_delete_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return _change_job(spark, "locations_delete",
                       changes.locations_delete(shop.locations, shop.sales, shop.items, shop.requests))


def settings_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return _change_job(spark, "settings_upsert", changes.settings_upsert(shop.settings, shop.requests))


def _checkout_run(spark: SparkSession, root: str, legacy: bool = False) -> tuple[checkout.CheckoutResult, dict]:
    """Decide all sale requests once, then write stock, sales and rejections together."""
    shop = Shop(spark, root)
    result = checkout.checkout(shop.items, shop.requests, legacy=legacy, sales=shop.sales)
    decisions = checkout.legacy_decisions(result) if legacy else checkout.checkout_decisions(result)
    rejected = checkout.checkout_rejections(checkout.checkout_decisions(result))
    paths = _commit(spark, "checkout_legacy" if legacy else "checkout", {
        "stock": result.stock, "sales": result.sales, "decisions": decisions, "rejected": rejected,
    })
    return result, paths


def checkout_batch_job(spark: SparkSession, root: str) -> DataFrame:
    _, paths = _checkout_run(spark, root)
    return spark.read.parquet(paths["decisions"])


def stock_after_checkout_job(spark: SparkSession, root: str) -> DataFrame:
    _, paths = _checkout_run(spark, root)
    return spark.read.parquet(paths["stock"])


def sales_append_job(spark: SparkSession, root: str) -> DataFrame:
    _, paths = _checkout_run(spark, root)
    return spark.read.parquet(paths["sales"])


def checkout_legacy_job(spark: SparkSession, root: str) -> DataFrame:
    _, paths = _checkout_run(spark, root, legacy=True)
    return spark.read.parquet(paths["decisions"])


def stock_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    result, paths = _checkout_run(spark, root)
    written = checkout.CheckoutResult(decisions=result.decisions, accepted_lines=result.accepted_lines,
                                      stock=spark.read.parquet(paths["stock"]), sales=result.sales,
                                      rounds=result.rounds)
    return checkout.stock_reconciliation(shop.items, written)


def sales_validate_job(spark: SparkSession, root: str) -> DataFrame:
    return checkout.sales_validate(Shop(spark, root).requests)


def stock_check_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return checkout.stock_check(shop.requests, shop.items)


# ---------------------------------------------------------------------------------------------
# Products and planning


def item_margins_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return products.item_margins(shop.sales, shop.items, "2025-01-01", "2026-01-01")


def reorder_plan_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return products.reorder_plan(shop.sales, shop.items, "2026-01-01")


def bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return products.bought_together(Shop(spark, root).sales)


def sale_total_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return products.sale_total_audit(Shop(spark, root).sales)


def catalogue_price_drift_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    shop = Shop(spark, root)
    return products.catalogue_price_drift(shop.sales, shop.items, shop.requests)


def store_sales_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return products.store_sales_forecast(shop.sales, shop.locations, "2025-10-01")


def price_effects_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    shop = Shop(spark, root)
    return products.price_effects(shop.sales, shop.items, shop.requests, "2025-10-01", "2026-01-01")


def offer_review_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return offers.offer_review(shop.offers, shop.items)


def sales_mart_job(spark: SparkSession, root: str) -> DataFrame:
    """The mart's lines, written by day next to its look-up tables."""
    shop = Shop(spark, root)
    folder = scratch_path(spark, "sales_mart")
    # Gathered by day first, so that each day lands in few files; a day too large for one task is split.
    sinks.table_write(mart.mart_lines(shop.sales).hint("rebalance", "sale_date"), f"{folder}/lines", partition_by=["sale_date"])
    lines = spark.read.parquet(f"{folder}/lines")
    sinks.commit_together(mart.lookups(lines, shop.items, shop.users, shop.locations), folder)
    return lines.select(*mart.LINE_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Baskets, payments, requests, images, ingest, nested reports and exports

IMAGE_BASE_URL = "https://images.example.com"


def basket_pack_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_pack(reports.sale_lines(Shop(spark, root).sales))


def payment_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    return requests_ops.payment_normalize(Shop(spark, root).sales)


def requests_authorize_job(spark: SparkSession, root: str) -> DataFrame:
    return requests_ops.requests_authorize(Shop(spark, root).requests)


def request_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed request table written with its raw body; unparsable bodies also go to quarantine."""
    typed = requests_ops.request_ingest(read_declared(spark, table_path(root, "change_requests"), schemas.REQUESTS))
    paths = _commit(spark, "request_ingest", {
        "requests": typed,
        "quarantine": typed.where(~typed["parsed_ok"]).select("seq", "ts", "kind", "body"),
    })
    return spark.read.parquet(paths["requests"]).drop("body")


def images_validate_job(spark: SparkSession, root: str) -> DataFrame:
    return images.images_validate(Shop(spark, root).uploads)


def image_intake_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    out = images.image_intake(shop.uploads, shop.items, IMAGE_BASE_URL)
    paths = _commit(spark, "image_intake", out)
    return spark.read.parquet(paths["items"]).select("id", "image_url")


def sales_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    folder = scratch_path(spark, "sales_ingest")
    return ingest.sales_ingest(spark, table_path(root, "pos_sales"), f"{folder}/sales", f"{folder}/quarantine")


def dashboard_report_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    row = dashboards.dashboard(shop.sales, shop.items, shop.settings, AS_OF)
    path = sinks.report_json(row, scratch_path(spark, "dashboard"))
    return spark.read.schema(row.schema).json(path)


def sales_range_report_job(spark: SparkSession, root: str) -> DataFrame:
    row = dashboards.sales_report(Shop(spark, root).sales, START, END)
    path = sinks.report_json(row, scratch_path(spark, "sales_report"))
    return spark.read.schema(row.schema).json(path)


def sales_csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    rows = exports.sales_export_rows(shop.sales, shop.users, START, END).checkpoint()
    folder = scratch_path(spark, "export")
    ensure_dir(folder)
    exports.sales_export_csv(rows, folder, START, END)
    return rows


def sales_export_verbatim_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    lines = exports.verbatim_lines(exports.sales_export_rows(shop.sales, shop.users, START, END))
    folder = scratch_path(spark, "export_verbatim")
    ensure_dir(folder)
    exports.sales_export_verbatim(lines, folder, START, END)
    return lines


# ---------------------------------------------------------------------------------------------
# Streams (run to completion over the files present, then read back) and the full replay


def _stream_folders(spark: SparkSession, label: str) -> tuple[str, str]:
    folder = scratch_path(spark, label)
    return f"{folder}/out", f"{folder}/checkpoint"


def sales_totals_stream_job(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_folders(spark, "sales_totals_stream")
    agg = totals.sales_totals(batches.table_stream(spark, root, "pos_sales"))
    totals.run_merged_aggregate(spark, agg, ["day", "payment_method", "payment_bank"], out, ck,
                                check=batches.FileCheck(spark, root, "pos_sales")).awaitTermination()
    return totals.latest_snapshot(spark, out, agg.schema).select("day", "payment_method", "payment_bank",
                                                    "transaction_count", "revenue")


def product_sales_stream_job(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_folders(spark, "product_sales_stream")
    agg = totals.product_month_sales(batches.table_stream(spark, root, "pos_sales"))
    totals.run_merged_aggregate(spark, agg, ["month", "product_id", "product_name"], out, ck,
                                check=batches.FileCheck(spark, root, "pos_sales")).awaitTermination()
    return totals.latest_snapshot(spark, out, agg.schema).select("month", "product_id", "product_name", "total_sold", "revenue")


def sales_ingest_stream_job(spark: SparkSession, root: str) -> DataFrame:
    out, ck = _stream_folders(spark, "sales_ingest_stream")
    ingest_stream.run_sales_ingest_stream(spark, batches.table_stream(spark, root, "pos_sales"), out, ck,
                                          check=batches.FileCheck(spark, root, "pos_sales")).awaitTermination()
    return ingest_stream.ingested_table(spark, out)


def staff_shifts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    out, ck = _stream_folders(spark, "staff_shifts_stream")
    shifts.run_staff_shifts_stream(spark, batches.table_stream(spark, root, "pos_sales"), out, ck,
                                   check=batches.FileCheck(spark, root, "pos_sales")).awaitTermination()
    return shifts.current_shifts(spark, out)


def _max_sale_id(shop: Shop) -> int:
    return shop.sales.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def checkout_stream_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    out, ck = _stream_folders(spark, "checkout_stream")
    checkout_stream.run_checkout_stream(spark, batches.table_stream(spark, root, "change_requests"), shop.items,
                                        _max_sale_id(shop), out, ck,
                                        check=batches.FileCheck(spark, root, "change_requests")).awaitTermination()
    return checkout_stream.all_decisions(spark, out)


def low_stock_alerts_stream_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    out, ck = _stream_folders(spark, "low_stock_alerts_stream")
    threshold = inventory.current_threshold(shop.settings)
    checkout_stream.run_checkout_stream(spark, batches.table_stream(spark, root, "change_requests"), shop.items,
                                        _max_sale_id(shop), out, ck, threshold=threshold,
                                        check=batches.FileCheck(spark, root, "change_requests")).awaitTermination()
    return checkout_stream.current_alerts(spark, out, shop.items, threshold)


def item_changes_stream_job(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    out, ck = _stream_folders(spark, "item_changes_stream")
    id_base = shop.items.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    checkout_stream.run_item_changes_stream(spark, batches.table_stream(spark, root, "change_requests"), shop.items,
                                            id_base, out, ck,
                                            check=batches.FileCheck(spark, root, "change_requests")).awaitTermination()
    return checkout_stream.final_catalogue(spark, out, shop.items)


# Rows that calls of the shop's call log create are numbered from here on; stored rows have lower ids.
CALL_ID_BASE = 10_000_000_000_000


def _replay(spark: SparkSession, label: str, shop: Shop, calls: DataFrame, id_base: int | None) -> dict:
    """Replay a log and publish every final table, the outcomes and the rejections together."""
    checkpoint_root(spark)
    done = replay.replay(shop.sales, shop.items, shop.users, shop.locations, shop.offers, shop.settings, calls, id_base)
    return _commit(spark, label, done.tables | {"outcomes": done.outcomes, "rejected": done.rejected})


def change_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay the change requests of all kinds; returns the row count of each table written."""
    shop = Shop(spark, root)
    counts = None
    for name, path in _replay(spark, "change_replay", shop, shop.requests, None).items():
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def request_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay the call log; returns what each caller was answered."""
    shop = Shop(spark, root)
    return spark.read.parquet(_replay(spark, "request_outcomes", shop, shop.calls, CALL_ID_BASE)["outcomes"])


def sales_with_catalogue_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """Decide the call log's sales against the catalogue as item calls change it in the same order."""
    checkpoint_root(spark)
    shop = Shop(spark, root)
    catalogue, sold = replay.catalogue_and_sales(shop.items, shop.calls, CALL_ID_BASE, CALL_ID_BASE)
    paths = _commit(spark, "sales_with_catalogue", {
        "stock_items": sold.stock, "sales": sold.sales, "decisions": checkout.checkout_decisions(sold),
        "rejected": catalogue.rejected,
    })
    return spark.read.parquet(paths["decisions"])


def stock_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Every movement of stock in the call log, with the balance after it."""
    checkpoint_root(spark)
    shop = Shop(spark, root)
    catalogue, sold = replay.catalogue_and_sales(shop.items, shop.calls, CALL_ID_BASE, CALL_ID_BASE)
    return stock.stock_ledger(shop.items, shop.calls, catalogue, sold)


def lost_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """What missing stock cost per item, in the call log."""
    checkpoint_root(spark)
    shop = Shop(spark, root)
    _, sold = replay.catalogue_and_sales(shop.items, shop.calls, CALL_ID_BASE, CALL_ID_BASE)
    return stock.lost_sales(shop.calls, sold)
