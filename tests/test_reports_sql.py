"""Each report job equals its DuckDB restatement, on the small tables and on the odd ones."""

import pytest

from counterline import jobs, jobs_sql
from tests.conftest import assert_same_rows, duck, folder

CASES = [
    ("sales_today", False), ("sales_week", False), ("sales_month", False), ("inventory_value", False),
    ("payment_mix_today", False), ("payment_mix_range", False), ("sales_daily", True), ("sales_summary", False),
    ("sale_lines", False), ("product_sales", False), ("top_products_report", True),
    ("cashier_performance_report", False), ("store_daily_sales", False), ("location_usage", False),
    ("settings_current", False), ("items_low_stock", True), ("items_cashier_view", True),
    ("items_out_of_stock", True), ("low_stock_top", True), ("items_catalog", True), ("offers_enriched", True),
    ("sales_enriched", True), ("sales_search", True), ("sale_detail", False), ("sales_history", True),
    ("orphan_sales_audit", False), ("users_list", True), ("cashier_directory", True), ("locations_list", True),
    ("location_by_id", False), ("user_by_email", False),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,ordered", CASES)
def test_job_matches_sql(spark, data, name, ordered):
    root = folder(data)
    df = getattr(jobs, f"{name}_job")(spark, root)
    assert_same_rows(df, duck(root), getattr(jobs_sql, name.upper()), ordered=ordered)


MORE = [("payment_normalize", False), ("requests_authorize", False), ("images_validate", False),
        ("request_ingest", False), ("sales_ingest", False), ("sales_csv_export", True), ("top_products_approx", True),
        ("served_by_performance", False), ("offers_summary", False), ("items_delete", False),
        ("users_delete", False), ("locations_delete", False), ("image_intake", False), ("sales_validate", False),
        ("stock_check", False), ("users_insert", False), ("users_register", False),
        ("locations_insert", False), ("offers_decide", False)]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,ordered", MORE)
def test_more_jobs_match_sql(spark, data, name, ordered):
    root = folder(data)
    df = getattr(jobs, f"{name}_job")(spark, root)
    assert_same_rows(df, duck(root), getattr(jobs_sql, name.upper()), ordered=ordered)
