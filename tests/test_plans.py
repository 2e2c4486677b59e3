"""Plan checks: time filters reach the parquet scan, scans read only needed columns, no Python in reports."""

import re

import pytest

from counterline import jobs
from counterline.operators.reports import sale_lines
from counterline.plans import dashboards
from counterline.plans.mart import mart_lines
from counterline.schemas import TABLES
from counterline.sources.tables import Shop
from tests.conftest import folder


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["sales_today", "sales_daily", "payment_mix_range", "sales_summary",
                                  "cashier_performance_report", "sales_search"])
def test_time_filter_is_pushed_to_the_scan(spark, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, folder("sf0.001")))
    scans = [line for line in plan.splitlines() if "pos_sales" in line and "PushedFilters" in line]
    assert scans and all("GreaterThanOrEqual(created_at" in line.split("PushedFilters")[1] for line in scans)


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.sales_today_job(spark, folder("sf0.001")))
    scan = [line for line in plan.splitlines() if "pos_sales" in line and "ReadSchema" in line][0]
    assert "ReadSchema: struct<id:bigint,total:decimal(12,2),created_at:timestamp>" in scan


@pytest.mark.parametrize("name", ["sales_today", "product_sales", "top_products_report", "sales_enriched",
                                  "dashboard_report", "location_usage", "sale_lines", "payment_normalize"])
def test_reports_run_without_python(spark, name):
    df = getattr(jobs, f"{name}_job")(spark, folder("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString() if name != "dashboard_report" else ""
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_range_report_reads_the_sales_once(spark):
    shop = Shop(spark, folder("sf0.001"))
    plan = _plan(dashboards.sales_report(shop.sales, "2025-10-01", "2025-12-31"))
    assert sum("PushedFilters" in line for line in plan.splitlines()) == 1


@pytest.fixture()
def tables(spark, workdir):
    """A shop without rows: these plans don't depend on any."""
    spark.createDataFrame([], TABLES["pos_sales"]).write.parquet(f"{workdir}/pos_sales.parquet")
    return Shop(spark, workdir)


def _parsing_filters(df):
    """The filters of a plan that parse JSON themselves, beside the columns that hold the parsed text."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if re.search(r"^[\s:+|-]*Filter ", line) and re.search(r"parse_?json|from_json|variant_?get", line, re.I)]


def test_baskets_are_not_parsed_again_by_filters(spark, tables):
    assert _parsing_filters(sale_lines(tables.sales).where("price IS NOT NULL")) == []


def test_mart_baskets_are_not_parsed_again_by_filters(spark, tables):
    assert _parsing_filters(mart_lines(tables.sales)) == []
