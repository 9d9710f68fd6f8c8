"""Physical-plan properties that keep the jobs cheap on large inputs.

Filters reach the Parquet scan, scans read only the needed columns, rankings
avoid a full sort, nothing runs row-at-a-time Python, no job builds a cross
product, and the chart series read the lines once.
"""

from __future__ import annotations

import re

import pytest

from table_checks import table_set
from tillroll.plans import table_jobs as jobs
from tillroll.plans.price_history import price_periods

JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(jobs, name).__module__ == jobs.__name__
    and name not in {"read_table", "raw_lines", "typed_lines", "sales"}
    and name not in {"write_report", "kpi_table", "read_report", "report_batch_run", "dashboard_build", "land_lines"}
    and name != "report_totals_check"
]


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def tables():
    return table_set("sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_rows_and_no_cross_products(spark, tables, name):
    plan = plan_text(getattr(jobs, name)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_sales_filters_reach_the_scan(spark, tables):
    plan = plan_text(jobs.revenue_by_month(spark, tables))
    assert "GreaterThan(quantity,0)" in plan
    assert "GreaterThan(unit_price,0.0)" in plan
    customer_plan = plan_text(jobs.top_customers(spark, tables))
    assert "IsNotNull(customer_id)" in customer_plan


def test_scans_read_only_needed_columns(spark, tables):
    df = jobs.revenue_by_hour(spark, tables)
    scan = [line for line in plan_text(df).splitlines() if "ReadSchema" in line]
    assert scan and all("description" not in s and "country" not in s and "customer_id" not in s for s in scan)


@pytest.mark.parametrize(
    "name", ["top_products_by_revenue", "top_products_by_quantity", "top_customers", "customer_rfm", "revenue_by_country"]
)
def test_rankings_take_the_top_without_a_full_sort(spark, tables, name):
    plan = plan_text(getattr(jobs, name)(spark, tables))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_chart_series_reads_the_lines_once(spark, tables):
    plan = plan_text(jobs.chart_series(spark, tables))
    scans = [line for line in plan.splitlines() if re.match(r"\(\d+\) Scan parquet", line)]
    assert len(scans) == 1
    assert "Expand" in plan
    # Products and markets are cut to the top n in each task before the ranking shuffle.
    assert "WindowGroupLimit" in plan


def test_calendar_reports_need_no_sampling_sort(spark, tables):
    for name in ("revenue_by_month", "revenue_by_weekday", "revenue_by_hour"):
        assert "rangepartitioning" not in plan_text(getattr(jobs, name)(spark, tables))


@pytest.mark.parametrize("name", ["kpis", "kpis_by_country", "revenue_by_country_all", "product_revenue_all", "customer_rfm_all"])
def test_aggregations_combine_before_the_shuffle(spark, tables, name):
    plan = plan_text(getattr(jobs, name)(spark, tables))
    tree = plan.split("\n\n")[0]
    if name == "product_revenue_all":
        # Its sales are dealt by product and order first, and combined before the shuffle by product.
        tree = tree[: tree.rfind("Exchange")]
    first_exchange = tree.rfind("Exchange")
    assert first_exchange > 0 and "HashAggregate" in tree[first_exchange:]
    assert "partial_" in plan


def first_shuffle(df) -> str:
    """What the shuffle next to the scan deals rows by, and into how many parts."""
    return re.findall(r"Arguments: hashpartitioning\((.*?)\n", plan_text(df))[0]


def test_orders_of_a_product_are_told_apart_in_small_shares(spark, tables):
    dealt = first_shuffle(jobs.product_revenue_all(spark, tables))
    assert re.match(r"stock_code#\d+, description#\d+, invoice_no#\d+, 8\), REPARTITION_BY_NUM", dealt)


def test_a_popular_product_is_priced_by_many_tasks(spark):
    seen = spark.createDataFrame([], "stock_code string, day date, price decimal(18,4), invoice_no string")
    assert re.match(r"stock_code#\d+, day#\d+, 8\), REPARTITION_BY_NUM", first_shuffle(price_periods(seen)))
