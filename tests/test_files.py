"""CSV line files, landed spreadsheet rows and saved reports, on files the tests write."""

from __future__ import annotations

import csv
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import table_set
from tillroll.operators import cleaning, measures, presentation, reports
from tillroll.plans.batch_run import REPORT_NAMES, run_reports, staged_typed_lines
from tillroll.plans.dashboard import PANEL_NAMES, build_dashboard, save_dashboard
from tillroll.schema import RAW_SCHEMA
from tillroll.sources.report_files import read_report, read_report_text, write_report

D = Decimal


def write_text(path, lines):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def test_write_report_keeps_order_scale_and_overwrites(spark, tmp_path):
    df = spark.createDataFrame(
        [(None, D("3.70"), 2, 14), ("2023-06", D("1234.50"), 10, 3)],
        "year_month string, revenue decimal(38,2), orders long, quantity long",
    )
    folder = str(tmp_path / "reports")
    path = write_report(df, folder, "revenue_by_month")
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert list(csv.reader(fh)) == [
            ["year_month", "revenue", "orders", "quantity"],
            ["", "3.70", "2", "14"],
            ["2023-06", "1234.50", "10", "3"],
        ]
    write_report(df.limit(0), folder, "revenue_by_month")
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.read().strip() == "year_month,revenue,orders,quantity"


def test_read_report_tolerates_missing_files_and_bad_numbers(spark, tmp_path):
    folder = tmp_path / "r"
    folder.mkdir()
    write_text(folder / "part-0.csv", ["country,revenue,orders,customers", "France,3.70,,x", ",1e3,2,3"])
    got = read_report(spark, str(folder), ["country", "revenue", "orders", "customers"], ["revenue", "orders", "customers"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("France", 3.7, 0.0, 0.0), (None, 1000.0, 2.0, 3.0)], key=str
    )
    missing = read_report(spark, str(tmp_path / "nothing"), ["country", "revenue"], ["revenue"])
    assert missing.collect() == [] and missing.columns == ["country", "revenue"]


def test_batch_run_and_dashboard(spark, tmp_path):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{table_set('odd')}/invoice_lines.parquet")
    out = str(tmp_path / "reports")
    counts = {r.report: r.rows for r in run_reports(spark, raw, out, top=10).collect()}
    assert list(counts) == REPORT_NAMES
    typed = cleaning.enrich_lines(raw)
    sales = cleaning.valid_sales(typed)
    assert counts["kpi_table"] == 11
    assert counts["revenue_by_month"] == reports.revenue_by_month(sales).count()
    assert counts["revenue_by_hour"] == reports.revenue_by_hour(sales).count()
    assert counts["top_customers"] == 10
    saved_months = read_report_text(spark, f"{out}/revenue_by_month", ["year_month", "revenue", "orders", "quantity"])
    expected = reports.revenue_by_month(sales).select(*(F.col(c).cast("string") for c in ["year_month", "revenue", "orders", "quantity"]))
    assert saved_months.collect() == expected.collect()

    panels = build_dashboard(spark, out)
    direct_series = presentation.chart_series(sales).collect()
    assert sorted(panels["chart_series"].collect()) == sorted(direct_series)
    direct_cards = presentation.headline_kpis(presentation.kpi_table(measures.kpis(typed))).collect()
    assert panels["headline_kpis"].collect() == direct_cards
    assert panels["display_customer_rfm"].collect() == presentation.display_customer_rfm(
        reports.customer_rfm(sales)
    ).collect()
    assert panels["display_country_table"].collect() == presentation.display_country_table(
        reports.revenue_by_country(sales)
    ).collect()
    summary = {r.panel: r.rows for r in save_dashboard(spark, out, str(tmp_path / "dash")).collect()}
    assert list(summary) == PANEL_NAMES
    assert summary["headline_kpis"] == 6


def test_dashboard_from_missing_reports_is_empty(spark, tmp_path):
    panels = build_dashboard(spark, str(tmp_path / "none"))
    assert all(df.count() == 0 for df in panels.values())


def test_saving_jobs_write_where_asked(spark, tmp_path):
    from tillroll.plans import table_jobs

    tables = table_set("sf0.001")
    rows = table_jobs.write_report(spark, tables, str(tmp_path / "out")).count()
    assert rows > 0 and os.path.isdir(tmp_path / "out" / "revenue_by_month")
    summary = {r.panel: r.rows for r in table_jobs.dashboard_build(spark, tables, str(tmp_path / "dash")).collect()}
    assert summary["headline_kpis"] == 6
    assert os.path.isdir(tmp_path / "dash" / "reports" / "kpi_table")
    assert os.path.isdir(tmp_path / "dash" / "dashboard" / "chart_series")


def test_a_run_reads_the_source_once_and_leaves_no_stage(spark, tmp_path):
    from tillroll.sources.workspace import shared_root

    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{table_set('odd')}/invoice_lines.parquet")
    root = shared_root(spark).removeprefix("file:")
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    run_reports(spark, raw.mapInArrow(counted, RAW_SCHEMA), str(tmp_path / "out")).collect()
    assert reads.value == raw.count()
    assert not [d for d in os.listdir(root) if d.startswith("typed-lines-")]


def test_lines_are_staged_without_sorting_sales_from_the_rest(spark):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{table_set('odd')}/invoice_lines.parquet")
    with staged_typed_lines(spark, raw.repartition(3)) as (typed, sales):
        assert len(typed.inputFiles()) == 3
        assert typed.count() == raw.count()
        assert sales.count() == cleaning.valid_sales(cleaning.enrich_lines(raw)).count()
