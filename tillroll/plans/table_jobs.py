"""Jobs over a folder of Parquet tables, one per result.

Each job takes a session and a folder holding ``<table>.parquet`` files
(``invoice_lines``, ``sheet_rows``, ...) and returns a lazy DataFrame. Jobs
that must save files first (reports, landed lines) write under a fresh folder
in the session's shared checkpoint folder and return what they saved, read
back.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    behaviour,
    cleaning,
    forecast,
    measures,
    presentation,
    recommendations,
    reports,
    returns,
    segments,
)
from tillroll.plans import imports, product_names, refresh
from tillroll.plans import price_history as prices
from tillroll.plans.batch_run import run_reports, staged_typed_lines
from tillroll.plans.dashboard import save_dashboard
from tillroll.schema import HOME_COUNTRY, RAW_SCHEMA
from tillroll.sources.csv_lines import land_lines as land_sheet_rows
from tillroll.sources.report_files import read_report as load_report
from tillroll.sources.report_files import read_report_text
from tillroll.sources.report_files import write_report as save_report
from tillroll.sources.workspace import fresh_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, by name."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice lines, read with the fixed eight-column schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/invoice_lines.parquet")


def typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line typed (see ``cleaning.enrich_lines``)."""
    return cleaning.enrich_lines(raw_lines(spark, tables_dir))


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid sales among the typed lines."""
    return cleaning.valid_sales(typed_lines(spark, tables_dir))


# --- line typing ------------------------------------------------------------


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four text columns trimmed of surrounding spaces, one row per raw line."""
    return cleaning.trim_text(raw_lines(spark, tables_dir))


def parse_invoice_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw date text with its UTC timestamp, null when it does not parse."""
    return cleaning.parse_invoice_timestamp(raw_lines(spark, tables_dir))


def flag_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trimmed invoice number with its cancellation flag."""
    return cleaning.flag_cancellations(raw_lines(spark, tables_dir))


def line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's quantity, unit price and exact total in pennies."""
    return cleaning.line_totals(raw_lines(spark, tables_dir))


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's invoice time with year, month, year-month, weekday name and hour."""
    return cleaning.calendar_buckets(raw_lines(spark, tables_dir))


def iso_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's invoice time with its weekday number, Monday 1."""
    return cleaning.iso_weekdays(raw_lines(spark, tables_dir))


def enrich_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line typed: 16 columns, nothing dropped."""
    return typed_lines(spark, tables_dir)


def valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed lines that are genuine sales."""
    return sales(spark, tables_dir)


def cancelled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed lines that are cancellations."""
    return cleaning.cancelled_lines(typed_lines(spark, tables_dir))


def identified_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid sales that name a customer."""
    return cleaning.identified_sales(sales(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed lines that are not sales, each with the first rule it fails."""
    return cleaning.rejected_lines(typed_lines(spark, tables_dir))


# --- measures ---------------------------------------------------------------


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven headline measures as one row."""
    return measures.kpis(typed_lines(spark, tables_dir))


def kpis_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI set per trimmed country."""
    return measures.kpis_by_country(typed_lines(spark, tables_dir))


def kpis_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI set per calendar month."""
    return measures.kpis_by_month(typed_lines(spark, tables_dir))


def line_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts of bad or excluded lines."""
    return measures.line_quality_counts(typed_lines(spark, tables_dir))


def home_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-market revenue, total revenue and the home share."""
    return measures.home_market_share(sales(spark, tables_dir), HOME_COUNTRY)


# --- reports ----------------------------------------------------------------


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and units per month, oldest first."""
    return reports.revenue_by_month(sales(spark, tables_dir))


def revenue_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per weekday, Monday first."""
    return reports.revenue_by_weekday(sales(spark, tables_dir))


def revenue_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per hour of the day."""
    return reports.revenue_by_hour(sales(spark, tables_dir))


def weekday_hour_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per weekday and hour."""
    return reports.weekday_hour_revenue(sales(spark, tables_dir))


def country_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and units per country and month."""
    return reports.country_month_revenue(sales(spark, tables_dir))


def latest_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest invoice time among valid sales."""
    return reports.latest_sale(sales(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most revenue."""
    return reports.top_products_by_revenue(sales(spark, tables_dir))


def top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the most units sold."""
    return reports.top_products_by_quantity(sales(spark, tables_dir))


def product_revenue_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and orders for every product."""
    return reports.product_revenue_all(sales(spark, tables_dir))


def split_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes sold under several descriptions."""
    return reports.split_product_codes(sales(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten known customers with the most revenue."""
    return reports.top_customers(sales(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of the ten biggest spenders."""
    return reports.customer_rfm(sales(spark, tables_dir))


def customer_rfm_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every known customer."""
    return reports.customer_rfm_all(sales(spark, tables_dir))


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with the most revenue."""
    return reports.revenue_by_country(sales(spark, tables_dir))


def revenue_by_country_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and customers for every country."""
    return reports.revenue_by_country_all(sales(spark, tables_dir))


def export_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country top ten without the home market."""
    return reports.export_markets(sales(spark, tables_dir))


def approx_orders_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country revenue and units with estimated orders."""
    return reports.approx_orders_by_country(sales(spark, tables_dir))


def order_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per order-value band."""
    return reports.order_value_bands(sales(spark, tables_dir))


def new_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, new and returning known customers per month."""
    return reports.new_customers_by_month(sales(spark, tables_dir))


def cancellations_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled lines, units and value per stock code."""
    return reports.cancellations_by_product(typed_lines(spark, tables_dir))


def product_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and revenue of every stock code."""
    return behaviour.product_rfm(sales(spark, tables_dir))


def order_intervals_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regularly each known customer orders."""
    return behaviour.order_intervals_by_customer(sales(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning customers and their revenue by month of the first purchase."""
    return behaviour.cohort_retention(sales(spark, tables_dir))


def trace_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled lines with the purchases that came before them."""
    return behaviour.trace_cancellations(typed_lines(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that are often on the same order."""
    return behaviour.bought_together(sales(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known customers in segments of similar recency, frequency and spend."""
    path = fresh_dir(spark, "customers")
    reports.customer_rfm_all(sales(spark, tables_dir)).write.parquet(path)
    return segments.customer_segments(spark.read.parquet(path))


def merge_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name that the product of every stock code and description should have."""
    return product_names.merge_product_names(sales(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected revenue per product for the coming weeks, and the same for past weeks as a test."""
    path = fresh_dir(spark, "weeks")
    forecast.weekly_revenue(sales(spark, tables_dir)).write.parquet(path)
    return forecast.revenue_forecast(spark.read.parquet(path))


def customer_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products that each known customer is likely to buy next, and a test on the latest purchases."""
    path = fresh_dir(spark, "purchases")
    recommendations.purchase_days(sales(spark, tables_dir)).write.parquet(path)
    return recommendations.customer_recommendations(spark.read.parquet(path))


def load_landed_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Status of every landed file after its lines were added to the stored table."""
    folder = _folder(spark, output_dir, "loaded")
    return imports.load_landed_files(read_table(spark, tables_dir, "line_drops"), folder)


def net_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid sale with the units that cancellations gave back, and the amount left."""
    return returns.net_sales(cleaning.enrich_lines(raw_lines(spark, tables_dir)))


def _stored_then_landed(spark: SparkSession, tables_dir: str, folder: str) -> Iterator[DataFrame]:
    """Typed lines with their source: those of the batch table, then those of the landed files that were loaded."""
    yield cleaning.enrich_lines(raw_lines(spark, tables_dir)).withColumn("source", F.lit("stored lines"))
    imports.load_landed_files(read_table(spark, tables_dir, "line_drops"), folder)
    yield spark.read.parquet(f"{folder}/lines").withColumnRenamed("drop_file", "source")


def refresh_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """All fields of the saved reports, after the stored lines and then the landed files were counted."""
    folder = _folder(spark, output_dir, "refreshed")
    for lines in _stored_then_landed(spark, tables_dir, f"{folder}/landed"):
        refresh.refresh_reports(lines, f"{folder}/sums", f"{folder}/reports")
    return refresh.report_fields(spark, f"{folder}/reports")


def price_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Periods at one price of every product, after the stored lines and then the landed files were added."""
    folder = _folder(spark, output_dir, "prices")
    for lines in _stored_then_landed(spark, tables_dir, f"{folder}/landed"):
        prices.update_prices(lines, folder)
    return prices.read_periods(spark, folder)


def import_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of source files that were not imported, with the reason."""
    return imports.import_source_files(read_table(spark, tables_dir, "csv_text"), fresh_dir(spark, "imported"))


def report_totals_check(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whether each revenue breakdown adds up to the revenue KPI.

    The check re-runs the four breakdowns and the KPI, so the lines are
    typed once into a staged table first (see ``staged_typed_lines``); the
    four-row result is saved (to ``output_dir`` or a fresh folder) before the
    staged table is removed.
    """
    path = f"{_folder(spark, output_dir, 'checks')}/report_totals_check"
    with staged_typed_lines(spark, raw_lines(spark, tables_dir)) as (typed, sales_lines):
        check = reports.report_totals_check(typed, sales_lines)
        check.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- presentation -----------------------------------------------------------


def product_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short display labels for the product descriptions."""
    return presentation.product_labels(sales(spark, tables_dir))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's six chart series."""
    return presentation.chart_series(sales(spark, tables_dir))


def display_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-customers table as display text."""
    return presentation.display_top_customers(reports.top_customers(sales(spark, tables_dir)))


def display_customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The RFM table as display text."""
    return presentation.display_customer_rfm(reports.customer_rfm(sales(spark, tables_dir)))


def display_country_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country table as display text."""
    return presentation.display_country_table(reports.revenue_by_country(sales(spark, tables_dir)))


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six headline KPI cards as display text."""
    return presentation.headline_kpis(presentation.kpi_table(measures.kpis(typed_lines(spark, tables_dir))))


# --- saved outputs ----------------------------------------------------------


def _folder(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    return output_dir.rstrip("/") if output_dir else fresh_dir(spark, purpose)


def write_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the monthly revenue report and return its saved lines as text.

    ``output_dir`` defaults to a fresh folder under the shared checkpoint folder.
    """
    folder = _folder(spark, output_dir, "reports")
    path = save_report(reports.revenue_by_month(sales(spark, tables_dir)), folder, "revenue_by_month")
    return read_report_text(spark, path, ["year_month", "revenue", "orders", "quantity"])


def kpi_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the KPI table and return it read back, with its position as an integer."""
    folder = _folder(spark, output_dir, "reports")
    table = presentation.kpi_table(measures.kpis(typed_lines(spark, tables_dir)))
    path = save_report(table, folder, "kpi_table")
    saved = read_report_text(spark, path, ["position", "metric", "value"])
    return saved.select(F.col("position").cast("int").alias("position"), "metric", "value")


def read_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the country report, then read it back with numbers as double."""
    folder = _folder(spark, output_dir, "reports")
    path = save_report(reports.revenue_by_country(sales(spark, tables_dir)), folder, "revenue_by_country")
    return load_report(
        spark, path, ["country", "revenue", "orders", "customers"], numeric=["revenue", "orders", "customers"]
    )


def report_batch_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the batch reports over the raw lines; rows saved per output."""
    return run_reports(spark, raw_lines(spark, tables_dir), _folder(spark, output_dir, "reports"))


def dashboard_build(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the batch reports, then build and save the dashboard panels from them.

    With ``output_dir`` the reports go to ``output_dir/reports`` and the panels
    to ``output_dir/dashboard``.
    """
    base = output_dir.rstrip("/") if output_dir else None
    reports_dir = f"{base}/reports" if base else fresh_dir(spark, "reports")
    dashboard_dir = f"{base}/dashboard" if base else fresh_dir(spark, "dashboard")
    run_reports(spark, raw_lines(spark, tables_dir), reports_dir).collect()
    return save_dashboard(spark, reports_dir, dashboard_dir)


def land_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land the spreadsheet rows as headed CSV and read them back."""
    folder = _folder(spark, output_dir, "landed")
    return land_sheet_rows(spark, read_table(spark, tables_dir, "sheet_rows"), folder)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the saved outputs read back, over invoice_lines.
# ---------------------------------------------------------------------------

WRITE_REPORT_SQL = f"""
SELECT CAST(year_month AS VARCHAR) AS year_month, CAST(revenue AS VARCHAR) AS revenue,
       CAST(orders AS VARCHAR) AS orders, CAST(quantity AS VARCHAR) AS quantity
FROM ({reports.REVENUE_BY_MONTH_SQL}) AS r
"""

READ_REPORT_SQL = f"""
SELECT country, coalesce(CAST(revenue AS DOUBLE), 0.0) AS revenue,
       coalesce(CAST(orders AS DOUBLE), 0.0) AS orders, coalesce(CAST(customers AS DOUBLE), 0.0) AS customers
FROM ({reports.REVENUE_BY_COUNTRY_SQL}) AS r
"""
