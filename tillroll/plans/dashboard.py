"""The dashboard build: chart series, display tables and KPI cards from saved reports.

It reads the outputs of a batch report run (``run_reports``) back from their
CSV files, so the dashboard can be rebuilt without touching the raw lines.
Missing reports give empty panels and unreadable numbers count as 0, as a
front end expects. Saved reports are bounded (calendar groups, top-n rows),
and each panel is saved as its own CSV next to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.presentation import (
    display_country_table,
    display_customer_rfm,
    display_top_customers,
    headline_kpis,
    series_from_reports,
)
from tillroll.plans.batch_run import REPORT_COLUMNS, save_all
from tillroll.schema import HOME_COUNTRY
from tillroll.sources.report_files import read_report, read_report_text

# Panels of the dashboard, in page order.
PANEL_NAMES = [
    "headline_kpis",
    "chart_series",
    "display_top_customers",
    "display_customer_rfm",
    "display_country_table",
]

# Measures read as numbers (bad or empty text gives 0.0) for the charts.
_CHART_MEASURES = ("revenue", "quantity_sold")


def _saved(spark: SparkSession, reports_dir: str, name: str, numeric=()) -> DataFrame:
    return read_report(spark, f"{reports_dir}/{name}", REPORT_COLUMNS[name], numeric)


def build_dashboard(spark: SparkSession, reports_dir: str, home: str = HOME_COUNTRY) -> dict[str, DataFrame]:
    """The dashboard panels, keyed by name, from the reports saved in ``reports_dir``."""

    def chart(name: str) -> DataFrame:
        return _saved(spark, reports_dir, name, [c for c in REPORT_COLUMNS[name] if c in _CHART_MEASURES])

    countries = chart("revenue_by_country")
    markets = countries.filter(~F.col("country").eqNullSafe(F.lit(home)))
    series = series_from_reports(
        chart("revenue_by_month"),
        chart("revenue_by_weekday"),
        chart("revenue_by_hour"),
        chart("top_products_by_revenue"),
        chart("top_products_by_quantity"),
        markets,
        file_order=True,
    )

    def table(name: str) -> DataFrame:
        return read_report_text(spark, f"{reports_dir}/{name}", REPORT_COLUMNS[name])

    return {
        "headline_kpis": headline_kpis(table("kpi_table")),
        "chart_series": series,
        "display_top_customers": display_top_customers(table("top_customers"), file_order=True),
        "display_customer_rfm": display_customer_rfm(table("customer_rfm"), file_order=True),
        "display_country_table": display_country_table(table("revenue_by_country"), file_order=True),
    }


def save_dashboard(spark: SparkSession, reports_dir: str, output_dir: str, home: str = HOME_COUNTRY) -> DataFrame:
    """Build the dashboard panels, save each as CSV and return ``(panel, rows)``."""
    panels = build_dashboard(spark, reports_dir, home)
    save_all(panels, output_dir)
    counts = []
    for name in PANEL_NAMES:
        saved = read_report_text(spark, f"{output_dir.rstrip('/')}/{name}", ["first"])
        counts.append(saved.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("panel"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
