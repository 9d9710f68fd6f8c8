"""A few dirty invoice lines through cleaning, KPIs, reports and display, with values worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest

from tillroll.operators import cleaning, measures, presentation, reports
from tillroll.schema import RAW_SCHEMA, TYPED_COLUMNS

NNBSP = "\u202f"
LEAP, SUNDAY = "2024-02-29 23:59:59", "2024-03-03 10:30:00"

# Made up for the test: order 60 is on three lines, one of them padded, and the last line is repeated.
LINES = [
    ("C58", "P1", "TIN TRAY", -1, "2024-02-29 08:00:00", 2.0, 9, "Italy"),
    ("60", "P1", "TIN TRAY", 5, LEAP, 2.0, 9, "Italy"),
    ("61", "P2", "SOUP BOWL", 2, SUNDAY, 3.335, None, "Italy"),
    ("62", None, "UNNAMED", 1, SUNDAY, 1.0, 9, "Chile"),
    (" 60 ", "P2 ", "SOUP BOWL", 1, LEAP, 3.3, 9, " Italy"),
    ("60", "P3", "PEG", 100, LEAP, 0.01, 9, "Italy"),
    ("64", "P1", "TIN TRAY", 1, SUNDAY, 2.5, 10, "United Kingdom"),
    ("64", "P1", "TIN TRAY", 1, SUNDAY, 2.5, 10, "United Kingdom"),
]


@pytest.fixture(scope="module")
def typed(spark):
    return cleaning.enrich_lines(spark.createDataFrame(LINES, RAW_SCHEMA))


@pytest.fixture(scope="module")
def sales(typed):
    return cleaning.valid_sales(typed)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_cleaning(spark, typed, sales):
    assert typed.columns == TYPED_COLUMNS
    assert [r.line_total for r in sales.collect()] == [D("10"), D("6.67"), D("3.30"), D("1"), D("2.50"), D("2.50")]
    assert [r.invoice_no for r in cleaning.cancelled_lines(typed).collect()] == ["C58"]
    assert [r.reason for r in cleaning.rejected_lines(typed).collect()] == ["cancelled", "no_stock_code"]
    weekdays = cleaning.iso_weekdays(spark.createDataFrame(LINES, RAW_SCHEMA)).collect()
    assert [r.iso_weekday for r in weekdays] == [4, 4, 7, 7, 4, 4, 7, 7]


def test_kpis(typed, sales):
    assert measures.kpis(typed).first().asDict() == {
        "raw_lines": 8,
        "valid_lines": 6,
        "revenue": D("25.97"),
        "orders": 3,
        "customers": 2,
        "products": 3,
        "quantity": 110,
        "countries": 2,
        "avg_order_value": D("8.66"),
        "items_per_order": D("36.67"),
        "cancellation_rate_pct": D("12.50"),
    }
    by_country = {r.country: (r.raw_lines, r.valid_lines, r.revenue) for r in measures.kpis_by_country(typed).collect()}
    assert by_country == {"Italy": (5, 4, D("20.97")), "Chile": (1, 0, D(0)), "United Kingdom": (2, 2, D("5"))}
    by_month = {r.year_month: (r.raw_lines, r.orders, r.avg_order_value) for r in measures.kpis_by_month(typed).collect()}
    assert by_month == {"2024-02": (4, 1, D("14.30")), "2024-03": (4, 2, D("5.84"))}
    counts = measures.line_quality_counts(typed).first()
    assert (counts.raw_lines, counts.cancelled_lines, counts.null_stock_code, counts.null_customers) == (8, 1, 1, 1)
    assert rows(measures.home_market_share(sales)) == [(D("5"), D("25.97"), D("19.25"))]


def test_calendar_reports(typed, sales):
    assert rows(reports.revenue_by_month(sales)) == [("2024-02", D("14.30"), 1, 106), ("2024-03", D("11.67"), 2, 4)]
    assert rows(reports.revenue_by_weekday(sales)) == [("Thursday", D("14.30")), ("Sunday", D("11.67"))]
    assert rows(reports.revenue_by_hour(sales)) == [(10, D("11.67")), (23, D("14.30"))]
    assert reports.latest_sale(sales).first().latest_ts == datetime(2024, 3, 3, 10, 30)
    assert set(rows(reports.country_month_revenue(sales))) == {
        ("Italy", "2024-02", D("14.30"), 1, 106),
        ("Italy", "2024-03", D("6.67"), 1, 2),
        ("United Kingdom", "2024-03", D("5"), 1, 2),
    }
    assert set(rows(reports.weekday_hour_revenue(sales))) == {("Thursday", 23, D("14.30"), 1), ("Sunday", 10, D("11.67"), 2)}
    assert all(r.equal and r.kpi_revenue == D("25.97") for r in reports.report_totals_check(typed, sales).collect())


def test_rankings(sales):
    assert rows(reports.top_products_by_revenue(sales, 2)) == [("P1", "TIN TRAY", D("15")), ("P2", "SOUP BOWL", D("9.97"))]
    assert [r.stock_code for r in reports.top_products_by_quantity(sales).collect()] == ["P3", "P1", "P2"]
    assert rows(reports.top_customers(sales)) == [(9, D("14.30"), 1, 106), (10, D("5"), 1, 2)]
    assert rows(reports.customer_rfm(sales)) == [(9, 3, 1, D("14.30")), (10, 0, 1, D("5"))]
    assert rows(reports.export_markets(sales)) == [("Italy", D("20.97"), 2, 1)]
    assert set(rows(reports.product_revenue_all(sales))) == {
        ("P1", "TIN TRAY", D("15"), 7, 2),
        ("P2", "SOUP BOWL", D("9.97"), 3, 2),
        ("P3", "PEG", D("1"), 100, 1),
    }


def test_dashboard_shapes(typed, sales):
    charts = {}
    for r in presentation.chart_series(sales).orderBy("series", "position").collect():
        charts.setdefault(r.series, []).append((r.label, r.value))
    assert charts["month"] == [("2024-02", 14.3), ("2024-03", 11.67)]
    assert charts["product_revenue"] == [("Tin Tray", 15.0), ("Soup Bowl", 9.97), ("Peg", 1.0)]
    assert charts["export_markets"] == [("Italy", 20.97)]
    cards = presentation.headline_kpis(presentation.kpi_table(measures.kpis(typed))).collect()
    assert [c.text for c in cards] == [f"£{NNBSP}26", "3", "2", f"£{NNBSP}9", "3", "12,5 %"]
    customers = presentation.display_top_customers(reports.top_customers(sales)).collect()
    assert [(r.position, r.customer_id, r.orders) for r in customers] == [(1, "9", "1"), (2, "10", "1")]
    countries = presentation.display_country_table(reports.revenue_by_country(sales)).collect()
    assert [(r.position, r.country, r.customers) for r in countries] == [(1, "Italy", "1"), (2, "United Kingdom", "1")]
