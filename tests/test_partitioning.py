"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from table_checks import table_set
from tillroll.operators import cleaning, measures, presentation, reports
from tillroll.schema import RAW_SCHEMA

OPERATORS = {
    "kpis": lambda typed, sales: measures.kpis(typed),
    "kpis_by_country": lambda typed, sales: measures.kpis_by_country(typed),
    "revenue_by_month": lambda typed, sales: reports.revenue_by_month(sales),
    "top_products_by_quantity": lambda typed, sales: reports.top_products_by_quantity(sales),
    "customer_rfm": lambda typed, sales: reports.customer_rfm(sales),
    "revenue_by_country": lambda typed, sales: reports.revenue_by_country(sales),
    "order_value_bands": lambda typed, sales: reports.order_value_bands(sales),
    "chart_series": lambda typed, sales: presentation.chart_series(sales),
}

# Results whose row order is not part of the result.
UNORDERED = {"kpis_by_country", "chart_series"}


@pytest.fixture(scope="module")
def raw(spark):
    return spark.read.schema(RAW_SCHEMA).parquet(f"{table_set('odd')}/invoice_lines.parquet")


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_same_rows_on_any_partitioning(raw, name):
    results = []
    for parts in (1, 7):
        typed = cleaning.enrich_lines(raw.repartition(parts))
        results.append(OPERATORS[name](typed, cleaning.valid_sales(typed)).collect())
    if name in UNORDERED:
        results = [sorted(r, key=str) for r in results]
    assert results[0] == results[1]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_estimated_orders_stay_close_to_the_exact_count(spark, name):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{table_set(name)}/invoice_lines.parquet")
    sales = cleaning.valid_sales(cleaning.enrich_lines(raw))
    exact = {r.country: (r.revenue, r.orders) for r in reports.revenue_by_country_all(sales).collect()}
    estimated = {r.country: r for r in reports.approx_orders_by_country(sales).collect()}
    assert set(exact) == set(estimated)
    for country, (revenue, orders) in exact.items():
        assert estimated[country].revenue == revenue
        assert abs(estimated[country].orders - orders) <= 0.15 * orders
