"""Headline KPIs, per-group KPIs, data-quality counts and home-market share.

Every measure is one aggregation over typed lines: sales measures wrap their
input in ``when(valid_sale, ...)`` so that the raw-line counts and the sales
measures come out of a single scan. Spark plans the several exact distinct
counts with an ``Expand`` followed by partial aggregation on
``(group, distinct value)``, so only distinct keys cross the shuffle and a hot
group (the home market holds most lines) is spread over all reducers before
its final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_or_zero, money_sum, rounded_ratio
from tillroll.operators.cleaning import TYPED_LINES_CTE, valid_sale
from tillroll.schema import HOME_COUNTRY

# The eleven KPIs, in report order.
KPI_NAMES = [
    "raw_lines",
    "valid_lines",
    "revenue",
    "orders",
    "customers",
    "products",
    "quantity",
    "countries",
    "avg_order_value",
    "items_per_order",
    "cancellation_rate_pct",
]

# KPIs that are money or ratios, shown with two decimals.
DECIMAL_KPIS = ("revenue", "avg_order_value", "items_per_order", "cancellation_rate_pct")


def _sales_only(c: str) -> Column:
    return F.when(valid_sale(), F.col(c))


def _kpi_aggregates(with_countries: bool) -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(valid_sale()).alias("valid_lines"),
        money_or_zero(F.sum(_sales_only("line_total"))).alias("revenue"),
        F.count_distinct(_sales_only("invoice_no")).alias("orders"),
        F.count_distinct(_sales_only("customer_id")).alias("customers"),
        F.count_distinct(_sales_only("stock_code")).alias("products"),
        F.coalesce(F.sum(_sales_only("quantity")), F.lit(0)).cast("long").alias("quantity"),
    ]
    if with_countries:
        aggs.append(F.count_distinct(_sales_only("country")).alias("countries"))
    aggs.append(F.count_if(F.col("is_cancellation")).alias("_cancelled"))
    return aggs


def with_ratios(agg: DataFrame, keys: list[str], with_countries: bool) -> DataFrame:
    counts = ["raw_lines", "valid_lines", "revenue", "orders", "customers", "products", "quantity"]
    if with_countries:
        counts.append("countries")
    return agg.select(
        *keys,
        *counts,
        rounded_ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        rounded_ratio(F.col("quantity"), F.col("orders")).alias("items_per_order"),
        rounded_ratio(F.col("_cancelled"), F.col("raw_lines"), scale=100).alias("cancellation_rate_pct"),
    )


def kpis(typed: DataFrame) -> DataFrame:
    """The eleven headline measures as one row.

    Raw lines, valid lines, revenue, distinct orders, customers, products,
    units, distinct countries, average order value, units per order and the
    cancellation rate (cancelled lines over all raw lines, in percent). Ratios
    are exact, rounded half-up to 2 places, and 0 when their divisor is 0.
    Empty input gives a row of zeros.
    """
    return with_ratios(typed.agg(*_kpi_aggregates(True)), [], True)


def kpis_by(typed: DataFrame, key: str) -> DataFrame:
    """The KPI set (without the country count) for each value of ``key``.

    A group with no valid sale still has a row, with zero sales measures.
    """
    return with_ratios(typed.groupBy(key).agg(*_kpi_aggregates(False)), [key], False)


def kpis_by_country(typed: DataFrame) -> DataFrame:
    """The KPI set for each trimmed country, null included."""
    return kpis_by(typed, "country")


def kpis_by_month(typed: DataFrame) -> DataFrame:
    """The KPI set for each ``yyyy-MM`` month, with one row for unparseable dates."""
    return kpis_by(typed, "year_month")


def line_quality_counts(typed: DataFrame) -> DataFrame:
    """One row counting each kind of bad or excluded line; a line can count twice."""
    c = F.col
    return typed.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(c("is_cancellation")).alias("cancelled_lines"),
        F.count_if(c("invoice_no").isNull()).alias("null_invoice_no"),
        F.count_if(c("stock_code").isNull()).alias("null_stock_code"),
        F.count_if(c("unit_price") == 0).alias("zero_price"),
        F.count_if(c("invoice_date").isNotNull() & c("invoice_ts").isNull()).alias("bad_dates"),
        F.count_if(c("invoice_date").isNull()).alias("null_dates"),
        F.count_if(c("customer_id").isNull()).alias("null_customers"),
        F.count_if((c("quantity") < 0) & ~F.coalesce(c("is_cancellation"), F.lit(False))).alias(
            "negative_not_cancelled"
        ),
        F.count_if(valid_sale()).alias("valid_lines"),
    )


def home_market_share(sales: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Revenue of the home market, total revenue and the home share in percent."""
    agg = sales.agg(
        money_or_zero(money_sum(F.when(F.col("country") == F.lit(home), F.col("line_total")))).alias(
            "home_revenue"
        ),
        money_or_zero(money_sum("line_total")).alias("total_revenue"),
    )
    return agg.select(
        "home_revenue",
        "total_revenue",
        rounded_ratio(F.col("home_revenue"), F.col("total_revenue"), scale=100).alias("home_share_pct"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). ratio(n, d) is n/d in hundredths, rounded half-up,
# written with integer division as the Spark code does it.
# ---------------------------------------------------------------------------


def ratio_sql(num: str, den: str, scale: int = 1) -> str:
    n = f"CAST({num} * {10_000 * scale} AS HUGEINT)"
    d = f"CAST({den} * 100 AS HUGEINT)"
    return (
        f"CAST(CASE WHEN coalesce({d}, 0) = 0 THEN 0 "
        f"ELSE sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) END AS DECIMAL(38,0)) * 0.01"
    )


def _kpi_select_sql(keys: str, with_countries: bool) -> str:
    valid = (
        "coalesce(NOT is_cancellation AND quantity > 0 AND unit_price > 0 "
        "AND invoice_no IS NOT NULL AND stock_code IS NOT NULL, false)"
    )
    countries = (
        f"CAST(count(DISTINCT CASE WHEN {valid} THEN country END) AS BIGINT) AS countries,"
        if with_countries
        else ""
    )
    return f"""
    agg AS (
      SELECT {keys}
        CAST(count(*) AS BIGINT) AS raw_lines,
        CAST(count(*) FILTER (WHERE {valid}) AS BIGINT) AS valid_lines,
        CAST(coalesce(sum(CASE WHEN {valid} THEN line_total END), 0) AS DECIMAL(38,2)) AS revenue,
        CAST(count(DISTINCT CASE WHEN {valid} THEN invoice_no END) AS BIGINT) AS orders,
        CAST(count(DISTINCT CASE WHEN {valid} THEN customer_id END) AS BIGINT) AS customers,
        CAST(count(DISTINCT CASE WHEN {valid} THEN stock_code END) AS BIGINT) AS products,
        CAST(coalesce(sum(CASE WHEN {valid} THEN quantity END), 0) AS BIGINT) AS quantity,
        {countries}
        CAST(count(*) FILTER (WHERE is_cancellation) AS BIGINT) AS cancelled
      FROM typed_lines
      {"GROUP BY ALL" if keys else ""}
    )
    """


def _kpi_sql(keys: str, with_countries: bool) -> str:
    countries = "countries," if with_countries else ""
    return f"""
    WITH {TYPED_LINES_CTE}, {_kpi_select_sql(keys, with_countries)}
    SELECT {keys} raw_lines, valid_lines, revenue, orders, customers, products, quantity, {countries}
      CAST({ratio_sql("revenue", "orders")} AS DECIMAL(38,2)) AS avg_order_value,
      CAST({ratio_sql("quantity", "orders")} AS DECIMAL(38,2)) AS items_per_order,
      CAST({ratio_sql("cancelled", "raw_lines", 100)} AS DECIMAL(38,2)) AS cancellation_rate_pct
    FROM agg
    """


KPIS_SQL = _kpi_sql("", True)
KPIS_BY_COUNTRY_SQL = _kpi_sql("country,", False)
KPIS_BY_MONTH_SQL = _kpi_sql("year_month,", False)

LINE_QUALITY_COUNTS_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT
  CAST(count(*) AS BIGINT) AS raw_lines,
  CAST(count(*) FILTER (WHERE is_cancellation) AS BIGINT) AS cancelled_lines,
  CAST(count(*) FILTER (WHERE invoice_no IS NULL) AS BIGINT) AS null_invoice_no,
  CAST(count(*) FILTER (WHERE stock_code IS NULL) AS BIGINT) AS null_stock_code,
  CAST(count(*) FILTER (WHERE unit_price = 0) AS BIGINT) AS zero_price,
  CAST(count(*) FILTER (WHERE invoice_date IS NOT NULL AND invoice_ts IS NULL) AS BIGINT) AS bad_dates,
  CAST(count(*) FILTER (WHERE invoice_date IS NULL) AS BIGINT) AS null_dates,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customers,
  CAST(count(*) FILTER (WHERE quantity < 0 AND NOT coalesce(is_cancellation, false)) AS BIGINT)
    AS negative_not_cancelled,
  CAST((SELECT count(*) FROM sales) AS BIGINT) AS valid_lines
FROM typed_lines
"""

HOME_MARKET_SHARE_SQL = f"""
WITH {TYPED_LINES_CTE},
shares AS (
  SELECT CAST(coalesce(sum(line_total) FILTER (WHERE country = 'United Kingdom'), 0) AS DECIMAL(38,2))
           AS home_revenue,
         CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,2)) AS total_revenue
  FROM sales
)
SELECT home_revenue, total_revenue,
       CAST({ratio_sql("home_revenue", "total_revenue", 100)} AS DECIMAL(38,2)) AS home_share_pct
FROM shares
"""
