"""Revenue breakdowns, rankings, customer RFM and consistency checks over valid sales.

"Revenue" is always the exact ``decimal`` sum of line totals and "orders" the
exact count of distinct trimmed invoice numbers. Nearly every aggregation is a plain
``groupBy``: Spark runs a partial aggregate before the shuffle, so a hot key
(one product is on a tenth of all lines, the home market on most) sends one
partial row per map task instead of its lines.

Rankings are ``orderBy(...).limit(n)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own top n and one task merges
them, with no full sort. Ties are broken by ascending keys with nulls last, so
a ranking is the same on any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.counting import approx_distinct
from tillroll.functions.lines import iso_weekday_of_name, utc_sale_date
from tillroll.functions.money import money_or_zero, money_sum, rounded_ratio
from tillroll.functions.slices import in_slices
from tillroll.operators.cleaning import TYPED_LINES_CTE, valid_sale
from tillroll.operators.measures import ratio_sql, kpis
from tillroll.schema import HOME_COUNTRY

DEFAULT_TOP = 10


def _revenue() -> Column:
    return money_sum("line_total").alias("revenue")


def _orders(name: str = "orders") -> Column:
    return F.count_distinct("invoice_no").alias(name)


def _units(name: str = "quantity") -> Column:
    return F.sum("quantity").cast("long").alias(name)


def sort_small(df: DataFrame, *order: Column) -> DataFrame:
    """Sort a small, bounded result (a few dozen calendar groups) in one partition.

    A global ``orderBy`` range-partitions its input and pays a sampling pass for
    the range bounds; a result this small is cheaper gathered into a single
    partition and sorted there. Only for results whose size does not grow with
    the data.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def top_n(df: DataFrame, measure: str, keys: Sequence[str], n: int | None) -> DataFrame:
    """The first ``n`` rows by ``measure`` descending, ties by ``keys`` ascending, nulls last.

    ``n=None`` sorts without a cut.
    """
    ordered = df.orderBy(F.desc_nulls_last(measure), *(F.asc_nulls_last(k) for k in keys))
    return ordered if n is None else ordered.limit(n)


# --- calendar breakdowns ---------------------------------------------------


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Revenue, orders and units per ``yyyy-MM``; null (bad date) first, then ascending."""
    by_month = sales.groupBy("year_month").agg(_revenue(), _orders(), _units())
    return sort_small(by_month, F.asc_nulls_first("year_month"))


def revenue_by_weekday(sales: DataFrame) -> DataFrame:
    """Revenue per weekday name, Monday first; sales without a time form a first, null row."""
    by_day = sales.groupBy("day_of_week").agg(_revenue())
    return sort_small(by_day, iso_weekday_of_name("day_of_week").asc_nulls_first())


def revenue_by_hour(sales: DataFrame) -> DataFrame:
    """Revenue per UTC hour of the day; null (no time) first, then 0 to 23."""
    return sort_small(sales.groupBy("hour").agg(_revenue()), F.asc_nulls_first("hour"))


def weekday_hour_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and orders per (weekday, hour) pair present in the sales."""
    return sales.groupBy("day_of_week", "hour").agg(_revenue(), _orders())


def country_month_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, orders and units per (country, month) pair present in the sales."""
    return sales.groupBy("country", "year_month").agg(_revenue(), _orders(), _units())


def latest_sale(sales: DataFrame) -> DataFrame:
    """One row: the latest invoice time over all valid sales, anonymous ones included."""
    return sales.agg(F.max("invoice_ts").alias("latest_ts"))


# --- products ---------------------------------------------------------------


def product_revenue_all(sales: DataFrame) -> DataFrame:
    """Revenue, units and orders for every (stock code, description) pair.

    An order seldom has a product twice, so there are about as many orders to tell
    apart as sales. They are dealt to the tasks by product and order first.
    """
    return in_slices(sales, "stock_code", "description", "invoice_no").groupBy("stock_code", "description").agg(
        _revenue(), _units("quantity_sold"), _orders()
    )


def top_products_by_revenue(sales: DataFrame, n: int | None = DEFAULT_TOP) -> DataFrame:
    """The ``n`` (code, description) pairs with the highest revenue."""
    agg = sales.groupBy("stock_code", "description").agg(_revenue())
    return top_n(agg, "revenue", ["stock_code", "description"], n)


def top_products_by_quantity(sales: DataFrame, n: int | None = DEFAULT_TOP) -> DataFrame:
    """The ``n`` (code, description) pairs with the most units sold."""
    agg = sales.groupBy("stock_code", "description").agg(_units("quantity_sold"))
    return top_n(agg, "quantity_sold", ["stock_code", "description"], n)


def split_product_codes(sales: DataFrame) -> DataFrame:
    """Stock codes sold under two or more distinct non-null descriptions.

    Such a code appears as several products in the rankings. ``lines`` counts
    all its valid sales rows.
    """
    return (
        sales.groupBy("stock_code")
        .agg(
            F.count_distinct("description").alias("descriptions"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter(F.col("descriptions") >= 2)
    )


# --- customers --------------------------------------------------------------


def top_customers(sales: DataFrame, n: int | None = DEFAULT_TOP) -> DataFrame:
    """The ``n`` known customers with the highest revenue, with orders and units."""
    agg = (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_revenue(), _orders(), _units())
    )
    return top_n(agg, "revenue", ["customer_id"], n)


def customer_rfm_all(sales: DataFrame) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value for every known customer.

    The recency anchor is the latest sale date over all valid sales, anonymous
    ones included. It enters as a scalar subquery: a global maximum, which
    each task reduces to one row before a single-row merge, so nothing is
    collected to the driver and no per-buyer shuffle is needed for it.
    """
    anchor = sales.agg(F.max(utc_sale_date("invoice_ts"))).scalar()
    per_buyer = (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(utc_sale_date("invoice_ts")).alias("last_date"),
            _orders("frequency"),
            money_sum("line_total").alias("monetary"),
        )
    )
    return per_buyer.select(
        "customer_id",
        F.datediff(anchor, F.col("last_date")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_rfm(sales: DataFrame, n: int | None = DEFAULT_TOP) -> DataFrame:
    """RFM for the ``n`` known customers with the highest monetary value."""
    return top_n(customer_rfm_all(sales), "monetary", ["customer_id"], n)


# --- countries --------------------------------------------------------------


def revenue_by_country_all(sales: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers for every trimmed country, null included."""
    return sales.groupBy("country").agg(
        _revenue(), _orders(), F.count_distinct("customer_id").alias("customers")
    )


def revenue_by_country(sales: DataFrame, n: int | None = DEFAULT_TOP) -> DataFrame:
    """The ``n`` countries with the highest revenue."""
    return top_n(revenue_by_country_all(sales), "revenue", ["country"], n)


def export_markets(sales: DataFrame, n: int | None = DEFAULT_TOP, home: str = HOME_COUNTRY) -> DataFrame:
    """The country ranking cut at ``n``, then without the home market.

    The cut comes first, so ``n - 1`` rows remain when the home market ranks.
    A null country is kept.
    """
    return revenue_by_country(sales, n).filter(~F.col("country").eqNullSafe(F.lit(home)))


def approx_orders_by_country(sales: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Per-country revenue and units with a sketch estimate of orders.

    This is the batch form of the streaming country totals: exact distinct
    counts cannot be kept as streaming state, the fixed-size sketch can (see
    ``functions.counting``).
    """
    return sales.groupBy("country").agg(
        _revenue(),
        approx_distinct("invoice_no", rsd).alias("orders"),
        _units(),
    )


# --- orders, customers and cancellations -----------------------------------

# Lower bounds (pounds) of the order-value bands; each band runs to the next bound.
ORDER_VALUE_BOUNDS = [0, 10, 100, 1000]


def order_value_bands(sales: DataFrame, bounds: Sequence[int] = tuple(ORDER_VALUE_BOUNDS)) -> DataFrame:
    """Orders and revenue per order-value band, lowest band first.

    An order is a trimmed invoice number of the valid sales and its value the
    sum of its line totals. Band ``[lower, upper)``; the last band has no upper
    bound. An order with no computable value (every line total null) forms a
    band of its own with null bounds, listed first, so every order counts
    once. Two aggregations: per invoice (partial aggregation before the
    shuffle, so even a huge invoice sends one row per task), then per band
    over the per-invoice rows.
    """
    per_order = sales.groupBy("invoice_no").agg(money_sum("line_total").alias("order_value"))
    lower = F.lit(None).cast("int")
    for b in bounds:
        lower = F.when(F.col("order_value") >= F.lit(b), F.lit(b)).otherwise(lower)
    upper = F.lit(None).cast("int")
    for a, b in reversed(list(zip(bounds, bounds[1:]))):
        upper = F.when(F.col("lower") == F.lit(a), F.lit(b)).otherwise(upper)
    banded = per_order.withColumn("lower", lower.cast("int"))
    by_band = banded.groupBy("lower").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("order_value").alias("revenue"),
    )
    return sort_small(
        by_band.select(F.col("lower").alias("lower_bound"), upper.alias("upper_bound"), "orders", "revenue"),
        F.asc_nulls_first("lower_bound"),
    )


def new_customers_by_month(sales: DataFrame) -> DataFrame:
    """Per month: active known customers, those buying for the first time, and the rest.

    Only valid sales with a customer and a parsed time count. A customer's
    first month is the earliest month of its sales. Both aggregations shuffle
    by customer (first month) or by (month, customer) for the distinct count,
    and partial aggregation keeps a customer with many lines to one row per task.
    """
    dated = sales.filter(F.col("customer_id").isNotNull() & F.col("year_month").isNotNull())
    firsts = (
        dated.groupBy("customer_id")
        .agg(F.min("year_month").alias("year_month"))
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    active = dated.groupBy("year_month").agg(F.count_distinct("customer_id").alias("active_customers"))
    joined = active.join(firsts, "year_month", "left")
    new = F.coalesce(F.col("new_customers"), F.lit(0)).cast("long")
    return sort_small(
        joined.select(
            "year_month",
            "active_customers",
            new.alias("new_customers"),
            (F.col("active_customers") - new).alias("returning_customers"),
        ),
        F.asc("year_month"),
    )


def cancellations_by_product(typed: DataFrame) -> DataFrame:
    """Cancelled lines, units and value per trimmed stock code, next to the units sold.

    One aggregation over typed lines: cancellation measures come from lines
    flagged as cancelled (units and value are negated, so a usual cancellation
    counts positive), sold units from valid sales. Only codes with at least one
    cancellation are returned. ``cancelled_unit_pct`` is 100 x cancelled units
    / sold units, half-up to 2 places, 0 when nothing was sold.
    """
    cancelled = F.coalesce(F.col("is_cancellation"), F.lit(False))
    agg = typed.groupBy("stock_code").agg(
        F.count_if(cancelled).alias("cancelled_lines"),
        F.coalesce(F.sum(F.when(cancelled, -F.col("quantity"))), F.lit(0)).cast("long").alias("cancelled_units"),
        money_or_zero(F.sum(F.when(cancelled, -F.col("line_total")))).alias("cancelled_value"),
        F.coalesce(F.sum(F.when(valid_sale(), F.col("quantity"))), F.lit(0)).cast("long").alias("sold_units"),
    )
    return agg.filter(F.col("cancelled_lines") > 0).select(
        "stock_code",
        "cancelled_lines",
        "cancelled_units",
        "cancelled_value",
        "sold_units",
        rounded_ratio(F.col("cancelled_units"), F.col("sold_units"), scale=100).alias("cancelled_unit_pct"),
    )


# --- consistency ------------------------------------------------------------


def report_totals_check(typed: DataFrame, sales: DataFrame) -> DataFrame:
    """Check that each revenue breakdown adds up to the revenue KPI.

    One row per breakdown with the sum of its revenue column, the KPI revenue
    and whether they are equal. The KPI revenue enters as a scalar subquery.
    """
    kpi_revenue = kpis(typed).select("revenue").scalar()
    breakdowns = {
        "revenue_by_month": revenue_by_month(sales),
        "revenue_by_weekday": revenue_by_weekday(sales),
        "revenue_by_hour": revenue_by_hour(sales),
        "revenue_by_country_all": revenue_by_country_all(sales),
    }
    sums = None
    for name, report in breakdowns.items():
        one = report.agg(money_or_zero(F.sum("revenue")).alias("report_revenue")).select(
            F.lit(name).alias("report"), "report_revenue"
        )
        sums = one if sums is None else sums.unionByName(one)
    return sums.select(
        "report",
        "report_revenue",
        kpi_revenue.alias("kpi_revenue"),
        (F.col("report_revenue") == kpi_revenue).alias("equal"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view named invoice_lines.
# ---------------------------------------------------------------------------

_REV = "CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue"
_ORD = "CAST(count(DISTINCT invoice_no) AS BIGINT) AS orders"
_QTY = "CAST(sum(quantity) AS BIGINT) AS quantity"

REVENUE_BY_MONTH_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT year_month, {_REV}, {_ORD}, {_QTY} FROM sales GROUP BY year_month
ORDER BY year_month ASC NULLS FIRST
"""

REVENUE_BY_WEEKDAY_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT day_of_week, {_REV} FROM sales GROUP BY day_of_week, iso_weekday
ORDER BY iso_weekday ASC NULLS FIRST
"""

REVENUE_BY_HOUR_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT hour, {_REV} FROM sales GROUP BY hour ORDER BY hour ASC NULLS FIRST
"""

WEEKDAY_HOUR_REVENUE_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT day_of_week, hour, {_REV}, {_ORD} FROM sales GROUP BY day_of_week, hour
"""

COUNTRY_MONTH_REVENUE_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT country, year_month, {_REV}, {_ORD}, {_QTY} FROM sales GROUP BY country, year_month
"""

LATEST_SALE_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT max(invoice_ts) AS latest_ts FROM sales
"""

PRODUCT_REVENUE_ALL_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT stock_code, description, {_REV},
       CAST(sum(quantity) AS BIGINT) AS quantity_sold, {_ORD}
FROM sales GROUP BY stock_code, description
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT stock_code, description, {_REV} FROM sales GROUP BY stock_code, description
ORDER BY revenue DESC NULLS LAST, stock_code ASC NULLS LAST, description ASC NULLS LAST
LIMIT 10
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT stock_code, description, CAST(sum(quantity) AS BIGINT) AS quantity_sold
FROM sales GROUP BY stock_code, description
ORDER BY quantity_sold DESC NULLS LAST, stock_code ASC NULLS LAST, description ASC NULLS LAST
LIMIT 10
"""

SPLIT_PRODUCT_CODES_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT stock_code, CAST(count(DISTINCT description) AS BIGINT) AS descriptions,
       CAST(count(*) AS BIGINT) AS lines
FROM sales GROUP BY stock_code HAVING count(DISTINCT description) >= 2
"""

TOP_CUSTOMERS_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT customer_id, {_REV}, {_ORD}, {_QTY} FROM sales
WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY revenue DESC NULLS LAST, customer_id ASC
LIMIT 10
"""

_RFM_ALL = f"""
WITH {TYPED_LINES_CTE},
anchor AS (SELECT max(sale_date) AS anchor_date FROM sales),
rfm AS (
  SELECT customer_id,
         CAST(date_diff('day', max(sale_date), (SELECT anchor_date FROM anchor)) AS INTEGER) AS recency_days,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
         CAST(sum(line_total) AS DECIMAL(38,2)) AS monetary
  FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
"""

CUSTOMER_RFM_ALL_SQL = _RFM_ALL + "SELECT * FROM rfm"

CUSTOMER_RFM_SQL = (
    _RFM_ALL + "SELECT * FROM rfm ORDER BY monetary DESC NULLS LAST, customer_id ASC LIMIT 10"
)

_COUNTRY_ALL = f"""
WITH {TYPED_LINES_CTE},
by_country AS (
  SELECT country, {_REV}, {_ORD},
         CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
  FROM sales GROUP BY country
)
"""

REVENUE_BY_COUNTRY_ALL_SQL = _COUNTRY_ALL + "SELECT * FROM by_country"

REVENUE_BY_COUNTRY_SQL = (
    _COUNTRY_ALL
    + "SELECT * FROM by_country ORDER BY revenue DESC NULLS LAST, country ASC NULLS LAST LIMIT 10"
)

EXPORT_MARKETS_SQL = (
    _COUNTRY_ALL
    + """
SELECT * FROM (
  SELECT * FROM by_country ORDER BY revenue DESC NULLS LAST, country ASC NULLS LAST LIMIT 10
) WHERE country IS DISTINCT FROM 'United Kingdom'
ORDER BY revenue DESC NULLS LAST, country ASC NULLS LAST
"""
)

REPORT_TOTALS_CHECK_SQL = f"""
WITH {TYPED_LINES_CTE},
total AS (SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,2)) AS kpi_revenue FROM sales),
parts AS (
  SELECT 'revenue_by_month' AS report, sum(revenue) AS s
    FROM (SELECT sum(line_total) AS revenue FROM sales GROUP BY year_month)
  UNION ALL
  SELECT 'revenue_by_weekday', sum(revenue)
    FROM (SELECT sum(line_total) AS revenue FROM sales GROUP BY day_of_week)
  UNION ALL
  SELECT 'revenue_by_hour', sum(revenue)
    FROM (SELECT sum(line_total) AS revenue FROM sales GROUP BY hour)
  UNION ALL
  SELECT 'revenue_by_country_all', sum(revenue)
    FROM (SELECT sum(line_total) AS revenue FROM sales GROUP BY country)
)
SELECT report, CAST(coalesce(s, 0) AS DECIMAL(38,2)) AS report_revenue, kpi_revenue,
       CAST(coalesce(s, 0) AS DECIMAL(38,2)) = kpi_revenue AS equal
FROM parts, total
"""

ORDER_VALUE_BANDS_SQL = f"""
WITH {TYPED_LINES_CTE},
orders AS (SELECT invoice_no, sum(line_total) AS order_value FROM sales GROUP BY invoice_no),
banded AS (
  SELECT CASE WHEN order_value >= 1000 THEN 1000 WHEN order_value >= 100 THEN 100
              WHEN order_value >= 10 THEN 10 WHEN order_value >= 0 THEN 0 END AS lower_bound,
         order_value
  FROM orders
)
SELECT CAST(lower_bound AS INTEGER) AS lower_bound,
       CAST(CASE lower_bound WHEN 0 THEN 10 WHEN 10 THEN 100 WHEN 100 THEN 1000 END AS INTEGER) AS upper_bound,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(order_value) AS DECIMAL(38,2)) AS revenue
FROM banded GROUP BY lower_bound ORDER BY lower_bound NULLS FIRST
"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""
WITH {TYPED_LINES_CTE},
dated AS (SELECT * FROM sales WHERE customer_id IS NOT NULL AND year_month IS NOT NULL),
firsts AS (
  SELECT year_month, count(*) AS new_customers
  FROM (SELECT customer_id, min(year_month) AS year_month FROM dated GROUP BY customer_id) GROUP BY year_month
),
active AS (SELECT year_month, count(DISTINCT customer_id) AS active_customers FROM dated GROUP BY year_month)
SELECT a.year_month, CAST(a.active_customers AS BIGINT) AS active_customers,
       CAST(coalesce(f.new_customers, 0) AS BIGINT) AS new_customers,
       CAST(a.active_customers - coalesce(f.new_customers, 0) AS BIGINT) AS returning_customers
FROM active a LEFT JOIN firsts f USING (year_month) ORDER BY a.year_month
"""

CANCELLATIONS_BY_PRODUCT_SQL = f"""
WITH {TYPED_LINES_CTE},
agg AS (
  SELECT stock_code,
         CAST(count(*) FILTER (WHERE coalesce(is_cancellation, false)) AS BIGINT) AS cancelled_lines,
         CAST(coalesce(sum(-quantity) FILTER (WHERE coalesce(is_cancellation, false)), 0) AS BIGINT) AS cancelled_units,
         CAST(coalesce(sum(-line_total) FILTER (WHERE coalesce(is_cancellation, false)), 0) AS DECIMAL(38,2))
           AS cancelled_value,
         CAST(coalesce(sum(quantity) FILTER (WHERE coalesce(NOT is_cancellation AND quantity > 0 AND unit_price > 0
              AND invoice_no IS NOT NULL AND stock_code IS NOT NULL, false)), 0) AS BIGINT) AS sold_units
  FROM typed_lines GROUP BY stock_code
)
SELECT stock_code, cancelled_lines, cancelled_units, cancelled_value, sold_units,
       CAST({ratio_sql("cancelled_units", "sold_units", 100)} AS DECIMAL(38,2)) AS cancelled_unit_pct
FROM agg WHERE cancelled_lines > 0
"""
