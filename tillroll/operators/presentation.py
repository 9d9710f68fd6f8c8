"""Report shaping for the dashboard: chart series, display tables, KPI cards.

These take the (small, bounded) report DataFrames and turn them into label /
value rows or display text with built-in string functions. A position column
is numbered with ``row_number`` over the report's own order; the inputs are
top-n or calendar reports, so that window runs over at most a few dozen rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.display import (
    grouped_count,
    percent_text,
    plain_id,
    product_label,
    whole_pounds,
)
from tillroll.functions.lines import iso_weekday_of_name
from tillroll.functions.money import money_sum
from tillroll.operators import measures, reports
from tillroll.operators.cleaning import TYPED_LINES_CTE
from tillroll.operators.measures import DECIMAL_KPIS, KPI_NAMES
from tillroll.operators.reports import DEFAULT_TOP
from tillroll.schema import HOME_COUNTRY

# Rows shown in each dashboard table.
TABLE_ROWS = 10

# The six headline cards, in dashboard order.
HEADLINE_METRICS = ["revenue", "orders", "customers", "avg_order_value", "products", "cancellation_rate_pct"]
MONEY_METRICS = ("revenue", "avg_order_value")
PERCENT_METRICS = ("cancellation_rate_pct",)


def with_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Number the rows of a small report 1, 2, ... in the given order."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_file_position(df: DataFrame) -> DataFrame:
    """Number rows in the order they were read (a saved report keeps its rank order)."""
    seq = df.withColumn("_seq", F.monotonically_increasing_id())
    return with_position(seq, [F.col("_seq")]).drop("_seq")


# --- labels -----------------------------------------------------------------


def product_labels(sales: DataFrame) -> DataFrame:
    """One label per distinct trimmed description of valid sales, null included."""
    return sales.select("description").distinct().select("description", product_label("description").alias("label"))


# --- chart series -----------------------------------------------------------

def _rank_product_revenue() -> list[Column]:
    return [F.desc_nulls_last("revenue"), F.asc_nulls_last("stock_code"), F.asc_nulls_last("description")]


def _rank_product_quantity() -> list[Column]:
    return [F.desc_nulls_last("quantity_sold"), F.asc_nulls_last("stock_code"), F.asc_nulls_last("description")]


def _rank_country() -> list[Column]:
    return [F.desc_nulls_last("revenue"), F.asc_nulls_last("country")]


def _rank_customer_revenue() -> list[Column]:
    return [F.desc_nulls_last("revenue"), F.asc_nulls_last("customer_id")]


def _rank_customer_monetary() -> list[Column]:
    return [F.desc_nulls_last("monetary"), F.asc_nulls_last("customer_id")]


def _series(
    name: str, report: DataFrame, order: Sequence[Column] | None, label: Column, value: str
) -> DataFrame:
    ranked = with_file_position(report) if order is None else with_position(report, order)
    return ranked.select(
        F.lit(name).alias("series"),
        "position",
        F.coalesce(label, F.lit("")).alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def series_from_reports(
    month: DataFrame,
    weekday: DataFrame,
    hour: DataFrame,
    product_revenue: DataFrame,
    product_quantity: DataFrame,
    markets: DataFrame,
    file_order: bool = False,
) -> DataFrame:
    """The six chart series as one ``(series, position, label, value)`` table.

    Month labels are ``yyyy-MM``, weekdays their first three letters, hours
    ``9h``, products their short label and markets the country. A null group's
    label is ``''`` (``'h'`` for the hour). With ``file_order`` the reports
    are saved files read back, already in report order.
    """

    def order(cols: Sequence[Column]) -> Sequence[Column] | None:
        return None if file_order else cols

    parts = [
        _series("month", month, order([F.asc_nulls_first("year_month")]), F.col("year_month"), "revenue"),
        _series(
            "weekday",
            weekday,
            order([iso_weekday_of_name("day_of_week").asc_nulls_first()]),
            F.substring("day_of_week", 1, 3),
            "revenue",
        ),
        _series(
            "hour",
            hour,
            order([F.asc_nulls_first("hour")]),
            F.concat(F.coalesce(F.col("hour").cast("string"), F.lit("")), F.lit("h")),
            "revenue",
        ),
        _series(
            "product_revenue",
            product_revenue,
            order(_rank_product_revenue()),
            product_label("description"),
            "revenue",
        ),
        _series(
            "product_quantity",
            product_quantity,
            order(_rank_product_quantity()),
            product_label("description"),
            "quantity_sold",
        ),
        _series("export_markets", markets, order(_rank_country()), F.col("country"), "revenue"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chart_series(sales: DataFrame, n: int = DEFAULT_TOP, home: str = HOME_COUNTRY) -> DataFrame:
    """The dashboard's six ordered chart series, from one pass over valid sales.

    A single grouping-sets aggregate yields revenue and units per month, per
    weekday, per hour, per (code, description) product and per country, so the
    sales are scanned and shuffled once (with partial aggregation) instead of
    once per series. Each product row feeds both product series. The calendar
    series are numbered with ``row_number`` over their own order (one row per
    month, weekday or hour). The products and the countries are ranked and
    cut at ``n`` with a literal bound, so Spark keeps only ``n`` rows per
    series in each task before the ranking shuffle however many products
    there are; the home market is removed after the cut, before the export
    markets are numbered.
    """
    keys = ["year_month", "day_of_week", "hour", "stock_code", "description", "country"]
    cells = sales.groupingSets(
        [["year_month"], ["day_of_week"], ["hour"], ["stock_code", "description"], ["country"]], *keys
    ).agg(
        money_sum("line_total").alias("revenue"),
        F.sum("quantity").cast("long").alias("quantity_sold"),
        *(F.grouping(k).alias(f"rolled_{k}") for k in ("year_month", "day_of_week", "hour", "stock_code", "country")),
    )

    def grouped_by(key: str) -> Column:
        return F.col(f"rolled_{key}") == 0

    def entry(name: str, label: Column, value: str, **sort_keys: Column) -> Column:
        fields = {k: sort_keys.get(k, F.lit(None)) for k in _SORT_FIELDS}
        return F.struct(
            F.lit(name).alias("series"),
            *(v.cast(t).alias(k) for (k, v), t in zip(fields.items(), _SORT_TYPES)),
            F.coalesce(label, F.lit("")).alias("label"),
            F.col(value).cast("double").alias("value"),
        )

    product = {"code": F.col("stock_code"), "desc": F.col("description")}
    candidates = F.array(
        F.when(grouped_by("year_month"), entry("month", F.col("year_month"), "revenue", month=F.col("year_month"))),
        F.when(
            grouped_by("day_of_week"),
            entry("weekday", F.substring("day_of_week", 1, 3), "revenue", day=iso_weekday_of_name("day_of_week")),
        ),
        F.when(
            grouped_by("hour"),
            entry(
                "hour",
                F.concat(F.coalesce(F.col("hour").cast("string"), F.lit("")), F.lit("h")),
                "revenue",
                hour=F.col("hour"),
            ),
        ),
        F.when(
            grouped_by("stock_code"),
            entry("product_revenue", product_label("description"), "revenue", measure=F.col("revenue"), **product),
        ),
        F.when(
            grouped_by("stock_code"),
            entry(
                "product_quantity",
                product_label("description"),
                "quantity_sold",
                measure=F.col("quantity_sold"),
                **product,
            ),
        ),
        F.when(
            grouped_by("country"),
            entry("export_markets", F.col("country"), "revenue", measure=F.col("revenue"), country=F.col("country")),
        ),
    )
    rows = cells.select(F.explode(candidates).alias("s")).filter(F.col("s").isNotNull()).select("s.*")
    # Rank within (series, calendar key): a calendar row is its own group and
    # ranks 1; a product or market series is one group ranked by its measure.
    # The literal bound lets Spark keep only n rows per group in each task
    # before the ranking shuffle, however many products there are.
    calendar_key = F.when(F.col("series").isin(*_CALENDAR_SERIES), F.col("label"))
    by_measure = Window.partitionBy("series", "calendar_key").orderBy(
        F.desc_nulls_last("measure"),
        F.asc_nulls_last("code"),
        F.asc_nulls_last("desc"),
        F.asc_nulls_last("country"),
    )
    ranked = (
        rows.withColumn("calendar_key", calendar_key)
        .withColumn("rank", F.row_number().over(by_measure))
        .filter(F.col("rank") <= n)
    )
    home_row = (F.col("series") == "export_markets") & F.col("country").eqNullSafe(F.lit(home))
    in_order = Window.partitionBy("series").orderBy(
        F.asc_nulls_first("month"),
        F.asc_nulls_first("day"),
        F.asc_nulls_first("hour"),
        F.asc("rank"),
    )
    return ranked.filter(~home_row).select(
        "series",
        F.row_number().over(in_order).cast("int").alias("position"),
        "label",
        "value",
    )


# Series that are not cut: one row per calendar group.
_CALENDAR_SERIES = ("month", "weekday", "hour")

# Sort keys of a chart row and their types; each series uses only its own.
_SORT_FIELDS = ["month", "day", "hour", "measure", "code", "desc", "country"]
_SORT_TYPES = ["string", "int", "int", "decimal(38,2)", "string", "string", "string"]


# --- display tables ---------------------------------------------------------


def display_table(
    report: DataFrame,
    rank: Callable[[], list[Column]],
    money: Sequence[str] = (),
    counts: Sequence[str] = (),
    ids: Sequence[str] = (),
    file_order: bool = False,
    rows: int = TABLE_ROWS,
) -> DataFrame:
    """The first ``rows`` rows of a ranked report as display text, numbered from 1.

    Each column is formatted by its role: ``money`` in whole pounds, ``counts``
    as grouped whole numbers, ``ids`` as plain digits; any other column is its
    text. A null shows as ``''``. ``rank`` gives the report's order; with
    ``file_order`` the report is a saved file read back, already in that order.
    """
    ranked = with_file_position(report) if file_order else with_position(report, rank())
    first = ranked.filter(F.col("position") <= rows)

    def shown(c: str) -> Column:
        if c in money:
            text = whole_pounds(c)
        elif c in counts:
            text = grouped_count(c)
        elif c in ids:
            text = plain_id(c)
        else:
            text = F.col(c).cast("string")
        return F.coalesce(text, F.lit("")).alias(c)

    return first.select("position", *(shown(c) for c in report.columns))


def display_top_customers(report: DataFrame, file_order: bool = False) -> DataFrame:
    """First 10 rows of the top-customers report as display text.

    With ``file_order`` the report is a saved file read back, whose rows are
    already in rank order.
    """
    return display_table(
        report,
        _rank_customer_revenue,
        money=["revenue"],
        counts=["orders", "quantity"],
        ids=["customer_id"],
        file_order=file_order,
    )


def display_customer_rfm(report: DataFrame, file_order: bool = False) -> DataFrame:
    """First 10 rows of the RFM report as display text; a null recency shows as ``''``."""
    return display_table(
        report,
        _rank_customer_monetary,
        money=["monetary"],
        counts=["recency_days", "frequency"],
        ids=["customer_id"],
        file_order=file_order,
    )


def display_country_table(report: DataFrame, file_order: bool = False) -> DataFrame:
    """First 10 rows of the country report as display text; a null country shows as ``''``."""
    return display_table(
        report,
        _rank_country,
        money=["revenue"],
        counts=["orders", "customers"],
        file_order=file_order,
    )


# --- KPI tables -------------------------------------------------------------


def kpi_table(kpis_row: DataFrame) -> DataFrame:
    """The KPI row as 11 ordered ``(position, metric, value)`` rows of text.

    Counts print as plain integers (``6``), money and ratios with exactly two
    decimals (``39.34``, ``0.00``). Values are cast to text before the unpivot,
    which would otherwise widen counts to decimals.
    """
    entries = []
    for pos, name in enumerate(KPI_NAMES, start=1):
        value = F.col(name).cast("decimal(38,2)" if name in DECIMAL_KPIS else "long").cast("string")
        entries.append(
            F.struct(F.lit(pos).cast("int").alias("position"), F.lit(name).alias("metric"), value.alias("value"))
        )
    return kpis_row.select(F.inline(F.array(*entries)))


def headline_kpis(kpi_rows: DataFrame) -> DataFrame:
    """Six KPI cards as display text, in dashboard order, from a ``(metric, value)`` table.

    Revenue and average order value in whole pounds, counts grouped, and the
    cancellation rate as a percentage with a decimal comma. Metrics missing
    from the table are skipped.
    """
    order = F.array(*(F.lit(m) for m in HEADLINE_METRICS))
    value = F.col("value")
    text = (
        F.when(F.col("metric").isin(*MONEY_METRICS), whole_pounds(value))
        .when(F.col("metric").isin(*PERCENT_METRICS), percent_text(value))
        .otherwise(grouped_count(value))
    )
    return (
        kpi_rows.filter(F.col("metric").isin(*HEADLINE_METRICS))
        .select(F.array_position(order, F.col("metric")).cast("int").alias("position"), "metric", text.alias("text"))
        .repartition(1)
        .sortWithinPartitions("position")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view named invoice_lines. Numbers are rounded
# half-to-even (round_even) and grouped with U+202F (chr(8239)).
# ---------------------------------------------------------------------------


def _grouped_sql(x: str) -> str:
    return f"replace(format('{{:,}}', CAST(round_even(CAST({x} AS DECIMAL(38,10)), 0) AS BIGINT)), ',', chr(8239))"


def _pounds_sql(x: str) -> str:
    return f"('£' || chr(8239) || {_grouped_sql(x)})"


def _percent_sql(x: str) -> str:
    shortest = rf"regexp_replace(regexp_replace(CAST(CAST({x} AS DECIMAL(38,2)) AS VARCHAR), '0+$', ''), '\.$', '.0')"
    return f"(replace({shortest}, '.', ',') || ' %')"


def _label_sql(x: str) -> str:
    words = rf"list_filter(regexp_split_to_array(coalesce({x}, ''), '[\s\pZ\x{{1c}}-\x{{1f}}\x{{85}}]+'), lambda w: w <> '')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || lower(w[2:])), ' ')[1:34]"


_RANK_PRODUCTS_SQL = "stock_code ASC NULLS LAST, description ASC NULLS LAST"


def _series_sql(name: str, report_sql: str, order: str, label: str, value: str) -> str:
    return f"""
    SELECT '{name}' AS series, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position,
           coalesce({label}, '') AS label, CAST({value} AS DOUBLE) AS value
    FROM ({report_sql}) AS r
    """


PRODUCT_LABELS_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT description, {_label_sql("description")} AS label FROM (SELECT DISTINCT description FROM sales)
"""

CHART_SERIES_SQL = " UNION ALL ".join(
    [
        _series_sql("month", reports.REVENUE_BY_MONTH_SQL, "year_month ASC NULLS FIRST", "year_month", "revenue"),
        _series_sql(
            "weekday",
            reports.REVENUE_BY_WEEKDAY_SQL,
            "array_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], day_of_week)"
            " ASC NULLS FIRST",
            "substr(day_of_week, 1, 3)",
            "revenue",
        ),
        _series_sql(
            "hour", reports.REVENUE_BY_HOUR_SQL, "hour ASC NULLS FIRST", "coalesce(CAST(hour AS VARCHAR), '') || 'h'", "revenue"
        ),
        _series_sql(
            "product_revenue",
            reports.TOP_PRODUCTS_BY_REVENUE_SQL,
            f"revenue DESC NULLS LAST, {_RANK_PRODUCTS_SQL}",
            _label_sql("description"),
            "revenue",
        ),
        _series_sql(
            "product_quantity",
            reports.TOP_PRODUCTS_BY_QUANTITY_SQL,
            f"quantity_sold DESC NULLS LAST, {_RANK_PRODUCTS_SQL}",
            _label_sql("description"),
            "quantity_sold",
        ),
        _series_sql(
            "export_markets", reports.EXPORT_MARKETS_SQL, "revenue DESC NULLS LAST, country ASC NULLS LAST", "country", "revenue"
        ),
    ]
)

DISPLAY_TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id ASC) AS INTEGER) AS position,
       CAST(customer_id AS VARCHAR) AS customer_id, {_pounds_sql("revenue")} AS revenue,
       {_grouped_sql("orders")} AS orders, {_grouped_sql("quantity")} AS quantity
FROM ({reports.TOP_CUSTOMERS_SQL}) AS r
"""

DISPLAY_CUSTOMER_RFM_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id ASC) AS INTEGER) AS position,
       CAST(customer_id AS VARCHAR) AS customer_id, coalesce({_grouped_sql("recency_days")}, '') AS recency_days,
       {_grouped_sql("frequency")} AS frequency, {_pounds_sql("monetary")} AS monetary
FROM ({reports.CUSTOMER_RFM_SQL}) AS r
"""

DISPLAY_COUNTRY_TABLE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, country ASC NULLS LAST) AS INTEGER) AS position,
       coalesce(country, '') AS country, {_pounds_sql("revenue")} AS revenue,
       {_grouped_sql("orders")} AS orders, {_grouped_sql("customers")} AS customers
FROM ({reports.REVENUE_BY_COUNTRY_SQL}) AS r
"""

_KPI_TEXT = [
    (name, f"CAST({name} AS VARCHAR)" if name in DECIMAL_KPIS else f"CAST(CAST({name} AS BIGINT) AS VARCHAR)")
    for name in KPI_NAMES
]

KPI_TABLE_SQL = " UNION ALL ".join(
    f"SELECT CAST({pos} AS INTEGER) AS position, '{name}' AS metric, {text} AS value FROM ({measures.KPIS_SQL}) AS k"
    for pos, (name, text) in enumerate(_KPI_TEXT, start=1)
)

_HEADLINE_TEXT = {
    "revenue": _pounds_sql("revenue"),
    "orders": _grouped_sql("orders"),
    "customers": _grouped_sql("customers"),
    "avg_order_value": _pounds_sql("avg_order_value"),
    "products": _grouped_sql("products"),
    "cancellation_rate_pct": _percent_sql("cancellation_rate_pct"),
}

HEADLINE_KPIS_SQL = " UNION ALL ".join(
    f"SELECT CAST({pos} AS INTEGER) AS position, '{name}' AS metric, {_HEADLINE_TEXT[name]} AS text "
    f"FROM ({measures.KPIS_SQL}) AS k"
    for pos, name in enumerate(HEADLINE_METRICS, start=1)
)
