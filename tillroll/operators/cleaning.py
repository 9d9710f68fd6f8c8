"""Typing and filtering of raw invoice lines.

``enrich_lines`` types every raw line (16 columns, no row dropped or merged);
``valid_sales`` keeps genuine sales and is the input of every revenue report.
Both are narrow projections and filters: they add no shuffle and fuse into the
scan's whole-stage code, and Catalyst pushes ``quantity > 0`` and
``unit_price > 0`` down into the Parquet reader.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view named
``invoice_lines``; the tests compare each operator with its SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import (
    calendar_columns,
    invoice_timestamp,
    iso_weekday,
    line_total,
    trimmed,
)
from tillroll.schema import CANCELLATION_PREFIX, RAW_COLUMNS, TYPED_COLUMNS

TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "country")


def trim_text(raw: DataFrame) -> DataFrame:
    """The four text columns with surrounding U+0020 spaces removed."""
    return raw.select(*(trimmed(c).alias(c) for c in TEXT_COLUMNS))


def parse_invoice_timestamp(raw: DataFrame) -> DataFrame:
    """The raw date text next to its UTC timestamp (null when it does not parse)."""
    return raw.select("invoice_date", invoice_timestamp("invoice_date").alias("invoice_ts"))


def flag_cancellations(raw: DataFrame) -> DataFrame:
    """The trimmed invoice number next to its cancellation flag."""
    trimmed_no = trimmed("invoice_no")
    return raw.select(
        trimmed_no.alias("invoice_no"),
        trimmed_no.startswith(CANCELLATION_PREFIX).alias("is_cancellation"),
    )


def line_totals(raw: DataFrame) -> DataFrame:
    """Quantity, unit price and their exact line total in pennies."""
    return raw.select("quantity", "unit_price", line_total("quantity", "unit_price").alias("line_total"))


def calendar_buckets(raw: DataFrame) -> DataFrame:
    """Invoice time with its year, month, ``yyyy-MM``, weekday name and hour."""
    ts = invoice_timestamp("invoice_date")
    parsed = raw.select("invoice_date", ts.alias("invoice_ts"))
    cal = calendar_columns("invoice_date", "invoice_ts")
    return parsed.select("invoice_ts", *(cal[k].alias(k) for k in cal))


def iso_weekdays(raw: DataFrame) -> DataFrame:
    """Invoice time with its weekday number, Monday 1 to Sunday 7."""
    parsed = raw.select("invoice_date", invoice_timestamp("invoice_date").alias("invoice_ts"))
    return parsed.select("invoice_ts", iso_weekday("invoice_ts").alias("iso_weekday"))


def enrich_lines(raw: DataFrame, *keep: str) -> DataFrame:
    """Type every raw line: trimmed text, UTC timestamp, cancellation flag,
    exact line total and calendar buckets. Same rows, 16 columns, and after
    them the columns of ``raw`` that ``keep`` names.

    Works unchanged on a batch or a streaming DataFrame. The timestamp is
    computed in a first projection and referenced by the second, so the
    parse runs once per row.
    """
    first = raw.select(
        *(trimmed(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in RAW_COLUMNS),
        invoice_timestamp("invoice_date").alias("invoice_ts"),
        *keep,
    )
    cal = calendar_columns("invoice_date", "invoice_ts")
    return first.select(
        *RAW_COLUMNS,
        "invoice_ts",
        F.col("invoice_no").startswith(CANCELLATION_PREFIX).alias("is_cancellation"),
        line_total("quantity", "unit_price").alias("line_total"),
        *(cal[k].alias(k) for k in ("year", "month", "year_month", "day_of_week", "hour")),
        *keep,
    )


def valid_sale() -> Column:
    """Predicate of a valid sale over typed lines.

    Not cancelled, quantity > 0, unit price > 0, and an invoice number and a
    stock code present (the empty code passes). It is null when a field it
    tests is null, which ``filter``, ``when`` and ``count_if`` all treat as
    not valid. It stays a plain conjunction so that Catalyst can push its
    parts (``quantity > 0``, ``unit_price > 0``) into the Parquet scan.
    """
    return (
        (~F.col("is_cancellation"))
        & (F.col("quantity") > 0)
        & (F.col("unit_price") > 0)
        & F.col("invoice_no").isNotNull()
        & F.col("stock_code").isNotNull()
    )


def valid_sales(typed: DataFrame) -> DataFrame:
    """Typed lines that are genuine sales; repeated lines all stay."""
    return typed.filter(valid_sale())


def cancelled_lines(typed: DataFrame) -> DataFrame:
    """Typed lines whose trimmed invoice number starts with ``C``."""
    return typed.filter(F.col("is_cancellation"))


def identified_sales(sales: DataFrame) -> DataFrame:
    """Valid sales that name a customer."""
    return sales.filter(F.col("customer_id").isNotNull())


def rejection_reason() -> Column:
    """First rule a typed line fails, in the order the sales filter checks them."""
    return (
        F.when(F.col("invoice_no").isNull(), "no_invoice")
        .when(F.col("is_cancellation"), "cancelled")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
        .when(F.col("unit_price").isNull() | (F.col("unit_price") <= 0), "bad_price")
        .when(F.col("stock_code").isNull(), "no_stock_code")
    )


def rejected_lines(typed: DataFrame) -> DataFrame:
    """Typed lines that are not valid sales, each with the first rule it fails.

    With ``valid_sales`` this partitions the typed lines: every row lands in
    exactly one of the two.
    """
    not_valid = ~F.coalesce(valid_sale(), F.lit(False))
    return typed.filter(not_valid).select(*TYPED_COLUMNS, rejection_reason().alias("reason"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view named invoice_lines.
# ---------------------------------------------------------------------------

# Typed lines, as enrich_lines computes them.
TYPED_LINES_CTE = r"""
typed AS (
  SELECT
    trim(invoice_no, ' ') AS invoice_no,
    trim(stock_code, ' ') AS stock_code,
    trim(description, ' ') AS description,
    quantity, invoice_date, unit_price, customer_id,
    trim(country, ' ') AS country,
    CAST(CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP) AS invoice_ts,
    starts_with(trim(invoice_no, ' '), 'C') AS is_cancellation,
    CAST(round(quantity * TRY_CAST(unit_price AS DECIMAL(18,4)), 2) AS DECIMAL(28,2)) AS line_total
  FROM invoice_lines
),
typed_lines AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
         customer_id, country, invoice_ts, is_cancellation, line_total,
         CAST(year(invoice_ts) AS INTEGER) AS year,
         CAST(month(invoice_ts) AS INTEGER) AS month,
         strftime(invoice_ts, '%Y-%m') AS year_month,
         dayname(invoice_ts) AS day_of_week,
         CAST(hour(invoice_ts) AS INTEGER) AS hour,
         CAST(isodow(invoice_ts) AS INTEGER) AS iso_weekday,
         CAST(invoice_ts AS DATE) AS sale_date
  FROM typed
),
sales AS (
  SELECT * FROM typed_lines
  WHERE NOT is_cancellation AND quantity > 0 AND unit_price > 0
    AND invoice_no IS NOT NULL AND stock_code IS NOT NULL
)
"""

TYPED_COLUMNS_SQL = ", ".join(TYPED_COLUMNS)

TRIM_TEXT_SQL = """
SELECT trim(invoice_no, ' ') AS invoice_no, trim(stock_code, ' ') AS stock_code,
       trim(description, ' ') AS description, trim(country, ' ') AS country
FROM invoice_lines
"""

PARSE_INVOICE_TIMESTAMP_SQL = f"WITH {TYPED_LINES_CTE} SELECT invoice_date, invoice_ts FROM typed_lines"

FLAG_CANCELLATIONS_SQL = f"WITH {TYPED_LINES_CTE} SELECT invoice_no, is_cancellation FROM typed_lines"

LINE_TOTAL_SQL = f"WITH {TYPED_LINES_CTE} SELECT quantity, unit_price, line_total FROM typed_lines"

CALENDAR_COLUMNS_SQL = (
    f"WITH {TYPED_LINES_CTE} SELECT invoice_ts, year, month, year_month, day_of_week, hour FROM typed_lines"
)

ISO_WEEKDAY_SQL = f"WITH {TYPED_LINES_CTE} SELECT invoice_ts, iso_weekday FROM typed_lines"

ENRICH_LINES_SQL = f"WITH {TYPED_LINES_CTE} SELECT {TYPED_COLUMNS_SQL} FROM typed_lines"

VALID_SALES_SQL = f"WITH {TYPED_LINES_CTE} SELECT {TYPED_COLUMNS_SQL} FROM sales"

CANCELLED_LINES_SQL = f"WITH {TYPED_LINES_CTE} SELECT {TYPED_COLUMNS_SQL} FROM typed_lines WHERE is_cancellation"

IDENTIFIED_SALES_SQL = (
    f"WITH {TYPED_LINES_CTE} SELECT {TYPED_COLUMNS_SQL} FROM sales WHERE customer_id IS NOT NULL"
)

REJECTED_LINES_SQL = f"""
WITH {TYPED_LINES_CTE}
SELECT {TYPED_COLUMNS_SQL},
       CASE WHEN invoice_no IS NULL THEN 'no_invoice'
            WHEN is_cancellation THEN 'cancelled'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
            WHEN stock_code IS NULL THEN 'no_stock_code' END AS reason
FROM typed_lines
WHERE NOT coalesce(NOT is_cancellation AND quantity > 0 AND unit_price > 0
                   AND invoice_no IS NOT NULL AND stock_code IS NOT NULL, false)
"""
