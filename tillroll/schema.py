"""Fixed schemas and formats shared by batch, stream and tests.

The raw schema is always declared, never inferred: inference costs an extra
pass over the input and would turn stock codes such as ``85123`` into numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The eight raw columns of an invoice line, in file order.
RAW_SCHEMA = StructType(
    [
        StructField("invoice_no", StringType(), True),
        StructField("stock_code", StringType(), True),
        StructField("description", StringType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("invoice_date", StringType(), True),
        StructField("unit_price", DoubleType(), True),
        StructField("customer_id", IntegerType(), True),
        StructField("country", StringType(), True),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Header line of a source CSV file, as the shop's export writes it.
CSV_HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

# The sixteen columns of a typed line, in order.
TYPED_COLUMNS = RAW_COLUMNS + [
    "invoice_ts",
    "is_cancellation",
    "line_total",
    "year",
    "month",
    "year_month",
    "day_of_week",
    "hour",
]

# Invoice dates are text in this exact layout, read as UTC.
DATE_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATE_TEXT_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Prefix of an invoice number that marks a cancellation (case-sensitive).
CANCELLATION_PREFIX = "C"

# Money: unit prices are taken to 4 decimal places, line totals to pennies.
PRICE_DECIMAL = "decimal(18,4)"
MONEY_DECIMAL = "decimal(38,2)"

# The home market, excluded from the export-markets chart.
HOME_COUNTRY = "United Kingdom"

# CSV options of source files. A doubled quote inside a quoted field stands for
# one quote, and text keeps its spaces. An empty field is null, quoted or not.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Files that this library wrote, and files that land for the stream, tell a quoted
# empty field (the empty string) from an unquoted one (null). Spark's null marker
# is the empty text, which would turn both into null, so it is set to NUL, a
# character that text files do not carry.
CSV_EXACT_READ_OPTIONS = CSV_READ_OPTIONS | {"nullValue": "\u0000"}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
