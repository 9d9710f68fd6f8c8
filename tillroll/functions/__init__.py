"""Column expressions: line typing, exact money arithmetic and display text."""

from tillroll.functions.display import (
    grouped_count,
    percent_text,
    plain_id,
    product_label,
    whole_pounds,
)
from tillroll.functions.lines import (
    WEEKDAY_NAMES,
    calendar_columns,
    invoice_timestamp,
    is_cancellation,
    iso_weekday,
    iso_weekday_of_name,
    line_total,
    trimmed,
    utc_sale_date,
)
from tillroll.functions.money import money_or_zero, money_sum, rounded_ratio

__all__ = [
    "WEEKDAY_NAMES",
    "calendar_columns",
    "grouped_count",
    "invoice_timestamp",
    "is_cancellation",
    "iso_weekday",
    "iso_weekday_of_name",
    "line_total",
    "money_or_zero",
    "money_sum",
    "percent_text",
    "plain_id",
    "product_label",
    "rounded_ratio",
    "trimmed",
    "utc_sale_date",
    "whole_pounds",
]
