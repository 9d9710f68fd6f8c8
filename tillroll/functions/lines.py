"""Column expressions that type one raw invoice line.

All of them are built-in Spark expressions, so they compile into whole-stage
code and never leave the JVM. None of them depends on the session time zone:
invoice dates are UTC wall-clock text, year, month and hour are sliced from
that text once it has been validated, and the sale date and weekday come from
the parsed instant counted in whole UTC days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import CANCELLATION_PREFIX, DATE_TEXT_REGEX, PRICE_DECIMAL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and no-break spaces stay.

    Spark's ``trim`` removes only the space character, which is the cleaning
    rule: an all-space value becomes ``''`` and null stays null.
    """
    return F.trim(_col(c))


def invoice_timestamp(date_text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant; anything else is null.

    The regular expression admits only that exact layout (four-digit year,
    two-digit fields, one space, nothing around it). The admitted text is then
    converted by Spark's built-in string-to-timestamp cast, which is cheaper
    than a pattern-based parse; ``try_cast`` turns impossible calendar values
    (30 February, hour 24) into null instead of failing under ANSI mode. The
    ``Z`` suffix pins the text to UTC whatever the session time zone is.
    """
    text = _col(date_text)
    return F.when(text.rlike(DATE_TEXT_REGEX), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def is_cancellation(invoice_no: Column | str) -> Column:
    """True when the trimmed invoice number starts with upper-case ``C``.

    Null stays null, so a line without an invoice number is neither a sale nor
    a cancellation.
    """
    return trimmed(invoice_no).startswith(CANCELLATION_PREFIX)


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times the unit price taken to 4 decimals, rounded half-up to pennies.

    Exact decimal arithmetic: ``3 x 0.145`` is ``0.44`` (binary doubles give
    ``0.43``). A price that is NaN or too large for ``decimal(18,4)`` yields a
    null total instead of failing the job. The result type is ``decimal(28,2)``.
    """
    price = _col(unit_price).try_cast(PRICE_DECIMAL)
    return F.round(_col(quantity) * price, 2)


def utc_sale_date(ts: Column | str) -> Column:
    """Calendar date (UTC) of an invoice time: whole days since 1970-01-01 UTC.

    Computed from the instant, so it never fails and ignores the session time
    zone; null when the time is null.
    """
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def calendar_columns(date_text: Column | str, ts: Column | str) -> dict[str, Column]:
    """Year, month, ``yyyy-MM``, English weekday name and hour of a UTC invoice time.

    All five are null when the timestamp is null. They are sliced from the text
    that ``invoice_timestamp`` accepted, which is UTC wall-clock time, so the
    buckets do not move with the session time zone.
    """
    text = _col(date_text)
    ok = _col(ts).isNotNull()
    return {
        "year": F.when(ok, F.substring(text, 1, 4).cast("int")),
        "month": F.when(ok, F.substring(text, 6, 2).cast("int")),
        "year_month": F.when(ok, F.substring(text, 1, 7)),
        "day_of_week": F.date_format(utc_sale_date(ts), "EEEE"),
        "hour": F.when(ok, F.substring(text, 12, 2).cast("int")),
    }


def iso_weekday(ts: Column | str) -> Column:
    """Weekday number of a UTC invoice time, Monday 1 to Sunday 7; null if no time."""
    return (F.weekday(utc_sale_date(ts)) + 1).cast("int")


def iso_weekday_of_name(day_name: Column | str) -> Column:
    """Weekday number of an English weekday name, Monday 1 to Sunday 7."""
    return F.array_position(
        F.array(*(F.lit(d) for d in WEEKDAY_NAMES)), _col(day_name)
    ).cast("int")


# English weekday names in ISO order, as ``date_format(..., 'EEEE')`` prints them.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
