"""Display text for dashboard cards, tables and chart labels.

Numbers are shown in whole units, rounded half-to-even, with digits grouped in
threes by a narrow no-break space (U+202F). Money carries a ``£`` and a narrow
no-break space in front. Percentages use a decimal comma, a plain space and
``%``. All of it is built-in string work, evaluated next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thousands separator and the gap after the pound sign.
NARROW_NBSP = "\u202f"
POUND = "£"

# White space that separates words in a product label: every Unicode space
# character plus the ASCII separators U+001C to U+001F.
_WORD_GAP = r"(?U)[\s\x{1C}-\x{1F}]+"

# Longest product label shown on a chart axis.
LABEL_WIDTH = 34


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped_count(value: Column | str) -> Column:
    """A number rounded half-to-even to an integer, digits grouped by U+202F.

    ``format_number`` groups with commas; the value is cast to ``long`` first so
    that ``-0.4`` shows as ``0`` rather than ``-0``. Null stays null.
    """
    whole = F.bround(_col(value).try_cast("decimal(38,10)"), 0).cast("long")
    return F.translate(F.format_number(whole, 0), ",", NARROW_NBSP)


def whole_pounds(value: Column | str) -> Column:
    """Money in whole pounds: ``£``, U+202F, then the grouped, half-even rounded value."""
    return F.concat(F.lit(POUND + NARROW_NBSP), grouped_count(value))


def plain_id(value: Column | str) -> Column:
    """An identifier as plain digits, never grouped (``17850.0`` shows as ``17850``)."""
    return F.substring_index(_col(value).cast("string"), ".", 1)


def percent_text(value: Column | str) -> Column:
    """A percentage in its shortest decimal form with at least one decimal.

    ``16.67`` gives ``16,67 %`` and ``5.00`` gives ``5,0 %``: trailing zeros
    are dropped, a bare point gets one zero back, and the point becomes a comma.
    """
    text = _col(value).try_cast("decimal(38,2)").cast("string")
    no_zeros = F.regexp_replace(text, r"0+$", "")
    shortest = F.regexp_replace(no_zeros, r"\.$", ".0")
    return F.concat(F.translate(shortest, ".", ","), F.lit(" %"))


def product_label(description: Column | str) -> Column:
    """Short label for a product description.

    A null description counts as ``''``. Runs of any white space (spaces, tabs,
    no-break spaces) become one space, each word gets an upper-case first
    character and lower-case rest (Unicode letters included: ``CRÈME`` gives
    ``Crème``), and the label keeps its first 34 characters.
    """
    text = F.coalesce(_col(description), F.lit(""))
    single_spaced = F.trim(F.regexp_replace(text, _WORD_GAP, " "))
    return F.substring(F.initcap(single_spaced), 1, LABEL_WIDTH)
