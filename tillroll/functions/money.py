"""Exact money and ratio arithmetic.

Revenue is summed as ``decimal`` so that totals are exact and identical on any
partitioning. Ratios (average order value, units per order, percentages) are
rounded half-up to 2 places with integer division: Spark's decimal division
keeps only 6 decimals when precision runs out, and rounding twice (to 6, then
to 2) can move a value across a half-penny boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import MONEY_DECIMAL


def money_sum(c: Column | str) -> Column:
    """Exact sum of a pennies column as ``decimal(38,2)``; null over no rows."""
    return F.sum(c).cast(MONEY_DECIMAL)


def money_or_zero(c: Column) -> Column:
    """A money value as ``decimal(38,2)``, with null read as 0."""
    return F.coalesce(c.cast(MONEY_DECIMAL), F.lit(0).cast(MONEY_DECIMAL))


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half-up (away from zero) to 2 places.

    Both must hold at most 2 decimals (pennies or counts). The result
    is ``decimal(38,2)`` and is 0 when the denominator is 0 or null.

    Worked in integers: with ``n = 10000 * scale * numerator`` and
    ``d = 100 * denominator``, ``(2|n| + d) div (2d)`` is ``|n| / d`` rounded half-up,
    and integral division (``div``) computes it exactly.
    """
    hundredths = (numerator.cast(MONEY_DECIMAL) * F.lit(10_000 * scale)).cast("decimal(38,0)")
    den = (denominator.cast(MONEY_DECIMAL) * F.lit(100)).cast("decimal(38,0)")
    doubled = (F.abs(hundredths) * F.lit(2) + den).cast("decimal(38,0)")
    whole = F.call_function("div", doubled, den * F.lit(2))
    signed = F.when(hundredths < 0, -whole).otherwise(whole)
    value = (signed.cast("decimal(38,0)") / F.lit(100)).cast(MONEY_DECIMAL)
    return F.when(den > 0, value).otherwise(F.lit(0).cast(MONEY_DECIMAL))
