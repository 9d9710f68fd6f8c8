"""Expected revenue per product and week, from the season of the whole market.

A single product sells too unevenly for a season of its own. So the weeks of
all sales together give the level and the season, and each product gets the
part of them that it had in the last two years.

Scale: products are read once and grouped once, for all runs and weeks. Only
the market's weekly totals come to the driver, one number a calendar week.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import utc_sale_date
from tillroll.functions.money import money_sum

WEEKS = 8
YEAR = 52
#: Weeks before and after a week of an earlier year that its season is taken from.
AROUND = 2
#: Weight of the last year in a product's part of the market, and of the year before.
YEAR_WEIGHTS = (1.0, 0.5)

#: Weeks are numbered from this Monday on.
_MONDAY = date(1970, 1, 5)


def weekly_revenue(sales: DataFrame) -> DataFrame:
    """``stock_code``, ``week`` (number of its Monday) and ``revenue`` of the dated sales."""
    days = F.datediff(utc_sale_date("invoice_ts"), F.lit(_MONDAY))
    return (
        sales.where("invoice_ts is not null")
        .groupBy("stock_code", F.floor(days / 7).cast("int").alias("week"))
        .agg(money_sum("line_total").alias("revenue"))
    )


def market_weeks(totals: dict[int, float], first: int, weeks: int) -> list[float]:
    """Expected revenue of all products in ``weeks`` weeks from ``first`` on.

    The level is the mean of the last year. The season is the revenue around the
    same week, over the mean of its year, in up to two whole years before. Without
    a whole year there is no season.
    """
    past = {week: total for week, total in totals.items() if week < first}
    if not past:
        return [0.0] * weeks
    start = min(past)

    def mean(low: int, high: int) -> float:
        low, high = max(low, start), min(high, first)
        return sum(past.get(week, 0.0) for week in range(low, high)) / (high - low)

    level, expected = mean(first - YEAR, first), []
    for step in range(weeks):
        ratios = []
        for back in range(len(YEAR_WEIGHTS)):
            year = first - (back + 1) * YEAR
            same = year + step % YEAR
            if year >= start and (whole := mean(year, year + YEAR)):
                ratios.append(mean(same - AROUND, same + AROUND + 1) / whole)
        expected.append(level * sum(ratios) / len(ratios) if ratios else level)
    return expected


def revenue_forecast(weekly: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Forecast ``weeks`` weeks twice: the coming ones, and past ones as a test.

    Takes ``weekly_revenue``, which is read several times, so pass a stored table.
    Run ``next`` begins with the week of the latest sale, as that may not be over;
    run ``test`` covers the weeks just before it. Each run learns from the weeks
    before its first only. Returns for each run, week and product sold before the
    run ``week_start`` (a Monday), ``expected`` and, in the test, the ``actual``
    revenue. A product without sales in the last two years is expected to sell
    nothing.
    """
    totals = {r.week: float(r.revenue or 0) for r in weekly.groupBy("week").agg(F.sum("revenue").alias("revenue")).collect()}
    latest = max(totals, default=0)
    week, revenue = F.col("week"), F.col("revenue")
    figures, rows = [], []
    for run, first in (("test", latest - weeks), ("next", latest)):
        years = [(first - (back + 1) * YEAR, first - back * YEAR, w) for back, w in enumerate(YEAR_WEIGHTS)]
        whole = sum(w * total for low, high, w in years for at, total in totals.items() if low <= at < high)
        weight = F.lit(0.0)
        for low, high, w in years:
            weight = F.when((week >= low) & (week < high), w).otherwise(weight)
        figures += [F.sum(weight * revenue.cast("double")).alias(f"{run}_part"), (F.min(week) < first).alias(f"{run}_known")]
        for step, market in enumerate(market_weeks(totals, first, weeks)):
            actual = F.lit(None).cast("decimal(38,2)")
            if run == "test":
                sold = F.sum(F.when(week == first + step, revenue))
                figures.append(F.coalesce(sold, F.lit(0)).cast("decimal(38,2)").alias(f"sold_{step}"))
                actual = F.col(f"sold_{step}")
            part = F.coalesce(F.col(f"{run}_part"), F.lit(0.0)) * (market / whole if whole else 0.0)
            row = F.struct(
                F.lit(run).alias("run"),
                F.lit(_MONDAY + timedelta(weeks=first + step)).alias("week_start"),
                part.alias("expected"),
                actual.alias("actual"),
            )
            rows.append(F.when(F.col(f"{run}_known"), row))
    return (
        weekly.groupBy("stock_code")
        .agg(*figures)
        .select("stock_code", F.explode(F.array_compact(F.array(*rows))).alias("row"))
        .select("row.run", "row.week_start", "stock_code", "row.expected", "row.actual")
    )
