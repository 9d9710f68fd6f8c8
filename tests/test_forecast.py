"""Revenue forecasts on weeks made up for the test, and against last year's revenue."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from table_checks import table_set
from tillroll.operators.forecast import market_weeks, revenue_forecast
from tillroll.plans import table_jobs

WEEKLY = "stock_code string, week int, revenue decimal(38,2)"


def test_market_repeats_its_season():
    totals = {week: 300.0 if 40 <= week % 52 < 50 else 100.0 for week in range(104)}
    level = sum(totals[week] for week in range(52)) / 52
    got = market_weeks(totals, 104, 60)
    assert got[0] == got[52] == pytest.approx(100)
    assert got[45] == pytest.approx(300)
    assert market_weeks(totals, 30, 3) == [100.0] * 3
    assert sum(got[:52]) / 52 == pytest.approx(level, rel=0.05)
    assert market_weeks({}, 5, 2) == [0.0, 0.0]


def test_products_share_the_market(spark):
    # Made up for the test: A sells three times as much as B; C is new, D sold long ago only.
    rows = [(c, week, Decimal(v)) for week in range(200, 320) for c, v in (("A", 30), ("B", 10))]
    rows += [("C", 319, Decimal(5)), ("D", 200, Decimal(7)), (None, 318, None)]
    got = {(r.run, r.stock_code, r.week_start): r for r in revenue_forecast(spark.createDataFrame(rows, WEEKLY), 3).collect()}
    monday = [date(1970, 1, 5) + timedelta(weeks=week) for week in range(316, 322)]
    assert {k[2] for k in got if k[0] == "test"} == set(monday[:3])
    assert {k[2] for k in got if k[0] == "next"} == set(monday[3:])
    assert {k[1] for k in got if k[0] == "test"} == {"A", "B", "D"}
    assert {k[1] for k in got if k[0] == "next"} == {"A", "B", "D", None}
    for (run, code, _), r in got.items():
        assert r.expected == pytest.approx({"A": 30, "B": 10}.get(code, 0), abs=0.01)
        assert r.actual == ({"A": 30, "B": 10}.get(code, 0) if run == "test" else None)
    assert revenue_forecast(spark.createDataFrame([], WEEKLY)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_no_worse_than_last_year(spark, tables):
    """Sums over products, and over weeks, are as close to the truth as the same weeks of last year."""
    weekly = defaultdict(float)
    sales = table_jobs.sales(spark, table_set(tables)).where("invoice_ts is not null")
    for r in sales.selectExpr("stock_code", "to_date(invoice_ts) as day", "line_total").collect():
        weekly[r.stock_code, r.day - timedelta(days=r.day.weekday())] += float(r.line_total)
    ours, last = (defaultdict(float) for _ in range(2))
    rows = table_jobs.revenue_forecast(spark, table_set(tables)).where("run = 'test'").collect()
    assert len({(r.week_start, r.stock_code) for r in rows}) == len(rows) > 0
    for r in rows:
        assert float(r.actual) == pytest.approx(weekly.get((r.stock_code, r.week_start), 0.0), abs=0.001)
        for key in (r.week_start, r.stock_code):
            ours[key] += r.expected - float(r.actual)
            last[key] += weekly.get((r.stock_code, r.week_start - timedelta(weeks=52)), 0.0) - float(r.actual)
    for kind in (date, str):
        error, yardstick = (sum(abs(v) for k, v in x.items() if isinstance(k, kind)) for x in (ours, last))
        assert error <= 1.25 * yardstick
