"""Price periods updated source by source equal those worked out from all lines in plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from table_checks import table_set
from tillroll.operators.cleaning import enrich_lines, valid_sales
from tillroll.plans.price_history import read_periods, update_prices


def expected(typed) -> set[tuple]:
    paid = defaultdict(lambda: defaultdict(set))
    for r in valid_sales(typed).where("invoice_ts is not null and line_total is not null").collect():
        price = Decimal(repr(r.unit_price)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        paid[r.stock_code, r.invoice_ts.date()][price].add(r.invoice_no)
    days = defaultdict(list)
    for (code, day), prices in sorted(paid.items()):
        price = max(prices, key=lambda p: (len(prices[p]), p))
        if not days[code] or days[code][-1][1] != price:
            days[code].append((day, price))
    return {
        (code, day, after[0] - timedelta(1) if after else None, price)
        for code, periods in days.items()
        for (day, price), after in zip(periods, [*periods[1:], None])
    }


def test_updates_extend_split_and_join_periods(spark, tmp_path):
    store = str(tmp_path / "prices")
    raw = spark.read.parquet(f"{table_set('odd')}/invoice_lines.parquet")
    # Days and orders are spread over the sources, and repeated lines stand in two of them.
    part = F.pmod(F.xxhash64("invoice_no", "unit_price"), F.lit(3)).cast("string")
    typed = enrich_lines(raw.withColumn("source", part), "source").persist()
    assert update_prices(typed.where("source = '0'"), store) == ["0"]
    assert {tuple(r) for r in read_periods(spark, store).collect()} == expected(typed.where("source = '0'"))
    assert sorted(update_prices(typed, store)) == ["1", "2"]
    assert update_prices(typed, store) == []
    got = [tuple(r) for r in read_periods(spark, store).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(typed)
    typed.unpersist()
