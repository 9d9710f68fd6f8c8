"""Cancelled units against a search through all earlier sales, one unit at a time."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from table_checks import table_set
from tillroll.operators.cleaning import cancelled_lines, enrich_lines, valid_sales
from tillroll.operators.returns import net_sales
from tillroll.schema import RAW_SCHEMA


def expected(typed) -> Counter:
    sales = [[r, 0] for r in valid_sales(typed).collect()]
    by_product = {}
    for sale in sales:
        by_product.setdefault((sale[0].customer_id, sale[0].stock_code), []).append(sale)
    back = [r for r in cancelled_lines(typed).where("quantity < 0 and invoice_ts is not null").collect() if r.customer_id is not None]
    for line in sorted(back, key=lambda r: r.invoice_ts):
        for _ in range(-line.quantity):
            found = [
                s
                for s in by_product.get((line.customer_id, line.stock_code), [])
                if s[0].invoice_ts and s[0].invoice_ts <= line.invoice_ts and s[1] < s[0].quantity
            ]
            if not found:
                break
            max(found, key=lambda s: (s[0].invoice_ts, s[0].unit_price, s[0].invoice_no, s[0].quantity))[1] += 1
    out = Counter()
    for r, n in sales:
        price = Decimal(repr(r.unit_price)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        total = ((r.quantity - n) * price).quantize(Decimal("0.01"), ROUND_HALF_UP)
        out[r.invoice_no, r.stock_code, r.customer_id, r.invoice_ts, r.quantity, r.unit_price, n, total] += 1
    return out


def line(invoice, quantity, hour, price=2.5, customer=7, code="P1"):
    return (invoice, code, "TRAY", quantity, f"2024-01-01 {hour:02}:00:00", price, customer, "France")


# Made up for the test: sales at one time, cancellations of more than was sold, and some that match nothing.
LINES = [
    line("1", 5, 8),
    line("2", 3, 9),
    line("3", 3, 9, 3.0),
    line("3", 3, 9, 3.0),
    line("C4", -4, 9),
    line("5", 9, 10),
    line("C6", -1, 10, customer=None),
    line("C7", -30, 11, code=" P1 "),
    line("C7", -1, 11, code="p1"),
    line("8", 2, 12),
    line("9", 1, 8, code="P2"),
]


@pytest.mark.parametrize("partitions", [1, 5])
def test_made_up_lines(spark, partitions):
    typed = enrich_lines(spark.createDataFrame(LINES, RAW_SCHEMA).repartition(partitions))
    got = net_sales(typed)
    assert Counter(map(tuple, got.collect())) == expected(typed)
    assert {r.units_cancelled for r in got.where("invoice_no in ('8', '9')").collect()} == {0}


def test_dirty_lines(spark):
    typed = enrich_lines(spark.read.parquet(f"{table_set('odd')}/invoice_lines.parquet"))
    assert Counter(map(tuple, net_sales(typed).collect())) == expected(typed)
