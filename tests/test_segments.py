"""Customer segments on figures made up for the test."""

from __future__ import annotations

from decimal import Decimal

from tillroll.operators.segments import customer_segments

FIGURES = "customer_id int, recency_days int, frequency long, monetary decimal(38,2)"


def segments_of(spark, rows):
    table = spark.createDataFrame([(i, r, f, Decimal(m)) for i, (r, f, m) in enumerate(rows)], FIGURES)
    return {r.customer_id: r.segment for r in customer_segments(table).collect()}


def test_similar_customers_share_a_segment(spark):
    groups = [(2, 90, 9000), (3, 10, 700), (400, 9, 600), (700, 1, 5)]
    rows = [(r + i % 2, f, m + i) for i in range(5) for r, f, m in groups]
    got = segments_of(spark, [*rows, (None, 3, 50)])
    assert got == {i: i % 4 + 1 for i in range(20)} | {20: None}


def test_fewer_customers_than_segments(spark):
    assert segments_of(spark, [(5, 1, 10), (5, 1, 10), (90, 1, 99)]) == {0: 2, 1: 2, 2: 1}
    assert segments_of(spark, [(5, 1, 10)] * 2) == {0: 1, 1: 1}
    assert segments_of(spark, []) == {}
