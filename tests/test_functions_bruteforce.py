"""Column functions against plain Python arithmetic on generated values.

Each test builds a few thousand random rows (fixed seed), evaluates the Spark
expression in one job and compares every row with Python's ``decimal`` or
string code.
"""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillroll.functions.display import grouped_count, percent_text, product_label, whole_pounds
from tillroll.functions.lines import line_total
from tillroll.functions.money import rounded_ratio

NNBSP = "\u202f"
RNG = random.Random(20240607)


def half_up(value: Fraction, places: int = 2) -> Decimal:
    scaled = value * 10**places
    whole = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    return (Decimal(whole if scaled >= 0 else -whole) / Decimal(10**places)).quantize(Decimal(1).scaleb(-places))


def test_line_total_matches_decimal_arithmetic(spark):
    rows = []
    for _ in range(3000):
        qty = RNG.randint(-20000, 20000)
        price = round(RNG.uniform(-20, 12000), RNG.choice([0, 1, 2, 3, 4]))
        rows.append((qty, price))
    got = spark.createDataFrame(rows, "q int, p double").select("q", "p", line_total("q", "p").alias("t")).collect()
    for r in got:
        exact = Decimal(r.q) * Decimal(repr(r.p)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        assert r.t == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), (r.q, r.p)


def test_rounded_ratio_matches_exact_fractions(spark):
    rows = []
    for _ in range(3000):
        num = Decimal(RNG.randint(-10**12, 10**12)) / 100
        den = RNG.choice([0, 1, 2, 3, 7, 8, 1000, RNG.randint(1, 10**9)])
        rows.append((num, den))
    df = spark.createDataFrame(rows, "n decimal(38,2), d long")
    got = df.select("n", "d", rounded_ratio(F.col("n"), F.col("d")).alias("r")).collect()
    for r in got:
        want = Decimal("0.00") if r.d == 0 else half_up(Fraction(r.n) / r.d)
        assert r.r == want, (r.n, r.d)


def test_percentages_match_exact_fractions(spark):
    rows = [(RNG.randint(0, 10**6), RNG.randint(1, 10**6)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select("a", "b", rounded_ratio(F.col("a"), F.col("b"), scale=100).alias("r")).collect()
    for r in got:
        assert r.r == half_up(Fraction(100 * r.a, r.b)), (r.a, r.b)


def test_whole_pounds_and_counts_round_half_even(spark):
    values = [Decimal(RNG.randint(-10**9, 10**11)) / 100 for _ in range(3000)] + [Decimal("2.50"), Decimal("3.50")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(38,2)")
    got = df.select("v", whole_pounds("v").alias("m"), grouped_count("v").alias("c")).collect()
    for r in got:
        whole = int(r.v.quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
        text = f"{whole:,}".replace(",", NNBSP)
        assert (r.m, r.c) == (f"£{NNBSP}{text}", text), r.v


def test_percent_text_is_the_shortest_decimal_with_a_comma(spark):
    values = [Decimal(RNG.randint(0, 10000)) / 100 for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(38,2)")
    for r in df.select("v", percent_text("v").alias("t")).collect():
        assert r.t == str(float(r.v)).replace(".", ",") + " %", r.v


def test_product_labels_match_python_words(spark):
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyzÈÉÀÇèéàç0123456789/&-'"
    gaps = [" ", "  ", "\t", " ", "   "]
    texts = []
    for _ in range(2000):
        words = ["".join(RNG.choice(alphabet) for _ in range(RNG.randint(1, 9))) for _ in range(RNG.randint(0, 8))]
        text = RNG.choice(["", " "]) + "".join(w + RNG.choice(gaps) for w in words)
        texts.append((text,))
    texts.append((None,))
    df = spark.createDataFrame(texts, "d string")
    for r in df.select("d", product_label("d").alias("l")).collect():
        want = " ".join(w[:1].upper() + w[1:].lower() for w in (r.d or "").split())[:34]
        assert r.l == want, repr(r.d)
