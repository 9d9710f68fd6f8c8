"""Names of products with several spellings, against a comparison of all pairs. All descriptions are made up for the tests."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import numpy as np

from tillroll.operators import cleaning
from tillroll.plans.product_names import MIN_LENGTH, merge_product_names
from tillroll.schema import RAW_SCHEMA


def names_of(spark, rows: list[tuple[str, str | None, int]]) -> dict[tuple[str, str], tuple]:
    """Names, lines and revenue of sales given as code, description and quantity."""
    lines = [(str(i), code, text, n, "2023-01-31 10:00:00", 1.0, 1, "UK") for i, (code, text, n) in enumerate(rows)]
    sales = cleaning.valid_sales(cleaning.enrich_lines(spark.createDataFrame(lines, RAW_SCHEMA)))
    found = merge_product_names(sales).collect()
    assert len({(r.stock_code, r.description) for r in found}) == len(found)
    return {(r.stock_code, r.description): (r.name, r.lines, r.revenue) for r in found}


def test_spellings_of_one_product(spark):
    got = names_of(
        spark,
        [
            ("A", "GLASS LANTERN", 50),
            ("A", "glass  lantern", 1),
            ("A", "CANDLE\u00a0", 70),
            ("A", "GLASS LANTREN", 2),
            ("A", "GLAS LANTREN", 1),
            ("A", "CANDLE", 9),
            ("B", "GLAS LANTERN", 3),
            ("C", "SET OF 3 MUGS", 9),
            ("C", "SET OF 6 MUGS", 5),
            ("D", "RED", 5),
            ("D", "BED", 4),
            ("D", None, 7),
        ],
    )
    assert {k: v[0] for k, v in got.items()} == {
        ("A", "GLASS LANTERN"): "GLASS LANTERN",
        ("A", "glass  lantern"): "GLASS LANTERN",
        ("A", "GLASS LANTREN"): "GLASS LANTERN",
        ("A", "GLAS LANTREN"): "GLASS LANTERN",
        ("A", "CANDLE"): "CANDLE",
        ("A", "CANDLE\u00a0"): "CANDLE",
        ("B", "GLAS LANTERN"): "GLAS LANTERN",
        ("C", "SET OF 3 MUGS"): "SET OF 3 MUGS",
        ("C", "SET OF 6 MUGS"): "SET OF 6 MUGS",
        ("D", "RED"): "RED",
        ("D", "BED"): "BED",
    }
    assert got["A", "GLASS LANTERN"][1:] == (1, Decimal("50.00"))


def test_against_all_pairs(spark):
    random = np.random.default_rng(5)
    rows = []
    for _ in range(400):
        text = list("COPPER KETTLE 2"[: random.integers(6, 16)])
        for _ in range(random.integers(0, 4)):
            text[random.integers(0, len(text))] = random.choice(["", "X", "E", "2"])
        rows.append(("AB"[random.integers(0, 2)], "".join(text).strip(), int(random.integers(1, 9))))
    sold = Counter()
    for code, text, n in rows:
        sold[code, " ".join(text.split())] += n

    def forms(text: str) -> set[str]:
        return {text} | {text[:i] + text[i + 1 :] for i in range(len(text)) if len(text) >= MIN_LENGTH}

    def digits(text: str) -> str:
        return "".join(x for x in text if x.isdigit())

    def name(code: str, text: str) -> str:
        like = [(n, t) for (c, t), n in sold.items() if c == code and digits(t) == digits(text) and forms(t) & forms(text)]
        best = max(like)[1]
        return text if best == text else name(code, best)

    got = names_of(spark, rows)
    assert {k: v[0] for k, v in got.items()} == {(c, t): name(c, " ".join(t.split())) for c, t, _ in rows}
    # Some names are taken over several steps.
    assert any(not forms(" ".join(t.split())) & forms(v[0]) for (_, t), v in got.items())


def test_no_sales(spark):
    assert names_of(spark, [("A", "GLASS LANTERN", -1)]) == {}
