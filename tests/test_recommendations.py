"""Recommended products against the most popular ones, and on purchases made up for the test."""

from __future__ import annotations

import time
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from table_checks import table_set
from tillroll.operators import recommendations
from tillroll.plans import table_jobs


def test_customers_get_what_similar_ones_buy(spark, monkeypatch):
    # Made up for the test: two groups of customers, each with six products of its own.
    rows = [(u, f"{'AB'[u % 2]}{p}", 3) for u in range(40) for p in range(6) if p != u // 2 % 6]
    bought = spark.createDataFrame(rows, "customer_id int, stock_code string, days long")
    whole = {(r.customer_id, r.position): r.stock_code for r in recommendations.likely_products(bought, 3).collect()}
    assert len(whole) == 120
    assert all(whole[u, 1] == f"{'AB'[u % 2]}{u // 2 % 6}" for u in range(40))
    monkeypatch.setattr(recommendations, "BLOCK_CUSTOMERS", 7)
    monkeypatch.setattr(recommendations, "BLOCK_PRODUCTS", 5)
    parts = {(r.customer_id, r.position): r.stock_code for r in recommendations.likely_products(bought, 30).collect()}
    assert Counter(u for u, _ in parts) == dict.fromkeys(range(40), 7)
    assert all(parts[u, 1] == whole[u, 1] for u in range(40))
    assert not {(u, code) for (u, _), code in parts.items()} & {(u, code) for u, code, _ in rows}
    assert recommendations.likely_products(bought.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_nearly_as_many_hits_as_popular_products(spark, tables):
    path = table_set(tables)
    rows = table_jobs.customer_recommendations(spark, path).collect()
    sales = table_jobs.sales(spark, path).where("invoice_ts is not null")
    days = sales.selectExpr("customer_id", "stock_code", "to_date(invoice_ts) as day").distinct().collect()
    cut = max(r.day for r in days) - timedelta(days=28)
    had, later = defaultdict(set), defaultdict(set)
    for r in days:
        if r.customer_id is not None:
            (had if r.day <= cut else later)[r.customer_id].add(r.stock_code)
    popular = [code for code, _ in Counter(c for codes in had.values() for c in codes).most_common()]
    tested = [r for r in rows if r.run == "test"]
    assert {(r.customer_id, r.position) for r in tested} == {
        (u, i + 1) for u, codes in had.items() for i in range(min(10, len(popular) - len(codes)))
    }
    assert all(r.stock_code not in had[r.customer_id] and r.bought == (r.stock_code in later[r.customer_id]) for r in tested)
    assert all(r.bought is None and r.stock_code not in had[r.customer_id] | later[r.customer_id] for r in rows if r.run == "next")
    yardstick = sum(len(set([c for c in popular if c not in codes][:10]) & later[u]) for u, codes in had.items())
    assert sum(r.bought for r in tested) >= 0.8 * yardstick


def test_the_best_of_many_products_are_found_without_sorting_all():
    rng = np.random.default_rng(0)
    customers, products, n = 1_000, 8_000, 10
    # Every product is there three times, so that some tie for the last place.
    likes, fit = rng.random((customers, 2)), np.tile(rng.random((products // 3 + 1, 2)), (3, 1))[:products]
    people = pa.table({"customer_id": np.arange(customers), "features": list(likes), "bought": [[c, 7] for c in range(customers)]})
    codes = [f"{p:05}" for p in range(products)]
    goods = pa.table({"product": np.arange(products), "stock_code": codes, "share": np.zeros(products), "features": list(fit)})

    start = time.perf_counter()
    got = recommendations._best(n)(people, goods)
    taken = time.perf_counter() - start
    scores = likes @ fit.T
    scores[np.arange(customers), np.arange(customers)] = scores[:, 7] = -np.inf
    start = time.perf_counter()
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :n]
    assert taken < (time.perf_counter() - start) / 2
    assert got["customer_id"].to_pylist() == [c for c in range(customers) for _ in range(n)]
    assert got["stock_code"].to_pylist() == [codes[p] for p in expected.ravel()]
