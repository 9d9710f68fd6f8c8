"""Benchmark passages in documents against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm import contamination
from tillroll.llm.jobs import find_contamination

ITEMS = {
    1: "One two three four five six seven eight nine ten eleven twelve",
    2: "Short item, here",
    3: "one",
    4: "...",
    5: None,
    6: "Élan VITAL ñandú 42 one two three four five six seven",
}
DOCS = {
    1: "Zero one, TWO three - four five six seven eight nine ten; eleven thirteen",
    2: "two three four five six seven eight nine ten eleven twelve two three",
    3: "a short item here and a SHORT item: here short item there",
    4: "ones twone élan vital ñandú 42 one two three four five six",
    5: "Élan vital ñandú 42 one two three four five six seven" * 2,
    6: "",
    7: None,
    8: " ,.! ",
    9: "one\none",
    10: "nothing to see " * 3_000 + "short item here",
}


def words(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


@pytest.mark.parametrize("pass_bytes", [contamination.PASS_BYTES, 40])
def test_against_a_plain_search(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(contamination, "PASS_BYTES", pass_bytes)
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*DOCS.items(), (1, DOCS[1])]], "doc_id long, text string, items string")
    items = spark.createDataFrame([*ITEMS.items(), (None, "nothing to see")], "item_id long, text string")
    want = []
    for i, text in [*DOCS.items(), (1, DOCS[1])]:
        doc, hits, found = words(text), set(), set()
        for item, passage in ITEMS.items():
            for at in range(max(1, len(words(passage)) - 9)):
                window = words(passage)[at : at + 10]
                for start in range(len(doc)):
                    if window and doc[start : start + len(window)] == window:
                        hits.update(range(start, start + len(window)))
                        found.add(str(item))
        want.append((i, len(doc), sorted(hits), sorted(found)))
    rows = contamination.contamination(docs, items).collect()
    assert sorted((r.doc_id, r.n_words, r.hits, r["items"]) for r in rows) == sorted(want)


def test_empty_tables(spark, tmp_path):
    for name, columns in (("documents", "doc_id long, text string"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert find_contamination(spark, str(tmp_path)).count() == 0
    docs = spark.createDataFrame(list(DOCS.items()), "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contamination(docs, empty).where(F.size("hits") > 0).count() == 0
