"""Every stage of the corpus pipeline on few rows. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline
from tillroll.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copies int, copy string, number long"


def prose(start: int, words: int = 150) -> str:
    """Lines without repeated words; another start shares none of them."""
    return "\n".join(" ".join(f"w{start + i + k}" for k in range(10)) + "." for i in range(0, words, 10))


ROWS = [
    (1, prose(1_000)),
    (1, prose(1_000)),
    (1, prose(2_000)),
    (2, prose(2_000) + " more"),
    (3, prose(3_000) + " password = hunter2hunter2"),
    (4, None),
    (5, ""),
    (None, prose(5_000)),
    (None, prose(6_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{n % 2}", len(t or ""), 7, "x", 9) for n, (i, t) in enumerate(ROWS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_duplicates_leave_one_row(spark, docs):
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.schema == docs.schema
    texts = Counter(r.text and r.text.removesuffix(" more") for r in kept.collect())
    assert texts == Counter({t and t.removesuffix(" more") for _, t in ROWS})


def test_secrets_are_redacted(spark, docs):
    found = {r.doc_id: r for r in pipeline.redact_secrets(spark, docs, "").collect()}
    assert "hunter2" not in found[3].text and found[3].text.startswith(prose(3_000))
    assert found[3].n_chars == len(found[3].text)
    assert found[2].text == ROWS[3][1] and found[4].text is None


def test_mixing_repeats_rows_whole(spark, docs):
    mixed = pipeline.mix_sources(spark, docs, "")
    assert mixed.schema == docs.schema
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}


def test_packing_keeps_all_ids(spark, docs):
    rows = pipeline.pack_sequences(spark, docs, "").collect()
    assert len(rows) == len(ROWS)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (a, at, length), (b, start, _) in zip(places, places[1:]):
        assert start == (at + length if a == b else 0)
    assert all(len(r.ids) == r.length and r.ids[-1] == 0 for r in rows)
    assert len({tuple(r.ids) for r in rows if r.doc_id == 1}) == 2


def test_token_ids_travel_compressed():
    ids = np.random.default_rng(1).zipf(1.5, 2048).clip(0, 49_000).astype("<i4")
    data = packing._compact(ids.tobytes())
    assert len(data) < ids.nbytes / 2
    assert packing._expanded(data, len(ids)).tolist() == ids.tolist()


def test_all_stages(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(1, 1), (2, 1), (5, 0)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = pipeline.run(spark, str(tmp_path)).collect()
    assert rows and {r.doc_id for r in rows} <= {i for i, _ in ROWS}
