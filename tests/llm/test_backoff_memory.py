"""The memory that a slice of the language model's corpus takes. All words are made up for the test."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from tillroll.llm import backoff_scores


def test_a_slice_takes_few_arrays_of_its_n_grams():
    words = np.random.default_rng(1).integers(0, 50_000, (300, 1_000))
    texts = pa.table({"doc_id": range(300), "text": [" ".join(map(str, row)) for row in words]})
    tracemalloc.start()
    try:
        found = backoff_scores._counted(3, 54, 4)((pa.scalar(0),), texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.num_rows == 4
    # Three n-grams end at each word, of 8 bytes each.
    assert peak < 14 * 3 * 8 * words.size
