"""Token alignment against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm import alignment

TEXTS = [
    None,
    "",
    " ",
    "  ",
    "a",
    " a",
    "a  b",
    "x\n\n y \n",
    "a▁b",
    "日本語 テスト です",
    "　 b  c",
    "don't <|endoftext|> </s> <s>",
    "é" * 50,
    "é\x00 q",
    " " * 30 + "z",
    "z " * 100,
    "﻿hi there",
    "many   spaces    here",
    "a\t b \t c",
    " 1 22 333 ",
    "a",
]


def latin_bytes() -> dict[str, int]:
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def expected(files):
    """Per text: tokens of both, groups, and how often each pair overlaps; None without tokens."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens, value = True, latin_bytes()

    def spelt(piece: str) -> bytes:
        return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()

    out = []
    for text in TEXTS:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        sides = [[bytes(value[c] for c in t) for t in a.tokens], [spelt(second.id_to_piece(i)) for i in b]]
        if not text or any(b"".join(side) != (" " + text).encode() for side in sides):
            out.append(None)
            continue
        ends = [[sum(map(len, side[: i + 1])) for i in range(len(side))] for side in sides]
        groups, links, last = [], Counter(), 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, side) if last < e <= end] for ids, side in zip((a.ids, b), ends)])
            last = end
        for i, x in enumerate(a.ids):
            for j, y in enumerate(b):
                if ends[0][i] - len(sides[0][i]) < ends[1][j] and ends[1][j] - len(sides[1][j]) < ends[0][i]:
                    links[x, y] += 1
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        out.append((len(a.ids), len(b), len(groups), links, written))
    return out


@pytest.mark.parametrize("stretch", [alignment.STRETCH_BYTES, 7, 40])
def test_groups_and_counts(spark, files, expected, monkeypatch, stretch):
    """Also where texts are cut into stretches in the middle of words and characters."""
    monkeypatch.setattr(alignment, "FAN", 3)
    # Further columns have the names of columns that the operator makes.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string")
    aligned, width = alignment.align(docs, *files, with_groups=True, stretch=stretch)
    holding = Counter(pair for e in expected if e for pair in e[3])
    most = Counter()
    for (a, _), count in holding.items():
        most[a] = max(most[a], count)
    want = {}
    for i, e in enumerate(expected):
        first, second, groups, links, written = e or (0, 0, 0, Counter(), "")
        best = sum(n for pair, n in links.items() if holding[pair] == most[pair[0]])
        want[i] = first, second, groups, links.total(), written, best, sum(n * holding[p] for p, n in links.items())
    for sent in (alignment.SENT_PAIRS, 0):
        monkeypatch.setattr(alignment, "SENT_PAIRS", sent)
        rows = alignment.link_scores(aligned, width).collect()
        got = {r.doc_id: (r.n_first, r.n_second, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in rows}
        assert got == want


def test_empty_table(spark, files):
    aligned, width = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert alignment.link_scores(aligned, width).count() == 0
