"""Columns that the text jobs return, against plain Python on whole tables with odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tillroll.llm import jobs, token_files
from tillroll.llm.tokens import WordEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def test_secrets_by_plain_search(spark, folder, texts):
    assigned = re.compile(
        r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
    )
    kinds = [("assign", assigned, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    rows = jobs.find_secrets(spark, folder).collect()
    assert {r.doc_id for r in rows} == texts.keys()
    for r in rows:
        found = [
            (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
            for k, (kind, pattern, group, least) in enumerate(kinds)
            for m in pattern.finditer(texts[r.doc_id] or "")
            if len(m[group]) >= least
        ]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == i for _, k, _ in found) for i in range(3)]
        assert r.base_sha256 == sha256(",".join(s for *_, s in sorted(found)).encode()).hexdigest()


def test_quality_statistics_by_plain_count(spark, folder, texts):
    for r in jobs.judge_quality(spark, folder).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), Counter(x for x in text.split("\n") if WORD.search(x))
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.n_dup_lines == sum(n - 1 for n in lines.values())
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_mix_and_shards(spark, folder, texts):
    sources = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    size = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    whole = Counter()
    for i, n in size.items():
        whole[sources[i]] += n
    taken, longest = Counter(), Counter()
    mixed = jobs.mix_sources(spark, folder).collect()
    for r in mixed:
        assert (r["size"], r.source_size) == (size[r.doc_id], whole[sources[r.doc_id]])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r["size"])
    assert len(mixed) == len(texts)
    assert all(abs(taken[r.source] - r.target) <= longest[r.source] / 2 + 1e-6 for r in mixed)
    slots = defaultdict(list)
    for r in jobs.assign_to_shards(spark, folder).collect():
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 8, crc32(raw))
        slots[r.shard].append(r.slot)
    assert slots.keys() == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


@pytest.mark.parametrize("delta", [False, True])
def test_token_files_allow_selective_reads(spark, tmp_path, monkeypatch, delta):
    monkeypatch.setattr(token_files, "ROW_GROUP_BYTES", 50_000)
    words = np.random.default_rng(1).choice(["mug", "tray", "lamp", "red", "tin"], (4_000, 60))
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(words.tolist())], "doc_id long, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, str(tmp_path / "ids"), tokenizer, delta=delta)
    holding, groups = 0, 0
    for path in (tmp_path / "ids").glob("*.parquet"):
        layout = pq.ParquetFile(path).metadata
        for group in map(layout.row_group, range(layout.num_row_groups)):
            columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
            ids = next(c for name, c in columns.items() if name.startswith("ids"))
            assert ids.has_column_index and ids.has_offset_index
            assert ("DELTA_BINARY_PACKED" if delta else "PLAIN_DICTIONARY") in ids.encodings
            seen = columns["doc_id"].statistics
            holding += seen.min <= 1_234 <= seen.max
            groups += 1
    assert holding == 1 < groups
    found = token_files.read_tokens(spark, str(tmp_path / "ids")).where("doc_id = 1234")
    assert "EqualTo(doc_id,1234)" in found._jdf.queryExecution().toString()
    assert found.first().n_tokens == len(found.first().ids)


def test_tokenizers_that_keep_spaces_are_refused():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_new_plain_words_are_encoded_by_the_model_itself(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, whole = WordEncoder(path), Tokenizer.from_file(path)
    plain = "Plain words, twice: words. Wow!!, a$*&%#? don;t".split()
    odd = "it's a1. .a é. café, café. a-b x\x1fy <|endoftext|>. a.b K. ()".split(" ")
    text = " ".join([*plain, *odd])
    assert encoder.encode([text.encode()])[0] == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    monkeypatch.setattr(encoder, "_ids", lambda texts: [b""] * len(texts) if not any(texts) else pytest.fail(str(texts)))
    assert encoder.encode([b"unseen, letters... only"])[0]
