"""Score documents by a stupid-backoff language model of the whole corpus.

A word's score is how often it follows the two words before it, relative to how
often these two stand anywhere. Where no other document holds the three
words, the score backs off to two words and then to the word's share of
all words, times a factor for each step; a word that no other document holds
counts once. What a document itself holds is no evidence for it, so repeats
don't raise its score. ``order`` sets the length of the longest n-grams.

Documents are dealt out to slices by their ids. A slice counts its own n-grams
and sends each once, with its count, to the partition that the hash of the n-gram
names. There the counts of all slices are added up. The sums return to the
slices that asked, are joined to the n-grams of every document, and their
logarithms are added up.

Scale: slices and partitions keep their size while their number grows with the
corpus. A slice sends an n-gram once, so even one that makes up most of the
corpus is a small part of its partition's rows. Each slice has a row for every
partition, at most as many as it has n-grams; larger slices mean fewer rows,
and need more memory in each task.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import mixed, word_hashes
from tillroll.llm.staging import staged

BACKOFF = 0.4
#: Words in the longest n-grams.
ORDER = 3
#: UTF-8 bytes of text that make up a slice, on average.
SLICE_BYTES = 8 << 20
#: Bits of a key beyond those that number the corpus' bytes: one n-gram in a million shares its key.
SPARE_BITS = 20

_COUNTS = pa.schema([("slice", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_SUMS = pa.schema([("slice", pa.int64()), ("part", pa.int64()), ("counts", pa.binary())])
_SCORES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_scored", pa.int64()),
        ("n_backed_off", pa.int64()),
        ("logs", pa.float64()),
    ]
)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first: the zeros of small numbers stand together and compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _joined(column: pa.ChunkedArray, size: int, change=lambda numbers: numbers) -> np.ndarray:
    """The numbers of all rows in one array of ``size``, unpacked row by row."""
    out, at = np.empty(size, np.uint64), 0
    for row in column:
        numbers = change(_unpacked(row.as_buffer()))
        out[at : at + len(numbers)] = numbers
        at += len(numbers)
    return out


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, and the place of each key among them, in half the memory of ``np.unique``."""
    order = np.argsort(keys).astype(np.int32)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    places = np.empty(len(keys), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - 1
    return keys[new], places


class _Slice:
    """The n-grams of some documents: their distinct keys, ascending, and which of them end at each word."""

    def __init__(self, table: pa.Table, order: int, bits: int):
        self.ids, doc = np.unique(table["doc_id"].to_numpy(), return_inverse=True)
        words, bounds = word_hashes(table["text"].combine_chunks(), lower=True)
        sizes = np.diff(bounds)
        self.doc = np.repeat(doc.astype(np.int32), sizes)
        #: Words of context that each word has in its text.
        self.context = np.minimum(np.arange(len(words)) - np.repeat(bounds[:-1], sizes), order - 1).astype(np.int32)
        self.ends = [np.flatnonzero(self.context >= k).astype(np.int32) for k in range(order)]
        grams, keys = words, [words]
        for at in self.ends[1:]:
            grams = mixed(mixed(np.roll(grams, 1)) + words)
            keys.append(grams[at])
        del grams, words
        for i, part in enumerate(keys):
            keys[i] = part >> np.uint64(64 - bits)
        joined = np.concatenate(keys)
        del keys, part
        self.keys, self.key = _distinct(joined)

    def elsewhere(self, sums: np.ndarray) -> list[np.ndarray]:
        """For each length, how often other documents hold the n-gram that ends at each word."""
        found = []
        for at, key in zip(self.ends, np.split(self.key, np.cumsum([len(x) for x in self.ends])[:-1])):
            _, held = _distinct(key.astype(np.int64) * len(self.ids) + self.doc[at])
            counts = np.zeros(len(self.doc), np.int64)
            counts[at] = sums[key] - np.bincount(held)[held]
            found.append(counts)
        return found


def _counted(order: int, bits: int, parts: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        found = _Slice(table, order, bits)
        counts = np.bincount(found.key, minlength=len(found.keys))
        # Partitions hold ranges of keys of the same width.
        part = found.keys >> np.uint64(bits - 32)
        part *= np.uint64(parts)
        part >>= np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
        named = part[starts].astype(np.int64)
        ranges = list(zip(starts, np.append(starts[1:], len(part))))
        del part
        return pa.table(
            [
                pa.array(np.full(len(named), key[0].as_py())),
                pa.array(named),
                pa.array([_packed(np.diff(found.keys[a:b], prepend=np.uint64(0))) for a, b in ranges], pa.binary()),
                pa.array([_packed(counts[a:b]) for a, b in ranges], pa.binary()),
            ],
            schema=_COUNTS,
        )

    return run


def _added_up(table: pa.Table) -> pa.Table:
    """The sum over all slices in place of each slice's own count."""
    ends = np.cumsum([len(x.as_buffer()) // 8 for x in table["keys"]])
    _, key = _distinct(_joined(table["keys"], ends[-1], np.cumsum))
    sums = np.bincount(key, _joined(table["counts"], ends[-1]))[key]
    parts = [_packed(x) for x in np.split(sums, ends[:-1])]
    return pa.table([table["slice"], table["part"], pa.array(parts, pa.binary())], schema=_SUMS)


def _scored(order: int, bits: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = _Slice(table, order, bits)
        answers = answers.select(["part", "counts"]).sort_by("part")
        counts = found.elsewhere(_joined(answers["counts"], len(found.keys)).view(np.int64))
        logs = np.log(np.maximum(counts[0], 1))
        used = np.zeros(len(logs), np.int64)
        for k in range(1, order):
            at = np.flatnonzero(counts[k])
            logs[at] = np.log(counts[k][at]) - np.log(np.maximum(counts[k - 1][at - 1], counts[k][at]))
            used[at] = k
        logs += log(BACKOFF) * (found.context - used)
        scored = found.context > 0
        sums = [np.bincount(found.doc, w, len(found.ids)) for w in (None, scored, scored & (used == 0), scored * logs)]
        return pa.table([pa.array(found.ids), *(pa.array(x.astype(t)) for x, t in zip(sums, ("i8", "i8", "i8", "f8")))], schema=_SCORES)

    return run


def backoff_scores(docs: DataFrame, order: int = ORDER, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id``, ``n_scored``, ``n_backed_off`` and ``score`` for every row.

    ``score`` is the mean natural logarithm over a text's words but the first,
    A-Z lower-cased; higher means more like the rest of the corpus. It is null
    for a text of fewer than two words, a null text, and a null ``doc_id``.
    ``n_backed_off`` counts the words scored by their own share alone.
    Rows with equal ids are scored as one document. ``order`` is 2 or more.
    """
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // slice_bytes))
    bits = min(64, max(32, size.bit_length() + SPARE_BITS))
    sliced = rows.where("doc_id is not null and text is not null").withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    )
    sums = (
        sliced.groupBy("slice")
        .applyInArrow(_counted(order, bits, parts), "slice long, part long, keys binary, counts binary")
        .groupBy("part")
        .applyInArrow(_added_up, "slice long, part long, counts binary")
    )
    scores = staged(
        sliced.groupBy("slice")
        .cogroup(sums.groupBy("slice"))
        .applyInArrow(_scored(order, bits), "doc_id long, n_words long, n_scored long, n_backed_off long, logs double"),
        "scores",
    )
    total = scores.agg(F.sum("n_words")).first()[0] or 0
    share = F.col("n_backed_off") * F.log(F.greatest(total - F.col("n_words"), F.lit(1)))
    return rows.select("doc_id").join(scores, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
        F.coalesce("n_backed_off", F.lit(0)).alias("n_backed_off"),
        F.when(F.col("n_scored") > 0, (F.col("logs") - share) / F.col("n_scored")).alias("score"),
    )
