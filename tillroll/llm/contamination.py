"""Find the passages of a benchmark that documents contain.

An item's windows are its runs of ten words. They are searched for all at once
by the method of Wu and Manber: a table says for every short block of bytes how
far the search may jump, as no window can end sooner. Where it may not jump, the
hash of the block picks the windows that could stand there, and a comparison of
the bytes confirms them.

Scale: documents are read once and not shuffled. Each task searches many places
of its texts in step, by array operations. The windows sent to the tasks are
those of a few MB of items; a larger benchmark is searched for in several passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import slices
from tillroll.llm.staging import staged

WINDOW_WORDS = 10
#: Bytes of item text whose windows a pass searches for, about.
PASS_BYTES = 2 << 20
#: Bytes of a block, and of the part of a text that one place of the search covers.
BLOCK, LANE = 8, 512

#: Words are made of digits, letters and all characters beyond ASCII. A-Z are lower-cased.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def folded(text: bytes | None) -> bytes:
    """The words of a text with a space around each; nothing for a text without words."""
    words = (text or b"").translate(_FOLD).split()
    return b" %b " % b" ".join(words) if words else b""


def windows(text: bytes | None, words: int = WINDOW_WORDS) -> Iterator[bytes]:
    """The runs of ``words`` words of a text, or all its words if it has fewer."""
    text = folded(text)
    gaps = [i for i, c in enumerate(text) if c == 32]
    for first, last in zip(gaps, gaps[words:] or gaps[-1:]):
        yield text[first : last + 1]


def _blocks(text: bytes) -> np.ndarray:
    """The eight bytes from every place on, as one number; the text ends with eight more bytes."""
    return np.ndarray(len(text) - 7, "<u8", text, strides=(1,))


class _Search:
    """Jump table and buckets for patterns of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.size = size = min(map(len, patterns))
        self.block = min(BLOCK, size // 2 + 1)
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        self.shift_bits = np.uint64(64 - max(16, (16 * len(patterns)).bit_length()))
        self.jump = np.full(1 << (64 - int(self.shift_bits)), size - self.block + 1, np.uint16)
        heads = _blocks(b"".join(p[:size] for p in patterns) + bytes(8))
        starts = np.arange(len(patterns)) * size
        for end in range(self.block, size + 1):
            self.jump[self._bucket(heads[starts + end - self.block])] = min(size - end, 65_535)
        self.first = np.zeros(len(self.jump), bool)
        self.first[self._ends(heads, starts + size)] = True
        lengths = defaultdict(set)
        for p in patterns:
            lengths[p[:size]].add(len(p))
        self.lengths = dict(lengths)

    def _bucket(self, block: np.ndarray) -> np.ndarray:
        return ((block & self.mask) * _SPREAD >> self.shift_bits).astype(np.int64)

    def _ends(self, blocks: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Bucket of the first and last block of the stretch that ends at each place."""
        return self._bucket((blocks[end - self.size] & self.mask) * _SPREAD ^ blocks[end - self.block])

    def candidates(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Start and end of all stretches that may be a pattern."""
        blocks = _blocks(text)
        at = np.arange(self.size, len(text) - 7, LANE)
        stop = np.minimum(at + LANE, len(text) - 7)
        while len(at):
            jump = self.jump[self._bucket(blocks[at - self.block])]
            ends = at[jump == 0]
            for end in ends[self.first[self._ends(blocks, ends)]].tolist():
                start = end - self.size
                for length in self.lengths.get(text[start:end], ()):
                    yield start, start + length
            at = at + np.maximum(jump, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]


class Benchmark:
    """Items, given as pairs of id and text, ready to be searched for."""

    def __init__(self, items: tuple[tuple[str, bytes], ...], words: int):
        found = defaultdict(set)
        for item, text in items:
            for window in windows(text, words):
                found[window].add(item)
        self.items = {window: tuple(names) for window, names in found.items()}
        by_length = defaultdict(list)
        for window in found:
            by_length[len(window).bit_length()].append(window)
        self.searches = [_Search(patterns) for patterns in by_length.values()]

    def find(self, texts: list[bytes]) -> dict[int, tuple[np.ndarray, list[str]]]:
        """Places of the words hit and the items found, by place of the folded text that has any."""
        joined = b"\n".join(texts) + bytes(8)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        spans = defaultdict(list)
        for search in self.searches:
            for start, end in search.candidates(joined):
                if joined[start:end] in self.items:
                    spans[int(np.searchsorted(begins, start, "right")) - 1].append((start, end))
        found = {}
        for i, places in spans.items():
            gaps = np.flatnonzero(np.frombuffer(texts[i], np.uint8) == 32) + begins[i]
            turns = np.zeros(len(gaps) + 1, np.int64)
            first, last = np.searchsorted(gaps, [(start, end - 1) for start, end in places]).T
            np.add.at(turns, first, 1)
            np.add.at(turns, last, -1)
            items = set().union(*(self.items[w] for w in {joined[start:end] for start, end in places}))
            found[i] = np.flatnonzero(np.cumsum(turns) > 0), sorted(items)
        return found


@lru_cache(maxsize=1)
def _benchmark(items: tuple[tuple[str, bytes], ...], words: int) -> Benchmark:
    return Benchmark(items, words)


def _searched(items: tuple[tuple[str, bytes], ...], words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = _benchmark(items, words)
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                texts = list(map(folded, part.cast(pa.large_binary()).to_pylist()))
                found = benchmark.find(texts)
                hits, names = ([found[i][k] if i in found else [] for i in range(len(texts))] for k in (0, 1))
                rows = batch.slice(at, len(part))
                at += len(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        rows.column("print"),
                        pa.array([max(0, t.count(b" ") - 1) for t in texts], pa.int64()),
                        pa.array(hits, pa.list_(pa.int32())),
                        pa.array(names, pa.list_(pa.string())),
                    ],
                    ["doc_id", "print", "n_words", "hits", "items"],
                )

    return run


def contamination(docs: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``hits`` and ``items`` for every document.

    ``hits`` are the places, from 0, of the words that belong to a window of an
    item, and ``items`` the ids of those items as text, in order. Takes
    ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``. An item of fewer than ``words`` words is one window. A null
    text has no words; items without words or id are never found. Repeated rows
    are returned as often as they occur.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("passage")
    )
    size = items.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    passes = max(1, -(-size // PASS_BYTES))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("print"), "text")
    schema = "doc_id long, print long, n_words long, hits array<int>, items array<string>"

    def search(number: int) -> DataFrame:
        chosen = items.where(F.pmod(F.xxhash64("item", "passage"), F.lit(passes)) == number).collect()
        return texts.mapInArrow(_searched(tuple(sorted({(r.item, bytes(r.passage)) for r in chosen})), words), schema)

    if passes == 1:
        return search(0).drop("print")
    # Equal rows are found alike, so each is put together once and then repeated.
    found = reduce(DataFrame.union, (staged(search(number), "passages") for number in range(passes)))

    def joined(column: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(column)))).alias(column)

    return (
        found.groupBy("doc_id", "print", "n_words")
        .agg(joined("hits"), joined("items"), (F.count("*") / passes).cast("int").alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("print", "copies", "copy")
    )
