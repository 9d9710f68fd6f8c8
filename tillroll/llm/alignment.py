"""Align the tokens of two tokenizers on the same texts.

Places where tokens of both end cut a text into groups, the smallest parts that
both see as whole tokens. Within a group, tokens are linked where their bytes
overlap. How many documents hold a link tells which token of one vocabulary
best stands for one of the other.

Both tokenizers start anew at a single space between other characters. A stretch
of a text is therefore a fragment of three parts: open bytes before its first
such place, closed groups, and open bytes after its last one. Fragments are put
together in any grouping, as long as they stay in order: the open bytes that meet
are closed then. So a very long text is cut into stretches anywhere, spread over
tasks, and composed by a reduction tree.

Scale: other texts are one fragment and done in the first pass. Words recur, so
each task aligns a word once and keeps it in a table of bounded size. The counts
of linked tokens have at most one row for each pair of the vocabularies that
occurs. They are sent to all tasks up to a fixed number, and joined by a salted
shuffle beyond it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain, compress
from operator import not_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import slices
from tillroll.llm.staging import staged

#: Bytes of a stretch; longer texts are cut. Stretches that one task composes at a time.
STRETCH_BYTES, FAN = 1 << 20, 16
#: Bytes of text that a task aligns at a time.
SLICE_BYTES = 2 << 20
#: Words that a task keeps at once, and the longest that it keeps.
KEPT_WORDS, KEPT_BYTES = 600_000, 48
#: Pairs of tokens whose counts are sent to every task.
SENT_PAIRS = 2_000_000
#: Parts that the rows of a frequent pair are spread over.
SALTS = 32

#: Parts of a text that byte-level vocabularies of this kind encode one by one.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: First bytes of characters that are no white space: all of ASCII's, and most others.
_VISIBLE = rb"\x21-\x7E\xC3-\xDF\xE4-\xF4"
#: A place where both tokenizers start anew.
_START = re.compile(rb"(?<=[^ ])(?= [" + _VISIBLE + rb"])")
_STARTS_WORD = frozenset(c for c in map(bytes, zip(range(256))) if re.match(rb"[" + _VISIBLE + rb"]", c))


class Groups(NamedTuple):
    """Closed groups in a row: their ids as text, tokens of the first vocabulary, linked pairs.

    ``sound`` tells whether the tokens of both vocabularies spell the text.
    """

    text: bytes = b""
    n_first: int = 0
    pairs: bytes = b""
    sound: bool = True


class Fragment(NamedTuple):
    """Open bytes, closed groups and open bytes; all is ``before`` where neither tokenizer starts anew."""

    before: bytes
    groups: Groups | None = None
    after: bytes = b""


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 are their own byte; the other bytes follow in order from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def joined(groups: list[Groups]) -> Groups:
    """Groups of neighbouring parts of a text as one."""
    texts, firsts, pairs, sound = zip(*groups) if groups else ((), (), (), ())
    return Groups(b";".join(filter(None, texts)), sum(firsts), b"".join(pairs), all(sound))


class Aligner:
    """Closes and composes fragments of texts, each text with a space before it."""

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(first, encoding="utf-8") as file:
            saved = json.load(file)
        model, special = saved["model"], {token["id"] for token in saved["added_tokens"]}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{first}: tokens are not numbered in the order in which they are merged")
        values = _byte_values()
        ranks = {bytes(map(values.__getitem__, t)): i for t, i in model["vocab"].items() if i not in special}
        self._first = Encoding("first", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self._second = SentencePieceProcessor(model_file=second)
        tokens = dict.fromkeys(range(max(ranks.values()) + 1), b"") | {i: token for token, i in ranks.items()}
        pieces = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        self._bytes = (
            list(tokens.values()),
            [
                bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.replace("\u2581", " ").encode()
                for i, p in enumerate(pieces)
            ],
        )
        self._lengths = [np.array(list(map(len, table))) for table in self._bytes]
        self.width = len(pieces)
        self.kind = np.dtype("<i4" if len(tokens) * self.width <= 1 << 31 else "<i8")
        # An id within a group, at the end of its first half, and at its end.
        self._names = [b"%d%b" % (i, sign) for i in range(max(len(tokens), len(pieces))) for sign in (b",", b"|", b";")]
        self._name_lengths = np.array(list(map(len, self._names)))
        self._known: dict[bytes, Groups] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Align words that stand by themselves, all at once."""
        spelt = [w.decode(errors="replace") for w in words]
        first = [self._first.encode_ordinary(" " + t) for t in spelt]
        second = self._second.encode(spelt, num_threads=1)
        if any(self._spelt(side, ids) != b" " + b" ".join(words) for side, ids in ((0, first), (1, second))):
            sound = [
                self._spelt(0, [a]) == b" " + w == self._spelt(1, [b]) for w, a, b in zip(words, first, second)
            ]
            self._known.update((w, Groups(sound=False)) for w in compress(words, map(not_, sound)))
            words, first, second = (list(compress(x, sound)) for x in (words, first, second))
        if not words:
            return
        ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in (first, second)]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self._lengths, ids)]
        word_ends = np.cumsum([len(w) + 1 for w in words])

        # A link begins wherever a token of either side does.
        ends_here = np.zeros((2, word_ends[-1] + 1), bool)
        for side in (0, 1):
            ends_here[side, ends[side]] = True
        begins = ends_here.any(axis=0)
        begins[[0, -1]] = True, False
        at = np.flatnonzero(begins)
        a, b = (i[np.cumsum(e)[at]] for i, e in zip(ids, ends_here))
        pairs = (a * self.width + b).astype(self.kind).tobytes()
        links = (np.cumsum(begins)[word_ends - 1] * self.kind.itemsize).tolist()

        # Groups as text: the ids of the first side, then those of the second, each with the sign after it.
        closed = ends_here.all(axis=0)
        before = np.cumsum(closed)
        group = [before[e - 1] for e in ends]
        sign = [closed[e] * last for e, last in zip(ends, (1, 2))]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        names = np.concatenate([i * 3 + s for i, s in zip(ids, sign)])[order]
        text = b"".join(map(self._names.__getitem__, names.tolist()))
        counts = [list(map(len, side)) for side in (first, second)]
        texts = np.cumsum(self._name_lengths[names])[np.cumsum(np.add(*counts)) - 1].tolist()
        self._known.update(
            (w, Groups(text[t0 : t1 - 1], n, pairs[p0:p1], True))
            for w, t0, t1, n, p0, p1 in zip(words, [0, *texts], texts, counts[0], [0, *links], links)
        )

    def _spelt(self, side: int, ids: list[list[int]]) -> bytes:
        return b"".join(map(self._bytes[side].__getitem__, chain.from_iterable(ids)))

    def close(self, texts: list[list[bytes]]) -> list[Groups]:
        """Groups of texts, given as the parts that both tokenizers take by themselves, without the space before each."""
        new = set().union(*texts).difference(self._known)
        if len(self._known) + len(new) > KEPT_WORDS:
            self._known.clear()
            new = set().union(*texts)
        if new:
            self._learn(list(new))
        found = [joined(list(map(self._known.__getitem__, words))) for words in texts]
        for word in new:
            if len(word) > KEPT_BYTES:
                del self._known[word]
        return found

    def align(self, texts: list[bytes]) -> list[Groups]:
        """Groups of whole texts."""
        return self.close([_parts(text) if text else [] for text in texts])

    def fragment(self, stretch: bytes) -> Fragment:
        """A stretch of a text that may start and end anywhere."""
        before, *parts = _START.split(stretch)
        if not parts:
            return Fragment(before)
        return Fragment(before, self.close([[p[1:] for p in parts[:-1]]])[0], parts[-1])

    def compose(self, fragments: list[Fragment]) -> Fragment:
        """Neighbouring fragments as one."""
        before, groups, after = fragments[0]
        row = [groups]
        for f in fragments[1:]:
            if groups is None:
                before, groups, after = before + f.before, f.groups, f.after
                row = [groups]
            elif f.groups is None:
                after += f.before
            else:
                row += [*self.align([(after + f.before)[1:]]), f.groups]
                after = f.after
        return Fragment(before, None if groups is None else joined(row), after)

    def finish(self, whole: Fragment) -> Groups:
        """Groups of a text whose space and bytes are one fragment."""
        if whole.groups is None:
            return self.align([whole.before[1:]])[0]
        first, last = self.align([whole.before[1:], whole.after[1:]])
        return joined([first, whole.groups, last])


def _parts(text: bytes) -> list[bytes]:
    """Parts of a text that both tokenizers take by themselves, without the space before each."""
    words = text.split(b" ")
    if all(map(_STARTS_WORD.__contains__, [w[:1] for w in words])):
        return words
    return [part[1:] for part in _START.split(b" " + text)]


@cache
def aligner(first: str, second: str) -> Aligner:
    """The worker's aligner, kept from task to task."""
    return Aligner(first, second)


_WHOLE = (
    "row long, doc_id long, n_first long, n_second long, n_groups long, n_links long, "
    "groups_sha256 string, groups string, pairs array<{kind}>, times array<int>"
)
_FRAGMENT = {
    "row": pa.int64(),
    "doc_id": pa.int64(),
    "place": pa.int64(),
    "before": pa.binary(),
    "after": pa.binary(),
    "closed": pa.bool_(),
    "text": pa.binary(),
    "n_first": pa.int64(),
    "pairs": pa.binary(),
    "sound": pa.bool_(),
}
_FRAGMENT_COLUMNS = (
    "row long, doc_id long, place long, before binary, after binary, closed boolean, "
    "text binary, n_first long, pairs binary, sound boolean"
)


def _whole(rows: pa.Array, docs: pa.Array, found: list[Groups], kind: np.dtype, with_groups: bool) -> pa.RecordBatch:
    """Counts, checksum and linked pairs of whole texts. Those whose tokens spell another text have none."""
    found = [g if g.sound else Groups() for g in found]
    pairs = [np.unique(np.frombuffer(g.pairs, kind), return_counts=True) for g in found]
    ends = pa.array(np.cumsum([0, *(len(p) for p, _ in pairs)]), pa.int32())
    groups = [g.text.count(b"|") for g in found]
    links = [len(g.pairs) // kind.itemsize for g in found]
    return pa.RecordBatch.from_pydict(
        {
            "row": rows,
            "doc_id": docs,
            "n_first": pa.array([g.n_first for g in found], pa.int64()),
            # A group of m and n tokens has m + n - 1 links.
            "n_second": pa.array([k + n - g.n_first for k, n, g in zip(links, groups, found)], pa.int64()),
            "n_groups": pa.array(groups, pa.int64()),
            "n_links": pa.array(links, pa.int64()),
            "groups_sha256": pa.array([sha256(g.text).hexdigest() if g.text else "" for g in found]),
            "groups": pa.array([g.text.decode() if with_groups else None for g in found], pa.string()),
            "pairs": pa.ListArray.from_arrays(ends, pa.array(np.concatenate([p for p, _ in pairs]).astype(kind))),
            "times": pa.ListArray.from_arrays(ends, pa.array(np.concatenate([n for _, n in pairs]), pa.int32())),
        }
    )


def _read(table: pa.Table | pa.RecordBatch) -> list[Fragment]:
    return [
        Fragment(r["before"], Groups(r["text"], r["n_first"], r["pairs"], r["sound"]) if r["closed"] else None, r["after"])
        for r in table.to_pylist()
    ]


def _written(row: int, doc_id: int | None, place: int, f: Fragment) -> pa.RecordBatch:
    values = (row, doc_id, place, f.before, f.after, f.groups is not None, *(f.groups or Groups()))
    return pa.RecordBatch.from_pydict({n: pa.array([v], t) for v, (n, t) in zip(values, _FRAGMENT.items())})


def align(
    docs: DataFrame, first: str, second: str, with_groups: bool = False, stretch: int = STRETCH_BYTES
) -> tuple[DataFrame, int]:
    """Groups and linked pairs of tokens for every document, and the width of a pair.

    ``first`` is a byte-level BPE file of the ``tokenizers`` library, ``second`` a
    ``sentencepiece`` model that adds a space before a text; every executor
    must be able to read both. Texts get a space before them for ``first`` too.

    Returns ``row`` (unique), ``doc_id``, ``n_first``, ``n_second``,
    ``n_groups``, ``n_links``, ``groups_sha256``, ``groups`` (null unless
    ``with_groups``), the distinct ``pairs`` and how many ``times`` each is
    linked. A pair is the id of ``first`` times the width plus that of
    ``second``. Groups are written as ``1,2|3;4|5,6``. A text that is null,
    empty, or spelt differently by the tokens of either has no tokens and an
    empty checksum.
    """
    known = aligner(first, second)
    kind, schema = known.kind, _WHOLE.format(kind="int" if known.kind.itemsize == 4 else "long")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column("text"), SLICE_BYTES):
                rows, at = batch.slice(at, len(part)), at + len(part)
                found = aligner(first, second).align([t or b"" for t in part.to_pylist()])
                yield _whole(rows.column("row"), rows.column("doc_id"), found, kind, with_groups)

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                yield _written(r["row"], r["doc_id"], r["place"], aligner(first, second).fragment(r["text"]))

    def composed(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        row, doc_id, place = (table[c][0].as_py() for c in ("row", "doc_id", "place"))
        return pa.Table.from_batches([_written(row, doc_id, place // FAN, aligner(first, second).compose(_read(table)))])

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, fragment in enumerate(_read(batch)):
                row = batch.slice(i, 1)
                found = aligner(first, second).finish(fragment)
                yield _whole(row.column("row"), row.column("doc_id"), [found], kind, with_groups)

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")
    )
    is_long = F.coalesce(F.octet_length("text") >= stretch, F.lit(False))
    pending = staged(
        texts.where(is_long)
        .withColumn("text", F.concat(F.lit(b" "), "text"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), ((F.octet_length("text") - 1) / stretch).cast("int"))))
        # Long texts have row numbers of their own below zero.
        .select(
            (-1 - F.col("row")).alias("row"),
            "doc_id",
            F.col("place").cast("long").alias("place"),
            F.substring("text", F.col("place") * stretch + 1, F.lit(stretch)).alias("text"),
        )
        .repartition("row", "place")
        .mapInArrow(fragments, _FRAGMENT_COLUMNS),
        "fragments",
    )
    last = pending.agg(F.max("place")).first()[0]
    while last:
        last //= FAN
        pending = staged(
            pending.groupBy("row", F.floor(F.col("place") / FAN)).applyInArrow(composed, _FRAGMENT_COLUMNS), "fragments"
        )
    aligned = texts.where(~is_long).mapInArrow(whole, schema)
    if last is not None:
        aligned = aligned.union(pending.mapInArrow(finished, schema))
    return staged(aligned, "alignment"), known.width


def link_counts(aligned: DataFrame, width: int) -> DataFrame:
    """``pair``, ``docs`` and ``is_best`` for every linked pair of tokens.

    ``docs`` counts the documents that hold the pair. ``is_best`` marks the
    pairs with the highest count of their first token, ties included.
    """
    counts = staged(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")), "counts")
    token = F.floor(F.col("pair") / width)
    best = counts.groupBy(token.alias("token")).agg(F.max("docs").alias("most"))
    return counts.join(best, token == F.col("token")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("is_best"))


def link_scores(aligned: DataFrame, width: int) -> DataFrame:
    """The documents of ``align`` with ``n_best`` and ``count_sum`` in place of their pairs.

    ``n_best`` counts the links that are the best of their first token, and
    ``count_sum`` adds up the documents that hold each link.
    """
    counts = staged(link_counts(aligned, width), "links")
    columns = [c for c in aligned.columns if c not in ("pairs", "times")]
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    if counts.count() <= SENT_PAIRS:
        linked = links.join(F.broadcast(counts), "pair")
    else:
        salted = counts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        linked = links.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int")).join(salted, ["pair", "salt"])
    scores = linked.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"),
    )
    return aligned.join(scores, "row", "left").select(
        *columns, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum"))
    )
