"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document gets a signature: the minima of many hash functions over its
set of word shingles. The forest holds several orders of the signature's
values. Documents sorted by one order stand next to those that share its
longest prefix, so the depth at which neighbours are told apart adapts to how
crowded a region is. Neighbours with similar signatures are candidates, each
candidate is confirmed on the full shingle sets, and confirmed links join
documents into components.

Scale: equal sets are reduced to one representative first. Sorting is by
range, so a crowded region spreads over tasks, and a document has a fixed
number of neighbours in each order, so large groups never yield all pairs.
Most links of a large group are found in the first few orders; the others are
searched only for links between documents that are still apart.

Neighbours don't suffice where many documents share a prefix and are not near
duplicates, such as pages of one template. Such a crowd is searched whole
unless it is one component by then: its full sets are compared all with all, in
tiles of bounded size. A very large crowd is first parted by more values of
the signature, several times over, so that near duplicates stay together in one
of the parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.hashing import mixed, shingle_sets
from tillroll.llm.staging import staged

#: Orders of the forest, and the shortest prefix that neighbours must share. A
#: pair with similarity 0.85 shares it in at least one order but for 4 in 10 million.
ORDERS, DEPTH = 20, 4
#: With these, a pair of this similarity is still found but for 4 in 1,000.
LEAST_PERCENT = 70
#: Further signature values, of 16 bits, that an order sorts by.
DEEPER = 6
#: In each order a document is compared with so many that follow it, by 2 bits
#: of each signature value, and the nearest that may be similar are candidates.
REACH, NEIGHBOURS = 32, 2
#: The orders whose links are joined before the others are searched.
FIRST_ORDERS = 4
#: Documents and shingles that a tile holds, about.
TILE_ROWS, TILE_SHINGLES = 1_000, 4_000_000
#: A crowd of more blocks is parted by further values, in so many ways, at most
#: so many times. A pair with similarity 0.85 is missed in 2 of 100,000 cases.
MOST_BLOCKS, WAYS, PARTINGS = 8, 3, 3
#: Shingles that the sets of a tile are compared by at a time.
COLUMNS = 4_096
#: Bits of the map that tells the documents in candidate pairs from the others,
#: and how many there are for each such document at least.
SLOTS, SPREAD = 1 << 25, 8

VALUES = ORDERS * DEPTH
_FACTORS = mixed(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of ``VALUES`` hash functions over a non-empty set, as 32-bit values."""
    least = np.full(VALUES, ~np.uint64(0))
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        np.minimum(least, (part[None, :] * _FACTORS[:, None]).min(axis=1), out=least)
    return (mixed(least) >> np.uint64(32)).astype(np.uint32)


def _signed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, signatures = [], [], []
            for s in shingle_sets(batch.column(1), size):
                counts.append(len(s))
                prints.append(
                    np.array([s.sum(), mixed(s ^ np.uint64(len(s))).sum()]).tobytes() if len(s) else None
                )
                signatures.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(prints, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "print", "signature"],
            )

    return run


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document and order: its prefix, the values after it, 2 bits of each value."""
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(n, VALUES)
        two = (values & 3).astype(np.uint8).reshape(n, VALUES // 4, 4)
        sketch = (two << np.array([0, 2, 4, 6], np.uint8)).sum(axis=2, dtype=np.uint8)
        sketches = pa.array([row.tobytes() for row in sketch], pa.binary())
        for order in range(ORDERS):
            turned = np.roll(values, -order * DEPTH, axis=1)
            prefix = mixed((turned[:, :DEPTH] * _FACTORS[:DEPTH]).sum(axis=1, dtype=np.uint64) + np.uint64(order))
            deeper = turned[:, DEPTH : DEPTH + DEEPER].astype(">u2")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, order, np.int32)),
                    pa.array(prefix.view(np.int64)),
                    pa.array([row.tobytes() for row in deeper], pa.binary()),
                    batch.column(0),
                    sketches,
                ],
                ["forest_order", "prefix", "deeper", "doc_id", "sketch"],
            )


_SAME_OF_FOUR = np.array([sum((x >> s) & 3 == 0 for s in (0, 2, 4, 6)) for x in range(256)], np.uint8)


def _neighbours(least_same: int):
    """Candidates among rows sorted by prefix and the values after it.

    Where more rows share a prefix than a row has neighbours, the prefix and
    each of its documents follow as ``a`` and ``b`` of a crowded row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            batch = batch if held is None else pa.concat_batches([held, batch])
            held = batch.slice(max(0, len(batch) - REACH))
            order, prefix, ids = (batch.column(c).to_numpy() for c in ("forest_order", "prefix", "doc_id"))
            sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
            found = np.zeros(len(ids), np.int32)
            first = np.flatnonzero(prefix[: -NEIGHBOURS - 1] == prefix[NEIGHBOURS + 1 :])
            crowd = np.unique(first[:, None] + np.arange(NEIGHBOURS + 2))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ones(len(crowd), bool)), pa.array(order[crowd]), pa.array(prefix[crowd]), pa.array(ids[crowd])],
                ["crowded", "forest_order", "a", "b"],
            )
            for step in range(1, min(REACH, len(ids) - 1) + 1):
                a = np.flatnonzero((prefix[:-step] == prefix[step:]) & (found[:-step] < NEIGHBOURS))
                if not len(a):
                    continue
                a = a[_SAME_OF_FOUR[sketch[a] ^ sketch[a + step]].sum(axis=1) >= least_same]
                found[a] += 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.zeros(len(a), bool)),
                        pa.array(order[a]),
                        pa.array(np.minimum(ids[a], ids[a + step])),
                        pa.array(np.maximum(ids[a], ids[a + step])),
                    ],
                    ["crowded", "forest_order", "a", "b"],
                )

    return run


def _slot(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(SLOTS)) + 1


def _marked_slots(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the slots of all ids, built in the tasks."""
    slot = _slot("doc_id")
    parts = ids.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)))
    marked = np.zeros((SLOTS // 8 // 4096, 4096), np.uint8)
    for bucket, bits in parts.collect():
        marked[bucket - 1] = np.frombuffer(bits, np.uint8)
    return marked.ravel()


def _sets(size: int, marked: np.ndarray):
    """Shingle sets of the documents whose slot is marked: all that are wanted, and few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("slot").to_numpy() - 1
            batch = batch.filter(pa.array((marked[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"]
            )

    return run


def _wanted_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Shingle sets of the documents with these ids, and of few others.

    Where too many ids are wanted for a map of fixed size, the texts are joined to them.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    wanted = ids.distinct()
    if wanted.count() * SPREAD > SLOTS:
        texts = texts.join(wanted, "doc_id", "left_semi")
    return (
        texts.select("doc_id", "text", _slot("doc_id").alias("slot"))
        .mapInArrow(_sets(size, _marked_slots(ids)), "doc_id long, shingles binary")
    )


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                small, large = (a, b) if len(a) < len(b) else (b, a)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                both = int((large[at] == small).sum())
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    return (
        pairs.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .select("a", "b", "set_a", "set_b")
        .mapInArrow(_confirmed(percent), "a long, b long")
    )


def _parted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row in several smaller crowds, each named by further signature values that its members share."""
    for batch in batches:
        if not len(batch):
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(len(batch), VALUES)
        crowd = batch.column("crowd").to_numpy().view(np.uint64)
        for way in range(WAYS):
            name = mixed(crowd + np.uint64(way + 1))
            at = (mixed(name[:, None] + _FACTORS[:DEPTH]) % np.uint64(VALUES)).astype(np.int64)
            name = mixed(name + (np.take_along_axis(values, at, 1) * _FACTORS[:DEPTH]).sum(axis=1, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(name.view(np.int64)), *(batch.column(c) for c in ("doc_id", "component", "n_shingles"))],
                ["crowd", "doc_id", "component", "n_shingles"],
            )


def _tiles(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``crowd``, ``low``, ``high``, ``doc_id``: tiles in which any two documents of a crowd meet.

    Crowds that are one component are left out.
    """
    ready = []
    full = F.greatest(F.count("*") / TILE_ROWS, F.sum("n_shingles") / TILE_SHINGLES)
    for parting in range(PARTINGS + 1):
        sizes = members.groupBy("crowd").agg(
            F.when(full <= 1, 1).otherwise(F.ceil(2 * full)).cast("int").alias("blocks"),
            (F.min("component") < F.max("component")).alias("apart"),
        )
        members = staged(members.join(sizes.where("apart").drop("apart"), "crowd"), "crowds")
        large = F.col("blocks") > (MOST_BLOCKS if parting < PARTINGS else float("inf"))
        ready.append(members.where(~large))
        if members.where(large).isEmpty():
            break
        members = (
            members.where(large)
            .join(classes.select("doc_id", "signature"), "doc_id")
            .select("crowd", "doc_id", "component", "n_shingles", "signature")
            .mapInArrow(_parted, "crowd long, doc_id long, component long, n_shingles long")
        )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (
        reduce(DataFrame.union, ready)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or other != block")
        .select("crowd", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id")
    )


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values any two of the sets share."""
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    row, column = (x[count[column] > 1] for x in (row, (np.cumsum(count > 1) - 1)[column]))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(sets), column[part][-1] - start + 1), np.float32)
        holds[row[part], column[part] - start] = 1
        shared += (holds @ holds.T).astype(np.int64)
    np.fill_diagonal(shared, [len(s) for s in sets])
    return shared


def _compared(percent: int):
    """Links that join all near duplicates of a tile, at most one for each document."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        shared = shared_counts([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])
        size = shared.diagonal()
        linked = 100 * shared >= percent * (size[:, None] + size - shared)
        rows, least = np.flatnonzero(linked.sum(axis=1) > 1), np.arange(len(ids))
        linked = linked[np.ix_(rows, rows)]
        while len(rows):
            lower = np.where(linked, least[rows], len(ids)).min(axis=1)
            if (lower == least[rows]).all():
                break
            least[rows] = lower
        some = least != np.arange(len(ids))
        return pa.table({"a": ids[least[some]], "b": ids[some]})

    return run


def near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Takes ``doc_id`` and ``text`` of ``docs``; further columns are ignored.
    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that links lead to) and ``kept`` (true for that document).
    Repeated rows are returned as often as they occur. A text that is null or
    without words has no shingles, is linked with nothing and is kept. A null
    ``doc_id`` is its own component, null, and is kept. Below ``LEAST_PERCENT``
    the forest would miss pairs, so that is refused.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be {LEAST_PERCENT} or more, not {percent}")
    signed = staged(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _signed(shingle_words), "doc_id long, n_shingles long, print binary, signature binary"
        ),
        "signatures",
    )
    known = signed.where("print is not null and doc_id is not null")
    classes = staged(
        known.groupBy("print").agg(
            F.min_by("signature", "doc_id").alias("signature"),
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("n_shingles"),
        ),
        "classes",
    )
    similar = percent / 100
    alike = similar + (1 - similar) / 4
    least_same = int(VALUES * alike - 5 * (VALUES * alike * (1 - alike)) ** 0.5)
    found = staged(
        classes.select("doc_id", "signature")
        .mapInArrow(_ordered, "forest_order int, prefix long, deeper binary, doc_id long, sketch binary")
        .repartitionByRange("prefix", "deeper", "doc_id")
        .sortWithinPartitions("prefix", "deeper", "doc_id")
        .mapInArrow(_neighbours(least_same), "crowded boolean, forest_order int, a long, b long")
        .groupBy("crowded", "a", "b")
        .agg(F.min("forest_order").alias("forest_order")),
        "candidates",
    )
    candidates = found.where("not crowded")
    sets = staged(
        _wanted_sets(docs, candidates.select(F.explode(F.array("a", "b")).alias("doc_id")), shingle_words), "shingles"
    )
    first = staged(_links(candidates.where(F.col("forest_order") < FIRST_ORDERS).select("a", "b"), sets, percent), "links")
    joined = components(first)
    apart = (
        candidates.where(F.col("forest_order") >= FIRST_ORDERS)
        .join(joined.toDF("a", "of_a"), "a", "left")
        .join(joined.toDF("b", "of_b"), "b", "left")
        .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
        .select("a", "b")
    )
    groups = components(joined.toDF("a", "b").union(_links(apart, sets, percent)))
    crowds = (
        found.where("crowded")
        .select(F.col("a").alias("crowd"), F.col("b").alias("doc_id"))
        .join(classes.select("doc_id", "n_shingles"), "doc_id")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("crowd", "doc_id", F.coalesce("component", "doc_id").alias("component"), "n_shingles")
    )
    tiles = staged(_tiles(crowds, classes), "tiles")
    missed = (
        tiles.join(_wanted_sets(docs, tiles.select("doc_id"), shingle_words), "doc_id")
        .groupBy("crowd", "low", "high")
        .applyInArrow(_compared(percent), "a long, b long")
    )
    groups = components(groups.toDF("a", "b").union(missed))
    members = classes.select("print", F.col("doc_id").alias("node")).join(groups, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component")
    )
    return signed.join(members, "print", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
