"""Near-duplicate embeddings by a forest of random-projection trees.

A tree splits the vectors again and again at the median of their projection on
a random direction. Vectors close to a split go to both sides, so that near
neighbours seldom part. All vectors of a leaf are compared with each other. A
pair that one tree separates meets in another.

A vector looks for its links in its own leaf, the one it reaches without
overlap, among all vectors that the leaf holds. A pair that shares such a leaf
in several trees is counted in the first of them. So links are counted without
listing pairs, and a leaf returns one row for each of its vectors.

Scale: equal vectors are reduced to one first. The trees move codes of one byte
a number. Within a leaf, the codes rule out the vectors that can't have a link
there, by a bound on their rounding error; whole vectors follow for the others
only, and links are decided on those. Levels are added as the table grows, so
that leaves keep their size, and trees with them, so that as many links are
found. Splits are learned from a bounded sample: one for each node in the upper
levels, and below those one for each region and level. So a tree has a few
thousand numbers at most, however many leaves.

A region where many vectors link with each other is not split, as each of them
has to count the others. Leaves that are large nevertheless are dealt out to
blocks by their true size, and any two blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.staging import staged

#: Trees of a table with more than one leaf, at least, and the part of links at
#: the threshold that all trees together may miss.
TREES, MISSED = 10, 0.005
LEAF_ROWS = 1_000
#: Part of the vectors that a split of the upper levels sends to both sides.
OVERLAP = 0.05
#: Vectors of each length that the splits are learned from, about, and the level
#: from which on regions aren't told apart further, so that each has enough of them.
SAMPLE_ROWS, REGION_LEVEL = 20_000, 7
BLOCK = 1_024
#: Part of a region's pairs that are links, from which on it is not split. It is
#: told from so many sample vectors at least, and at most.
DENSE, LEAST_TOLD, MOST_TOLD = 0.1, 8, 400


class Tree(NamedTuple):
    """Directions by level; by split its middle and the bounds of its overlap.

    Node 1 is the root; node n has the children 2n and 2n + 1.
    """

    directions: np.ndarray
    middle: np.ndarray
    low: np.ndarray
    high: np.ndarray


def trees_needed(levels: int, similarity: float) -> int:
    """Trees that find all but ``MISSED`` of the links at the threshold, without counting on overlap.

    A split parts two vectors with the probability of their angle over 180 degrees.
    """
    if not levels:
        return 1
    together = (1 - np.arccos(similarity) / np.pi) ** levels
    return TREES if together == 1 else max(TREES, int(np.ceil(np.log(MISSED) / np.log1p(-together))))


def _split(node: np.ndarray | int, level: int) -> np.ndarray | int:
    """Where the split of a node is kept: below the region level, nodes of a region share one."""
    below = max(0, level - REGION_LEVEL)
    return (node >> below) + (below << REGION_LEVEL)


def _dense(vectors: np.ndarray, similarity: float) -> bool:
    some = vectors[:MOST_TOLD]
    n = len(some)
    return n >= LEAST_TOLD and (some @ some.T >= similarity).sum() - n >= DENSE * n * (n - 1)


def grow(sample: np.ndarray, levels: int, seed: int, similarity: float) -> Tree:
    """A tree whose splits halve the sample; all vectors of a region that is not split go to the first child."""
    random = np.random.default_rng(seed)
    directions = random.standard_normal((levels, sample.shape[1]))
    middle, low, high = np.zeros((3, _split(2 << levels, levels) + 1))
    node = np.ones(len(sample), np.int64)
    for level in range(levels):
        along = sample @ directions[level]
        region = node >> max(0, level - REGION_LEVEL)
        order = np.argsort(region, kind="stable")
        names, starts = np.unique(region[order], return_index=True)
        for name, rows in zip(names, np.split(order, starts[1:])):
            at = name + (max(0, level - REGION_LEVEL) << REGION_LEVEL)
            whole = middle[name] == np.inf if level > REGION_LEVEL else _dense(sample[rows], similarity)
            if whole:
                low[at] = middle[at] = high[at] = np.inf
            else:
                overlap = OVERLAP / 2 if level <= REGION_LEVEL else 0
                # Not on a vector itself: rounding must not send it to another side later.
                low[at], middle[at], high[at] = np.quantile(along[rows], [0.5 - overlap, 0.5, 0.5 + overlap]) + 1e-9
        node = 2 * node + (along >= middle[_split(node, level)])
    return Tree(directions, middle, low, high)


def leaves(vectors: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, leaf and whether it is the row's own leaf, for every leaf that a row reaches."""
    row, node, own = np.arange(len(vectors)), np.ones(len(vectors), np.int64), np.ones(len(vectors), bool)
    for level, direction in enumerate(tree.directions):
        along, at = (vectors @ direction)[row], _split(node, level)
        right = along >= tree.middle[at]
        both = (along >= tree.low[at]) & (along < tree.high[at])
        row, own, node = (
            np.concatenate([row, row[both]]),
            np.concatenate([own, np.zeros(both.sum(), bool)]),
            np.concatenate([2 * node + right, 2 * node[both] + ~right[both]]),
        )
    return row, node, own


def reaches(along: np.ndarray, leaf: np.ndarray, tree: Tree) -> np.ndarray:
    """Whether vectors, given by their projections, reach the leaf named for each."""
    levels = len(tree.directions)
    found = np.ones(len(leaf), bool)
    for level in range(levels):
        below = leaf >> (levels - level - 1)
        at = _split(below >> 1, level)
        found &= np.where(below & 1, along[:, level] >= tree.low[at], along[:, level] < tree.high[at])
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length, scaled to length 1 in double precision."""
    values = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _codes(vectors: np.ndarray) -> np.ndarray:
    """Vectors with every number rounded to one byte, the largest to 127 or -127."""
    return np.rint(vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))).astype(np.int8)


def _routed(forests: dict[int, list[Tree]]):
    """Every leaf that a vector reaches, in all trees for its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                vectors = _matrix(part.column("embedding"))
                codes = pa.array([code.tobytes() for code in _codes(vectors)], pa.binary())
                for number, tree in enumerate(forests[length]):
                    row, leaf, own = leaves(vectors, tree)
                    at = pa.array(row)
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("length").take(at),
                            pa.array(np.full(len(row), number, np.int32)),
                            pa.array(leaf),
                            pa.array(own),
                            part.column("vec_id").take(at),
                            codes.take(at),
                        ],
                        ["length", "tree", "leaf", "own", "vec_id", "code"],
                    )

    return run


def _leaf_sizes(forests: dict[int, list[Tree]]):
    """Rows of every leaf, added up for each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                vectors = _matrix(batch.column("embedding").filter(pa.array(lengths == length)))
                for number, tree in enumerate(forests[length]):
                    leaf, rows = np.unique(leaves(vectors, tree)[1], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(leaf), length, np.int32)),
                            pa.array(np.full(len(leaf), number, np.int32)),
                            pa.array(leaf),
                            pa.array(rows.astype(np.int64)),
                        ],
                        ["length", "tree", "leaf", "rows"],
                    )

    return run


def may_link(codes: np.ndarray, own: np.ndarray, similarity: float) -> np.ndarray:
    """Which vectors of a leaf may have a link there, by their codes; none that has one is missed."""
    codes = codes.astype(np.float32)
    length = np.linalg.norm(codes, axis=1)
    # Rounding moves a number by half at most, so it turns a vector by this angle at most.
    turned = np.arcsin(np.minimum(1, codes.shape[1] ** 0.5 / 2 / length.min()))
    least = np.cos(min(np.pi, np.arccos(similarity) + 2 * turned)) - 1e-5
    codes /= length[:, None]
    found, homes = np.zeros(len(codes), bool), np.flatnonzero(own)
    for start in range(0, len(homes), BLOCK):
        rows = homes[start : start + BLOCK]
        near = codes[rows] @ codes.T >= least
        near[np.arange(len(rows)), rows] = False
        found[rows] |= near.any(axis=1)
        found |= near.any(axis=0)
    return found


def _screened(similarity: float):
    def run(table: pa.Table) -> pa.Table:
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.int8).reshape(len(table), -1)
        found = may_link(codes, table["own"].to_numpy(), similarity)
        return table.drop_columns(["code"]).filter(pa.array(found))

    return run


def _linked(forests: dict[int, list[Tree]], similarity: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("vec_id")
        ids, own, copies, block = (table[c].to_numpy() for c in ("vec_id", "own", "copies", "block"))
        one_block = table["low"][0] == table["high"][0]
        trees = forests[table["length"][0].as_py()][: table["tree"][0].as_py()]
        vectors = _matrix(table["embedding"].combine_chunks())
        along = [vectors @ tree.directions.T for tree in trees]
        homes = [_own_leaf(a, tree) for a, tree in zip(along, trees)]
        group, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for start in range(0, len(ids), BLOCK):
            a, b = np.nonzero(vectors[start : start + BLOCK] @ vectors.T >= similarity)
            a += start
            a, b = (x[own[a] & (a != b) & (one_block | (block[a] != block[b]))] for x in (a, b))
            for row, others in zip(*_runs(a, b)):
                if (group[others] != group[row]).any():
                    merged = np.append(group[others], group[row])
                    group[np.isin(group, merged)] = merged.min()
            for sides, home, tree in zip(along, homes, trees):
                new = ~reaches(sides[b], home[a], tree)
                a, b = a[new], b[new]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
        some = (links > 0) | (group != np.arange(len(ids)))
        return pa.table({"vec_id": ids[some], "links": links[some], "least": ids[group[some]]})

    return run


def _runs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The values of sorted ``a``, each with its part of ``b``."""
    rows, starts = np.unique(a, return_index=True)
    return rows, np.split(b, starts[1:]) if len(rows) else []


def _own_leaf(along: np.ndarray, tree: Tree) -> np.ndarray:
    node = np.ones(len(along), np.int64)
    for level in range(along.shape[1]):
        node = 2 * node + (along[:, level] >= tree.middle[_split(node, level)])
    return node


def _forests(classes: DataFrame, similarity: float, seed: int) -> dict[int, list[Tree]]:
    """Trees for every length of vectors, as many and as deep as its rows need."""
    forests = {}
    for length, count in classes.groupBy("length").count().collect():
        levels = max(0, int(np.ceil(np.log2(count / LEAF_ROWS))))
        sample = np.zeros((1, length))
        if levels:
            drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < int(min(1.0, SAMPLE_ROWS / count) * (1 << 40))
            some = classes.where((F.col("length") == length) & drawn).select("embedding").toArrow()
            sample = _matrix(some["embedding"].combine_chunks())
        forests[length] = [grow(sample, levels, seed + i, similarity) for i in range(trees_needed(levels, similarity))]
    return forests


def near_vectors(vectors: DataFrame, similarity: float = 0.95, seed: int = 0) -> DataFrame:
    """Link embeddings of one length whose cosine, in double precision, is ``similarity`` or more.

    Takes ``vec_id`` and ``embedding`` (an array of numbers); further columns are
    ignored. Returns per row ``vec_id``, ``n_links`` (other rows linked to it),
    ``component_id`` (the smallest ``vec_id`` that links lead to) and ``kept``
    (true for that row). A vector links with nothing if it is null, zero or
    empty, or holds a null or non-finite number. Vectors of different lengths
    are never linked.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    sound = rows.where(usable)
    same = [F.xxhash64("embedding").alias("print"), F.hash("embedding").alias("print2")]
    classes = staged(
        sound.groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("length", F.size("embedding")),
        "vectors",
    )
    forests = _forests(classes, similarity, seed)
    leaf = ["length", "tree", "leaf"]
    large = staged(
        classes.mapInArrow(_leaf_sizes(forests), "length int, tree int, leaf long, rows long")
        .groupBy(*leaf)
        .agg(F.ceil(F.sum("rows") / LEAF_ROWS).cast("int").alias("blocks"))
        .where("blocks > 2"),
        "large",
    )
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("vec_id"), blocks).cast("int")
    tile = [*leaf, "low", "high"]
    place = "length int, tree int, leaf long, low int, high int, block int, own boolean, vec_id long"
    near = staged(
        classes.mapInArrow(_routed(forests), "length int, tree int, leaf long, own boolean, vec_id long, code binary")
        .join(large, leaf, "left")
        .select(*leaf, "own", "vec_id", "code", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select(
            *leaf,
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            "block",
            "own",
            "vec_id",
            "code",
        )
        .groupBy(*tile)
        .applyInArrow(_screened(similarity), place),
        "near",
    )
    links = staged(
        near.join(classes.drop("length"), "vec_id")
        .groupBy(*tile)
        .applyInArrow(_linked(forests, similarity), "vec_id long, links long, least long"),
        "leaves",
    )
    found = (
        classes.select(*same, "vec_id", "copies")
        .join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left")
        .join(components(links.select("vec_id", "least")).withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "print",
            "print2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    linked = sound.select("vec_id", *same).join(found, ["print", "print2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False)))
    every = linked.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return every.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
