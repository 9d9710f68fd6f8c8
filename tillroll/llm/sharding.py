"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every shard owns many points of a ring, its virtual nodes. A document belongs
to the first point clockwise from the hash of its id. A shard takes documents
only up to its bound; the overflow goes on clockwise to the next points whose
shards have room. The bounds add up to the number of documents, so counts
differ by one at most, and a document moves only where a shard is full.

Scale: the ring is divided into a fixed number of arcs. The driver sees one
count for each arc and decides how many of its documents each shard takes.
Documents are then ranked within their arcs, which are small and even because
ids are hashed, and read their shard and slot off that plan.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARC_BITS = 14
VIRTUAL_NODES = 64


def _ring(shards: int) -> list[tuple[int, int]]:
    """The virtual nodes in ring order: (arc, shard)."""

    def arc(name: str) -> int:
        return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) >> (64 - ARC_BITS)

    return sorted((arc(f"{shard}/{node}"), shard) for shard in range(shards) for node in range(VIRTUAL_NODES))


def ring_plan(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """How the documents of each arc are dealt: (arc, first rank, end rank, shard, first slot).

    Ranks are those of an arc's documents and slots those of a shard, from 0.
    """
    ring, total = _ring(shards), sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    taken, plan = [0] * shards, []
    waiting = [(arc, 0, n, bisect_left(ring, (arc,))) for arc, n in sorted(counts.items())]
    while waiting:
        overflow = []
        for arc, first, end, node in waiting:
            shard = ring[node % len(ring)][1]
            some = min(end - first, room[shard] - taken[shard])
            if some:
                plan.append((arc, first, first + some, shard, taken[shard]))
                taken[shard] += some
            if first + some < end:
                overflow.append((arc, first + some, end, node + 1))
        waiting = overflow
    return plan


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row.

    ``size`` is the text's UTF-8 length plus 8, for the id stored with it. Shards
    number from 0, and slots from 0 without gaps in each shard. A null text
    counts as an empty one. Rows with equal ids, null included, share an arc and
    get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ARC_BITS).cast("int").alias("arc"),
    )
    counts = {r.arc: r["count"] for r in placed.groupBy("arc").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        ring_plan(counts, shards), "arc int, first_rank int, end_rank int, shard int, first_slot long"
    )
    in_arc = Window.partitionBy("arc").orderBy(F.xxhash64("doc_id", F.lit("rank")), "doc_id", "size", "text_crc32")
    rank = F.col("rank")
    return (
        placed.withColumn("rank", F.row_number().over(in_arc) - 1)
        .join(F.broadcast(plan), "arc")
        .where((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + rank - F.col("first_rank")).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> None:
    """Write every document to the folder ``shard=N`` of its shard; ids must be unique."""
    placed = assign_shards(docs, shards).select("doc_id", "shard", "slot")
    docs.drop("shard", "slot").join(placed, "doc_id").write.partitionBy("shard").parquet(path)
