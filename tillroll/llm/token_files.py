"""Token ids of a corpus as Parquet files for training.

One row holds a document's ids as a list, next to its id and its place in the
stream of all ids. Rows are in the order of ids. Token ids use dictionary
encoding, or delta encoding where asked for. Row groups and pages have set
sizes, and pages an index, so that a reader of some documents or of the
metadata alone skips the rest of a file.

Scale: documents are dealt out by ranges of ids, so each task writes one file of
its own range. The places need one total for each file.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.hashing import slices
from tillroll.llm.tokens import encoder

ROW_GROUP_BYTES, PAGE_BYTES, PAGE_ROWS = 64 << 20, 256 << 10, 2_000
TEXT_BYTES = 2 << 20

_FILE = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"


def _encoded(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, written = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text"), TEXT_BYTES):
                tokens = [ids + end for ids in encode(texts.cast(pa.binary()).to_pylist())]
                ends = np.cumsum([0, *(len(t) // 4 for t in tokens)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("part").slice(at, len(texts)),
                        batch.column("doc_id").slice(at, len(texts)),
                        pa.array(ends[:-1] + written),
                        pa.array(np.diff(ends)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(tokens), "<i4"))),
                    ],
                    ["part", "doc_id", "start_in_part", "n_tokens", "ids"],
                )
                at += len(texts)
                written += int(ends[-1])

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, delta: bool = False) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to a new folder.

    A null or empty text is ``end_id`` alone. Null document ids come first;
    repeated ones stay together, and each row is written. ``tokenizer`` is a file
    of the ``tokenizers`` library that every executor can read.
    """
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(_encoded(tokenizer, end_id), _FILE)
        .write.option("parquet.enable.dictionary", str(not delta).lower())
        .option("parquet.writer.version", "PARQUET_2_0" if delta else "PARQUET_1_0")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of written files.

    With ``checksums``, ``ids_crc32`` takes the place of the ids: the CRC-32 of
    them as unsigned 32-bit little-endian integers.

    Columns that aren't selected aren't read, and a filter on ``doc_id`` skips
    row groups and pages.
    """
    rows = spark.read.schema(_FILE).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    )
    if checksums:
        rows = rows.mapInArrow(_checksums, "part int, doc_id long, start_in_part long, n_tokens long, ids_crc32 long")
    return rows.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", rows.columns[-1]
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        ends, values = ids.offsets.to_numpy(), np.asarray(ids.values).astype("<u4", copy=False)
        sums = [crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(sums, pa.int64())], [*batch.schema.names[:-1], "ids_crc32"]
        )
