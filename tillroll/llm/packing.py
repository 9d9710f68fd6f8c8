"""Pack tokenized documents into sequences of a fixed length.

Sum-of-squares packing: a piece goes where the squared counts of open sequences
with equal room left become smallest. That keeps the rooms varied, so that
later pieces find one that they fill exactly. Pieces are placed from the
longest to the shortest, and a sequence is opened only where none has room. Only documents longer than a sequence are cut.

Scale: texts are tokenized in one pass. Packing sees lengths only, in groups of
fixed size drawn by hash; a group leaves only its last few sequences partly
empty. Token ids, if asked for, are joined to their places afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import slices
from tillroll.llm.staging import staged
from tillroll.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
#: Pieces that are packed together, on average.
GROUP_PIECES = 30_000
TEXT_BYTES = 2 << 20
#: Pieces whose ids are unpacked at once.
ROWS_AT_ONCE = 1000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece; lengths are from 1 to ``size``."""
    count = np.zeros(size + 1, np.int64)
    open_at: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset, opened = np.zeros((2, len(lengths)), np.int64).tolist() + [0]
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        # Change of the sum for each room from ``length`` up; full sequences count for nothing.
        change = 2 * (count[: size - length + 1] - count[length:]) + 2
        change[0] = 1 - 2 * count[length]
        change[count[length:] == 0] = np.iinfo(np.int64).max
        # The last entry is a new sequence, for where no open one has room.
        change[-1] = np.iinfo(np.int64).max - 1
        room = length + int(change.argmin())
        if room == size:
            sequence[i], opened = opened, opened + 1
        else:
            sequence[i] = open_at[room].pop()
            count[room] -= 1
        offset[i] = size - room
        if room > length:
            open_at[room - length].append(sequence[i])
            count[room - length] += 1
    return np.array(sequence, np.int64), np.array(offset, np.int64)


def _compact(ids: bytes) -> bytes:
    """Compressed ids, all lowest bytes first: the bytes of one rank are alike, and the highest are zeros."""
    return pa.compress(np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _expanded(data: bytes, length: int) -> np.ndarray:
    """The ``length`` ids that were made compact."""
    planes = np.frombuffer(pa.decompress(data, 4 * length, "zstd"), np.uint8)
    return planes.reshape(4, -1).T.copy().view("<i4").ravel()


def _with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column, compact ids, as arrays of integers."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            ids = map(_expanded, part.column("ids").to_pylist(), part.column("length").to_pylist())
            columns = [*part.columns[:-1], pa.array(list(ids), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, part.schema.names)


def _pieces(tokenizer: str, end_id: int, size: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for part in slices(batch.column(1), TEXT_BYTES):
                rows = [
                    (doc, at // size, at, piece)
                    for text, doc in zip(encode(part.cast(pa.binary()).to_pylist()), ids)
                    for tokens in [text + end]
                    for at in range(0, len(tokens) // 4, size)
                    for piece in [tokens[4 * at : 4 * (at + size)]]
                ]
                doc, piece, start, tokens = zip(*rows)
                columns = [
                    pa.array(doc, pa.int64()),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array([len(t) // 4 for t in tokens], pa.int64()),
                    pa.array(map(crc32, tokens), pa.int64()),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(map(_compact, tokens), pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _packed(size: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = pack(table["length"].to_numpy(), size)
        group = table["packed_with"].to_numpy()
        return (
            table.drop_columns(["packed_with"])
            .append_column("sequence_id", pa.array((group << 32) + sequence))
            .append_column("offset", pa.array(offset))
        )

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Tokenize all documents and place them in sequences of at most ``size`` tokens.

    ``tokenizer`` is a file of the ``tokenizers`` library that every executor
    can read. ``end_id`` follows each document; a null or empty text is that id
    alone. Returns per piece ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, and with ``with_ids`` the token ids, ``ids``. Each repeated row
    is placed for itself.
    """
    tokenized = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pieces(tokenizer, end_id, size, with_ids), _PIECES + ", ids binary" * with_ids
    )
    schema = _PIECES
    if with_ids:
        # Only this number travels with a piece's length; repeated documents have one for each piece, too.
        tokenized, schema = tokenized.withColumn("number", F.monotonically_increasing_id()), _PIECES + ", number long"
    pieces = staged(tokenized, "pieces")
    groups = -(-pieces.count() // GROUP_PIECES)
    placed = (
        pieces.drop("ids")
        .withColumn("packed_with", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(1, groups))))
        .groupBy("packed_with")
        .applyInArrow(_packed(size), schema + ", sequence_id long, offset long")
    )
    if not with_ids:
        return placed
    joined = placed.join(pieces.select("number", "ids"), "number").drop("number")
    return joined.mapInArrow(_with_ids, _PIECES + ", sequence_id long, offset long, ids array<int>")
