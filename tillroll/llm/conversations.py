"""Repair conversations whose turns are missing, repeated, empty or cut off.

A sound conversation may open with the system, and then user and assistant take
turns, the assistant last. The cheapest edits that lead there are found as a
lightest derivation (Knuth's generalisation of Dijkstra's algorithm). An item
says that the first turns of a stretch are repaired and who spoke last. Edits
derive items from items, and an agenda pops them by cost, then by turns done,
then by the edits' letters. No edit makes an item lighter, so an item is final
when it is popped. Repairs of neighbouring stretches are joined in the same order.

Scale: turns are sorted by range, so a very long conversation is spread over
tasks, each of which repairs its stretch for every way to enter and leave it. Only
these few repairs of each stretch meet. Stretches recur, so each is solved once
per task. Texts are left out of this and read once more at the end, as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import staged

#: Who spoke last: nobody, system, user or assistant. A conversation may end with nobody or the assistant.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
GOALS = (NOBODY, ASSISTANT)
#: Who may speak next, by initial, and who spoke last then.
NEXT = {NOBODY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that the agenda repairs at once; longer stretches are joined from such pieces.
PIECE = 6

#: What stands for a turn that must go.
GONE = "-"
_BREAKS = " \t\n\x0b\x0c\r"

#: Cost and edits of the lightest repair for each way to enter and leave a stretch.
Repairs = dict[tuple[int, int], tuple[int, str]]


@lru_cache(maxsize=100_000)
def lightest(turns: str) -> Repairs:
    """The lightest repairs of a stretch of turns.

    A turn is its role's initial, in upper case if the text is truncated, or
    ``-`` if it has to be deleted. Edits are K(eep), R(erole), D(elete), I(nsert).
    """
    found: Repairs = {}
    for entry in NEXT:
        final: dict[tuple[int, int], tuple[int, str]] = {}
        agenda = [(0, 0, "", entry)]
        while agenda:
            cost, done, edits, last = heappop(agenda)
            if (done, last) in final:
                continue
            final[done, last] = cost, edits
            options = [(INSERT, 0, "I", speaks) for who, speaks in NEXT[last].items() if who != "s"]
            if done < len(turns):
                turn = turns[done]
                options.append((DELETE, 1, "D", last))
                if turn != GONE:
                    extra = TRUNCATED if turn.isupper() else 0
                    options += [(REROLE + extra, 1, "R", speaks) for who, speaks in NEXT[last].items() if who != "s"]
                    if turn.lower() in NEXT[last]:
                        options.append((extra, 1, "K", NEXT[last][turn.lower()]))
            for more, step, edit, speaks in options:
                if (done + step, speaks) not in final:
                    heappush(agenda, (cost + more, done + step, edits + edit, speaks))
        found |= {(entry, last): repair for (done, last), repair in final.items() if done == len(turns)}
    return found


def joined(first: Repairs, then: Repairs) -> Repairs:
    """The lightest repairs of two stretches in a row."""
    found: Repairs = {}
    for (entry, middle), (cost, edits) in first.items():
        for last in NEXT:
            if (middle, last) in then:
                more, others = then[middle, last]
                repair = cost + more, edits + others
                found[entry, last] = min(found.get((entry, last), repair), repair)
    return found


def joined_all(repairs: list[Repairs]) -> Repairs:
    """The lightest repairs of stretches in a row, joined as a tree."""
    while len(repairs) > 1:
        repairs = [joined(*pair) if len(pair) == 2 else pair[0] for pair in (repairs[i : i + 2] for i in range(0, len(repairs), 2))]
    return repairs[0] if repairs else lightest("")


def _order(*further: str) -> list[Column]:
    return [F.col("turn").asc_nulls_first(), *(F.col(c).asc() for c in ("role", "start", "print", "print2", *further))]


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with what tells their texts apart and puts turns of equal number in order."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        text.alias("text"),
        F.substring(text, 1, 16).alias("start"),
        F.xxhash64(text).alias("print"),
        F.xxhash64(text, F.lit(1)).alias("print2"),
    )


_STRETCH = "conv_id long, place int, initials string, illegal long, ways array<int>, costs array<long>, edits array<string>"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the turns that a task holds of each conversation, which arrive in order."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def batch(found: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.string()))
        names = [c.split()[0] for c in _STRETCH.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    found = []
    for (conversation, place), turns in groupby(rows(), lambda r: r[:2]):
        pieces, piece, first, last, illegal = [], "", None, None, 0
        for _, _, initial, turn, copies in turns:
            first = initial if first is None else first
            illegal += (last is not None and last + initial not in ("su", "ua", "au")) + copies - 1
            last = initial
            piece += turn + GONE * (copies - 1)
            whole = len(piece) // PIECE * PIECE
            pieces += [lightest(piece[i : i + PIECE]) for i in range(0, whole, PIECE)]
            piece = piece[whole:]
        repairs = joined_all([*pieces, lightest(piece)])
        ways, values = zip(*repairs.items())
        costs, edits = zip(*values)
        found.append((conversation, place, f"{first:1}{last:1}", illegal, [4 * a + b for a, b in ways], costs, edits))
        if len(found) == 1_000:
            yield batch(found)
            found = []
    if found:
        yield batch(found)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the stretches of each conversation together; they arrive in order."""

    def solved() -> Iterator[tuple]:
        stretches = (row for batch in batches for row in batch.to_pylist())
        for conversation, rows in groupby(stretches, lambda r: r["conv_id"]):
            rows = list(rows)
            ways = [{divmod(w, 4): r for w, r in zip(r["ways"], zip(r["costs"], r["edits"]))} for r in rows]
            repairs = joined_all(ways)
            cost, edits = min(repairs[NOBODY, goal] for goal in GOALS)
            seams = (a["initials"][1] + b["initials"][0] for a, b in zip(rows, rows[1:]))
            illegal = sum(r["illegal"] for r in rows) + sum(seam not in ("su", "ua", "au") for seam in seams)
            yield conversation, illegal, cost, edits

    for found in batched(solved(), 1_000):
        columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "illegal", "cost", "audit"])


def repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; nulls but those of
    ``turn`` count as a space, and rows without ``conv_id`` are left out. Turns
    are in order of ``turn``, nulls first, and equal ones by role and text.
    Returns per ``conv_id``: ``gaps`` (turn numbers missing), ``blank``,
    ``duplicate`` and ``truncated`` turns, each counted for its first fault;
    ``illegal`` (neighbours that don't take turns), ``cost`` and ``audit``, the
    initials of the edits keep, rerole, delete and insert.
    """
    turns = _turns(conversations)
    last = F.right(F.rtrim("text", F.lit(_BREAKS)), F.lit(1))
    distinct = staged(
        turns.withColumns({"blank": last == "", "whole": last.isin(".", "!", "?")})
        .groupBy("conv_id", "turn", "role", "start", "print", "print2")
        .agg(F.count("*").cast("int").alias("copies"), F.first("blank").alias("blank"), F.first("whole").alias("whole")),
        "turns",
    )
    # A text is fresh where its role says it first. Joined on all keys, so that no text is a hot one.
    same = ["conv_id", "role", "print", "print2"]
    first = distinct.groupBy(*(F.col(c).alias(f"first_{c}") for c in same)).agg(
        F.min(F.struct(F.col("turn").isNotNull(), "turn"))["turn"].alias("first_turn")
    )
    matches = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in (*same, "turn")]
    judged = distinct.join(first, matches, "left").select(
        *distinct.columns, F.col("first_conv_id").isNotNull().alias("fresh")
    )
    initial = F.substring("role", 1, 1)
    # An initial with another meaning than its own can't be kept, whatever it is.
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    coded = judged.withColumns(
        {
            "initial": initial,
            "code": F.when(F.col("blank") | ~F.col("fresh"), GONE).when(F.col("whole"), known).otherwise(F.upper(known)),
        }
    )
    coded = staged(coded, "judged")
    faults = coded.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("copies") - F.col("fresh").cast("int")).otherwise(0)).alias("duplicate"),
        F.sum((~F.col("blank") & F.col("fresh") & ~F.col("whole")).cast("long")).alias("truncated"),
    )
    stretches = staged(
        coded.repartitionByRange(F.col("conv_id"), *_order())
        .sortWithinPartitions(F.col("conv_id"), *_order())
        .select("conv_id", F.spark_partition_id().alias("place"), "initial", "code", "copies")
        .mapInArrow(_stretches, _STRETCH),
        "stretches",
    )
    solved = staged(
        stretches.repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(_repaired, "conv_id long, illegal long, cost long, audit string"),
        "repairs",
    )
    return faults.join(solved, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )


def _replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[str, str]]]]:
    """For each conversation its repaired turns; the audit arrives first, then the turns in order."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def edited(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        last = NOBODY
        for edit in audit:
            _, role, text = next(turns) if edit != "I" else (None, "", "")
            if edit == "D":
                continue
            if edit != "K":
                role = "assistant" if last == USER else "user"
            last = NEXT[last][role[0]]
            yield role, text

    for conversation, turns in groupby(rows(), lambda r: r[0]):
        yield conversation, edited(next(turns)[2], turns)


def _as_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    found, size = [], 0
    for conversation, turns in _replayed(batches):
        for turn, (role, text) in enumerate(turns):
            found.append((conversation, turn, role, text))
            size += len(text)
            if len(found) == 10_000 or size > 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                found, size = [], 0
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def _as_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple[int, str]]:
        for conversation, turns in _replayed(batches):
            digest = hashlib.sha256()
            for turn, (role, text) in enumerate(turns):
                digest.update(("\n" * (turn > 0) + f"{role}:{text}").encode())
            yield conversation, digest.hexdigest()

    for found in batched(digests(), 1_000):
        ids, values = zip(*found)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values)], ["conv_id", "repaired_sha256"])


def _replay(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of each conversation in order, behind a row that holds its audit."""
    turns = _turns(conversations).withColumn("kind", F.lit(1))
    audits = found.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("kind"))
    return (
        turns.unionByName(audits, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "kind", *_order())
        .select("conv_id", "role", "text")
    )


def repaired(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The turns after the edits that ``repairs`` found: ``conv_id``, ``turn`` from 0, ``role`` and ``text``."""
    return _replay(conversations, found).mapInArrow(_as_turns, "conv_id long, turn long, role string, text string")


def repaired_digests(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """Per conversation the SHA-256 of its repaired turns, ``role:text`` on a line each."""
    return _replay(conversations, found).mapInArrow(_as_digests, "conv_id long, repaired_sha256 string")
