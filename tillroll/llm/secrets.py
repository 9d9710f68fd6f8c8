"""Find secrets in texts: known formats, and strings that look random.

Known formats are found by pattern: values assigned to names such as
``password``, access keys, and long hexadecimal strings. Other secrets are
told from ordinary identifiers by two character models. Each is a Markov chain
of characters, one trained on random strings, the other on identifiers. A long
token is a secret where the first explains it so much better than the second
that their log-likelihood ratio exceeds a bound.

Scale: one pass over the texts by Spark's own functions, without a shuffle. The
models are one table of character pairs of fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import let, words_of

ASSIGNED = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Kinds of spans; those that start together are listed in this order.
KINDS = ("assign", "access", "hex", "random")

#: Characters that the models know; all others count as one.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
#: Log-likelihood ratio, in bits, from which a token is a secret.
MIN_BITS = 24
#: Random strings of each kind to train on, and documents to take identifiers from, about.
SAMPLE_ROWS = 500

#: Matches whose results are put together at a time. Appending to an array copies it, so this keeps it short.
BLOCK = 128

_SPAN = "struct<start:int,kind:int,end:int>"
_SPANS = f"array<{_SPAN}>"


def _place(token: Column, i: Column) -> Column:
    """Place of a token's i-th character in the alphabet, 0 for characters outside it."""
    return F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1)))


def _pairs(token: Column) -> Column:
    """The token's pairs of neighbouring characters, each as one number."""
    width = len(ALPHABET) + 1
    return F.when(
        F.length(token) > 1,
        F.transform(
            F.sequence(F.lit(1), F.length(token) - 1), lambda i: _place(token, i) * width + _place(token, i + 1)
        ),
    ).otherwise(F.array().cast("array<int>"))


@dataclass(frozen=True)
class CharacterModels:
    """For each pair of characters, how many more bits the model of ordinary strings needs, in 1/1000 bits."""

    ratios: tuple[int, ...]

    def bits(self, token: Column) -> Column:
        """Log-likelihood ratio of the token: positive where it looks random."""
        table = F.split(F.lit(",".join(map(str, self.ratios))), ",").cast("array<int>")
        return F.aggregate(_pairs(token), F.lit(0), lambda total, pair: total + F.get(table, pair)) / 1000


def train(samples: DataFrame) -> CharacterModels:
    """Character models from labelled strings: ``token`` and ``is_random``.

    Null tokens and labels are left out. Unseen pairs count half. Without any
    samples both models are even, and no token looks random.
    """
    width = len(ALPHABET) + 1
    counts = [[0.5] * width * width for _ in range(2)]
    pairs = samples.where("is_random is not null").select("is_random", F.explode(_pairs(F.col("token"))).alias("pair"))
    for row in pairs.groupBy("is_random", "pair").count().collect():
        counts[row.is_random][row.pair] += row["count"]

    def bits(table: list[float], pair: int) -> float:
        start = pair // width * width
        return math.log2(table[pair] / sum(table[start : start + width]))

    ordinary, random = counts
    return CharacterModels(tuple(round(1000 * (bits(random, i) - bits(ordinary, i))) for i in range(width * width)))


def labelled_samples(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Strings labelled random or ordinary: ``token``, ``is_random``.

    Random ones are digests in hexadecimal and in base 64. Ordinary ones are
    identifiers made of neighbouring words from about ``rows`` documents, in
    the usual spellings, and plain numbers.
    """
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    # Most secrets use the wide alphabet, so most of the samples do.
    wide = [F.base64(F.unhex(F.sha2(F.concat(F.col("id"), F.lit(salt)), 512))) for salt in "abcd"]
    drawn = spark.range(rows).select(
        F.explode(F.array(digest, F.upper(F.substring(digest, 1, 20)), *wide)).alias("token"),
        F.lit(True).alias("is_random"),
    )
    numbers = spark.range(rows).select(F.abs(F.xxhash64("id")).cast("string"), F.lit(False))
    share = min(1.0, rows / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    words = F.filter(words_of(F.col("text")), lambda w: w.rlike("^[A-Za-z]{1,24}$"))
    runs = F.transform(F.sequence(F.lit(1), F.size("words"), F.lit(3)), lambda i: F.slice("words", i, 3))
    spellings = F.array(
        F.array_join("run", "_"),
        F.array_join("run", "-"),
        F.array_join("run", "/"),
        F.array_join(F.transform("run", F.initcap), ""),
        F.upper(F.array_join("run", "_")),
    )
    names = (
        some.select(words.alias("words"))
        .where(F.size("words") > 0)
        .select(F.posexplode(runs).alias("place", "run"))
        .select(F.get(spellings, F.col("place") % 5), F.lit(False))
    )
    return drawn.union(numbers).union(names)


def _in_turn(values: Column, kind: str, step: Callable[[Column, Column], Column]) -> Column:
    """Go through an array with a place in the text, ``at``, and a growing array of results, ``out``.

    ``step`` returns both anew for a value. Takes time in proportion to the array's length.
    """
    state, blocks = f"struct<at:int,out:array<{kind}>>", f"struct<at:int,out:array<array<{kind}>>>"

    def begin(at: Column, type_: str) -> Column:
        return F.struct(at.alias("at"), F.array().alias("out")).cast(type_)

    def block(values: Column, whole: Column, start: Column) -> Column:
        part = F.aggregate(F.slice(values, start, BLOCK), begin(whole["at"], state), lambda s, x: step(s, x).cast(state))
        return let(part, lambda p: F.struct(p["at"].alias("at"), F.array_append(whole["out"], p["out"]).alias("out")).cast(blocks))

    def all_blocks(values: Column) -> Column:
        starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(BLOCK)))
        return F.aggregate(
            F.coalesce(starts, F.array().cast("array<int>")), begin(F.lit(0), blocks), lambda s, i: block(values, s, i)
        )

    return let(
        let(values, all_blocks),
        lambda s: F.struct(s["at"].alias("at"), F.flatten(s["out"]).alias("out")),
    )


def _spans(text: Column, pattern: str, kind: str, holds=None) -> Column:
    """Spans of all matches from left to right; ``holds`` drops some of them by their text.

    Spark returns the matches and the text between them. Their lengths add up
    to the places.
    """

    def placed(matches: Column) -> Column:
        gaps = F.split(text, pattern)
        lengths = F.zip_with(matches, gaps, lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("match"), (holds(m) if holds else F.lit(True)).alias("holds")))

        def step(state: Column, x: Column) -> Column:
            begin = state["at"] + x["gap"]
            span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (begin + x["match"]).alias("end"))
            spans = F.when(x["holds"], F.array_append(state["out"], span)).otherwise(state["out"])
            return F.struct((begin + x["match"]).alias("at"), spans.alias("out"))

        # The text after the last match has no match beside it.
        whole = F.filter(lengths, lambda x: x["match"].isNotNull())
        return _in_turn(whole, _SPAN, step)["out"]

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def secret_spans(text: Column, models: CharacterModels) -> Column:
    """All secrets of a text, by start and then kind: ``start``, ``kind`` (place in ``KINDS``), ``end``.

    Places count code points from 0, the end excluded. Spans of different kinds
    may overlap. A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(
        F.concat(
            _spans(text, ASSIGNED, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 6),
            _spans(text, ACCESS_KEY, "access"),
            _spans(text, HEX, "hex"),
            _spans(text, TOKEN, "random", lambda m: models.bits(m) >= MIN_BITS),
        )
    )


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by the mark.

    What stays is cut out in blocks, as Spark looks for a place from the start of a text.
    """

    def step(state: Column, span: Column) -> Column:
        before = F.struct(state["at"].alias("start"), span["start"].alias("end"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.array_append(state["out"], before)).otherwise(state["out"]).alias("out"),
        )

    def part_of(text: Column, stays: Column, begin: Column) -> Column:
        return F.substring(text, stays["start"] - begin + 1, stays["end"] - stays["start"])

    def block(stays: Column) -> Column:
        begin, end = F.get(stays, F.lit(0))["start"], F.element_at(stays, -1)["end"]
        piece = F.substring(text, begin + 1, end - begin)
        return let(piece, lambda piece: F.transform(stays, lambda x: part_of(piece, x, begin)))

    def joined(stays: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(stays), F.lit(BLOCK))
        return F.array_join(F.flatten(F.transform(starts, lambda i: let(F.slice(stays, i, BLOCK), block))), mark)

    def with_rest(s: Column) -> Column:
        rest = F.struct(s["at"].alias("start"), F.length(text).alias("end"))
        return F.array_append(s["out"], rest)

    stays = let(_in_turn(spans, "struct<start:int,end:int>", step), with_rest)
    return F.when(F.size(spans) > 0, let(stays, joined)).otherwise(text)
