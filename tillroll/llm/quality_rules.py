"""Quality rules for documents, learned as a decision list.

Sequential covering learns one rule after another from labelled statistics. A
rule is a conjunction of thresholds on a document's statistics. It grows, one
threshold at a time, on two thirds of the labelled rows, and is then pruned to
the length that does best on the last third. Rows that it covers are set
aside, and the next rule is learned from the rest. The result reads as an
ordered list of conditions and runs as one Spark ``CASE`` expression.

Scale: rules are applied in the pass that reads the texts, without a shuffle.
Learning sees a sample of labelled documents whose size is a parameter, and
the driver gets only counts for each statistic and threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import count_of, let, words_of
from tillroll.llm.staging import staged

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30

#: What rules may test: the ratio of two statistics, 0 where a text has no words.
MEASURES = {
    "symbols_per_char": ("n_symbols", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "marks_per_char": ("n_marks", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_words"),
}
#: Labelled documents to learn from, about.
SAMPLE_ROWS = 10_000
MAX_RULES, MAX_CONDITIONS = 10, 3
#: A rule must be right so often on rows that it didn't grow on.
MIN_PRECISION = 0.9


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of ``WINDOW`` words found twice or more in the text."""

    def covered(starts: Column) -> Column:
        # A run covers a whole window, or what lies before the next run.
        steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(b - a, F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(runs: Column) -> Column:
        # Sorted by hash, equal runs stand side by side.
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = let(
            ordered,
            lambda s: F.zip_with(
                s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
            ),
        )
        return let(F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal)))), covered)

    runs = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))
        ),
    )
    some = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), repeated(r)).otherwise(0))
    return F.when(F.size(words) > WINDOW, some).otherwise(0)


def statistics(text: Column) -> Column:
    """Counts over a whole text, as a struct; all are 0 for a null text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count_of(text, SYMBOLS).alias("n_symbols"),
            F.coalesce(repeats, F.lit(0)).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            count_of(text, r"\p{Lu}").alias("n_capitals"),
            count_of(text, r"[!?;:=@/\\~^_+{}\[\]()]").alias("n_marks"),
        ),
    )


def _measures(counts: Column) -> Column:
    return F.struct(
        *(F.when(counts[b] > 0, counts[a] / counts[b]).otherwise(0.0).alias(m) for m, (a, b) in MEASURES.items())
    )


@dataclass(frozen=True)
class Condition:
    """A threshold on one measure: at least the bound, or below it."""

    measure: str
    at_least: bool
    bound: float

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<'} {self.bound:.6g}"

    def holds(self, measures: Column) -> Column:
        value = measures[self.measure]
        return value >= self.bound if self.at_least else value < self.bound


Rule = tuple[Condition, ...]


def _covers(rule: Rule, measures: Column | None = None) -> Column:
    measures = F.col("measures") if measures is None else measures
    return reduce(and_, (c.holds(measures) for c in rule), F.lit(True))


def _bounds(rows: DataFrame) -> dict[str, list[float]]:
    """Candidate thresholds of each measure: quantiles of either label, and the points half-way between them."""
    shares = [i / 20 for i in range(21)]
    found = rows.groupBy("bad").agg(*(F.percentile_approx(f"measures.{m}", shares).alias(m) for m in MEASURES)).collect()
    out = {}
    for m in MEASURES:
        values = sorted({v for row in found for v in row[m]})
        out[m] = sorted({*values, *((a + b) / 2 for a, b in zip(values, values[1:]))})
    return out


def _bounds_reached(value: Column, bounds: list[float]) -> Column:
    return F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda bound: value >= bound))


def _best_condition(rows: DataFrame, bounds: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest information gain over the rows, if any gains."""
    placed = F.array(*(_bounds_reached(F.col(f"measures.{m}"), b) for m, b in bounds.items()))
    counts = rows.select("bad", F.posexplode(placed)).groupBy("pos", "col").agg(F.sum("bad"), F.count("*")).collect()
    bad, total = (sum(r[i] for r in counts if r[0] == 0) for i in (2, 3))
    best, chosen = 1e-9, None
    for pos, (measure, values) in enumerate(bounds.items()):
        at = {r[1]: (r[2], r[3]) for r in counts if r[0] == pos}
        below_bad = below = 0
        for i, bound in enumerate(values):
            below_bad += at.get(i, (0, 0))[0]
            below += at.get(i, (0, 0))[1]
            for at_least, p, n in ((True, bad - below_bad, total - below), (False, below_bad, below)):
                gain = p * (math.log(p / n) - math.log(bad / total)) if p else 0
                if gain > best:
                    best, chosen = gain, Condition(measure, at_least, bound)
    return chosen


def learn(labelled: DataFrame) -> list[Rule]:
    """Rules for bad rows, in order, from a small table of ``measures``, ``bad`` (0 or 1) and ``part``.

    Rows of part 2 prune the rules that the others grow. Without rows of both
    labels there is nothing to learn and the list is empty.
    """
    if labelled.agg(F.countDistinct("bad")).first()[0] < 2:
        return []
    bounds, rules, rest = _bounds(labelled), [], labelled
    while len(rules) < MAX_RULES:
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            condition = _best_condition(rest.where("part < 2").where(_covers(rule)), bounds)
            if condition is None:
                break
            rule += (condition,)
        if not rule:
            break
        starts = [rule[: i + 1] for i in range(len(rule))]
        held = rest.where("part = 2").agg(
            *(F.count(F.when(_covers(r), 1)) for r in starts), *(F.count(F.when(_covers(r) & (F.col("bad") == 1), 1)) for r in starts)
        ).first()
        scored = [((2 * p - n) / n, -i) for i, (n, p) in enumerate(zip(held, held[len(rule) :])) if n]
        if not scored or max(scored)[0] < 2 * MIN_PRECISION - 1:
            break
        rules.append(starts[-max(scored)[1]])
        rest = rest.where(~_covers(rules[-1]))
    return rules


def learn_from(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules learned from about ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``: 0 for bad documents, 1 for good
    ones; null labels are left out. The sample depends on the ids alone.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, sample_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    labelled = rows.select(
        (F.col("quality") == 0).cast("int").alias("bad"),
        F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)).alias("part"),
        let(statistics(F.col("text")), _measures).alias("measures"),
    )
    return learn(staged(labelled, "labelled").coalesce(1))


def verdict(text: Column, rules: list[Rule]) -> Column:
    """A struct of the text's statistics, ``base_failed``, ``failed_rule`` and ``kept``.

    ``base_failed`` marks texts of under 20 words and those with over 30 %
    repeated words. ``failed_rule`` is the first learned rule that covers the
    text, in words, or null. ``kept`` is true where neither rejects it. A null
    or empty text has no words, so it fails.
    """

    def judged(counts: Column) -> Column:
        def first_rule(measures: Column) -> Column:
            found = F.lit(None).cast("string")
            for rule in reversed(rules):
                found = F.when(_covers(rule, measures), " and ".join(map(str, rule))).otherwise(found)
            return found

        failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        return let(
            let(_measures(counts), first_rule),
            lambda rule: F.struct(
                counts.alias("statistics"),
                failed.alias("base_failed"),
                rule.alias("failed_rule"),
                (~failed & rule.isNull()).alias("kept"),
            ),
        )

    return let(statistics(text), judged)
