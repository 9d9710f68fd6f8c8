"""Mix sources of documents to target weights, in words.

A source's target divided by its size says how often each of its documents
should occur, usually a fraction such as 0.7 or 1.4. The whole part is given to
every document. The rest is rounded by the pivotal method: two documents with
fractional shares meet, and words move from one to the other, at random but
without changing either's expected share, until one of them is fully in or
fully out. The other goes on to the next meeting. Words never appear or vanish,
so each source misses its target by half a document at most.

Scale: meetings form a reduction tree. Documents meet within small groups drawn
by hash, each group leaves at most one fractional document, and those meet in
the next level. No group or task grows with the source. The levels are tables
of ids and sizes; texts are read once, to count their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import words_of
from tillroll.llm.staging import staged

WEIGHTS = (3, 1, 2)
SHARE, MOST = 1.5, 2.0
#: Documents that meet in one group of the tree, on average.
GROUP = 64

_PIECE = "struct<size:bigint,doc_id:bigint,mass:double,draw:double>"


def source_targets(
    sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST
) -> DataFrame:
    """``source``, ``docs``, ``source_size`` and ``target`` in words for each source.

    Sources in code point order, null last, take the weights in turn. Together
    they get ``share`` times all words; none gets over ``most`` times its own,
    and what it can't take goes to the others by weight. Weights must be positive.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sized.groupBy("source")
        .agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
        .withColumn("turn", (F.row_number().over(by_name) - 1) % len(weights))
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("turn") + 1))
        .withColumn("full", most * F.col("source_size") / F.col("weight"))
    )
    # Sources fill up in the order of their size for their weight. The level that
    # the others share is the first one which the next source can take.
    everything = Window.partitionBy()
    filled = Window.orderBy("full", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(0, Window.unboundedFollowing)
    level = (
        share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    ) / F.sum("weight").over(after)
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "level"))).over(everything)["level"])
        .select(
            "source",
            "docs",
            "source_size",
            F.least(most * F.col("source_size"), F.col("weight") * F.col("level")).alias("target"),
        )
    )


def _meetings(pieces: Column) -> Column:
    """Let the documents of a group meet in turn; returns those decided and the one that is left."""

    def meet(state: Column, b: Column) -> Column:
        a = state["rest"]
        total = a["mass"] + b["mass"]
        to_a, to_b = F.least(a["size"] - a["mass"], b["mass"]), F.least(a["mass"], b["size"] - b["mass"])
        a_gains = b["draw"] * (to_a + to_b) < to_b

        def decided(gains: Column, loses: Column) -> Column:
            # All words fit into the one that gains, or it is full and the other keeps the rest.
            full = total >= gains["size"]
            done = F.struct(F.when(full, gains["doc_id"]).otherwise(loses["doc_id"]).alias("doc_id"), F.when(full, gains["size"]).otherwise(loses["size"]).alias("size"), full.alias("picked"))
            rest = F.when(full, loses).otherwise(gains)
            mass = F.when(full, total - gains["size"]).otherwise(total)
            return F.struct(
                F.array_append(state["done"], done).alias("done"),
                F.struct(rest["size"].alias("size"), rest["doc_id"].alias("doc_id"), mass.alias("mass"), rest["draw"].alias("draw")).alias("rest"),
            )

        return F.when(a_gains, decided(a, b)).otherwise(decided(b, a)).cast(state_type)

    state_type = f"struct<done:array<struct<doc_id:bigint,size:bigint,picked:boolean>>,rest:{_PIECE}>"
    start = F.struct(F.array().alias("done"), pieces[0].alias("rest")).cast(state_type)
    return F.aggregate(F.slice(pieces, 2, F.size(pieces)), start, meet)


def _draw(seed: int, level: int) -> Column:
    """A number from 0 to 1 that depends on the document, the seed and the level only."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(level)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    seed: int = 0,
) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for every document.

    ``size`` counts words, 0 for a null text; such documents get 0 copies. Each
    source's copies add up to its target in words, give or take half a document. The same rows and seed give the same copies. Rows with equal ids
    draw alike but are decided one by one.
    """
    sized = staged(
        docs.select(F.col("doc_id").cast("long"), "source", F.size(words_of(F.col("text"))).cast("long").alias("size")),
        "sizes",
    )
    targets = staged(source_targets(sized, weights, share, most).coalesce(1), "targets")
    same = sized["source"].eqNullSafe(targets["source"])
    share_each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sized.join(targets, same)
        .select("doc_id", sized["source"], "size", "docs", (share_each - F.floor(share_each)).alias("part"))
    )
    open_ = (F.col("part") > 0) & (F.col("size") > 0)
    decided = [rows.where(~open_).select("source", "doc_id", "size", F.lit(False).alias("picked"))]
    pending = rows.where(open_).select("source", "doc_id", "size", "docs", (F.col("part") * F.col("size")).alias("mass"))
    most_docs, level = targets.agg(F.max("docs")).first()[0] or 0, 0
    while most_docs > 1 or not level:
        level += 1
        most_docs = -(-most_docs // GROUP)
        groups = F.ceil(F.col("docs") / GROUP)
        met = staged(
            pending.withColumn("groups", groups)
            .groupBy("source", F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(-level)), "groups").alias("group"))
            .agg(
                F.max("groups").alias("docs"),
                # The largest meet first, so that what is left over is small.
                F.sort_array(F.collect_list(F.struct("size", "doc_id", "mass", _draw(seed, level).alias("draw"))), asc=False).alias("pieces"),
            )
            .select("source", "docs", _meetings(F.col("pieces")).alias("met")),
            "meetings",
        )
        decided.append(met.select("source", F.inline("met.done")))
        pending = met.select("source", "met.rest.doc_id", "met.rest.size", "docs", "met.rest.mass")
    # One document of each source is left with a part of its words: the nearer end is taken.
    decided.append(pending.select("source", "doc_id", "size", (2 * F.col("mass") >= F.col("size")).alias("picked")))
    every = decided[0]
    for part in decided[1:]:
        every = every.unionByName(part)
    return every.join(targets, every["source"].eqNullSafe(targets["source"])).select(
        "doc_id",
        every["source"],
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, F.floor(share_each) + F.col("picked").cast("long")).otherwise(0).cast("int").alias("copies"),
    )


def mixed_docs(docs: DataFrame, **options) -> DataFrame:
    """The documents themselves, each row as often as the mix takes it; options as for ``mix``.

    Rows that share an id get the same number of copies.
    """
    copies = mix(docs, **options).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    # The documents stay in one column, so that theirs can have any names.
    rows = docs.select(F.struct("*").alias("doc"))
    kept = rows.join(copies.where("copies > 0"), F.col("doc.doc_id").eqNullSafe(F.col("mixed_id")))
    return kept.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
