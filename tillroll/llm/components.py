"""Connected components of a table of links, without a driver-side graph.

Alternates the "large star" and "small star" steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014): every node points its
neighbours at the smallest node it knows, until each component is one star.
A few rounds suffice for chains and for hubs with very many links alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import staged


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("m"))
    return (
        both.where("other > node")
        .join(least.select("node", F.least("node", "m").alias("low")), "node")
        .select(F.col("other").alias("high"), "low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("m"))
    rest = edges.join(least, "high").where("low > m").select("low", "m").toDF("high", "low")
    return least.toDF("high", "low").union(rest).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node reachable, for every linked node.

    ``links`` has two integer columns, in any order and direction; repeated
    links, nulls and links of a node to itself change nothing. The smallest
    node of a component is not listed, and neither are nodes without links:
    both are their own component.
    """
    a, b = links.columns
    edges = staged(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    digest = None
    while True:
        last, digest = digest, edges.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if digest == last or not digest[0]:
            return edges.toDF("node", "component")
        edges = staged(_small_star(_large_star(edges)), "links")
