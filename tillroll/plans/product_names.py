"""One name for a product whose description was typed in several ways.

Rankings and product totals go by description, so a typing error splits a
product in two. Here every description gets the name under which its product
sold best. Two spellings of one stock code belong together if they are equal
after at most one letter is left out of each. Case and spacing don't matter, digits do:
a set of 3 isn't a set of 6.

Spellings are never compared in pairs. Each is listed under itself and under
its forms with one letter less, and those listed under the same form are alike. So a code
with very many descriptions costs no more than many codes with few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum
from tillroll.sources.workspace import fresh_dir

#: Shorter names are too easily one letter apart by chance, as in BED and RED.
MIN_LENGTH = 8


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _forms(spelling: Column) -> Column:
    """Hashes of a spelling and of what is left of it without each of its letters."""
    places = F.when(F.length(spelling) >= MIN_LENGTH, F.sequence(F.lit(1), F.length(spelling)))
    shorter = F.transform(places, lambda i: F.xxhash64(F.overlay(spelling, F.lit(""), i, F.lit(1))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(spelling)), F.coalesce(shorter, F.array().cast("array<bigint>"))))


def merge_product_names(sales: DataFrame) -> DataFrame:
    """Every stock code and description of the valid sales, with the ``name`` that its product should have.

    Also returns the ``lines`` and ``revenue`` sold under the description. A
    spelling takes the name of the like spelling with the highest revenue (of
    several, the last in the alphabet), which may itself take another's. Names
    are in capitals and single-spaced. Lines without a description are left out.
    """
    described = sales.where(F.col("description").isNotNull())
    sold = described.groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("line_total").alias("revenue")
    )
    spelling = F.upper(F.trim(F.regexp_replace("description", r"(?U)\s+", " ")))
    sold = sold.withColumn("spelling", spelling).withColumn("digits", F.regexp_replace("spelling", "[^0-9]", ""))
    sold = _stored(sold, "spellings")

    listed = (
        sold.groupBy("stock_code", "digits", "spelling")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("form", F.explode(_forms(F.col("spelling"))))
        .withColumn("best", F.struct("revenue", "spelling"))
    )
    alike = Window.partitionBy("stock_code", "digits", "form")
    names = _stored(
        listed.withColumn("best", F.max("best").over(alike))
        .groupBy("stock_code", "spelling")
        .agg(F.max("best")["spelling"].alias("name")),
        "names",
    )
    while True:
        # Each pass doubles the steps that a name has been followed.
        further = names.select("stock_code", F.col("spelling").alias("name"), F.col("name").alias("next"))
        followed = names.join(further, ["stock_code", "name"])
        if followed.where("next <> name").isEmpty():
            break
        names = _stored(followed.select("stock_code", "spelling", F.col("next").alias("name")), "names")
    return sold.join(names, ["stock_code", "spelling"]).select("stock_code", "description", "name", "lines", "revenue")
