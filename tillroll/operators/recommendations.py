"""Products that customers are likely to buy next, by matrix factorisation.

Customers and products get short vectors whose products tell how well they fit,
learned from who bought what and on how many days. A product's score for a
customer is that fit plus the share of all customers who buy it, which steadies
the order where little is known about a customer.

Scale: every customer is scored against every product, in blocks of bounded size.
A task holds one block of customers and one of products, and returns a few rows
for each customer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.lines import utc_sale_date

POSITIONS, TEST_DAYS = 10, 28
RANK, ROUNDS, REGULARISATION = 8, 8, 0.1
#: Customers and products that are scored together, about.
BLOCK_CUSTOMERS, BLOCK_PRODUCTS = 4_000, 10_000
#: Products are numbered within so many groups at once.
_GROUPS = 1_024


def purchase_days(sales: DataFrame) -> DataFrame:
    """``customer_id``, ``stock_code`` and ``day`` of the dated sales of known customers, each once.

    The latest day of any sale, anonymous ones included, is in ``latest``.
    """
    day = utc_sale_date("invoice_ts")
    latest = sales.agg(F.max(day)).scalar()
    known = sales.where("customer_id is not null and invoice_ts is not null")
    return known.select("customer_id", "stock_code", day.alias("day")).distinct().withColumn("latest", latest)


def _numbered(bought: DataFrame) -> DataFrame:
    """Products with a number of 31 bits and their share of all customers."""
    customers = bought.select("customer_id").distinct().count()
    group = F.pmod(F.xxhash64("stock_code"), F.lit(_GROUPS))
    place = F.row_number().over(Window.partitionBy("group").orderBy("stock_code")) - 1
    return (
        bought.groupBy("stock_code")
        .agg((F.count("*") / customers).alias("share"))
        .withColumn("group", group)
        .select("stock_code", "share", (place * _GROUPS + F.col("group")).cast("int").alias("product"))
    )


def _best(n: int):
    """The ``n`` products of a block that fit each customer of another block best, without those bought."""

    def run(customers: pa.Table, products: pa.Table) -> pa.Table:
        products = products.sort_by("stock_code")
        fit, likes = (np.array(t["features"].to_pylist(), np.float64) for t in (products, customers))
        number = products["product"].to_numpy()
        order = np.argsort(number)
        scores = likes @ fit.T + products["share"].to_numpy() if len(likes) and len(fit) else np.empty((len(likes), 0))
        for row, bought in enumerate(customers["bought"].to_pylist()):
            if bought and len(fit):
                at = order[np.minimum(np.searchsorted(number, bought, sorter=order), len(order) - 1)]
                scores[row, at[number[at] == bought]] = -np.inf
        # Only those that reach a customer's n-th best score are sorted; at a tie the lower stock code comes first.
        least = np.partition(scores, -n, axis=1)[:, [-n]] if scores.shape[1] > n else -np.inf
        row, column = np.nonzero((scores >= least) & (scores > -np.inf))
        order = np.lexsort((column, -scores[row, column], row))
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < n]
        row, column = row[order], column[order]
        return pa.table(
            {
                "customer_id": customers["customer_id"].take(pa.array(row)),
                "stock_code": products["stock_code"].take(pa.array(column)),
                "score": scores[row, column],
            }
        )

    return run


def likely_products(bought: DataFrame, n: int = POSITIONS, seed: int = 0) -> DataFrame:
    """``customer_id``, ``position`` and ``stock_code`` of the ``n`` products new to each customer that fit best.

    ``bought`` has one row for each ``customer_id`` and ``stock_code``, with the
    ``days`` it was bought on. It is read several times, so pass a stored table.
    A customer gets fewer products only if fewer are new to them.
    """
    if bought.isEmpty():
        return bought.select("customer_id", F.lit(1).alias("position"), "stock_code")
    products = _numbered(bought)
    ratings = bought.join(products, "stock_code").select("customer_id", "product", F.col("days").cast("float").alias("days"))
    columns = {"userCol": "customer_id", "itemCol": "product", "ratingCol": "days"}
    als = ALS(rank=RANK, maxIter=ROUNDS, regParam=REGULARISATION, implicitPrefs=True, seed=seed, **columns)
    fitted = als.fit(ratings)
    blocks = -(-fitted.itemFactors.count() // BLOCK_PRODUCTS)
    crowds = -(-fitted.userFactors.count() // BLOCK_CUSTOMERS)
    block, crowd = F.pmod(F.hash("product"), F.lit(blocks)), F.pmod(F.hash("customer_id"), F.lit(crowds))

    def each(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    had = ratings.groupBy("customer_id", block.alias("block")).agg(F.collect_list("product").alias("bought"))
    customers = (
        fitted.userFactors.select(F.col("id").alias("customer_id"), "features", each(blocks).alias("block"))
        .join(had, ["customer_id", "block"], "left")
        .withColumn("crowd", crowd)
    )
    fits = (
        fitted.itemFactors.withColumnRenamed("id", "product")
        .join(products, "product")
        .select("product", "stock_code", "share", "features", block.alias("block"), each(crowds).alias("crowd"))
    )
    best = (
        customers.groupBy("crowd", "block")
        .cogroup(fits.groupBy("crowd", "block"))
        .applyInArrow(_best(n), "customer_id int, stock_code string, score double")
    )
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code"))
    return best.select("customer_id", position.alias("position"), "stock_code").where(F.col("position") <= n)


def customer_recommendations(purchases: DataFrame, n: int = POSITIONS, days: int = TEST_DAYS) -> DataFrame:
    """``n`` products for every customer, and a test of the method on the latest purchases.

    Takes ``purchase_days``, which is read several times, so pass a stored table. Run
    ``next`` learns from all purchases. Run ``test`` leaves out the last ``days``
    days and tells in ``bought`` whether the customer bought the product in them.
    """
    before = F.col("day") <= F.date_sub("latest", days)
    pairs = ["customer_id", "stock_code"]

    def learned(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*pairs).agg(F.count("*").alias("days"))

    later = purchases.where(~before).select(*pairs).distinct().withColumn("found", F.lit(True))
    tested = likely_products(learned(purchases.where(before)), n).join(later, pairs, "left")
    columns = ["customer_id", "position", "stock_code"]
    return (
        likely_products(learned(purchases), n)
        .select(F.lit("next").alias("run"), *columns, F.lit(None).cast("boolean").alias("bought"))
        .union(tested.select(F.lit("test"), *columns, F.coalesce("found", F.lit(False))))
    )
