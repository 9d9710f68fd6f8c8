"""Periods in which a product sold at one price, kept up to date as new lines arrive.

A product's price on a day is the one that most orders paid. To count orders
exactly when one is split over sources, the store keeps each order, day and price
of a product once. New lines change the periods of their own products only, so those
are worked out anew from what is stored of them, and all others are carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.lines import utc_sale_date
from tillroll.functions.slices import in_slices
from tillroll.operators.cleaning import valid_sales
from tillroll.plans.refresh import mark_counted, uncounted

_SEEN = "stock_code string, day date, price decimal(18,4), invoice_no string"
_PERIODS = "stock_code string, valid_from date, valid_to date, price decimal(18,4)"


def price_periods(seen: DataFrame) -> DataFrame:
    """One row for each longest run of sale days at one price; at a tie of orders the higher price counts.

    ``seen`` has ``stock_code``, ``day``, ``price`` and ``invoice_no``, repeats allowed.
    A period ends the day before the next begins, the last one is open.
    """
    orders = in_slices(seen, "stock_code", "day").distinct().groupBy("stock_code", "day", "price").agg(F.count("*").alias("orders"))
    daily = orders.groupBy("stock_code", "day").agg(F.max(F.struct("orders", "price"))["price"].alias("price"))
    # A product has one row a day here, however much it sells.
    in_order = Window.partitionBy("stock_code").orderBy("day")
    begins = daily.withColumn("before", F.lag("price").over(in_order)).where("before is null or before != price")
    return begins.select(
        "stock_code",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(in_order), 1).alias("valid_to"),
        "price",
    )


def update_prices(lines: DataFrame, store: str) -> list[str]:
    """Add the lines of new sources to the stored periods; ``read_periods`` returns them.

    ``lines`` are typed lines with their ``source``. Sources that were added before
    are left out, so a repeated run changes nothing. Returns the new sources.
    """
    spark = lines.sparkSession
    fresh, new, version = uncounted(lines, store)
    path = f"{store}/seen"
    sales = valid_sales(fresh).where("invoice_ts is not null and line_total is not null")
    price = F.col("unit_price").try_cast("decimal(18,4)")
    seen = sales.select("stock_code", utc_sale_date("invoice_ts").alias("day"), price.alias("price"), "invoice_no")
    in_slices(seen, *seen.columns).distinct().write.mode("overwrite").parquet(f"{path}/version={version + 1}")
    # Versions beyond the next one can't be there; a failed one was just replaced.
    stored = spark.read.schema(f"{_SEEN}, version long").parquet(path)
    changed = stored.where(F.col("version") == version + 1).select("stock_code").distinct()
    # Broadcast, as a join by product would bring all sales of a popular one to one task.
    periods = price_periods(stored.drop("version").join(F.broadcast(changed), "stock_code", "left_semi"))
    if version:
        periods = periods.union(read_periods(spark, store).join(changed, "stock_code", "left_anti"))
    periods.write.mode("overwrite").parquet(f"{store}/periods/version={version + 1}")
    mark_counted(spark, store, new, version + 1)
    return new


def read_periods(spark: SparkSession, store: str) -> DataFrame:
    """``stock_code``, ``valid_from``, ``valid_to`` and ``price`` after the last complete update."""
    version = spark.read.parquet(f"{store}/sources").agg(F.max("version")).first()[0]
    return spark.read.schema(_PERIODS).parquet(f"{store}/periods/version={version}")
