"""How customers and products behave over time: regularity, retention, returns and bundles.

All figures are exact, and repeated lines count as stated for each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.lines import utc_sale_date
from tillroll.functions.money import money_sum, rounded_ratio
from tillroll.operators.cleaning import cancelled_lines, valid_sales

MIN_SHARE = 0.001


def product_rfm(sales: DataFrame) -> DataFrame:
    """Days since the last sale, orders and revenue of every stock code.

    Days count back from the latest sale of any product, and are null for a
    product without a dated sale.
    """
    anchor = sales.agg(F.max(utc_sale_date("invoice_ts"))).scalar()
    per_code = sales.groupBy("stock_code").agg(
        F.max(utc_sale_date("invoice_ts")).alias("last_date"),
        F.count_distinct("invoice_no").alias("frequency"),
        money_sum("line_total").alias("monetary"),
    )
    days = F.datediff(anchor, F.col("last_date")).cast("int")
    return per_code.select("stock_code", days.alias("recency_days"), "frequency", "monetary")


def order_intervals_by_customer(sales: DataFrame) -> DataFrame:
    """Orders, and median and longest gap in days between order dates, of every known customer.

    Orders on one date are one date, and undated orders count as orders only. The
    gaps are null for a customer with fewer than two dates.
    """
    known = sales.where(F.col("customer_id").isNotNull())
    orders = known.groupBy("customer_id").agg(F.count_distinct("invoice_no").alias("orders"))
    dates = known.select("customer_id", utc_sale_date("invoice_ts").alias("day")).where("day is not null").distinct()
    before = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gaps = (
        dates.select("customer_id", F.datediff("day", before).alias("gap"))
        .groupBy("customer_id")
        .agg(F.median("gap").alias("median_gap_days"), F.max("gap").cast("int").alias("longest_gap_days"))
    )
    return orders.join(gaps, "customer_id", "left").select(
        "customer_id", "orders", "median_gap_days", "longest_gap_days"
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers and revenue by month of the first purchase and months since then.

    Takes dated sales of known customers. ``retention_pct`` is the part of the
    cohort that bought in the month.
    """
    day = utc_sale_date("invoice_ts")
    monthly = (
        sales.where(F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull())
        .groupBy("customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
        .agg(money_sum("line_total").alias("revenue"))
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = (
        monthly.withColumn("first", first)
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
        .agg(F.count("*").alias("customers"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )
    whole = F.first("customers").over(Window.partitionBy("first").orderBy("months_since"))
    year, month = F.floor(F.col("first") / 12), F.col("first") % 12 + 1
    return cohorts.select(
        F.format_string("%04d-%02d", year, month).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "customers",
        "revenue",
        rounded_ratio(F.col("customers") * 100, whole).alias("retention_pct"),
    )


def trace_cancellations(typed: DataFrame) -> DataFrame:
    """Every cancelled line with the customer's earlier purchases of the product.

    Purchases up to the cancellation's own time count, each for every later
    cancellation. A line without customer, code or time has none.
    """
    columns = ["invoice_no", "stock_code", "customer_id", "invoice_ts", "quantity"]
    keyed = F.col("stock_code").isNotNull() & F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()
    cancelled = cancelled_lines(typed).select(*columns, F.lit(False).alias("sold"))
    sold = valid_sales(typed).select(*columns, F.lit(True).alias("sold")).where(keyed)
    earlier = (
        Window.partitionBy("customer_id", "stock_code")
        .orderBy("invoice_ts")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    traced = (
        cancelled.where(keyed)
        .union(sold)
        .withColumn("last_sale_ts", F.max(F.when(F.col("sold"), F.col("invoice_ts"))).over(earlier))
        .withColumn("units_bought", F.sum(F.when(F.col("sold"), F.col("quantity")).otherwise(0)).over(earlier))
        .where(~F.col("sold"))
    )
    unknown = cancelled.where(~keyed).select(
        "*", F.lit(None).cast("timestamp").alias("last_sale_ts"), F.lit(0).cast("long").alias("units_bought")
    )
    days = F.datediff(utc_sale_date("invoice_ts"), utc_sale_date("last_sale_ts")).cast("int")
    return traced.union(unknown).select(*columns, "last_sale_ts", days.alias("days_since_sale"), "units_bought")


def bought_together(sales: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of products found together on at least ``min_share`` of all orders.

    ``lift`` above 1 means together more often than by chance. Products that are
    themselves on fewer orders can't be in such a pair and are left out before
    pairs are formed, so an order yields pairs of common products only.
    """
    baskets = sales.select("invoice_no", "stock_code").distinct()
    orders = sales.agg(F.count_distinct("invoice_no")).scalar()
    common = baskets.groupBy("stock_code").agg(F.count("*").alias("n")).where(F.col("n") >= min_share * orders)
    items = baskets.join(common, "stock_code")
    a = items.select("invoice_no", F.col("stock_code").alias("stock_code_a"), F.col("n").alias("orders_a"))
    b = items.select("invoice_no", F.col("stock_code").alias("stock_code_b"), F.col("n").alias("orders_b"))
    pairs = (
        a.join(b, "invoice_no")
        .where("stock_code_a < stock_code_b")
        .groupBy("stock_code_a", "stock_code_b", "orders_a", "orders_b")
        .agg(F.count("*").alias("orders_both"))
        .where(F.col("orders_both") >= min_share * orders)
    )
    lift = F.col("orders_both").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("stock_code_a", "stock_code_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
