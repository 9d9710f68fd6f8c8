"""Bring the KPI table and the saved reports up to date from new lines alone.

All figures of the reports are sums, latest times and distinct counts. So sales
are summed up once by the keys whose distinct values a report counts, and these
sums can be added to. A refresh reads new lines and the stored sums, never lines
counted before. The sums by order are far fewer rows than the lines, and
the others have one row for each product or hour.

Under the store folder, ``version=N`` holds the sums after refresh N and the
names of all sources that are in them. The names are written last, so that
a refresh that failed part way is repeated from the version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import money_or_zero, money_sum
from tillroll.operators import reports
from tillroll.operators.cleaning import valid_sale
from tillroll.operators.measures import with_ratios
from tillroll.operators.presentation import kpi_table
from tillroll.plans.batch_run import REPORT_COLUMNS, REPORT_NAMES, save_all
from tillroll.sources.report_files import read_report_text

#: By what the sales of each stored table are summed up.
SUMS = {
    "months": ("year_month", "invoice_no"),
    "hours": ("day_of_week", "hour"),
    "products": ("stock_code", "description"),
    "customers": ("customer_id", "invoice_no"),
    "countries": ("country", "invoice_no", "customer_id"),
}
_SOURCES = "source string, version long"


def _summed(sales: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return sales.groupBy(*keys).agg(
        money_sum("line_total").alias("line_total"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.max("invoice_ts").alias("invoice_ts"),
    )


def _kpis(sums: dict[str, DataFrame]) -> DataFrame:
    """The KPI row; orders, customers, products and countries are counted in the sums that hold them."""

    def distinct(table: str, column: str, name: str):
        return sums[table].agg(F.count_distinct(column)).scalar().alias(name)

    totals = sums["lines"].agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("raw_lines", "valid_lines", "_cancelled")))
    sold = sums["hours"]
    return with_ratios(
        totals.select(
            "*",
            sold.agg(money_or_zero(F.sum("line_total"))).scalar().alias("revenue"),
            sold.agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long")).scalar().alias("quantity"),
            distinct("months", "invoice_no", "orders"),
            distinct("customers", "customer_id", "customers"),
            distinct("products", "stock_code", "products"),
            distinct("countries", "country", "countries"),
        ),
        [],
        True,
    )


def uncounted(lines: DataFrame, store: str) -> tuple[DataFrame, list[str], int]:
    """The lines of sources that a store doesn't hold yet, those sources, and the store's version."""
    spark = lines.sparkSession
    spark.createDataFrame([], _SOURCES).write.mode("ignore").parquet(f"{store}/sources")
    counted = spark.read.schema(_SOURCES).parquet(f"{store}/sources")
    version = counted.agg(F.max("version")).first()[0] or 0
    new = [r.source for r in lines.select("source").distinct().join(counted, "source", "left_anti").collect()]
    # A list of names prunes the folders that are read, where lines are stored by source.
    return (lines.where(F.col("source").isin(new)) if new else lines.where("false")), new, version


def mark_counted(spark: SparkSession, store: str, sources: list[str], version: int) -> None:
    """Complete a version of a store, which now holds these sources. Without any, the version before stays."""
    if sources:
        names = spark.createDataFrame([(source, version) for source in sources], _SOURCES)
        names.coalesce(1).write.mode("append").parquet(f"{store}/sources")


def refresh_reports(lines: DataFrame, store: str, output_dir: str, top: int = reports.DEFAULT_TOP) -> list[str]:
    """Add the lines of new sources to the stored sums and save all nine reports anew.

    ``lines`` are typed lines with the name of their ``source``, such as a file.
    Those of sources that an earlier refresh counted are left out. Returns the names of the
    new sources. Only one refresh at a time may use a store.
    """
    spark = lines.sparkSession
    fresh, new, version = uncounted(lines, store)
    sales = fresh.where(valid_sale())
    parts = {name: _summed(sales, keys) for name, keys in SUMS.items()}
    parts["lines"] = fresh.agg(
        F.count("*").alias("raw_lines"), F.count_if(valid_sale()).alias("valid_lines"), F.count_if("is_cancellation").alias("_cancelled")
    )
    sums = {}
    for name, part in parts.items():
        if version:
            part = part.unionByName(spark.read.schema(part.schema).parquet(f"{store}/version={version}/{name}"))
            part = _summed(part, SUMS[name]) if name in SUMS else part.groupBy().sum().toDF(*part.columns)
        path = f"{store}/version={version + 1}/{name}"
        part.write.mode("overwrite").parquet(path)
        sums[name] = spark.read.schema(part.schema).parquet(path)
    save_all(
        {
            "kpi_table": kpi_table(_kpis(sums)),
            "revenue_by_month": reports.revenue_by_month(sums["months"]),
            "revenue_by_weekday": reports.revenue_by_weekday(sums["hours"]),
            "revenue_by_hour": reports.revenue_by_hour(sums["hours"]),
            "top_products_by_revenue": reports.top_products_by_revenue(sums["products"], top),
            "top_products_by_quantity": reports.top_products_by_quantity(sums["products"], top),
            "top_customers": reports.top_customers(sums["customers"], top),
            "customer_rfm": reports.customer_rfm(sums["customers"], top),
            "revenue_by_country": reports.revenue_by_country(sums["countries"], top),
        },
        output_dir,
    )
    mark_counted(spark, store, new, version + 1)
    return new


def report_fields(spark: SparkSession, output_dir: str) -> DataFrame:
    """``report``, ``position``, ``field`` and ``value``: every field of the saved reports as text."""
    found = None
    for name in REPORT_NAMES:
        columns = REPORT_COLUMNS[name]
        fields = [c for c in columns if c != "position"]
        pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("field"), F.nullif(F.col(c), F.lit("")).alias("value")) for c in fields)))
        # A report is one file, read in order by one task.
        rows = read_report_text(spark, f"{output_dir}/{name}", columns).withColumn("position", (F.monotonically_increasing_id() + 1).cast("int"))
        part = rows.select(F.lit(name).alias("report"), "position", pairs.alias("pair")).select("report", "position", "pair.*")
        found = part if found is None else found.union(part)
    return found
