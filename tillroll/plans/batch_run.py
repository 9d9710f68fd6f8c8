"""The batch report run: raw lines in, the KPI table and eight reports out.

The raw lines are typed once, and valid sales are told from the other lines
once. The columns that the reports need are written as a Parquet table in the
session's shared checkpoint folder, with a mark on sales. That cuts the
lineage: the nine outputs scan a narrow table that is already typed, and a lost
executor never forces a re-read of the source. The table is removed when the run ends. Every output is rewritten on
each run, header-only when empty, as one headed CSV named by the report.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import enrich_lines, valid_sale
from tillroll.operators.measures import kpis
from tillroll.operators.presentation import kpi_table
from tillroll.operators.reports import (
    DEFAULT_TOP,
    customer_rfm,
    revenue_by_country,
    revenue_by_hour,
    revenue_by_month,
    revenue_by_weekday,
    top_customers,
    top_products_by_quantity,
    top_products_by_revenue,
)
from tillroll.sources.report_files import read_report_text, write_report
from tillroll.sources.workspace import fresh_dir, remove_dir

# Saved outputs of a run, in the order they are produced.
REPORT_NAMES = [
    "kpi_table",
    "revenue_by_month",
    "revenue_by_weekday",
    "revenue_by_hour",
    "top_products_by_revenue",
    "top_products_by_quantity",
    "top_customers",
    "customer_rfm",
    "revenue_by_country",
]

# Columns of each saved output, as written in its header.
REPORT_COLUMNS = {
    "kpi_table": ["position", "metric", "value"],
    "revenue_by_month": ["year_month", "revenue", "orders", "quantity"],
    "revenue_by_weekday": ["day_of_week", "revenue"],
    "revenue_by_hour": ["hour", "revenue"],
    "top_products_by_revenue": ["stock_code", "description", "revenue"],
    "top_products_by_quantity": ["stock_code", "description", "quantity_sold"],
    "top_customers": ["customer_id", "revenue", "orders", "quantity"],
    "customer_rfm": ["customer_id", "recency_days", "frequency", "monetary"],
    "revenue_by_country": ["country", "revenue", "orders", "customers"],
}

# Typed-line columns that the KPI table and the reports read.
_STAGED_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "customer_id",
    "country",
    "invoice_ts",
    "is_cancellation",
    "line_total",
    "year_month",
    "day_of_week",
    "hour",
]


def build_reports(typed: DataFrame, sales: DataFrame, top: int = DEFAULT_TOP) -> dict[str, DataFrame]:
    """The nine outputs of a run over typed lines and their valid sales, lazily, keyed by report name."""
    return {
        "kpi_table": kpi_table(kpis(typed)),
        "revenue_by_month": revenue_by_month(sales),
        "revenue_by_weekday": revenue_by_weekday(sales),
        "revenue_by_hour": revenue_by_hour(sales),
        "top_products_by_revenue": top_products_by_revenue(sales, top),
        "top_products_by_quantity": top_products_by_quantity(sales, top),
        "top_customers": top_customers(sales, top),
        "customer_rfm": customer_rfm(sales, top),
        "revenue_by_country": revenue_by_country(sales, top),
    }


def save_all(outputs: dict[str, DataFrame], output_dir: str, concurrent_jobs: int = 4) -> None:
    """Save independent outputs, submitting up to ``concurrent_jobs`` Spark jobs at a time.

    Each output is a separate, small job (an aggregate over the same input);
    running a few at once lets their stages share the executors instead of
    leaving most of them idle while one report finishes.
    """
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        futures = [pool.submit(write_report, report, output_dir, name) for name, report in outputs.items()]
        for future in futures:
            future.result()


def saved_row_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """``(report, rows)``: data rows in each saved output of a run."""
    parts = []
    for name in REPORT_NAMES:
        saved = read_report_text(spark, f"{output_dir}/{name}", REPORT_COLUMNS[name][:1])
        parts.append(saved.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@contextmanager
def staged_typed_lines(spark: SparkSession, raw: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Typed lines, and the valid sales among them, for the duration of a ``with`` block.

    Both are scans of one Parquet table under the shared checkpoint folder, with
    the columns that the reports read. It is written when the block begins, in
    one pass over ``raw``, and removed when the block ends. Lines are written as they
    come: a folder of their own for sales would have every task sort all its lines first.
    """
    folder = fresh_dir(spark, "typed-lines")
    typed = enrich_lines(raw).select(*_STAGED_COLUMNS, F.coalesce(valid_sale(), F.lit(False)).alias("is_sale"))
    schema = typed.schema
    typed.write.parquet(folder)
    try:
        lines = spark.read.schema(schema).parquet(folder)
        yield lines.drop("is_sale"), lines.where("is_sale").drop("is_sale")
    finally:
        remove_dir(spark, folder)


def run_reports(
    spark: SparkSession,
    raw: DataFrame,
    output_dir: str,
    top: int = DEFAULT_TOP,
    concurrent_jobs: int = 4,
) -> DataFrame:
    """Compute and save the KPI table and the eight reports; return their row counts.

    ``raw`` holds the eight raw columns (see ``read_lines``). Only the
    rankings are cut, at ``top``; the calendar reports keep every group.
    ``concurrent_jobs`` outputs are computed at a time.
    """
    with staged_typed_lines(spark, raw) as (typed, sales):
        save_all(build_reports(typed, sales, top), output_dir, concurrent_jobs)
    return saved_row_counts(spark, output_dir)
