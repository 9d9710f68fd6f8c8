"""Saved reports: one headed UTF-8 CSV per report, and tolerant reading back.

A report is saved under ``<folder>/<name>`` as a single part file, in report
order, replacing any earlier copy; an empty report still writes its header.
Only bounded reports (calendar breakdowns, top-n rankings, KPI tables) are
saved as one file; ``single_file=False`` keeps Spark's parallel part files for
reports that grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.schema import CSV_EXACT_READ_OPTIONS, CSV_WRITE_OPTIONS


def as_text(report: DataFrame) -> DataFrame:
    """Every column as text: decimals keep their scale (``3.70``), integers stay plain."""
    return report.select(*(F.col(c).cast("string").alias(c) for c in report.columns))


def write_report(
    report: DataFrame,
    folder: str,
    name: str,
    limit: int | None = None,
    single_file: bool = True,
) -> str:
    """Save ``report`` as headed CSV under ``folder/name`` and return that path.

    ``limit`` optionally caps the saved rows; it is off by default. Row order
    is kept: a single-partition write of an ordered (or top-n) report writes
    its rows in order.
    """
    out = report if limit is None else report.limit(limit)
    out = as_text(out)
    if single_file:
        out = out.coalesce(1)
    path = f"{folder.rstrip('/')}/{name}"
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_report_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A saved report with every column as text; empty fields are null.

    A location where nothing was saved yields no rows, not an error.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    try:
        return spark.read.options(**CSV_EXACT_READ_OPTIONS, multiLine="true").schema(schema).csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_report(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    numeric: Sequence[str] = (),
) -> DataFrame:
    """A saved report with ``numeric`` columns as double; empty or bad numbers give 0.0."""
    text = read_report_text(spark, path, columns)
    return text.select(
        *(
            F.coalesce(F.col(c).try_cast("double"), F.lit(0.0)).alias(c) if c in numeric else F.col(c)
            for c in columns
        )
    )
