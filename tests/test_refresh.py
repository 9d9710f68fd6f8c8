"""Refreshed reports equal those computed over all lines at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_checks import table_set
from tillroll.operators.cleaning import enrich_lines
from tillroll.plans.batch_run import run_reports
from tillroll.plans.refresh import refresh_reports, report_fields
from tillroll.schema import RAW_COLUMNS


def test_refreshes_add_up(spark, tmp_path):
    store, output, whole = (str(tmp_path / p) for p in ("store", "reports", "whole"))
    raw = spark.read.parquet(f"{table_set('odd')}/invoice_lines.parquet").select(*RAW_COLUMNS)
    # Orders, customers and repeated lines are spread over the sources.
    lines = enrich_lines(raw.withColumn("source", F.concat(F.lit("s"), F.pmod(F.xxhash64("stock_code", "quantity"), F.lit(3)))), "source")
    assert refresh_reports(lines.where("source = 's0'"), store, output) == ["s0"]
    first = report_fields(spark, output).collect()
    assert refresh_reports(lines.where("source = 's0'"), store, output) == []
    assert report_fields(spark, output).collect() == first
    assert sorted(refresh_reports(lines, store, output)) == ["s1", "s2"]
    run_reports(spark, raw, whole)
    got = {(r.report, r.position, r.field): r.value for r in report_fields(spark, output).collect()}
    assert got == {(r.report, r.position, r.field): r.value for r in report_fields(spark, whole).collect()}
    assert len(got) > 100
