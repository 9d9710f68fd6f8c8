"""Command line: ``python -m tillroll <job> ...`` (or through ``spark-submit``).

Jobs:

- ``reports``    read raw line CSVs (or Parquet), save the KPI table and the
                 eight reports as CSV, and print how many rows each holds.
- ``dashboard``  build the dashboard panels from a folder of saved reports.
- ``land``       normalise a Parquet table of spreadsheet rows into a headed
                 CSV data set of raw lines.
- ``stream``     keep running per-country totals over CSV files landing in a
                 folder, republishing totals and leaderboard after each batch.

The session comes from ``spark-submit`` (or a local default); the session time
zone is set to UTC, the zone the shop's invoice times are written in.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillroll.plans.batch_run import run_reports
from tillroll.plans.dashboard import save_dashboard
from tillroll.schema import HOME_COUNTRY, RAW_SCHEMA
from tillroll.sources.csv_lines import land_lines, read_lines, read_written_lines
from tillroll.streaming.country_totals import DEFAULT_STATE_PARTITIONS, start_country_totals


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tillroll", description="Retail invoice-line analytics on Spark")
    jobs = p.add_subparsers(dest="job", required=True)

    r = jobs.add_parser("reports", help="save the KPI table and the eight reports")
    r.add_argument("--input", required=True, help="raw lines: CSV files/folder, or Parquet with --parquet")
    r.add_argument("--output", required=True, help="folder for the saved reports")
    r.add_argument("--top", type=int, default=10, help="size of the rankings")
    r.add_argument("--landed", action="store_true", help="the input was stored by the land job")
    r.add_argument("--parquet", action="store_true", help="the input is Parquet with the raw columns")

    d = jobs.add_parser("dashboard", help="build dashboard panels from saved reports")
    d.add_argument("--reports", required=True)
    d.add_argument("--output", required=True)
    d.add_argument("--home", default=HOME_COUNTRY)

    land = jobs.add_parser("land", help="store spreadsheet rows as raw-line CSV")
    land.add_argument("--input", required=True, help="Parquet table of decoded spreadsheet rows")
    land.add_argument("--output", required=True)

    s = jobs.add_parser("stream", help="running per-country totals over a landing folder")
    s.add_argument("--input", required=True, help="landing folder of headed CSV files")
    s.add_argument("--checkpoint", required=True, help="checkpoint folder; keep it to resume")
    s.add_argument("--output", required=True, help="folder for the published totals and leaderboard")
    s.add_argument("--max-files", type=int, default=1, help="new files per micro-batch")
    s.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
    s.add_argument("--state-partitions", type=int, default=DEFAULT_STATE_PARTITIONS)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.job == "reports":
        read = read_written_lines if args.landed else read_lines
        raw = spark.read.schema(RAW_SCHEMA).parquet(args.input) if args.parquet else read(spark, args.input)
        run_reports(spark, raw, args.output, args.top).show(truncate=False)
    elif args.job == "dashboard":
        save_dashboard(spark, args.reports, args.output, args.home).show(truncate=False)
    elif args.job == "land":
        land_lines(spark, spark.read.parquet(args.input), args.output)
    else:
        query = start_country_totals(
            spark,
            args.input,
            args.checkpoint,
            args.output,
            max_files_per_trigger=args.max_files,
            available_now=args.available_now,
            state_partitions=args.state_partitions,
            echo=True,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
