"""tillroll: retail invoice-line analytics on Apache Spark.

The library turns raw invoice lines of an online wholesaler into typed lines,
valid sales, headline KPIs, revenue breakdowns, product and customer rankings,
customer recency/frequency/monetary figures, running per-country totals over a
stream of landed files, and display-ready dashboard tables.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst prunes columns, pushes filters into the scan
and plans partial (map-side) aggregation. Only sinks and stream starters run
actions.

Sub-packages:

- ``functions``  Column expressions (trimming, timestamp parsing, money, display text).
- ``operators``  DataFrame operators: cleaning, KPIs, reports, presentation tables.
- ``sources``    Reading and writing CSV line files and saved reports.
- ``streaming``  Structured Streaming jobs over a landing folder.
- ``plans``      End-to-end jobs: the batch report run, the dashboard build and
                 table-folder jobs.

The production jobs also run from the command line: ``python -m tillroll --help``.
"""

from tillroll.schema import HOME_COUNTRY, RAW_COLUMNS, RAW_SCHEMA, TYPED_COLUMNS

__all__ = ["HOME_COUNTRY", "RAW_COLUMNS", "RAW_SCHEMA", "TYPED_COLUMNS"]
