"""Bring files of invoice lines into stored tables, and report what became of them.

Landed files are added to a table that grows from run to run, each content once.
Lines of source files are checked before they are imported, and faulty ones are
kept apart with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.lines import invoice_timestamp
from tillroll.functions.money import money_or_zero
from tillroll.operators.cleaning import enrich_lines, valid_sale
from tillroll.schema import CSV_READ_OPTIONS, RAW_COLUMNS, RAW_SCHEMA

#: Lines of a landed file that a task writes, about.
LINES_PER_TASK = 1_000_000

_DONE_FILES = (
    "drop_file string, landed_at timestamp, content string, lines bigint, revenue decimal(38,2), status string"
)


def load_landed_files(drops: DataFrame, folder: str) -> DataFrame:
    """Add landed files to the typed table ``folder/lines``; return what became of each file.

    ``drops`` has the raw columns, ``drop_file`` and ``dropped_at``. A file whose
    name starts with ``_`` is ``unfinished`` and waits. One that holds the same
    lines as an earlier file, in any order, is ``resent`` and adds nothing. All
    others are ``loaded``. Later runs on the same folder add new files only.

    ``folder/files`` lists the files that are done. It is written last, and a
    file's lines replace what an interrupted run left of them, so a repeated run
    adds nothing twice. Only one run at a time may write to a folder.
    """
    spark = drops.sparkSession
    done = f"{folder}/files"
    spark.createDataFrame([], _DONE_FILES).write.mode("ignore").parquet(done)
    known = spark.read.schema(_DONE_FILES).parquet(done)

    # A hash skips nulls, so it also takes where they are.
    values = [*RAW_COLUMNS, *(F.col(c).isNull() for c in RAW_COLUMNS)]
    prints = {f"print{seed}": F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)") for seed in (1, 2)}
    lines = enrich_lines(drops.withColumns(prints), "drop_file", "dropped_at", *prints)
    files = lines.groupBy("drop_file").agg(
        F.min("dropped_at").alias("landed_at"),
        F.concat_ws("/", F.count("*"), *(F.sum(p) for p in prints)).alias("content"),
        F.count("*").alias("lines"),
        money_or_zero(F.sum(F.when(valid_sale(), F.col("line_total")))).alias("revenue"),
    )
    unfinished = F.col("drop_file").startswith("_")
    new = files.where(~unfinished).join(known, "drop_file", "left_anti")
    earliest = Window.partitionBy("content").orderBy(F.col("status").isNull(), "landed_at", "drop_file")
    judged = (
        known.unionByName(new.withColumn("status", F.lit(None).cast("string")))
        .withColumn("place", F.row_number().over(earliest))
        .where("status is null")
        .withColumn("status", F.when(F.col("place") == 1, "loaded").otherwise("resent"))
        .drop("place")
    )
    # A large file is written by several tasks.
    loaded = judged.where("status = 'loaded'").select("drop_file", F.ceil(F.col("lines") / LINES_PER_TASK).alias("tasks"))
    (
        lines.drop("dropped_at", *prints)
        .join(loaded, "drop_file")
        .repartition("drop_file", F.pmod(F.xxhash64(*RAW_COLUMNS), "tasks"))
        .drop("tasks")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("drop_file")
        .parquet(f"{folder}/lines")
    )
    judged.write.mode("append").parquet(done)
    waiting = files.where(unfinished).withColumn("status", F.lit("unfinished"))
    return (
        spark.read.schema(_DONE_FILES).parquet(done).unionByName(waiting).select("drop_file", "status", "lines", "revenue")
    )


def import_source_files(text: DataFrame, folder: str) -> DataFrame:
    """Import the lines of headed CSV files; return those that are faulty, with the reason.

    ``text`` has ``file_name``, ``line_no`` (1 is the header) and ``line``. Blank
    lines are skipped. A line is kept apart for the first of these faults:
    ``field_count`` (not eight fields), ``bad_number`` (a number that isn't valid
    for its column) and ``bad_date``. All others are written to the new typed
    table ``folder/lines``, and the faulty ones to ``folder/quarantine``. Fails if the two don't
    add up to the lines read.
    """
    spark = text.sparkSession
    as_text = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    options = CSV_READ_OPTIONS | {"columnNameOfCorruptRecord": "torn"}
    # Blank is what the CSV reader skips: nothing but spaces and control characters.
    lines = text.where((F.col("line_no") > 1) & F.col("line").rlike(r"[^\x00-\x20]"))
    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        F.from_csv("line", f"{as_text}, torn string", options).alias("text"),
        F.from_csv("line", RAW_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " "), CSV_READ_OPTIONS).alias("typed"),
    )
    numbers = ("quantity", "unit_price", "customer_id")
    bad_number = F.exists(
        F.array(*(F.col(f"text.{c}").isNotNull() & F.col(f"typed.{c}").isNull() for c in numbers)), lambda bad: bad
    )
    date = F.col("text.invoice_date")
    reason = (
        F.when(F.col("text.torn").isNotNull(), "field_count")
        .when(bad_number, "bad_number")
        .when(date.isNotNull() & invoice_timestamp(date).isNull(), "bad_date")
    )
    judged = parsed.withColumn("reason", reason)
    sound, faulty = f"{folder}/lines", f"{folder}/quarantine"
    enrich_lines(judged.where("reason is null").select("typed.*")).write.parquet(sound)
    judged.where("reason is not null").select("file_name", "line_no", "reason", "line").write.parquet(faulty)
    quarantined = spark.read.schema("file_name string, line_no int, reason string, line string").parquet(faulty)
    written, read = spark.read.parquet(sound).count() + quarantined.count(), lines.count()
    if written != read:
        raise RuntimeError(f"{read} lines were read, but {written} were imported or quarantined")
    return quarantined
