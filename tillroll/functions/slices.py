"""Rows dealt out so that each task holds a bounded share of many groups."""

from __future__ import annotations

from pyspark.sql import DataFrame


def in_slices(rows: DataFrame, *keys: str) -> DataFrame:
    """The same rows, dealt by ``keys`` to as many tasks as the session has shuffle partitions.

    For groups that are nearly as many as the rows. To combine them before they are
    shuffled saves nothing, and takes memory for every group in a task's part of a
    file. As the number of tasks is given, Spark doesn't join small shares to large ones.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
