"""Intermediate tables in the cluster's shared folder.

An operator that needs a result more than once writes it as Parquet and reads
it back. That cuts the lineage: a lost executor costs only the tasks it ran,
and nothing is computed twice. The folder is the session's shared checkpoint
folder, and the tables stay there until its owner clears it, because the
returned DataFrames are lazy and still read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.sources.workspace import fresh_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, computed now and read back from the shared folder."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
