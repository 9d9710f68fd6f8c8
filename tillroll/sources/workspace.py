"""Shared working folders for outputs, stream checkpoints and lineage cuts.

On a cluster every executor and the driver must see the same folder, so the
library never falls back to a machine-local temporary folder there: it uses
the folder the cluster names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``). Only a local-mode session without either
gets a fresh folder of its own, registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions without one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root, named for its purpose."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
