"""Working folders live under the session's shared checkpoint folder."""

from __future__ import annotations

import os

from tillroll.sources.workspace import fresh_dir, remove_dir, shared_root


def test_fresh_folders_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = fresh_dir(spark, "reports"), fresh_dir(spark, "reports")
    assert a != b and a.startswith(root + "/reports-") and b.startswith(root + "/reports-")


def test_remove_dir_deletes_a_folder_made_in_the_run(spark):
    path = fresh_dir(spark, "scratch")
    spark.range(3).write.parquet(path)
    local = path[len("file:"):] if path.startswith("file:") else path
    assert os.path.isdir(local)
    remove_dir(spark, path)
    assert not os.path.exists(local)
