"""The shared working folder: read from the session, new folder per job run."""

from __future__ import annotations

from clicklens.session import checkpoint_root, job_folder


def test_job_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = job_folder(spark, "report"), job_folder(spark, "report")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
    assert spark.sparkContext.getCheckpointDir()
