"""Where jobs put the folders they write.

Jobs that write reports, tables or checkpoints take explicit output paths. The
convenience runners in :mod:`monsoon.jobs` derive fresh run folders from the
shared folder the cluster names in ``spark.checkpoint.dir``, so nothing lands on
a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/monsoon/{name}-{uuid.uuid4().hex[:12]}"
