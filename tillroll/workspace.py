"""Where jobs keep the tables they write.

Stored results, stream checkpoints and materialised intermediates live under
the folder the cluster names in ``spark.checkpoint.dir``: a shared file
system every executor can reach.  Each run takes a fresh sub-folder, so runs
never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs "
            "that store results"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"
