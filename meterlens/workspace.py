"""Where jobs write their stored tables, reports and stream checkpoints.

Jobs that store results write under the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so a rerun never
mixes with, or deletes, earlier output. On a local master with no folder
configured (tests, laptops) a fresh temporary folder is used instead; on a
cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only on a local master."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="meterlens-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{shared_folder(spark)}/meterlens/{job}/{uuid.uuid4().hex}"
