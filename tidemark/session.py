"""Session settings and the shared folder for tables the jobs write."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, AQE for runtime re-planning and
# skew splitting, and ANSI arithmetic (division goes through try_divide).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and checkpoints go below it, so every executor can read
    them after a task is retried elsewhere. A machine-local folder would not
    survive the loss of an executor, so on a cluster the setting must be
    present; a session that runs on this machine alone gets a new folder here.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder and sc.master.startswith("local") and "cluster" not in sc.master:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an object-store prefix)"
        )
    return folder.rstrip("/")


def job_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """The folder below the shared folder where job ``name`` keeps its output.

    With ``source`` (the input folder) the path is stable for that job and
    input, so a rerun finds its own earlier table, commit log and stream
    checkpoint; without it, each call gets a fresh folder.
    """
    if source is None:
        return f"{shared_dir(spark)}/tidemark/{name}/{uuid.uuid4().hex}"
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tidemark/{name}/{digest}"
