"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins and coalesces small
# shuffles at runtime and splits skewed sort-merge join partitions. The UTC
# session zone keeps wall-clock text and TIMESTAMP values aligned.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh folder of its own, which is then set as the
    session's checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdlens-"))
    return sc.getCheckpointDir().rstrip("/")


def input_dir(spark: SparkSession, name: str, data_dir: str, *settings: object) -> str:
    """Default folder of a job's output: its own for each input folder and ``settings``.

    It is stable, so a rerun over the same input replaces or resumes its own
    output, and results over other inputs or with other settings are never
    touched. A path with a scheme counts as it is written, a local one by its
    absolute form.
    """
    source = data_dir.rstrip("/") if ":/" in data_dir else os.path.abspath(data_dir)
    source = "\0".join([source, *map(str, settings)])
    return f"{work_dir(spark)}/{name}/{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work folder for one run of a job."""
    return os.path.join(work_dir(spark), name, uuid.uuid4().hex)
