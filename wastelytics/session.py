"""Session settings the operators rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC session clock (timestamps are zone-less), adaptive
# execution for runtime re-planning (partition coalescing, skew-join splitting and
# broadcast conversion of shuffle joins whose measured side is small).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session (runtime-settable keys only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session that names none
    (a developer laptop) gets a private temporary folder; on a cluster the setting is
    required, because a machine-local folder is not visible to the executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="wastelytics-")
        spark.sparkContext.setCheckpointDir(path)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.removeprefix("file:")


def output_root(spark: SparkSession) -> str:
    """The folder of all jobs' outputs, inside the shared folder unless set otherwise."""
    return spark.conf.get("spark.wastelytics.outputDir", None) or os.path.join(shared_dir(spark), "wastelytics")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, inside the shared folder."""
    return os.path.join(output_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")
