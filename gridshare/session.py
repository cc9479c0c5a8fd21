"""Session helpers: a tuned SparkSession for command-line runs and the shared
checkpoint folder that jobs use to cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE re-plans joins and coalesces shuffle
# partitions at runtime; timestamps are UTC-naive as in the input tables.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gridshare",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as ``spark.checkpoint.dir`` names it.

    Jobs that cut lineage or keep streaming state write below this folder, so
    the same setting leads a later application to the same state.  Only a
    local-mode session without the setting (a single machine, as in tests)
    gets a fresh folder of its own; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        configured = tempfile.mkdtemp(prefix="gridshare-checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured


def staged(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Compute ``frame`` in full below the shared checkpoint folder and read it back.

    Stored tables are replaced from here, so that a job that fails while it
    computes leaves them as they were.
    """
    path = job_dir(spark, "staged", uuid.uuid4().hex)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's state below the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark).rstrip("/"), *parts])
