"""File stream sources over table folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridshare.session import job_dir

#: Most input of one micro-batch, so that a first start over a large table goes in steps.
BATCH_BYTES = 64 << 30


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and its full address there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(place)


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table: a folder of parts, or a single file.

    New files landing in the folder become new micro-batches of at most
    ``BATCH_BYTES`` bytes, or of ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    files, place = _located(spark, path)
    if files.getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", place.getName()).parquet(place.getParent().toString())


def state_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """Stable folder of a streaming job's state for one source, below the
    shared checkpoint folder, so that a restart resumes where it stopped.

    A folder grows by new files, which a restart adds to the state.  A single
    file can only be replaced, which its size and time tell; its stream then
    starts anew.
    """
    files, place = _located(spark, source)
    status = files.getFileStatus(place)
    identity = place.toString()
    if not status.isDirectory():
        identity += f" {status.getLen()} {status.getModificationTime()}"
    return job_dir(spark, "streams", job, hashlib.sha1(identity.encode()).hexdigest()[:12], *parts)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path`` (any file system)."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
