"""Intermediate tables of one job, written below the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridshare.session import job_dir

#: Settings while a table is written: its shuffle files go when it is done, and
#: Python tasks get their rows in batches of bounded size, however long the texts.
SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class Scratch:
    """A folder of Parquet tables that cut a job's lineage.

    The tables survive lost executors.  ``drop`` removes a table that this
    object wrote once nothing reads it any more; the others stay for the lazy
    result, and go with the checkpoint folder.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = job_dir(spark, "tables", f"{name}-{uuid.uuid4().hex}")
        self.written = 0

    def put(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` in full and return it read back.

        The shuffle files of the write are removed when it ends, so that a job
        of many steps holds the disk space of one.
        """
        path = f"{self.root}/{self.written}"
        self.written += 1
        before = {name: self.spark.conf.get(name) for name in SETTINGS}
        try:
            for name, value in SETTINGS.items():
                self.spark.conf.set(name, value)
            frame.write.parquet(path)
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)
        table = self.spark.read.schema(frame.schema).parquet(path)
        table.scratch_path = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Remove a table that ``put`` returned."""
        path = table.scratch_path
        if not path.startswith(self.root + "/"):
            raise ValueError(f"{path} is not a table of this job")
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
