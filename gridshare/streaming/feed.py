"""Feed responses ingested as they land: a run's objects are emitted once the
run is complete, and a resumed run continues where it stopped."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.plans.feeds import OBJECT_COLUMNS, complete_objects
from gridshare.sources.feed_pages import run_states, with_validity
from gridshare.sources.tables import FEED_PAGES_SCHEMA
from gridshare.streaming.sources import state_path, stream_table, table_exists

OBJECT_SCHEMA = ("run_id bigint, feed string, season int, start bigint, position int, "
                 "fields map<string,string>")


def run_feed_stream(spark: SparkSession, source: str, landed: str, status: str, output: str,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Land responses per run and emit the objects of runs that became complete.

    The landed responses are the per-run state kept until a run's empty page
    arrives; each is parsed once on landing (validity and object count stored
    with it) and written per (run, batch), so a replayed batch replaces its own
    files.  After each batch the touched runs are re-evaluated from all their
    landed responses: the run status table holds each run's current state
    (malformed and failed runs are quarantined there), and complete runs
    replace their partition of the output.  ``read_stream_objects`` leaves out
    runs that stopped being complete since.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        batch = with_validity(batch).persist()
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "batch_id")
         .parquet(landed))
        session = batch.sparkSession
        touched = batch.select("run_id").distinct()
        pages = (session.read.parquet(landed).drop("batch_id")
                 .join(touched, "run_id", "left_semi"))
        states = run_states(pages).select("run_id", "feed", "season", "state", "pages_complete")
        (states.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(status))
        (complete_objects(pages).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(output))
        batch.unpersist()

    query = (stream_table(spark, source, FEED_PAGES_SCHEMA, max_files_per_trigger).writeStream
             .foreachBatch(update).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def quarantined(spark: SparkSession, status: str) -> DataFrame:
    """Runs whose current state is malformed or failed."""
    return spark.read.parquet(status).where(F.col("state").isin("malformed", "failed"))


def read_stream_objects(spark: SparkSession, status: str, output: str) -> DataFrame:
    """The objects of all runs that are complete now."""
    if not table_exists(spark, output):
        return spark.createDataFrame([], OBJECT_SCHEMA).select(*OBJECT_COLUMNS)
    complete = spark.read.parquet(status).where("pages_complete").select("run_id")
    return (spark.read.schema(OBJECT_SCHEMA).parquet(output).join(complete, "run_id", "left_semi")
            .select(*OBJECT_COLUMNS))


def stream_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse feed responses as they land, emitting a run's rows once it completes."""
    source = os.path.join(root, "feed_pages.parquet")
    def path(part: str) -> str:
        return state_path(spark, "feed_objects", source, part)
    run_feed_stream(spark, source, path("landed"), path("status"), path("output"),
                    path("checkpoint"))
    return read_stream_objects(spark, path("status"), path("output"))
