"""Play-by-play streams: the current one-row-per-play table and the ten
play-by-play share tables, kept up to date batch by batch."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.operators.shares import category_share
from gridshare.plans.catalogue import STORED_PBP
from gridshare.plans.corrections import current_plays, merge_into
from gridshare.plans.shares import SHARE_COLUMNS, SHARE_SCHEMA, eligible_rows, pbp_plays
from gridshare.sources.published import PublishedTable
from gridshare.sources.tables import PBP_SCHEMA
from gridshare.streaming.sources import state_path, stream_table

COUNT_KEYS = ["metric_type", "seas", "team", "opp", "week", "category", "side"]
STREAM_SCHEMA = f"{SHARE_SCHEMA}, side string"


def run_upsert_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Merge every micro-batch of play rows into the current table at ``target``.

    The merge keeps the newest ``updated_at`` per play, so an older version
    arriving late never replaces a newer one, and replaying a batch after a
    restart changes nothing.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.sparkSession, target, batch)

    query = (stream_table(spark, source, PBP_SCHEMA, max_files_per_trigger).writeStream
             .foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_pbp_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply play-by-play corrections continuously to the one-row-per-play table."""
    source = os.path.join(root, "pbp.parquet")
    target = state_path(spark, "pbp_current", source, "table")
    run_upsert_stream(spark, source, target, state_path(spark, "pbp_current", source, "checkpoint"))
    return (current_plays(spark, target).read()
            .select("game_id", "play_id", "season", "week", "posteam", "epa", "yards_gained",
                    "updated_at"))


def stream_shares(spark: SparkSession, path: str) -> PublishedTable:
    """The share tables that a stream keeps at ``path``, in folders by season, then week."""
    return PublishedTable(spark, path, STREAM_SCHEMA, ["seas", "week"])


def run_share_stream(spark: SparkSession, source: str, shares: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Keep the play-by-play share tables current as rows stream in.

    A batch adds its eligible rows to the stored counts of the weeks it touches
    and divides them anew.  Denominator groups lie inside one season and week,
    so these weeks are complete.  Counts, rates and the number of the batch are
    published in one step: a batch that fails leaves no trace, and one that is
    replayed after a restart is known by its number and left out.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        table = stream_shares(batch.sparkSession, shares)
        applied = table.note()
        if applied is not None and applied >= batch_id:
            return
        rows = eligible_rows(pbp_plays(batch), list(STORED_PBP))
        fresh = rows.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("plays"))
        touched = F.broadcast(batch.select(F.col("season").alias("seas"), "week").distinct())
        stored = table.read().join(touched, ["seas", "week"], "left_semi").select(*COUNT_KEYS, "plays")
        weekly = category_share(stored.unionByName(fresh).withColumnRenamed("plays", "n"), COUNT_KEYS,
                                ["metric_type", "seas", "week", "side"], weight="n")
        table.publish(weekly, note=batch_id)

    query = (stream_table(spark, source, PBP_SCHEMA, max_files_per_trigger).writeStream
             .foreachBatch(update).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_stream_shares(spark: SparkSession, shares: str) -> DataFrame:
    return stream_shares(spark, shares).read().select(*SHARE_COLUMNS)


def stream_pbp_shares(spark: SparkSession, root: str) -> DataFrame:
    """Keep the play-by-play share tables current as play rows and corrections stream in."""
    source = os.path.join(root, "pbp.parquet")
    shares = state_path(spark, "pbp_week_shares", source, "shares")
    run_share_stream(spark, source, shares, state_path(spark, "pbp_week_shares", source, "checkpoint"))
    return read_stream_shares(spark, shares)
