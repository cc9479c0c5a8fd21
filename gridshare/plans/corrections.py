"""Play-by-play corrections: keep one current row per play.

Rows are re-delivered, some as exact repeats and some as corrections of the
same (game_id, play_id) with a later ``updated_at``.  The current table holds,
per play, the version with the greatest ``updated_at``; an older or equal
version never replaces it, so merging the same input again changes nothing.

The reduction is a ``max_by`` aggregate: partial aggregation keeps one version
per play per task before the shuffle, so a play delivered many times costs one
row of shuffle per task, not one per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.sources.published import PublishedTable
from gridshare.sources.tables import PBP_SCHEMA, Tables, conform

PLAY_KEY = ["game_id", "play_id"]


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per (game_id, play_id): the one with the greatest updated_at."""
    others = [c for c in rows.columns if c not in PLAY_KEY]
    latest = rows.groupBy(*PLAY_KEY).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), "updated_at").alias("v"))
    return latest.select(*PLAY_KEY, *[F.col("v").getField(c).alias(c) for c in others])


def upsert_pbp_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Merge re-delivered and corrected play rows into one current row per play."""
    return latest_versions(Tables(spark, root).pbp)


def current_plays(spark: SparkSession, path: str) -> PublishedTable:
    """The table of current plays at ``path``, in folders by season, then week."""
    return PublishedTable(spark, path, PBP_SCHEMA, ["season", "week"])


def merge_into(spark: SparkSession, target_path: str, incoming: DataFrame) -> None:
    """Merge ``incoming`` play rows into the current table at ``target_path``.

    A play's season and week are those of its game, so a play never changes
    partition: only the weeks that the batch touches are read and written anew.
    They take the place of the old ones in one step, so that a merge that fails
    leaves the table as it was.
    """
    incoming = conform(incoming, PBP_SCHEMA)
    table = current_plays(spark, target_path)
    touched = F.broadcast(incoming.select("season", "week").distinct())
    current = table.read().join(touched, ["season", "week"], "left_semi").select(PBP_SCHEMA.names)
    table.publish(latest_versions(current.unionByName(incoming)))
