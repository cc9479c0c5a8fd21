"""Which published shares later corrections of plays have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.plans.catalogue import STORED_PBP
from gridshare.plans.corrections import PLAY_KEY
from gridshare.plans.shares import SHARE_KEYS, eligible_rows, pbp_plays
from gridshare.sources.tables import Tables

VERSIONS = ["first", "last"]


def first_and_last_versions(pbp: DataFrame) -> DataFrame:
    """The first and the last version of every play, in one pass over all of them.

    ``first`` and ``last`` are 1 or 0: a play that was never corrected is one
    row that counts as both.
    """
    columns = [name for name in pbp.columns if name not in PLAY_KEY]
    version = F.struct(*[F.col(f"`{name}`") for name in columns])
    both = pbp.groupBy(*PLAY_KEY).agg(F.min_by(version, "updated_at").alias("a"), F.max_by(version, "updated_at").alias("b"))
    one, none = F.lit(1), F.lit(0)
    corrected = F.array(F.struct(F.col("a").alias("v"), one.alias("first"), none.alias("last")),
                        F.struct(F.col("b").alias("v"), none.alias("first"), one.alias("last")))
    same = F.array(F.struct(F.col("a").alias("v"), one.alias("first"), one.alias("last")))
    return (both.select(*PLAY_KEY, F.inline(F.when(F.col("a.updated_at") == F.col("b.updated_at"), same).otherwise(corrected)))
            .select(*PLAY_KEY, *[F.col("v").getField(name).alias(name) for name in columns], *VERSIONS))


def share_revisions_of(pbp: DataFrame) -> DataFrame:
    """Shares that differ between the first and the last versions of the plays."""
    rows = eligible_rows(pbp_plays(first_and_last_versions(pbp), VERSIONS), list(STORED_PBP), VERSIONS)
    keys = ["metric_type", *SHARE_KEYS]
    whole = Window.partitionBy("metric_type", "seas", "week", "side")
    counted = rows.groupBy(*keys, "side").agg(*[F.sum(name).alias(f"{name}_plays") for name in VERSIONS])
    for name in VERSIONS:
        plays = F.col(f"{name}_plays")
        counted = counted.withColumn(f"{name}_rate", F.when(plays > 0, plays / F.sum(plays).over(whole)).otherwise(0.0))
    changed = (F.col("first_plays") != F.col("last_plays")) | (F.col("first_rate") != F.col("last_rate"))
    return counted.where(changed).select("metric_type", "seas", "team", "opp", "week", "category",
                                         "first_plays", "last_plays", "first_rate", "last_rate")


def share_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Find the weekly shares that later play corrections changed."""
    return share_revisions_of(Tables(spark, root).pbp)
