"""The weekly run: from newly landed tables to published share tables.

Charting rows with unknown teams are set aside, new versions of plays are
merged into the stored play table, and the share tables are computed from the
cleaned rows, checked and only then published.  Every step replaces its table
at once, so a run that fails leaves the tables of the week before, and a run
without new rows ends with the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridshare.plans.analytics import assert_share_tables_ok, share_table_checks_of
from gridshare.plans.audits import normalize_charts_of
from gridshare.plans.catalogue import STORED_FEED, STORED_PBP
from gridshare.plans.corrections import current_plays, merge_into
from gridshare.plans.shares import (WEIGHT, eligible_rows, family_shares, feed_plays, pbp_plays, read_share_tables,
                                    store_share_tables)
from gridshare.session import job_dir, staged
from gridshare.sources.published import PublishedTable
from gridshare.sources.tables import CHARTS_SCHEMA, PLAYS_SCHEMA, Tables


def quarantine(spark: SparkSession, store: str) -> PublishedTable:
    """Charting rows of the last run whose teams are unknown or missing."""
    return PublishedTable(spark, f"{store}/quarantine", T.StructType([*CHARTS_SCHEMA, T.StructField("valid", T.BooleanType())]), ["valid"])


def latest_charts(normalized: DataFrame) -> DataFrame:
    """Every valid snap once, as charted last; snaps without a pid can't be told apart and all stay.

    The snaps of a game are brought together once, which serves both steps and
    leaves few rows to shuffle when they are counted by game week.
    """
    newest = F.max("charted_at").over(Window.partitionBy("gid", "pid"))
    return (normalized.where("valid").drop("valid").repartition("gid").distinct().withColumn("_newest", newest)
            .where("pid IS NULL OR charted_at = _newest").drop("_newest"))


def run_week(spark: SparkSession, root: str, store: str) -> None:
    """Bring the tables below ``store`` (plays, quarantine and shares) up to date with those at ``root``."""
    t = Tables(spark, root)
    normalized = normalize_charts_of(t.charts, t.teams)
    quarantine(spark, store).publish(normalized.where("NOT valid"), replaced=None)
    merge_into(spark, f"{store}/plays", t.pbp)

    no_plays = spark.createDataFrame([], PLAYS_SCHEMA)  # a snap counts once, whatever the play feed repeats
    snaps = staged(spark, feed_plays(latest_charts(normalized), no_plays, t.games.distinct()))
    bases = [(snaps, STORED_FEED, F.sum(WEIGHT)), (pbp_plays(current_plays(spark, f"{store}/plays").read()), STORED_PBP, F.count(F.lit(1)))]
    feed, pbp = (family_shares(base, metrics) for base, metrics, _ in bases)
    shares = staged(spark, feed.unionByName(pbp))
    counts = [eligible_rows(base, metrics).groupBy("metric_type", "seas", "week", F.col("side").alias("side_team"))
              .agg(count.cast("long").alias("snaps")) for base, metrics, count in bases]
    assert_share_tables_ok(share_table_checks_of(shares, counts[0].unionByName(counts[1])))
    store_share_tables(shares, f"{store}/shares")


def weekly_run(spark: SparkSession, root: str) -> DataFrame:
    """The share tables that a weekly run publishes into a fresh store."""
    store = job_dir(spark, "weekly", uuid.uuid4().hex)
    run_week(spark, root, store)
    return read_share_tables(spark, f"{store}/shares")
