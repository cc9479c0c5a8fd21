"""The batch job from the feeds to the stored charting tables.

* ``fetch_feeds``: the paged feeds, fetched page by page and landed once.
* ``build_from_feeds``: from landed responses to the shares of the ten charting
  metrics, every season of the feed for itself.
* ``run_feed_build``: the same, stored by season and metric.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.plans.catalogue import FEED, STORED
from gridshare.plans.feeds import typed_objects
from gridshare.plans.shares import SHARE_SCHEMA, family_shares, feed_plays
from gridshare.session import checkpoint_dir
from gridshare.sources.feed_pages import PAGED_FEEDS, accepted_pages, page_objects, run_states, with_bodies
from gridshare.sources.feed_sessions import RUN, RecordedFeed, fetched_pages, land_responses, landed_responses
from gridshare.sources.published import PublishedTable
from gridshare.sources.tables import Tables
from gridshare.streaming.sources import state_path

BUILD_FEEDS = ("charts", "plays", "games")
BUILD_COLUMNS = ["season", "seas", "team", "opp", "week", "category", "plays", "rate", "metric_type"]


def fetch_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Fetch the paged feeds page by page and land every response once.

    The recorded responses of ``feed_pages`` stand in for the feed service.
    Started again, the job goes on from the responses that it has landed.
    """
    recorded = Tables(spark, root).feed_pages.where(F.col("feed").isin(*PAGED_FEEDS))
    runs = recorded.select(*RUN).distinct().withColumn("start", F.lit(0).cast("long"))
    landed = state_path(spark, "fetched_feeds", os.path.join(root, "feed_pages.parquet"), "responses")
    land_responses(spark, RecordedFeed(recorded), runs, landed)
    return fetched_pages(landed_responses(spark, landed).read())


def latest_runs(accepted: DataFrame, feed_pages: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Per feed and season, the usable run whose last accepted fetch is latest (equal times: greatest run_id)."""
    usable = run_states(feed_pages, accepted=accepted).where(F.col("feed").isin(*feeds) & F.col("pages_complete"))
    newest = F.max(F.struct("last_accepted_at", "run_id"))
    return usable.groupBy("feed", "season").agg(newest.alias("newest")).select("feed", "season", "newest.run_id")


def feed_shares(feed_pages: DataFrame, seasons: Sequence[int | None] | None = None) -> DataFrame:
    """Shares of the charting metrics from landed responses, each season (or each of ``seasons``) alone.

    A feed without a usable run in a season counts as empty.
    """
    if seasons is not None:
        feed_pages = feed_pages.where(_in_seasons(seasons))
    accepted = accepted_pages(feed_pages.where(F.col("feed").isin(*BUILD_FEEDS)))
    chosen = latest_runs(accepted, feed_pages, BUILD_FEEDS).select("run_id")
    # Decided once for all three feeds, on rows without bodies.
    checkpoint_dir(feed_pages.sparkSession)
    pages = accepted.where("valid AND objects > 0").join(chosen, "run_id", "left_semi").checkpoint()

    def table(feed: str) -> DataFrame:
        return typed_objects(page_objects(with_bodies(pages.where(F.col("feed") == feed),
                                                      feed_pages.where(F.col("feed") == feed))), feed)

    base = feed_plays(*[table(feed) for feed in BUILD_FEEDS], per=["season"])
    metrics = [m for m in STORED if m.source == FEED]
    return family_shares(base, metrics, per=["season"]).select(*BUILD_COLUMNS)


def _in_seasons(seasons: Sequence[int | None]):
    listed = F.col("season").isin([season for season in seasons if season is not None])
    return F.coalesce(listed, F.lit(None in seasons))


def build_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The charting share tables of every season, from the landed feed responses."""
    return feed_shares(Tables(spark, root).feed_pages)


def unusable_feeds(feed_pages: DataFrame) -> DataFrame:
    """Seasons and feeds of the build without a usable run, and the state of their latest one."""
    states = run_states(feed_pages).where(F.col("feed").isin(*BUILD_FEEDS))
    per_feed = states.groupBy("season", "feed").agg(
        F.max("pages_complete").alias("usable"), F.max_by("state", F.struct("last_fetched_at", "run_id")).alias("state"))
    wanted = states.select("season").distinct().select("season", F.explode(F.array(*map(F.lit, BUILD_FEEDS))).alias("feed"))
    found = wanted.join(per_feed.withColumnsRenamed({"season": "_season", "feed": "_feed"}),
                        F.col("season").eqNullSafe(F.col("_season")) & (F.col("feed") == F.col("_feed")), "left")
    return (found.where(~F.coalesce("usable", F.lit(False)))
            .select("season", "feed", F.coalesce("state", F.lit("never fetched")).alias("reason")))


def stored_feed_shares(spark: SparkSession, path: str) -> PublishedTable:
    """The charting share tables stored at ``path``: folders by season of the feed, then by metric."""
    return PublishedTable(spark, path, f"season int, {SHARE_SCHEMA}", ["season"], ["metric_type"])


def run_feed_build(spark: SparkSession, feed_pages: DataFrame, path: str,
                   seasons: Sequence[int | None] | None = None) -> DataFrame:
    """Build and store all seasons, or replace the listed ones; return the feeds that were missing.

    The new tables show in one step, when all of them are written.
    """
    table = stored_feed_shares(spark, path)
    table.publish(feed_shares(feed_pages, seasons), None if seasons is None else [table.part(s) for s in seasons])
    return unusable_feeds(feed_pages if seasons is None else feed_pages.where(_in_seasons(seasons)))
