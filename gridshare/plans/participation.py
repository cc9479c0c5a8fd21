"""Who was on the field: snaps of every player and the personnel of every
offence, from the participation feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.plans.feed_build import latest_runs
from gridshare.plans.feeds import typed_field, typed_objects
from gridshare.sources.feed_pages import accepted_pages, page_objects, with_bodies
from gridshare.sources.tables import Tables


def latest_objects(feed_pages: DataFrame, feed: str) -> DataFrame:
    """Typed objects of a feed, per season from its latest usable run."""
    pages = feed_pages.where(F.col("feed") == feed)
    accepted = accepted_pages(pages)
    chosen = latest_runs(accepted, pages, [feed]).select("run_id")
    kept = accepted.where("valid AND objects > 0").join(chosen, "run_id", "left_semi")
    return typed_objects(page_objects(with_bodies(kept, pages)), feed)


def listed_ids(listing: Column) -> Column:
    """The different ids in a JSON array of numbers or numeric strings; none if it is missing."""
    ids = F.transform(F.from_json(listing, "array<string>"), lambda value: typed_field(value, "bigint"))
    return F.coalesce(F.array_distinct(F.filter(ids, lambda value: value.isNotNull())), F.array().cast("array<bigint>"))


def player_snap_counts_of(feed_pages: DataFrame) -> DataFrame:
    """Offensive and defensive snaps and games of every player and season."""
    def seen(side: str) -> Column:
        return F.transform(listed_ids(F.col(side)), lambda player: F.struct(
            player.alias("player_id"), F.lit(int(side == "offense")).alias("offense"), F.lit(int(side == "defense")).alias("defense")))

    snaps = latest_objects(feed_pages, "participation")
    listed = snaps.select("season", "gid", F.inline(F.concat(seen("offense"), seen("defense"))))
    # By game first, so that games need no separate distinct count.
    per_game = listed.groupBy("season", "player_id", "gid").agg(F.sum("offense").alias("offense"), F.sum("defense").alias("defense"))
    counts = per_game.groupBy("season", "player_id").agg(
        F.sum("offense").alias("offense_snaps"), F.sum("defense").alias("defense_snaps"), F.count("gid").alias("games"))
    return counts.join(player_directory(feed_pages), F.col("player_id") == F.col("id"), "left").drop("id")


def player_directory(feed_pages: DataFrame) -> DataFrame:
    """id, name and pos of every player in the players document fetched last; the first entry of an id counts."""
    pages = feed_pages.where(F.col("feed") == "players")
    usable = accepted_pages(pages).where("valid AND start = 0")
    last = usable.agg(F.max(F.struct("fetched_at", "run_id")).alias("last")).select("last.run_id")
    entries = typed_objects(page_objects(with_bodies(usable.join(last, "run_id", "left_semi"), pages)), "players")
    first = F.min_by(F.struct("name", "pos"), "position").alias("entry")
    return entries.where("id IS NOT NULL").groupBy("id").agg(first).select("id", "entry.name", "entry.pos")


def player_snap_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count every player's offensive and defensive snaps per season, with name and position."""
    return player_snap_counts_of(Tables(spark, root).feed_pages)


def personnel_groupings_of(feed_pages: DataFrame) -> DataFrame:
    """Season share of each offence's snaps by its number of running backs and tight ends.

    A snap is known by its place in the feed.  Its players look up their
    positions in one join and come together again per snap.
    """
    snap = ["run_id", "start", "position"]
    listed = latest_objects(feed_pages, "participation").select(
        "season", "team", *snap, F.explode(listed_ids(F.col("offense"))).alias("id"))
    placed = listed.join(player_directory(feed_pages).select("id", "pos"), "id", "left")
    lineups = placed.groupBy("season", "team", *snap).agg(
        F.concat(F.count_if(F.col("pos") == "RB").cast("string"), F.count_if(F.col("pos") == "TE").cast("string")).alias("personnel"),
        F.max(F.col("pos").isNull()).alias("unplaced"))
    counts = lineups.groupBy("season", "team", "personnel").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if("unplaced").alias("unplaced"))
    rate = F.col("plays") / F.sum("plays").over(Window.partitionBy("season", "team"))
    return counts.select("season", "team", "personnel", "plays", rate.alias("rate"), "unplaced")


def personnel_groupings(spark: SparkSession, root: str) -> DataFrame:
    """Which personnel each offence puts on the field."""
    return personnel_groupings_of(Tables(spark, root).feed_pages)
