"""Charted plays and the league's play-by-play: which rows are the same play,
and what the charted attributes are worth in expected points."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.executors import ship_by_value
from gridshare.plans.catalogue import STORED_FEED
from gridshare.plans.corrections import PLAY_KEY, latest_versions
from gridshare.plans.shares import FEED_ATTRIBUTES, WEIGHT, eligible_rows, recode_charts
from gridshare.sources.tables import Tables

ship_by_value(__name__)

FEED_ORDER = [("qtr", "ascending"), ("clock", "descending"), ("pid", "ascending"), ("down", "ascending"),
              ("dist", "ascending"), ("off", "ascending"), ("type", "ascending")]
LINKED = "gid long, pid long, game_id string, play_id long, season int, epa double"


def longest_alignment(feed: list, league: list) -> list[int | None]:
    """For each feed play its place in ``league``, or None.

    The result is the largest set of equal pairs that never cross.  Of several,
    the one with the earliest league plays counts, then that with the earliest
    feed plays.
    """
    codes = {value: code for code, value in enumerate(dict.fromkeys(league))}
    of_league = np.array([codes[value] for value in league], dtype=np.int64)
    # best[i, j]: most pairs among the feed plays from i on and the league plays from j on.
    best = np.zeros((len(feed) + 1, len(league) + 1), dtype=np.int32)
    places = defaultdict(list)
    for i in range(len(feed) - 1, -1, -1):
        paired = np.where(of_league == codes.get(feed[i], -1), best[i + 1, 1:] + 1, 0)
        row = np.append(np.maximum(best[i + 1, :-1], paired), 0)
        best[i] = np.maximum.accumulate(row[::-1])[::-1]
    for i, value in enumerate(feed):
        places[value].append(i)
    found: list[int | None] = [None] * len(feed)
    start, left = 0, best[0, 0]
    for j, value in enumerate(league):
        # The first equal feed play leaves the most for the league plays after it.
        equal = places[value]
        at = bisect_left(equal, start)
        if left and at < len(equal) and best[equal[at] + 1, j + 1] == left - 1:
            found[equal[at]] = j
            start, left = equal[at] + 1, left - 1
    return found


def _align_game(feed: pa.Table, league: pa.Table) -> pa.Table:
    feed, league = feed.sort_by(FEED_ORDER), league.sort_by("play_id")

    def alike(table: pa.Table, *names: str) -> list[tuple]:
        return list(zip(*[table[name].to_pylist() for name in names]))

    found = longest_alignment(alike(feed, "off", "type", "qtr", "down", "dist"),
                              alike(league, "posteam", "call", "qtr", "down", "ydstogo"))
    chosen = league.select(["game_id", "play_id", "season", "epa"]).take(pa.array(found, pa.int64()))
    return pa.table({"gid": feed["gid"], "pid": feed["pid"], **{name: chosen[name] for name in chosen.column_names}})


def matched_plays(plays: DataFrame, pbp: DataFrame, game_links: DataFrame) -> DataFrame:
    """Every different run and pass of the feed, with the league play that it is, or NULLs.

    Both sources log a game's plays in order, but miss or repeat some, so the
    two logs of a game are aligned as a whole.  Tasks hold single games.
    """
    feed = (plays.where(F.col("type").isin("PASS", "RUSH"))
            .select("gid", *[name for name, _ in FEED_ORDER]).dropna().distinct())
    current = latest_versions(pbp.select(*PLAY_KEY, "season", "posteam", "qtr", "down", "ydstogo", "pass", "rush", "epa",
                                         "updated_at"))
    call = F.when(F.col("pass") == 1, "PASS").when(F.col("rush") == 1, "RUSH")
    league = (current.where(F.col("pass") + F.col("rush") == 1).withColumn("call", call)
              .dropna(subset=["posteam", "call", "qtr", "down", "ydstogo"])
              .join(game_links.where("gid IS NOT NULL"), "game_id")
              .select("gid", "game_id", "play_id", "season", "epa", "posteam", "call", "qtr", "down", "ydstogo"))
    return feed.groupBy("gid").cogroup(league.groupBy("gid")).applyInArrow(_align_game, LINKED)


def link_feed_plays(spark: SparkSession, root: str) -> DataFrame:
    """The league play of every charted run and pass that has one."""
    t = Tables(spark, root)
    return matched_plays(t.plays, t.pbp, t.game_links).where("play_id IS NOT NULL").select("gid", "pid", *PLAY_KEY)


def unlinked_feed_plays(matched: DataFrame) -> DataFrame:
    """Per game of ``matched_plays``: its feed plays, how many have no league play, and their pids."""
    lost = F.col("play_id").isNull()
    return matched.groupBy("gid").agg(F.count(F.lit(1)).alias("feed_plays"), F.count_if(lost).alias("unlinked"),
                                      F.array_sort(F.collect_list(F.when(lost, F.col("pid")))).alias("unlinked_pids"))


def _mean(total: Column, n: Column) -> Column:
    """A mean, with 0 in place of rounding errors."""
    mean = total / n
    return F.when(F.abs(mean) < 1e-9, 0.0).otherwise(mean)


def charted_epa_of(charts: DataFrame, matched: DataFrame) -> DataFrame:
    """Mean expected points of the different league plays of every charted category.

    Snaps are joined to their outcomes before they are classified, and plays are
    reduced to one row per category before anything is averaged.
    """
    outcomes = matched.where("epa IS NOT NULL").select("gid", "pid", *PLAY_KEY, "epa", F.col("season").alias("seas"))
    snaps = (recode_charts(charts).where("off IS NOT NULL AND def IS NOT NULL")
             .select("gid", "pid", "off", "def", *FEED_ATTRIBUTES)
             .join(outcomes, ["gid", "pid"])
             .withColumns({"week": F.lit(None).cast("int"), WEIGHT: F.lit(1)}))
    group = ["metric_type", "seas", "category"]
    per_play = eligible_rows(snaps, STORED_FEED, [*PLAY_KEY, "epa"]).groupBy(*group, *PLAY_KEY).agg(
        F.first("epa").alias("epa"), F.collect_set("team").alias("teams"))
    # A play charted for two teams counts for both, but once for the league.
    per_team = per_play.select(*group, "epa", F.posexplode("teams").alias("place", "team"))
    once = F.col("place") == 0
    sums = per_team.groupBy(*group, "team").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("epa").alias("total"),
        F.count_if(once).alias("own"), F.sum(F.when(once, F.col("epa")).otherwise(0.0)).alias("own_total"))
    league = Window.partitionBy(*group)
    return sums.select("metric_type", F.col("seas").alias("season"), "team", "category", "plays",
                       _mean(F.col("total"), F.col("plays")).alias("mean_epa"),
                       _mean(F.sum("own_total").over(league), F.sum("own").over(league)).alias("league_epa"))


def charted_epa(spark: SparkSession, root: str) -> DataFrame:
    """What each charted coverage, route, run concept or pass rush is worth, per team and season."""
    t = Tables(spark, root)
    return charted_epa_of(t.charts, matched_plays(t.plays, t.pbp, t.game_links))
