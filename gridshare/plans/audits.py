"""Audits of the input tables: team codes, the charting feed's joins, and
charted versus logged play counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.functions.classify import exactly_one
from gridshare.functions.teams import league_code
from gridshare.operators.joins import key_multiplicity, null_safe_left_join
from gridshare.plans.corrections import PLAY_KEY, latest_versions
from gridshare.plans.shares import recode_charts
from gridshare.sources.tables import CHARTS_SCHEMA, Tables


def _known_teams(teams: DataFrame) -> DataFrame:
    """The fixed league team list (32 rows), broadcast to every join."""
    return F.broadcast(teams.select(F.col("team_abbr").alias("_abbr")).distinct())


def normalize_charts_of(charts: DataFrame, teams: DataFrame) -> DataFrame:
    known = _known_teams(teams)
    recoded = recode_charts(charts)
    flagged = (recoded.join(known.withColumnRenamed("_abbr", "_off_ok"),
                            F.col("off") == F.col("_off_ok"), "left")
               .join(known.withColumnRenamed("_abbr", "_def_ok"),
                     F.col("def") == F.col("_def_ok"), "left"))
    valid = F.col("_off_ok").isNotNull() & F.col("_def_ok").isNotNull()
    return flagged.select(*[f.name for f in CHARTS_SCHEMA.fields], valid.alias("valid"))


def normalize_charts(spark: SparkSession, root: str) -> DataFrame:
    """Recode the charting feed's team codes and flag rows with unknown or missing teams."""
    t = Tables(spark, root)
    return normalize_charts_of(t.charts, t.teams)


def quarantine_charts(normalized: DataFrame, path: str) -> DataFrame:
    """Write rows with unknown teams to a side table; return the valid rows."""
    (normalized.where(~F.col("valid")).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").parquet(path))
    return normalized.where(F.col("valid"))


def charted_feed_of(charts: DataFrame, plays: DataFrame, games: DataFrame) -> DataFrame:
    snaps = recode_charts(charts).select("gid", "pid", "off", "def", "type", "concept", "shell",
                                         "rte", "ttp", "ttpr", "pap", "qbp", "pru", "box",
                                         "qb_pos")
    with_plays = null_safe_left_join(snaps, plays.select("gid", "pid", "off", "def", "type"),
                                     ["gid", "pid"])
    return null_safe_left_join(with_plays, games.select("gid", "seas", "week"), ["gid"])


def charted_feed(spark: SparkSession, root: str) -> DataFrame:
    """Charted snaps joined to feed plays and games: the input of the charting metrics.

    Every matching pair is a row (repeated keys multiply), NULL keys match.
    """
    t = Tables(spark, root)
    return charted_feed_of(t.charts, t.plays, t.games)


def feed_join_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per charted game: chart rows, unmatched rows, repeated play keys, game
    listings and joined rows, computed from key multiplicities (no fan-out)."""
    t = Tables(spark, root)
    play_keys = key_multiplicity(t.plays, ["gid", "pid"], "_n").select(
        F.col("gid").alias("_gid"), F.col("pid").alias("_pid"), "_n")
    listings = key_multiplicity(t.games, ["gid"], "game_listings")
    rows = t.charts.select("gid", "pid").join(
        play_keys, (F.col("gid") == F.col("_gid")) & F.col("pid").eqNullSafe(F.col("_pid")), "left")
    per_game = rows.groupBy("gid").agg(
        F.count(F.lit(1)).alias("chart_rows"),
        F.count(F.when(F.col("_n").isNull(), 1)).alias("unmatched_rows"),
        F.sum(F.coalesce(F.col("_n"), F.lit(1))).alias("_play_rows"))
    repeated = (play_keys.where(F.col("_n") > 1).groupBy(F.col("_gid").alias("gid"))
                .agg(F.count(F.lit(1)).alias("repeated_play_keys")))
    out = (per_game.join(repeated, "gid", "left").join(listings, "gid", "left")
           .fillna(0, ["repeated_play_keys", "game_listings"]))
    joined = F.col("_play_rows") * F.greatest(F.col("game_listings"), F.lit(1))
    return out.select("gid", "chart_rows", "unmatched_rows", "repeated_play_keys",
                      "game_listings", joined.cast("long").alias("joined_rows"))


# Team-code columns audited, per table.
CODE_SOURCES = {"charts": ("off", "def"), "plays": ("off", "def"), "games": ("home", "away"),
                "pbp": ("posteam", "defteam"), "schedule": ("home_team", "away_team")}


def team_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every team code value in the play, feed and schedule tables, its row
    count, its league code and whether that is a known team.

    Each table is read once: its two code columns are unpivoted into
    (source, code) rows and counted with map-side combining.
    """
    t = Tables(spark, root)
    counted = []
    for table, columns in CODE_SOURCES.items():
        codes = F.inline(F.array(*[F.struct(F.lit(f"{table}.{c}").alias("source"),
                                            F.col(f"`{c}`").alias("code")) for c in columns]))
        counts = (getattr(t, table).select(codes)
                  .groupBy("source", "code").agg(F.count(F.lit(1)).alias("row_count")))
        mapped = league_code(F.col("code")) if table == "charts" else F.col("code")
        counted.append(counts.select("source", "code", "row_count", mapped.alias("mapped")))
    codes = reduce(DataFrame.unionByName, counted)
    known = _known_teams(t.teams)
    return (codes.join(known, F.col("mapped") == F.col("_abbr"), "left")
            .select("source", "code", "row_count", "mapped",
                    F.col("_abbr").isNotNull().alias("known")))


def charts_pbp_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Charted run and pass counts against play-by-play counts per team and week."""
    t = Tables(spark, root)
    games = t.games.select("gid", F.col("seas").alias("season"), "week").distinct()
    charted = (recode_charts(t.charts).where(F.col("type").isin("PASS", "RUSH"))
               .join(games, "gid")
               .where(F.col("off").isNotNull())
               .groupBy("season", "week", F.col("off").alias("team"))
               .agg(F.count(F.lit(1)).alias("charted_plays")))
    plays = t.pbp.select(*PLAY_KEY, "updated_at", "season", "week", "posteam", "pass", "rush")
    logged = (latest_versions(plays).where(exactly_one(F.col("pass"), F.col("rush"))
                                           & F.col("posteam").isNotNull())
              .groupBy("season", "week", F.col("posteam").alias("team"))
              .agg(F.count(F.lit(1)).alias("pbp_plays")))
    both = charted.join(logged, ["season", "week", "team"], "full").fillna(
        0, ["charted_plays", "pbp_plays"])
    return both.select("season", "week", "team", "charted_plays", "pbp_plays",
                       (F.col("charted_plays") - F.col("pbp_plays")).alias("gap"))
