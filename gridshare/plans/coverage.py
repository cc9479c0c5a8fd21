"""How much of each game the charting feed covers, by three sources that each
miss some games."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.plans.corrections import PLAY_KEY, latest_versions
from gridshare.sources.tables import Tables


def charted_per_game(charts: DataFrame) -> DataFrame:
    """Distinct charted runs and passes of every feed game that has charts rows.

    A snap is known by its pid; without one, every distinct row is a snap.
    """
    others = [F.col(f"`{name}`") for name in charts.columns if name not in ("gid", "pid")]
    detail = F.when(F.col("pid").isNull(), F.struct(*others))
    call = F.coalesce(F.col("type").isin("PASS", "RUSH"), F.lit(False))
    snaps = charts.select("gid", "pid", detail.alias("detail"), call.alias("call")).groupBy("gid", "pid", "detail").agg(
        F.max("call").alias("call"))
    return snaps.groupBy("gid").agg(F.count_if("call").alias("charted_plays"))


def charting_coverage_of(pbp: DataFrame, charts: DataFrame, schedule: DataFrame, game_links: DataFrame) -> DataFrame:
    """One row per game known to any source, with what each of them lacks.

    Every source is brought to one row a game, and the rows are put together by
    one aggregation in place of outer joins.
    """
    current = latest_versions(pbp.select(*PLAY_KEY, "season", "week", "pass", "rush", "updated_at"))
    logged = current.groupBy("game_id").agg(
        F.min("season").alias("pbp_season"), F.min("week").alias("pbp_week"), F.lit(True).alias("in_pbp"),
        F.count_if(F.col("pass") + F.col("rush") == 1).alias("logged_plays"))
    played = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    scheduled = schedule.select("game_id", "season", "week", played.alias("played"))
    linked = (game_links.where("game_id IS NOT NULL").join(charted_per_game(charts), "gid", "left")
              .groupBy("game_id").agg(F.lit(True).alias("in_links"), F.sum("charted_plays").alias("charted_plays")))
    sources = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [logged, scheduled, linked])
    games = sources.where("game_id IS NOT NULL").groupBy("game_id").agg(
        *[F.max(name).alias(name) for name in sources.columns if name != "game_id"])
    charted, total = F.coalesce("charted_plays", F.lit(0)), F.coalesce("logged_plays", F.lit(0))
    return (games.where("in_pbp OR played OR charted_plays IS NOT NULL").select(
        "game_id", F.coalesce("season", "pbp_season").alias("season"), F.coalesce("week", "pbp_week").alias("week"),
        total.alias("logged_plays"), charted.alias("charted_plays"),
        F.when(total > 0, F.least(charted / total, F.lit(1.0))).alias("coverage"),
        F.col("charted_plays").isNull().alias("missing_charts"), F.col("in_pbp").isNull().alias("missing_pbp"),
        F.col("in_links").isNull().alias("missing_link")))


def charting_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each game's runs and passes that the charting feed covers."""
    t = Tables(spark, root)
    return charting_coverage_of(t.pbp, t.charts, t.schedule, t.game_links)


def unlinked_charted_games(charts: DataFrame, game_links: DataFrame) -> DataFrame:
    """Charted feed games that no link leads to a league game, with their charted plays."""
    return charted_per_game(charts).join(game_links.where("game_id IS NOT NULL"), "gid", "left_anti")
