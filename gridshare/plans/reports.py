"""Chart-ready reports: game results, team reports, category order, the bar
segments of the weekly stacked share chart and its titles.

A *report* is one team's rows of one metric over a week range in one season.
The jobs answer every team and season at once; team and season are ordinary
grouping columns, so a single report is a filter on the result.  The ``*_of``
functions take share rows, which ``stored_report_rows`` reads from the stored
tables without touching the plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.functions.labels import (chart_title, game_result, label_size, percent_label,
                                        result_color, score_text)
from gridshare.functions.palette import DEFAULT_COLOR, palette_frame
from gridshare.operators.shares import exact_sum
from gridshare.plans.catalogue import STORED, Metric, metric
from gridshare.plans.shares import SHARE_COLUMNS, metric_shares, read_share_tables, share_tables
from gridshare.sources.tables import Tables

DEFAULT_METRIC = "Air Yards"
DEFAULT_TEAM = "NYG"
DEFAULT_WEEKS = (1, 18)
TEAM_COLUMNS = ["team_name", "team_color", "team_color2", "team_color3", "team_division",
                "team_logo_espn"]
RESULT_COLUMNS = ["game_id", "home_team", "home_score", "away_team", "away_score", "result",
                  "score_text"]
REPORT_KEYS = ["metric_type", "seas", "team"]


# ------------------------------------------------------------ game results

def results_of(schedule: DataFrame) -> DataFrame:
    """Two rows per scheduled game, one per side, with result and score text."""
    side = F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                 F.col("home_score").alias("_own"), F.col("away_score").alias("_other")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                 F.col("away_score").alias("_own"), F.col("home_score").alias("_other")),
    ))
    return (schedule.select("game_id", "season", "week", "home_team", "home_score", "away_team",
                            "away_score", side)
            .select("game_id", "team", "season", "week", "opponent", "home_team", "home_score",
                    "away_team", "away_score",
                    game_result(F.col("_own"), F.col("_other")).alias("result"),
                    score_text(F.col("home_score"), F.col("away_score")).alias("score_text")))


def team_results(spark: SparkSession, root: str) -> DataFrame:
    """List every team's games with opponent, scores, result and score text."""
    return results_of(Tables(spark, root).schedule)


def week_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Per team and game week, the annotation under the chart: result, score and colour."""
    return (results_of(Tables(spark, root).schedule)
            .select("game_id", "team", "season", "week", "opponent", "result", "score_text",
                    result_color(F.col("result")).alias("result_color")))


def team_records(spark: SparkSession, root: str) -> DataFrame:
    """Season win-loss-tie records and points for and against of every team."""
    played = results_of(Tables(spark, root).schedule).where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    is_home = F.col("team") == F.col("home_team")
    own = F.when(is_home, F.col("home_score")).otherwise(F.col("away_score"))
    other = F.when(is_home, F.col("away_score")).otherwise(F.col("home_score"))
    return played.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("result") == "W", 1)).alias("wins"),
        F.count(F.when(F.col("result") == "L", 1)).alias("losses"),
        F.count(F.when(F.col("result") == "T", 1)).alias("ties"),
        F.sum(own).cast("long").alias("points_for"),
        F.sum(other).cast("long").alias("points_against"))


def schedule_byes(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season weeks 1-18 in which a team has no scheduled game.

    The candidate grid is every schedule season × the fixed 32-row teams table
    × 18 weeks: its size is the answer's bound, and the team × week side is
    broadcast.  Weeks with a regular-season game are removed by an anti join.
    """
    t = Tables(spark, root)
    seasons = t.schedule.select("season").distinct()
    team_weeks = t.teams.select(F.col("team_abbr").alias("team"),
                                F.explode(F.sequence(F.lit(1), F.lit(18))).alias("week"))
    grid = seasons.crossJoin(F.broadcast(team_weeks))
    games = t.schedule.where(F.col("game_type") == "REG")
    busy = (games.select("season", "week", F.inline(F.array(
        F.struct(F.col("home_team").alias("team")), F.struct(F.col("away_team").alias("team")))))
        .distinct())
    return grid.join(busy, ["season", "team", "week"], "left_anti").select("season", "team", "week")


def current_period_of(schedule: DataFrame) -> DataFrame:
    """One row: the (season, week) of the latest game with both scores; NULLs if none."""
    latest = F.max(F.when(F.col("home_score").isNotNull() & F.col("away_score").isNotNull(),
                          F.struct("season", "week")))
    return schedule.agg(latest.alias("p")).select(F.col("p.season").alias("season"),
                                                  F.col("p.week").alias("week"))


def current_period(spark: SparkSession, root: str) -> DataFrame:
    """Find the current season and last completed week from the data."""
    return current_period_of(Tables(spark, root).schedule)


# ----------------------------------------------------------------- reports

def report_rows(shares: DataFrame, lo: int, hi: int) -> DataFrame:
    """Rows of one metric's share table in weeks lo..hi with a team."""
    return shares.where(F.col("week").between(lo, hi) & F.col("team").isNotNull())


def stored_report_rows(spark: SparkSession, store: str, metric_name: str = DEFAULT_METRIC,
                       lo: int = DEFAULT_WEEKS[0], hi: int = DEFAULT_WEEKS[1], team: str | None = None,
                       season: int | None = None) -> DataFrame:
    """Rows of one stored metric in weeks lo..hi, of one team or season if given.

    Only the metric's (and season's) partition folders are read.
    """
    rows = report_rows(read_share_tables(spark, store, metric(metric_name).name), lo, hi)
    if team is not None:
        rows = rows.where(F.col("team") == team)
    if season is not None:
        rows = rows.where(F.col("seas") == season)
    return rows


def with_team_report(rows: DataFrame, teams: DataFrame, results: DataFrame) -> DataFrame:
    """Add mean rate, percent label, team attributes and that week's results."""
    category = Window.partitionBy("metric_type", "seas", "team", "category")
    avg = exact_sum("rate", category) / F.count("rate").over(category)
    base = rows.select(*SHARE_COLUMNS, avg.alias("avg_rate"),
                       percent_label(F.col("rate")).alias("rate2"))
    team_attrs = F.broadcast(teams.select(F.col("team_abbr").alias("_abbr"), *TEAM_COLUMNS))
    with_team = base.join(team_attrs, F.col("team") == F.col("_abbr"), "left").drop("_abbr")
    games = results.select(F.col("season").alias("_season"), F.col("team").alias("_team"),
                           F.col("week").alias("_week"), *RESULT_COLUMNS)
    joined = with_team.join(games, (F.col("seas") == F.col("_season"))
                            & (F.col("team") == F.col("_team"))
                            & (F.col("week") == F.col("_week")), "left")
    return joined.select(*SHARE_COLUMNS, "avg_rate", "rate2", *TEAM_COLUMNS, *RESULT_COLUMNS)


def team_report(spark: SparkSession, root: str, metric_name: str = DEFAULT_METRIC,
                lo: int = DEFAULT_WEEKS[0], hi: int = DEFAULT_WEEKS[1]) -> DataFrame:
    """Each team's weekly shares of one metric with mean rate, label, team and results."""
    t = Tables(spark, root)
    rows = report_rows(metric_shares(t, metric(metric_name)), lo, hi)
    return with_team_report(rows, t.teams, results_of(t.schedule))


def default_report(spark: SparkSession, root: str, team: str = DEFAULT_TEAM,
                   metric_name: str = DEFAULT_METRIC, season: int | None = None) -> DataFrame:
    """The default question: the hot team's weekly air-yards mix, weeks 1-18,
    of the current season found in the schedule (or of ``season`` if given)."""
    t = Tables(spark, root)
    rows = (report_rows(metric_shares(t, metric(metric_name)), *DEFAULT_WEEKS)
            .where(F.col("team") == team))
    if season is None:
        current = current_period_of(t.schedule).select(F.col("season").alias("_current"))
        rows = rows.join(current, F.col("seas") == F.col("_current"), "left_semi")
    else:
        rows = rows.where(F.col("seas") == season)
    report = with_team_report(rows, t.teams, results_of(t.schedule))
    return report.select(*SHARE_COLUMNS, "avg_rate", "rate2", "team_name", "game_id", "result",
                         "score_text")


def category_rank(metrics: Sequence[Metric], partition: list[str]) -> Column:
    """Display rank of each category within a report (rows already carry total_rate).

    Ordinal metrics use their fixed level order, highest bin first; others sort
    by total weekly rate descending with ties by label.  NULL is always last.
    """
    def levels(m: Metric) -> Column:
        return F.array_position(F.array(*[F.lit(v) for v in m.levels]), F.col("category"))

    position = F.coalesce(F.lit(None).cast("long"), *[
        F.when(F.col("metric_type") == m.name, levels(m)) for m in metrics if m.levels])
    total = F.when(position.isNull(), F.col("total_rate"))
    order = [F.col("category").isNull(), position, total.desc(), F.col("category")]
    return F.dense_rank().over(Window.partitionBy(*partition).orderBy(*order))


def ordered_categories(rows: DataFrame, metric_name: str) -> DataFrame:
    """One row per (report, category) with avg_rate, total_rate and both ranks."""
    m = metric(metric_name)
    per_category = (rows.groupBy(*REPORT_KEYS, "category")
                    .agg(exact_sum("rate").alias("total_rate"), F.count("rate").alias("_n"))
                    .withColumn("avg_rate", F.col("total_rate") / F.col("_n")))
    mean_order = Window.partitionBy(*REPORT_KEYS).orderBy(
        F.col("category").isNull(), F.col("avg_rate"), F.col("category"))
    return per_category.select(*REPORT_KEYS, "category", "avg_rate", "total_rate",
                               category_rank([m], REPORT_KEYS).alias("category_rank"),
                               F.dense_rank().over(mean_order).alias("mean_rank"))


def category_order(spark: SparkSession, root: str, metric_name: str = DEFAULT_METRIC,
                   lo: int = DEFAULT_WEEKS[0], hi: int = DEFAULT_WEEKS[1]) -> DataFrame:
    """Display order of each report's categories: level order for ordinal
    metrics, otherwise total weekly rate."""
    rows = report_rows(metric_shares(Tables(spark, root), metric(metric_name)), lo, hi)
    return ordered_categories(rows, metric_name)


def chart_series_of(rows: DataFrame, teams: DataFrame, metric_name: str, lo: int,
                    hi: int) -> DataFrame:
    """Bar segments of one metric."""
    return stacked_segments(rows, teams, [metric(metric_name)], lo, hi)


def stacked_segments(rows: DataFrame, teams: DataFrame, metrics: Sequence[Metric], lo: int, hi: int) -> DataFrame:
    """Bar segments: rank, stack bounds, label, label size and opponent colour."""
    total = exact_sum("rate", Window.partitionBy(*REPORT_KEYS, "category"))
    ranked = rows.withColumn("total_rate", total)
    ranked = ranked.withColumn("category_rank", category_rank(metrics, REPORT_KEYS))
    stack = (Window.partitionBy(*REPORT_KEYS, "week")
             .orderBy(F.col("category_rank").desc(), F.col("opp").asc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    y_max = exact_sum("rate", stack)
    stacked = (ranked.withColumn("y_max", y_max)
               .withColumn("y_min", F.col("y_max") - F.col("rate")))
    colors = F.broadcast(teams.select(F.col("team_abbr").alias("_abbr"),
                                      F.col("team_color").alias("opp_color")))
    return (stacked.join(colors, F.col("opp") == F.col("_abbr"), "left")
            .select(*SHARE_COLUMNS, "category_rank",
                    "y_min", "y_max", ((F.col("y_min") + F.col("y_max")) / 2).alias("y_mid"),
                    percent_label(F.col("rate")).alias("rate2"),
                    label_size(F.lit(hi - lo), F.col("rate")).alias("label_size"),
                    "opp_color"))


def chart_series(spark: SparkSession, root: str, metric_name: str = DEFAULT_METRIC,
                 lo: int = DEFAULT_WEEKS[0], hi: int = DEFAULT_WEEKS[1]) -> DataFrame:
    """One row per bar segment of each team's weekly stacked share chart."""
    t = Tables(spark, root)
    rows = report_rows(metric_shares(t, metric(metric_name)), lo, hi)
    return chart_series_of(rows, t.teams, metric_name, lo, hi)


def chart_summary_of(rows: DataFrame, teams: DataFrame, title: str | None = None) -> DataFrame:
    """Titles of each report: ``title``, or '<team name> <metric>' when that is empty."""
    extent = rows.groupBy(*REPORT_KEYS).agg(F.min("week").alias("first_week"),
                                            F.max("week").alias("last_week"))
    names = F.broadcast(teams.select(F.col("team_abbr").alias("_abbr"), "team_name"))
    first, last = F.col("first_week").cast("string"), F.col("last_week").cast("string")
    return (extent.join(names, F.col("team") == F.col("_abbr"), "left")
            .select(*REPORT_KEYS, "first_week", "last_week",
                    chart_title(title, F.col("team_name"), F.col("metric_type")).alias("title"),
                    F.concat(F.col("seas").cast("string"), F.lit("  | Weeks "), first,
                             F.lit(" - "), last).alias("subtitle"),
                    F.concat(F.col("metric_type"), F.lit("_"), F.col("team"), F.lit("_Weeks_"),
                             first, F.lit("-"), last, F.lit(".png")).alias("file_name")))


def chart_summary(spark: SparkSession, root: str, metric_name: str = DEFAULT_METRIC,
                  lo: int = DEFAULT_WEEKS[0], hi: int = DEFAULT_WEEKS[1],
                  title: str | None = None) -> DataFrame:
    """One row per report: weeks covered, chart title, subtitle and export file name.

    ``title`` replaces the default '<team name> <metric>' title when non-empty.
    """
    t = Tables(spark, root)
    rows = report_rows(metric_shares(t, metric(metric_name)), lo, hi)
    return chart_summary_of(rows, t.teams, title)


def with_category_colors(rows: DataFrame, palette: DataFrame) -> DataFrame:
    """Attach ``color`` by exact label (trailing spaces count); unlisted labels
    and the NULL category get the default grey.  The palette has
    one row per label of the catalogue, and is broadcast to the join."""
    labels = F.broadcast(palette.withColumnRenamed("category", "_label")
                         .withColumnRenamed("color", "_color"))
    return (rows.join(labels, F.col("category") == F.col("_label"), "left")
            .withColumn("color", F.coalesce(F.col("_color"), F.lit(DEFAULT_COLOR)))
            .drop("_label", "_color"))


def category_colors(spark: SparkSession, root: str) -> DataFrame:
    """The stored share rows with each category's display colour attached."""
    rows = share_tables(Tables(spark, root), STORED)
    return with_category_colors(rows, palette_frame(spark)).select(*SHARE_COLUMNS, "color")
