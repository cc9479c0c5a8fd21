"""What a team's tendencies tell: when they changed, whether they go with
winning, how much they give away before the snap, and whether the next call
hangs on the last play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.plans.analytics import game_level_shares
from gridshare.plans.catalogue import BY_KEY, FEED, PBP, STORED
from gridshare.plans.corrections import PLAY_KEY, latest_versions
from gridshare.plans.reports import REPORT_KEYS, results_of
from gridshare.plans.shares import WEIGHT, eligible_rows, family_input, share_tables
from gridshare.sources.tables import Tables

#: Differences below this are rounding errors.
ROUNDING = 1e-6


def _n_log_n(n: Column) -> Column:
    return F.when(n > 0, n * F.ln(n)).otherwise(0.0)


def tendency_shifts_of(shares: DataFrame) -> DataFrame:
    """The week at which each report's mix of categories changed most, with its
    likelihood ratio and every category's share before and after.

    For a split of a season's plays, twice the sum of n·ln(p/q) comes down to
    sums of n·ln(n) over the counts on both sides.  A category changes its part
    of them only in weeks in which it has plays, so running sums over the share
    rows give every possible split, and no grid of weeks and categories is made.
    """
    report = Window.partitionBy(*REPORT_KEYS)
    earlier_weeks = report.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    category = Window.partitionBy(*REPORT_KEYS, "category")
    earlier = category.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)

    counts = (shares.where("seas IS NOT NULL AND team IS NOT NULL AND week IS NOT NULL")
              .groupBy(*REPORT_KEYS, "category", "week").agg(F.sum("plays").alias("n"))
              .repartition(*REPORT_KEYS)
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .withColumn("total", F.sum("n").over(category)))
    after = F.col("total") - F.col("before")
    change = (_n_log_n(F.col("before") + F.col("n")) - _n_log_n(F.col("before"))
              + _n_log_n(after - F.col("n")) - _n_log_n(after))
    weeks = (counts.groupBy(*REPORT_KEYS, "week").agg(F.sum("n").alias("n"), F.sum(change).alias("change"))
             .withColumn("before", F.sum("n").over(earlier_weeks))
             .withColumn("changed", F.sum("change").over(earlier_weeks))
             .withColumn("all", F.sum("n").over(report)))
    strength = 2 * (F.col("changed") + _n_log_n(F.col("all")) - _n_log_n(F.col("before"))
                    - _n_log_n(F.col("all") - F.col("before")))
    splits = (weeks.where("before > 0").withColumn("strength", strength)
              .withColumn("most", F.max("strength").over(report)))
    shifts = (splits.where(F.col("strength") >= F.col("most") - ROUNDING).groupBy(*REPORT_KEYS)
              .agg(F.min(F.struct("week", "strength", "before", "all")).alias("shift")))
    plays_before = F.sum(F.when(F.col("week") < F.col("shift.week"), F.col("n")).otherwise(0))
    return (counts.select(*REPORT_KEYS, "category", "week", "n").join(shifts, REPORT_KEYS)
            .groupBy(*REPORT_KEYS, "category")
            .agg(F.first("shift").alias("shift"), plays_before.alias("own_before"), F.sum("n").alias("own"))
            .select(*REPORT_KEYS, "category", F.col("shift.week").alias("shift_week"),
                    F.when(F.col("shift.strength") < ROUNDING, 0.0).otherwise(F.col("shift.strength")).alias("strength"),
                    (F.col("own_before") / F.col("shift.before")).alias("share_before"),
                    ((F.col("own") - F.col("own_before")) / (F.col("shift.all") - F.col("shift.before"))).alias("share_after")))


def tendency_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The week in which each team's mix of categories changed most during a season."""
    columns = ["metric_type", "seas", "team", "category", "shift_week", "strength", "share_before", "share_after"]
    return tendency_shifts_of(share_tables(Tables(spark, root), STORED)).select(*columns)


def winning_tendencies_of(game_shares: DataFrame, results: DataFrame) -> DataFrame:
    """Correlation of every category's share in a game with the final margin.

    A category missing from a game has share 0 there.  Such games add nothing
    to the sums over shares, so they only count towards the number of games and
    are never written out.
    """
    played = results.where("home_score IS NOT NULL AND away_score IS NOT NULL")
    home = F.col("team") == F.col("home_team")
    margin = F.when(home, F.col("home_score") - F.col("away_score")).otherwise(F.col("away_score") - F.col("home_score"))
    games = played.select("game_id", "team", F.col("season").alias("_season"), margin.cast("long").alias("y"), "result")
    rows = (game_shares.join(games, ["game_id", "team"])
            .select("metric_type", F.col("_season").alias("season"), "game_id", "team", "category", F.col("rate").alias("x"),
                    "y", "result"))
    won, lost = F.col("result") == "W", F.col("result") == "L"
    season = ["metric_type", "season"]
    totals = (rows.groupBy(*season, "game_id", "team", "y", "result").agg(F.count(F.lit(1)).alias("_rows"))
              .groupBy(*season)
              .agg(F.count(F.lit(1)).alias("team_games"), F.sum("y").alias("sum_y"), F.sum(F.col("y") * F.col("y")).alias("sum_yy"),
                   F.min("y").alias("min_y"), F.max("y").alias("max_y"),
                   F.count_if(won).alias("wins"), F.count_if(lost).alias("losses")))
    x, y, n = F.col("x"), F.col("y"), F.col("team_games")
    sums = rows.groupBy(*season, "category").agg(
        F.count(F.lit(1)).alias("present"), F.sum(x).alias("sum_x"), F.sum(x * x).alias("sum_xx"), F.sum(x * y).alias("sum_xy"),
        F.min(x).alias("min_x"), F.max(x).alias("max_x"),
        F.sum(F.when(won, x).otherwise(0.0)).alias("won_x"), F.sum(F.when(lost, x).otherwise(0.0)).alias("lost_x"))
    spread_x = n * F.col("sum_xx") - F.col("sum_x") ** 2
    spread_y = n * F.col("sum_yy") - F.col("sum_y") ** 2
    r = (n * F.col("sum_xy") - F.col("sum_x") * F.col("sum_y")) / F.sqrt(spread_x * spread_y)
    constant = (F.col("min_y") == F.col("max_y")) | (F.col("min_x") == F.col("max_x")) & (F.col("present") == n)
    correlation = F.when(constant, None).when(F.abs(r) < 1e-9, 0.0).otherwise(r)
    return sums.join(totals, season).select(
        *season, "category", "team_games", correlation.alias("correlation"),
        F.when(F.col("wins") > 0, F.col("won_x") / F.col("wins")).alias("won_share"),
        F.when(F.col("losses") > 0, F.col("lost_x") / F.col("losses")).alias("lost_share"))


def winning_tendencies(spark: SparkSession, root: str) -> DataFrame:
    """Which tendencies go with winning, per play-by-play metric, season and category."""
    return winning_tendencies_of(game_level_shares(spark, root), results_of(Tables(spark, root).schedule))


#: Metrics whose category can be seen before the snap, and the condition for a pass.
SIGNS = {
    PBP: (["metric_downs", "metric_yards_to_go", "metric_win_probability", "metric_field_position", "metric_no_huddle"],
          "`pass` = 1", ["pass"]),
    FEED: (["metric_qb_position"], "type = 'PASS'", ["type"]),
}


def play_call_tells(spark: SparkSession, root: str) -> DataFrame:
    """How often a run or pass is guessed right from one sign, next to guessing without it.

    The guess for a category is its more frequent call; plays are counted per
    category before anything is compared.
    """
    tables = Tables(spark, root)
    counted = []
    for source, (keys, is_pass, carried) in SIGNS.items():
        rows = eligible_rows(family_input(tables, source), [BY_KEY[key] for key in keys], carried)
        weight = F.col(WEIGHT) if source == FEED else F.lit(1)
        counted.append(rows.groupBy(F.col("metric_type").alias("sign"), "seas", "team", "category").agg(
            F.sum(weight).cast("long").alias("n"),
            F.sum(F.when(F.expr(is_pass), weight).otherwise(0)).cast("long").alias("passes")))
    n, passes = F.sum("n"), F.sum("passes")
    blind = F.greatest(passes, n - passes)
    told = F.sum(F.greatest(F.col("passes"), F.col("n") - F.col("passes")))
    return counted[0].unionByName(counted[1]).groupBy("sign", "seas", "team").agg(
        n.alias("plays"), (passes / n).alias("pass_rate"), (blind / n).alias("blind_rate"),
        (told / n).alias("told_rate"), ((told - blind) / n).alias("gain"))


def next_call_habits_of(pbp: DataFrame) -> DataFrame:
    """Pass rate after each kind of last play, next to the rate that down and distance explain.

    Plays are counted per situation and last play first; everything after works
    on these counts.
    """
    current = latest_versions(pbp.select(*PLAY_KEY, "season", "posteam", "down", "ydstogo", "epa", "pass", "rush",
                                         "yards_gained", "updated_at"))
    plays = current.where((F.col("pass") + F.col("rush") == 1) & F.col("epa").isNotNull() & F.col("down").isNotNull())
    call = F.when(F.col("rush") == 1, "Designed Run").otherwise("Dropback")
    gain = BY_KEY["metric_yards_gained"].category()
    before = F.lag(F.struct("posteam", call.alias("call"), gain.alias("gain"))).over(
        Window.partitionBy("game_id").orderBy("play_id"))
    cell = ["season", "team", "down", "distance"]
    cells = (plays.select("season", F.col("posteam").alias("team"), "down", "pass",
                          BY_KEY["metric_yards_to_go"].category().alias("distance"), before.alias("last"))
             .where("team IS NOT NULL")
             .withColumn("last", F.when(F.col("last.posteam") == F.col("team"), F.col("last")))
             .groupBy(*cell, F.col("last").isNotNull().alias("follows"), F.col("last.call").alias("last_call"),
                      F.col("last.gain").alias("last_gain"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("pass") == 1).alias("passes")))
    situation = Window.partitionBy(*cell)
    usual = F.sum("passes").over(situation) / F.sum("n").over(situation)
    return (cells.withColumn("usual", usual).where("follows").groupBy("season", "team", "last_call", "last_gain")
            .agg(F.sum("n").alias("plays"), (F.sum("passes") / F.sum("n")).alias("pass_rate"),
                 (F.sum(F.col("n") * F.col("usual")) / F.sum("n")).alias("expected_rate")))


def next_call_habits(spark: SparkSession, root: str) -> DataFrame:
    """Offences whose next call depends on how their last play went."""
    return next_call_habits_of(Tables(spark, root).pbp)
