"""League analytics over the share tables and the play-by-play rows.

Jobs named ``*_of`` take the share rows (as built, or as read back from the
store with ``read_share_tables``) so that a data team can run them against the
stored tables; the ``(spark, root)`` jobs build the shares from raw inputs.
All of them work on aggregated rows: windows partition by metric, season and
team or category, never by raw plays.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.executors import ship_by_value
from gridshare.functions.classify import exactly_one
from gridshare.operators.shares import category_share, exact_mean, exact_sum
from gridshare.plans.catalogue import BY_KEY, STORED, STORED_PBP, metric
from gridshare.plans.shares import (WEIGHT, eligible_rows, family_input, pbp_plays,
                                    share_tables)
from gridshare.session import checkpoint_dir
from gridshare.sources.tables import Tables

ship_by_value(__name__)

TEAM_TVL = ["metric_type", "seas", "team", "category"]


def _shares(spark: SparkSession, root: str) -> DataFrame:
    return share_tables(Tables(spark, root), STORED)


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; right key columns are dropped."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


# ---------------------------------------------------- league and team views

def league_average_shares_of(shares: DataFrame) -> DataFrame:
    """League plays and share per (metric, season, week, category), NULL team included."""
    week = Window.partitionBy("metric_type", "seas", "week")
    per_category = shares.groupBy("metric_type", "seas", "week", "category").agg(
        F.sum("plays").alias("league_plays"))
    return (per_category.withColumn("week_plays", F.sum("league_plays").over(week))
            .withColumn("league_rate", F.col("league_plays") / F.col("week_plays")))


def league_average_shares(spark: SparkSession, root: str) -> DataFrame:
    """League-wide weekly share of each category per metric, all teams included."""
    return league_average_shares_of(_shares(spark, root))


def team_vs_league_of(shares: DataFrame) -> DataFrame:
    """Season share of each team and category next to the league's share.

    One aggregation to (metric, season, team, category), then window totals:
    NULL-team rows count for the league and are dropped only at the end.  The
    rows are clustered by (metric, season) once, which serves all three
    windows without further exchanges.
    """
    per = (shares.groupBy(*TEAM_TVL).agg(F.sum("plays").alias("team_plays"))
           .repartition("metric_type", "seas"))
    season = Window.partitionBy("metric_type", "seas")
    team = Window.partitionBy("metric_type", "seas", "team")
    category = Window.partitionBy("metric_type", "seas", "category")
    out = (per.withColumn("team_share", F.col("team_plays") / F.sum("team_plays").over(team))
           .withColumn("league_share",
                       F.sum("team_plays").over(category) / F.sum("team_plays").over(season))
           .where(F.col("team").isNotNull()))
    return out.select(*TEAM_TVL, "team_plays", "team_share", "league_share",
                      (F.col("team_share") - F.col("league_share")).alias("diff"))


def team_vs_league(spark: SparkSession, root: str) -> DataFrame:
    """Each team's season share per metric category, the league's share and the difference."""
    return team_vs_league_of(_shares(spark, root))


def season_trend_of(tvl: DataFrame) -> DataFrame:
    """Each team-vs-league row with the same team and category's share one season earlier.

    A range frame of exactly one season back replaces a self-join.
    """
    previous = (Window.partitionBy("metric_type", "team", "category").orderBy("seas")
                .rangeBetween(-1, -1))
    # Without a season there is no season before; its frame would find the row itself.
    out = tvl.withColumn("prev_share", F.when(F.col("seas").isNotNull(), F.max("team_share").over(previous)))
    return out.select(*TEAM_TVL, "team_share", "prev_share",
                      (F.col("team_share") - F.col("prev_share")).alias("change"))


def season_trend(spark: SparkSession, root: str) -> DataFrame:
    """Change of each team's season share of every category from the previous season."""
    return season_trend_of(team_vs_league_of(_shares(spark, root)))


def category_leaders_of(tvl: DataFrame, k: int = 5) -> DataFrame:
    """Teams ranked by season share within each metric category (rank keeps ties)."""
    ranking = Window.partitionBy("metric_type", "seas", "category").orderBy(F.col("team_share").desc())
    return (tvl.where(F.col("category").isNotNull())
            .withColumn("rank", F.rank().over(ranking))
            .where(F.col("rank") <= k)
            .select("metric_type", "seas", "category", "team", "team_share", "rank"))


def category_leaders(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top k teams per metric category and season by season share, ties kept."""
    return category_leaders_of(team_vs_league_of(_shares(spark, root)), k)


def rolling_shares_of(shares: DataFrame, span: int = 4) -> DataFrame:
    """Trailing ``span``-week shares per team and category.

    Each weekly row is copied forward to the ``span`` anchor weeks whose window
    holds it (a fixed fan-out) and summed there.  A bitmask of the source
    weeks (bit k = k weeks before the anchor) travels with the sums: bit 0
    marks anchors where the team has rows, and its population count is the
    number of weeks with rows in the window.  The shares are read once.  Rows
    without a week lie in no window.
    """
    keys = ["metric_type", "seas", "team"]
    weekly = (shares.where(F.col("team").isNotNull() & F.col("week").isNotNull())
              .groupBy(*keys, "week", "category").agg(F.sum("plays").alias("plays")))
    forward = (weekly.select(*keys, "week", "category", "plays",
                             F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("_ahead"))
               .withColumn("anchor", F.col("week") + F.col("_ahead")))
    per = (forward.groupBy(*keys, "anchor", "category")
           .agg(F.sum("plays").alias("plays4"),
                F.bit_or(F.expr("shiftleft(1, _ahead)")).alias("_mask"))
           .repartition(*keys))
    window = Window.partitionBy(*keys, "anchor")
    out = (per.withColumn("total4", F.sum("plays4").over(window))
           .withColumn("_weeks", F.bit_or("_mask").over(window))
           .where((F.col("_weeks").bitwiseAND(F.lit(1))) == 1))
    return out.select(*keys, F.col("anchor").alias("week"), "category", "plays4", "total4",
                      (F.col("plays4") / F.col("total4")).alias("share4"),
                      F.bit_count("_weeks").cast("int").alias("weeks4"))


def rolling_shares(spark: SparkSession, root: str) -> DataFrame:
    """Trailing four-week share of each category per team, smoothing weekly noise."""
    return rolling_shares_of(_shares(spark, root))


def week_over_week_change_of(shares: DataFrame) -> DataFrame:
    """Weekly share per team and category against the team's previous week with rows.

    Windows only, over one read of the shares: the previous week is the
    greatest earlier week of the team (any category), and the category's own
    previous row counts only when it falls in that week.
    """
    keys = ["metric_type", "seas", "team"]
    weekly = (shares.where(F.col("team").isNotNull())
              .groupBy(*keys, "week", "category").agg(F.sum("plays").alias("plays"))
              .repartition(*keys))
    week_total = Window.partitionBy(*keys, "week")
    earlier = (Window.partitionBy(*keys).orderBy("week")
               .rangeBetween(Window.unboundedPreceding, -1))
    by_category = Window.partitionBy(*keys, "category").orderBy("week")
    out = (weekly.withColumn("share", F.col("plays") / F.sum("plays").over(week_total))
           .withColumn("prev_week", F.max("week").over(earlier))
           .withColumn("_lag_week", F.lag("week").over(by_category))
           .withColumn("_lag_share", F.lag("share").over(by_category)))
    prev_share = F.when(F.col("_lag_week") == F.col("prev_week"), F.col("_lag_share"))
    return out.select(*keys, "week", "category", "share", "prev_week",
                      prev_share.alias("prev_share"),
                      (F.col("share") - prev_share).alias("change"))


def week_over_week_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each team's weekly category share against its previous week with data."""
    return week_over_week_change_of(_shares(spark, root))


def share_table_checks_of(shares: DataFrame, eligible: DataFrame) -> DataFrame:
    """Per denominator group: row count, plays, rate sum and whether both add up."""
    side = F.when(F.col("metric_type") == "Shell Coverages", F.col("opp")).otherwise(F.col("team"))
    groups = shares.groupBy("metric_type", "seas", "week", side.alias("side_team")).agg(
        F.count(F.lit(1)).alias("share_rows"), F.sum("plays").cast("long").alias("plays"),
        exact_sum("rate").alias("rate_sum"))
    joined = _null_safe(groups, eligible, ["metric_type", "seas", "week", "side_team"], "left")
    ok = (F.abs(F.col("rate_sum") - 1) <= 1e-9) & F.coalesce(F.col("plays") == F.col("snaps"),
                                                             F.lit(False))
    return joined.select("metric_type", "seas", "week", "side_team", "share_rows", "plays",
                         "rate_sum", ok.alias("ok"))


def share_table_checks(spark: SparkSession, root: str) -> DataFrame:
    """Validate the share tables: rates sum to one and plays to the eligible count."""
    from gridshare.plans.shares import eligible_play_counts
    return share_table_checks_of(_shares(spark, root), eligible_play_counts(spark, root))


def assert_share_tables_ok(checks: DataFrame) -> None:
    """Raise when any denominator group fails its check (stops a build)."""
    bad = checks.where(~F.col("ok")).limit(5).collect()
    if bad:
        raise ValueError(f"share table checks failed, e.g. {[r.asDict() for r in bad]}")


# z of a two-sided 95% interval.
Z_95 = 1.959963984540054


def share_intervals_of(tvl: DataFrame, z: float = Z_95) -> DataFrame:
    """Wilson score interval of each team's season share, and whether the
    league's share lies outside it (a tendency beyond sampling noise)."""
    n = F.sum("team_plays").over(Window.partitionBy("metric_type", "seas", "team"))
    rows = tvl.withColumn("team_total", n)
    p, total = F.col("team_share"), F.col("team_total")
    z2 = z * z
    denom = 1 + z2 / total
    center = (p + z2 / (2 * total)) / denom
    half = z * F.sqrt(p * (1 - p) / total + z2 / (4 * total * total)) / denom
    out = rows.withColumn("lower", center - half).withColumn("upper", center + half)
    outside = (F.col("league_share") < F.col("lower")) | (F.col("league_share") > F.col("upper"))
    return out.select(*TEAM_TVL, "team_plays", "team_total", "team_share", "lower", "upper",
                      "league_share", outside.alias("differs"))


def share_intervals(spark: SparkSession, root: str) -> DataFrame:
    """95% intervals of each team's season category shares against the league's share."""
    return share_intervals_of(team_vs_league_of(_shares(spark, root)))

def opponent_scouting_of(shares: DataFrame, results: DataFrame) -> DataFrame:
    """For each team's game, the opponent's season-to-date shares before that week.

    Each weekly row of a team is carried forward to every later week of the
    season's schedule (a fan-out on aggregated rows) and summed there, giving
    per team, week and category the plays of all earlier weeks; games then look
    their opponent up by (season, opponent, week).  A game whose opponent has
    no earlier week has no rows.
    """
    keys = ["metric_type", "seas", "team"]
    weekly = (shares.where(F.col("team").isNotNull())
              .groupBy(*keys, "week", "category").agg(F.sum("plays").alias("plays")))
    last = results.groupBy(F.col("season").alias("seas")).agg(F.max("week").alias("last_week"))
    later = F.when(F.col("week") < F.col("last_week"), F.sequence(F.col("week") + 1, "last_week"))
    carried = weekly.join(last, "seas").select(*keys, "category", "plays", F.explode(later).alias("target"))
    before = (carried.groupBy(*keys, "target", "category")
              .agg(F.sum("plays").alias("opp_plays_before"))
              .withColumn("opp_total_before",
                          F.sum("opp_plays_before").over(Window.partitionBy(*keys, "target"))))
    games = results.select("game_id", F.col("season").alias("seas"), "week", "team", "opponent")
    scouted = before.select("metric_type", "seas", F.col("team").alias("opponent"),
                            F.col("target").alias("week"), "category", "opp_plays_before",
                            "opp_total_before")
    out = games.join(scouted, ["seas", "opponent", "week"])
    return out.select("game_id", "seas", "week", "team", "opponent", "metric_type", "category",
                      "opp_plays_before", "opp_total_before",
                      (F.col("opp_plays_before") / F.col("opp_total_before"))
                      .alias("opp_share_before"))


def opponent_scouting(spark: SparkSession, root: str) -> DataFrame:
    """Before each game, the opponent's season-to-date category shares per metric."""
    from gridshare.plans.reports import results_of
    return opponent_scouting_of(_shares(spark, root), results_of(Tables(spark, root).schedule))

def weekly_share_rank_of(shares: DataFrame) -> DataFrame:
    """Each team's weekly category share ranked among the teams of that week.

    rank = 1 + number of teams with a strictly greater share (ties share a
    rank); teams counts the teams with rows in that metric and week.
    """
    keys = ["metric_type", "seas", "team"]
    weekly = (shares.where(F.col("team").isNotNull())
              .groupBy(*keys, "week", "category").agg(F.sum("plays").alias("plays"))
              .repartition("metric_type", "seas", "week"))
    team_week = Window.partitionBy(*keys, "week")
    shared = weekly.withColumn("share", F.col("plays") / F.sum("plays").over(team_week))
    league_week = Window.partitionBy("metric_type", "seas", "week", "category")
    ranked = shared.withColumn("rank", F.rank().over(league_week.orderBy(F.col("share").desc())))
    # One row of each team counts it, so that the teams need no scan of their own.
    counts = (F.row_number().over(team_week.orderBy("category")) == 1).cast("long")
    week = Window.partitionBy("metric_type", "seas", "week")
    out = (ranked.withColumn("counts", counts).withColumn("teams", F.sum("counts").over(week))
           .where("seas IS NOT NULL AND week IS NOT NULL"))
    return out.select("metric_type", "seas", "week", "category", "team", "share", "rank", "teams")


def weekly_share_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each team's weekly category share and its rank among that week's teams."""
    return weekly_share_rank_of(_shares(spark, root))

# ------------------------------------------------ regroupings of metric rows

def defense_allowed_shares(spark: SparkSession, root: str) -> DataFrame:
    """What offences did against each defence: weekly shares seen from the defence."""
    t = Tables(spark, root)
    offence_metrics = [m for m in STORED if m.team == "off"]
    flipped = [dataclasses.replace(m, team="def", denominator="def") for m in offence_metrics]
    parts = []
    for source in ("feed", "pbp"):
        chosen = [m for m in flipped if m.source == source]
        rows = eligible_rows(family_input(t, source), chosen)
        parts.append(category_share(rows, ["metric_type", "seas", "team", "opp", "week", "category"],
                                    ["metric_type", "seas", "week", "team"],
                                    weight=WEIGHT if source == "feed" else None))
    return parts[0].unionByName(parts[1])


def _pbp_metric_rows(spark: SparkSession, root: str, extra: list[str]) -> DataFrame:
    return eligible_rows(pbp_plays(Tables(spark, root).pbp), list(STORED_PBP), extra)


def home_away_splits(spark: SparkSession, root: str) -> DataFrame:
    """Season category shares of each offence split by home and away games."""
    rows = _pbp_metric_rows(spark, root, ["home_team", "away_team"])
    venue = (F.when(F.col("team") == F.col("home_team"), "home")
             .when(F.col("team") == F.col("away_team"), "away"))
    rows = rows.withColumn("venue", venue).where(F.col("venue").isNotNull())
    out = category_share(rows, ["metric_type", "seas", "team", "venue", "category"],
                         ["metric_type", "seas", "team", "venue"], rate="share")
    return out.select("metric_type", F.col("seas").alias("season"), "team", "venue", "category",
                      "plays", "share")


def game_level_shares(spark: SparkSession, root: str) -> DataFrame:
    """Category shares per game and offence instead of per week."""
    rows = _pbp_metric_rows(spark, root, ["game_id"])
    out = category_share(rows, ["metric_type", "game_id", "team", "category", "seas", "week"],
                         ["metric_type", "game_id", "team"])
    return out.select("metric_type", "game_id", F.col("seas").alias("season"), "week", "team",
                      "category", "plays", "rate")


def epa_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean expected points added per category of each play-by-play metric."""
    rows = _pbp_metric_rows(spark, root, ["epa"])
    return rows.groupBy("metric_type", F.col("seas").alias("season"), "team", "category").agg(
        F.count(F.lit(1)).alias("plays"), exact_mean("epa").alias("mean_epa"))


def pressure_by_rushers(spark: SparkSession, root: str) -> DataFrame:
    """Pressure rate a defence generates by number of pass rushers, per season."""
    t = Tables(spark, root)
    m = BY_KEY["metric_pass_rushers"]
    rows = eligible_rows(family_input(t, m.source), [m], ["qbp"])
    pressured = F.when(F.col("qbp") == 1, F.col(WEIGHT)).otherwise(0)
    out = rows.groupBy("seas", "team", F.col("category").alias("rushers")).agg(
        F.sum(WEIGHT).cast("long").alias("plays"), F.sum(pressured).alias("_pressured"))
    return out.select("seas", "team", "rushers", "plays",
                      (F.col("_pressured") / F.col("plays")).alias("pressure_rate"))


# ------------------------------------------------------ play-by-play summaries

def _runs_and_passes(spark: SparkSession, root: str) -> DataFrame:
    return (pbp_plays(Tables(spark, root).pbp).where(exactly_one(F.col("pass"), F.col("rush")))
            .withColumnRenamed("seas", "season").withColumnRenamed("off", "team"))


def _pass_rate():
    return F.avg(F.when(F.col("pass") == 1, 1.0).otherwise(0.0)).alias("pass_rate")


def situational_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    """Pass rate of each offence by down and yards-to-go bucket per season."""
    bucket = metric("Yards to Go").category()
    rows = _runs_and_passes(spark, root).withColumn("bucket", bucket)
    return rows.groupBy("season", "team", "down", "bucket").agg(
        F.count(F.lit(1)).alias("plays"), _pass_rate())


def neutral_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    """Weekly pass rate of each offence on early downs in neutral game states."""
    rows = _runs_and_passes(spark, root).where(
        F.col("down").isin(1, 2) & (F.col("wp") >= 0.2) & (F.col("wp") < 0.8))
    return rows.groupBy("season", "week", "team").agg(F.count(F.lit(1)).alias("plays"),
                                                      _pass_rate())


def red_zone_tendencies(spark: SparkSession, root: str) -> DataFrame:
    """Run and pass mix and mean EPA of each offence inside the opponent's 20."""
    rows = _runs_and_passes(spark, root).where(F.col("yardline_100") <= 20)
    return rows.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("plays"),
        F.avg(F.when(F.col("rush") == 1, 1.0).otherwise(0.0)).alias("run_share"),
        exact_mean("epa").alias("mean_epa"))


# ---------------------------------------------------------------- quantiles

def approx_air_yards_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of air yards per offence and season.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks; its rank error is at most 1/10000 of the group size.
    """
    m = BY_KEY["metric_air_yards"]
    rows = eligible_rows(pbp_plays(Tables(spark, root).pbp), [m], ["air_yards"])
    q = F.percentile_approx("air_yards", [0.25, 0.5, 0.75], 10000)
    out = rows.groupBy(F.col("seas").alias("season"), "team").agg(
        F.count(F.lit(1)).alias("attempts"), q.alias("_q"))
    return out.select("season", "team", "attempts", F.col("_q")[0].alias("p25"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def approx_time_to_pass_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of time to pass per offence and season.

    A charted snap counts once per feed join match, as in the metric; its
    weight is expanded to that many values before the sketch.
    """
    t = Tables(spark, root)
    m = BY_KEY["metric_time_to_pass"]
    rows = eligible_rows(family_input(t, m.source), [m], ["ttp"])
    values = rows.select("seas", "team", "ttp",
                         F.explode(F.sequence(F.lit(1), F.col(WEIGHT).cast("int"))).alias("_n"))
    q = F.percentile_approx("ttp", [0.5, 0.9], 10000)
    out = values.groupBy("seas", "team").agg(F.count(F.lit(1)).alias("plays"), q.alias("_q"))
    return out.select("seas", "team", "plays", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"))


# ---------------------------------------------------------------- similarity

def _exact(values):
    """Order-independent sum of products of shares (each in [0, 1])."""
    return F.sum(values.cast("decimal(38,18)")).cast("double")


def team_similarity_of(tvl: DataFrame) -> DataFrame:
    """Cosine similarity of team profiles (team_share per metric category) per season.

    The dot product joins profile entries on (season, metric, category): the
    pairs formed per key are bounded by the teams of one season (the league's
    32), as is the pair list the result must hold.
    """
    entries = tvl.where(F.col("category").isNotNull()).select(
        "seas", "team", "metric_type", "category", F.col("team_share").alias("v"))
    norms = entries.groupBy("seas", "team").agg(F.sqrt(_exact(F.col("v") * F.col("v"))).alias("norm"))
    a = norms.select("seas", F.col("team").alias("team_a"), F.col("norm").alias("norm_a"))
    b = norms.select("seas", F.col("team").alias("team_b"), F.col("norm").alias("norm_b"))
    pairs = a.join(b, "seas").where(F.col("team_a") < F.col("team_b"))
    ea = entries.select("seas", "metric_type", "category", F.col("team").alias("team_a"),
                        F.col("v").alias("va"))
    eb = entries.select("seas", "metric_type", "category", F.col("team").alias("team_b"),
                        F.col("v").alias("vb"))
    dots = (ea.join(eb, ["seas", "metric_type", "category"])
            .where(F.col("team_a") < F.col("team_b"))
            .groupBy("seas", "team_a", "team_b").agg(_exact(F.col("va") * F.col("vb")).alias("dot")))
    out = pairs.join(dots, ["seas", "team_a", "team_b"], "left")
    denom = F.col("norm_a") * F.col("norm_b")
    similarity = F.when(denom > 0, F.coalesce(F.col("dot"), F.lit(0.0)) / denom)
    return out.select("seas", "team_a", "team_b", similarity.alias("similarity"))


def team_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Teams with similar tendency profiles across all metrics in a season.

    The profiles (aggregated season shares, bounded by teams × categories) are
    checkpointed to the shared checkpoint folder once, because the pairing
    reads them several times.
    """
    checkpoint_dir(spark)
    profiles = team_vs_league_of(_shares(spark, root)).checkpoint(eager=True)
    return team_similarity_of(profiles)


# ------------------------------------------------- opponent-adjusted pass rate

ADJUSTED_SCHEMA = "season int, team string, raw_pass_rate double, off_adj double, def_adj double"


def _fit_additive(cells):
    """Least squares y = mu + o[off] + d[def] from cell counts of one season.

    ``cells`` holds one row per (offence, defence) pair with its plays ``n``
    and passes ``s``; the fit on cell means weighted by ``n`` equals the fit on
    the plays.  Sum-to-zero constraints on o and d are added as Lagrange rows;
    ``lstsq`` returns a solution even when the schedule leaves it non-unique.
    """
    import numpy as np
    import pandas as pd

    cells = cells.sort_values(["off", "def"], kind="stable")
    offs = sorted(cells["off"].unique())
    defs = sorted(cells["def"].unique())
    oi = {t: i for i, t in enumerate(offs)}
    di = {t: i for i, t in enumerate(defs)}
    p = 1 + len(offs) + len(defs)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for off, dfn, n, s in cells[["off", "def", "n", "s"]].itertuples(index=False):
        idx = [0, 1 + oi[off], 1 + len(offs) + di[dfn]]
        for a in idx:
            xty[a] += s
            for b in idx:
                xtx[a, b] += n
    constraints = np.zeros((2, p))
    constraints[0, 1:1 + len(offs)] = 1.0
    constraints[1, 1 + len(offs):] = 1.0
    kkt = np.block([[xtx, constraints.T], [constraints, np.zeros((2, 2))]])
    solution = np.linalg.lstsq(kkt, np.concatenate([xty, np.zeros(2)]), rcond=None)[0]
    mu = solution[0]
    o = dict(zip(offs, solution[1:1 + len(offs)]))
    d = dict(zip(defs, solution[1 + len(offs):p]))
    raw = cells.groupby("off")[["n", "s"]].sum()
    teams = sorted(set(offs) | set(defs))
    season = int(cells["season"].iloc[0])
    return pd.DataFrame({
        "season": [season] * len(teams),
        "team": teams,
        "raw_pass_rate": [raw.loc[t, "s"] / raw.loc[t, "n"] if t in raw.index else None for t in teams],
        "off_adj": [mu + o[t] if t in o else None for t in teams],
        "def_adj": [mu + d[t] if t in d else None for t in teams],
    })


def opponent_adjusted_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    """Pass tendency of each offence and defence adjusted for the opponents faced.

    Spark reduces the plays to one row per (season, offence, defence) with
    plays and passes; each season's additive model is then solved from those
    cells, whose number is bounded by teams², not by plays.
    """
    rows = _runs_and_passes(spark, root).where(
        F.col("team").isNotNull() & F.col("def").isNotNull())
    cells = rows.groupBy("season", F.col("team").alias("off"), "def").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(F.when(F.col("pass") == 1, 1.0).otherwise(0.0)).alias("s"))
    return cells.groupBy("season").applyInPandas(_fit_additive, ADJUSTED_SCHEMA)
