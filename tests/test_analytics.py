"""League analytics against DuckDB formulations; quantiles and the adjusted
pass-rate fit against brute-force computations."""

import math
import os

import numpy as np
import pytest

from gridshare.plans import analytics, shares
from tests.support import duckdb_query

JOBS = [
    (analytics, "league_average_shares"), (analytics, "team_vs_league"),
    (analytics, "season_trend"), (analytics, "category_leaders"),
    (analytics, "rolling_shares"), (analytics, "week_over_week_change"),
    (analytics, "defense_allowed_shares"), (analytics, "home_away_splits"),
    (analytics, "game_level_shares"), (analytics, "epa_by_category"),
    (analytics, "situational_pass_rate"), (analytics, "neutral_pass_rate"),
    (analytics, "red_zone_tendencies"), (analytics, "pressure_by_rushers"),
    (analytics, "share_table_checks"), (analytics, "team_similarity"),
    (analytics, "share_intervals"), (analytics, "opponent_scouting"),
    (analytics, "weekly_share_rank"),
    (shares, "eligible_play_counts"), (shares, "build_share_tables"),
]


def test_share_checks_all_pass(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    checks = analytics.share_table_checks(spark, root)
    assert checks.where("NOT ok").count() == 0
    analytics.assert_share_tables_ok(checks)


def _rank_window_ok(values, got, q, tol):
    """``got`` is a value whose rank range meets ceil(q n) within tol."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(ranks) <= target + tol and max(ranks) >= target - tol


def test_air_yards_quantiles_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = analytics.approx_air_yards_quantiles(spark, root).toPandas()
    raw = duckdb_query(root, """
        SELECT season, posteam AS team, air_yards FROM pbp
        WHERE epa IS NOT NULL AND down IS NOT NULL AND "pass" = 1 AND air_yards IS NOT NULL""")
    groups = {k: list(g["air_yards"]) for k, g in raw.groupby(["season", "team"], dropna=False)}
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        key = (row.season, row.team if row.team is not None else np.nan)
        values = next(v for k, v in groups.items()
                      if k[0] == key[0] and (k[1] == key[1] or (row.team is None and k[1] != k[1])))
        assert row.attempts == len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_window_ok(values, getattr(row, col), q, 0.01 * len(values)), (row, q)


def test_adjusted_pass_rate_solves_least_squares(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = analytics.opponent_adjusted_pass_rate(spark, root).toPandas()
    raw = duckdb_query(root, """
        SELECT season, posteam, defteam, "pass" AS y FROM pbp
        WHERE epa IS NOT NULL AND down IS NOT NULL AND "pass" + rush = 1
          AND posteam IS NOT NULL AND defteam IS NOT NULL""")
    for season, plays in raw.groupby("season"):
        fit = got[got.season == season].set_index("team")
        pred = fit.loc[plays.posteam, "off_adj"].to_numpy() + fit.loc[plays.defteam, "def_adj"].to_numpy()
        mu = (fit["off_adj"].dropna().mean() + fit["def_adj"].dropna().mean()) / 2
        pred = pred - mu
        residual = plays.y.to_numpy() - pred
        offs = sorted(plays.posteam.unique())
        defs = sorted(plays.defteam.unique())
        # Residuals of a least-squares fit are orthogonal to every indicator column.
        for t in offs:
            assert abs(residual[(plays.posteam == t).to_numpy()].sum()) < 1e-6
        for t in defs:
            assert abs(residual[(plays.defteam == t).to_numpy()].sum()) < 1e-6
        assert abs((fit.loc[offs, "off_adj"] - mu).sum()) < 1e-6
        assert abs((fit.loc[defs, "def_adj"] - mu).sum()) < 1e-6
        raw_rate = plays.groupby("posteam").y.mean()
        assert np.allclose(fit.loc[raw_rate.index, "raw_pass_rate"], raw_rate)
