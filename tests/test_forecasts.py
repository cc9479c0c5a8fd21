"""Forecasts use earlier weeks only, are whole, and beat repeating the past."""

import os

import pytest
from pyspark.sql import functions as F

from gridshare.plans.catalogue import STORED_PBP
from gridshare.plans.forecasts import forecast_shares_of
from gridshare.plans.reports import results_of
from gridshare.plans.shares import family_shares, pbp_plays
from gridshare.sources.tables import Tables

KEYS = ["metric_type", "seas", "team", "week"]


@pytest.fixture(scope="module")
def season(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    shares = family_shares(pbp_plays(t.pbp), list(STORED_PBP)).where("seas = 2024").cache()
    return shares, results_of(t.schedule)


def test_forecasts_are_whole_and_better_than_the_past(season):
    shares, results = season
    forecasts = forecast_shares_of(shares, results).toPandas().fillna({"category": "none"})
    assert (forecasts.groupby(KEYS).forecast.sum() - 1).abs().max() < 1e-9
    assert not forecasts.duplicated([*KEYS, "category"]).any()
    plays = (shares.where("team IS NOT NULL").groupBy(*KEYS, "category").agg(F.sum("plays").alias("n"))
             .toPandas().fillna({"category": "none"}))
    counts = {report: rows.groupby(["week", "category"]).n.sum() for report, rows in plays.groupby(KEYS[:3])}
    errors, plain = [], []
    for r in forecasts.itertuples():
        n = counts[r.metric_type, r.seas, r.team]
        weeks, categories = n.index.get_level_values(0), n.index.get_level_values(1)
        now, before = weeks == r.week, weeks < r.week
        assert before.any()
        if now.any():
            share = n[now & (categories == r.category)].sum() / n[now].sum()
            errors.append((r.forecast - share) ** 2)
            plain.append((n[before & (categories == r.category)].sum() / n[before].sum() - share) ** 2)
    assert sum(errors) < 0.95 * sum(plain)


def test_later_plays_change_no_forecast(season):
    shares, results = season
    early = forecast_shares_of(shares.where("week < 6"), results).where("week <= 6").toPandas()
    every = forecast_shares_of(shares, results).where("week <= 6").toPandas()
    order = [*KEYS, "category"]
    early, every = (df.sort_values(order).reset_index(drop=True) for df in (early, every))
    assert len(early) and early[order].equals(every[order])
    assert (early.forecast - every.forecast).abs().max() < 1e-12
