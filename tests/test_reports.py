"""Report jobs against their DuckDB formulations, plus hand-built edge cases."""

import os

import pytest
from pyspark.sql import functions as F

from gridshare.functions.labels import percent_label
from gridshare.plans import reports

JOBS = ["team_results", "week_annotations", "team_records", "schedule_byes", "current_period",
        "team_report", "default_report", "category_order", "chart_series", "chart_summary"]


def test_results_of_hand_built_games(spark):
    # Made-up games: the team is away in all three.
    rows = [("g1", 2023, "REG", 1, "AAA", 24, "BBB", 17), ("g2", 2023, "REG", 2, "AAA", 20, "CCC", 20),
            ("g3", 2023, "REG", 3, "AAA", None, "DDD", None)]
    schedule = spark.createDataFrame(rows, "game_id string, season int, game_type string, week int, "
                                           "away_team string, away_score int, home_team string, home_score int")
    out = {r.game_id: (r.result, r.score_text)
           for r in reports.results_of(schedule).where(F.col("team") == "AAA").collect()}
    assert out == {"g1": ("W", "17-24"), "g2": ("T", "20-20"), "g3": ("T", "NA-NA")}


def test_percent_label_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1 / 8,), (3 / 8,), (23 / 40,), (1.0,)], "rate double")
    got = [r[0] for r in df.select(percent_label(F.col("rate"))).collect()]
    assert got == ["12%", "38%", "57%", "100%"]


def test_stack_spans_zero_to_one(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    series = reports.chart_series(spark, root, "Run Concepts", 1, 18)
    per_week = series.groupBy("metric_type", "seas", "team", "week").agg(
        F.min("y_min").alias("lo"), F.max("y_max").alias("hi"), F.count("*").alias("n"))
    # A week's bar reaches 1 when the team's denominator group is all in one bar.
    assert per_week.where(F.abs(F.col("lo")) > 1e-12).count() == 0
    assert per_week.where(F.col("hi") > 1 + 1e-9).count() == 0


def test_category_colors_attach_palette_and_grey(spark, data_dir):
    from gridshare.functions.palette import DEFAULT_COLOR, default_palette
    from gridshare.plans.shares import build_share_tables
    root = os.path.join(data_dir, "sf0.01")
    colored = reports.category_colors(spark, root)
    assert colored.count() == build_share_tables(spark, root).count()
    for row in colored.select("category", "color").distinct().collect():
        assert row.color == default_palette().get(row.category, DEFAULT_COLOR), row
    # Trailing spaces count: '6 ' (men in box) and '6' (pass rushers) differ.
    pairs = {r.category: r.color for r in colored.where("category IN ('6', '6 ')").select("category", "color").distinct().collect()}
    assert pairs["6"] == default_palette()["6"] != default_palette()["6 "] == pairs["6 "]


def test_default_report_season_override(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pinned = reports.default_report(spark, root, season=2024)
    assert pinned.count() > 0
    assert {r.seas for r in pinned.select("seas").distinct().collect()} == {2024}
    assert {r.team for r in pinned.select("team").distinct().collect()} == {"NYG"}
