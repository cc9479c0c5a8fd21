"""Jobs on tendencies, revisions, coverage and players against SQL or brute force."""

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridshare.plans import coverage, participation, publishing, reports, revisions, tendencies
from gridshare.plans.catalogue import STORED_PBP
from gridshare.plans.shares import pbp_plays, family_shares
from gridshare.sources.tables import Tables

JOBS = [(tendencies, "tendency_shifts"), (tendencies, "winning_tendencies"), (tendencies, "play_call_tells"),
        (tendencies, "next_call_habits"),
        (revisions, "share_revisions"), (coverage, "charting_coverage")]


SHARES = "metric_type string, seas int, team string, opp string, week int, category string, plays long"


def test_shift_is_found_where_the_mix_changes(spark):
    """A made-up team that turns from a to b in week 5, one that never changes, and one with a single week."""
    rows = [("M", 2024, "KC", "LV", week, category, 9 if (week < 5) == (category == "a") else 1)
            for week in (1, 2, 4, 5, 7) for category in "ab"]
    rows += [("M", 2024, "NE", "LV", week, category, 3) for week in (1, 2, 3) for category in ("a", None)]
    rows += [("M", 2024, "SF", "LV", 1, "a", 3), ("M", 2024, "SF", "LV", None, "a", 3)]
    found = {(r.team, r.category): r for r in tendencies.tendency_shifts_of(spark.createDataFrame(rows, SHARES)).collect()}
    assert set(found) == {("KC", "a"), ("KC", "b"), ("NE", "a"), ("NE", None)}
    kc, ne = found["KC", "a"], found["NE", None]
    assert (kc.shift_week, round(kc.share_before, 9), round(kc.share_after, 9)) == (5, 0.9, 0.1)
    assert (ne.shift_week, ne.strength, ne.share_before) == (2, 0.0, 0.5)


def test_plays_without_corrections_have_no_revisions(spark, data_dir):
    pbp = Tables(spark, os.path.join(data_dir, "sf0.001")).pbp
    first = revisions.first_and_last_versions(pbp).where("first = 1").select(pbp.columns)
    assert revisions.share_revisions_of(first.unionByName(first)).count() == 0


def test_players_are_counted_once_per_list(spark):
    """Made-up snaps: repeated ids, ids as text, nulls, missing lists and an unfinished later run."""
    snaps = [{"gid": 1, "pid": 1, "offense": [1, 1, "2", None], "defense": [3]}, {"gid": 1, "pid": 2, "offense": [1], "defense": [1]},
             {"gid": 2, "pid": 1, "offense": None}, {"gid": None, "pid": 1, "defense": ["2", "x"]}, {"gid": 2, "offense": [2]}]
    players = [{"id": 1, "name": "A", "pos": "QB"}, {"id": "1", "name": "B", "pos": "C"}, {"id": 9, "name": "N", "pos": "T"}]
    pages = [(1, "participation", 2024, 0, json.dumps(snaps)), (1, "participation", 2024, 1000, "[]"),
             (2, "participation", 2024, 0, json.dumps(snaps[:1])),
             (3, "players", None, 0, json.dumps(players[1:])), (4, "players", None, 0, json.dumps(players))]
    rows = [(run, feed, season, start, 1000, 200, body, i) for i, (run, feed, season, start, body) in enumerate(pages)]
    table = spark.createDataFrame(rows, "run_id long, feed string, season int, start long, count int, status int, body string, s int")
    got = participation.player_snap_counts_of(table.withColumn("fetched_at", F.timestamp_seconds("s").cast("timestamp_ntz")))
    expected = defaultdict(lambda: [0, 0, set()])
    for snap in snaps:
        for side, name in enumerate(("offense", "defense")):
            for player in {int(p) for p in snap.get(name) or [] if p is not None and str(p).isdigit()}:
                expected[player][side] += 1
                expected[player][2] |= {snap["gid"]} - {None}
    names = {1: ("A", "QB")}
    assert {tuple(r) for r in got.collect()} == {
        (2024, player, off, dfn, len(games), *names.get(player, (None, None))) for player, (off, dfn, games) in expected.items()}


def test_charted_games_without_a_link_are_listed(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    lost = {r.gid for r in coverage.unlinked_charted_games(t.charts, t.game_links).collect()}
    links = {r.gid for r in t.game_links.where("game_id IS NOT NULL").collect()}
    assert lost == {r.gid for r in t.charts.select("gid").distinct().collect()} - links


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_published_reports_equal_each_metric_for_itself(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    published = publishing.publish_reports(spark, root).cache()
    assert {r.metric_type for r in published.select("metric_type").distinct().collect()} <= set(publishing.SELECTABLE)
    for name in ("Air Yards", "Run Concepts", "Men in Box"):
        series = reports.chart_series(spark, root, name)
        titles = reports.chart_summary(spark, root, name).select("metric_type", "seas", "team", "title", "subtitle")
        own = published.where(F.col("metric_type") == name)
        assert same(own.select(series.columns), series)
        assert same(own.select(titles.columns).distinct(), titles)


def test_one_metric_can_be_published_and_loaded_alone(spark, data_dir, scratch):
    from gridshare.plans.shares import read_share_tables, store_share_tables
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    store, path = os.path.join(scratch, "menu-shares"), os.path.join(scratch, "menu-reports")
    store_share_tables(family_shares(pbp_plays(t.pbp), list(STORED_PBP)), store)
    publishing.publish_report_tables(spark, store, t.teams, path)
    table = publishing.published_reports(spark, path)
    before = table.read()
    half = read_share_tables(spark, store).where("metric_type <> 'Downs' OR week < 9")
    store_share_tables(half, store)
    publishing.publish_report_tables(spark, store, t.teams, path, ["Downs"])
    assert same(table.read().where("metric_type <> 'Downs'"), before.where("metric_type <> 'Downs'"))
    downs = table.read().where("metric_type = 'Downs'")
    assert downs.where("week >= 9").count() == 0 < downs.count()
    scan = downs._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1].split("]")[0]
    assert "metric_type" in scan
    team = publishing.report_tables(half.where("team = 'NYG' AND seas = 2024"), t.teams)
    assert same(team, publishing.report_tables(half, t.teams).where("team = 'NYG' AND seas = 2024"))
