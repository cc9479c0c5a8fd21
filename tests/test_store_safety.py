"""Stored tables and feeds under failures and odd rows (all rows are made up)."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridshare.plans import analytics
from gridshare.plans.feeds import complete_objects, read_text_snapshot, typed_field, write_text_snapshot
from gridshare.plans.shares import SHARE_COLUMNS, read_share_tables, store_share_tables
from gridshare.sources.published import ConcurrentPublication, PublishedTable
from gridshare.streaming.feed import read_stream_objects, run_feed_stream

SHARES = "seas int, team string, opp string, week int, category string, plays long, rate double, metric_type string"


def shares(spark, *rows):
    return spark.createDataFrame(list(rows), SHARES)


def test_failed_computation_leaves_stored_shares(spark, scratch):
    path = os.path.join(scratch, "kept-shares")
    good = shares(spark, (2024, "KC", "LV", 1, "a", 3, 1.0, "M"))
    store_share_tables(good, path)
    bad = good.withColumn("rate", F.raise_error(F.lit("made up")).cast("double"))
    with pytest.raises(Exception, match="made up"):
        store_share_tables(bad, path)
    assert [tuple(r) for r in read_share_tables(spark, path).select(SHARE_COLUMNS).collect()] == \
        [tuple(r) for r in good.collect()]


@pytest.mark.parametrize("seasons", [None, [2024]])
def test_failed_last_step_leaves_stored_shares(spark, scratch, monkeypatch, seasons):
    """All new files are written, but the job ends before the table is published."""
    path = tempfile.mkdtemp(prefix="unpublished-", dir=scratch)
    good = shares(spark, (2024, "KC", "LV", 1, "a", 3, 1.0, "M"), (2023, "KC", "LV", 1, "a", 5, 1.0, "N"))
    store_share_tables(good, path)

    def stopped(*_):
        raise OSError("made up")

    with monkeypatch.context() as broken, pytest.raises(OSError, match="made up"):
        broken.setattr(PublishedTable, "_announce", stopped)
        store_share_tables(good.withColumn("plays", F.lit(9)), path, seasons)
    assert sorted(r.plays for r in read_share_tables(spark, path).collect()) == [3, 5]
    # The same job, started again, replaces them.
    store_share_tables(good.withColumn("plays", F.lit(9)), path, seasons)
    assert sorted(r.plays for r in read_share_tables(spark, path).collect()) == ([9, 9] if seasons is None else [5, 9])


def test_published_table_keeps_versions_and_notices_other_writers(spark, scratch):
    table = PublishedTable(spark, tempfile.mkdtemp(prefix="versions-", dir=scratch), "a int, b string, c int", ["a"], ["b"])
    assert table.read().collect() == [] and table.note() is None
    rows = spark.createDataFrame([(1, "x/y", 1), (1, "z", 2), (2, "x", 3), (None, None, 4)], table.schema)
    table.publish(rows, replaced=None)
    table.publish(rows.where("a = 1 AND c = 1"), [table.part(2), table.part(None)], note={"step": 2})
    assert [tuple(r) for r in table.read().collect()] == [(1, "x/y", 1)] and table.note() == {"step": 2}
    assert table.read(version=1).count() == 4
    table.publish(rows.limit(0))
    assert table.read().count() == 1 and table.versions() == [1, 2, 3]
    with pytest.raises(ConcurrentPublication):
        table._announce(3, {})
    assert table.read().count() == 1


def test_missing_season_and_week_have_no_history(spark):
    rows = shares(spark, (None, "KC", "LV", None, "a", 3, 1.0, "M"), (2024, "KC", "LV", 1, "a", 2, 1.0, "M"))
    rolled = analytics.rolling_shares_of(rows).collect()
    assert [(r.week, r.plays4) for r in rolled] == [(1, 2)]
    trend = analytics.season_trend_of(analytics.team_vs_league_of(rows)).collect()
    assert {r.prev_share for r in trend} == {None}


def test_scouting_covers_late_weeks(spark):
    rows = shares(spark, (2024, "KC", "LV", 1, "a", 3, 1.0, "M"))
    results = spark.createDataFrame([("g", 2024, 23, "LV", "KC")], "game_id string, season int, week int, team string, opponent string")
    assert analytics.opponent_scouting_of(rows, results).first().opp_plays_before == 3


def test_failed_request_past_the_end_keeps_the_run(spark):
    pages = spark.createDataFrame(
        [(1, "charts", 2024, 0, 1000, 200, '[{"a": 1}]'), (1, "charts", 2024, 1000, 1000, 200, "[]"),
         (1, "charts", 2024, 2000, 1000, 503, "{}")],
        "run_id long, feed string, season int, start long, count int, status int, body string"
    ).withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    assert complete_objects(pages).count() == 1


def test_whole_numbers_are_exact(spark):
    values = spark.createDataFrame([("9007199254740993",), ("12f",), ("99999999999",), ("7.0",), ("7.5",), (None,)], "v string")
    got = [tuple(r) for r in values.select(typed_field(F.col("v"), "bigint"), typed_field(F.col("v"), "int")).collect()]
    assert got == [(9007199254740993, None), (None, None), (99999999999, None), (7, 7), (None, None), (None, None)]


def test_run_that_stops_being_complete_leaves_the_stream(spark, scratch):
    source, state = os.path.join(scratch, "withdrawn"), os.path.join(scratch, "withdrawn-state")
    paths = [os.path.join(state, part) for part in ("landed", "status", "output", "checkpoint")]

    def respond(start, body, day):
        page = (1, "charts", 2024, start, 1000, 200, body)
        (spark.createDataFrame([page], "run_id long, feed string, season int, start long, count int, status int, body string")
         .withColumn("fetched_at", F.lit(day).cast("timestamp_ntz")).write.mode("append").parquet(source))

    respond(0, '[{"a": 1}]', "2024-01-01")
    respond(1000, "[]", "2024-01-01")
    run_feed_stream(spark, source, *paths)
    assert read_stream_objects(spark, *paths[1:3]).count() == 1
    respond(0, "{", "2024-01-02")
    run_feed_stream(spark, source, *paths)
    assert read_stream_objects(spark, *paths[1:3]).count() == 0


def test_text_snapshot_keeps_any_text(spark, scratch):
    texts = ["NA", "\\N", "a\nb", "a\r\nb", "\\n", "\\\\b", "", " x ", 'say "hi", \\"', None]
    rows = spark.createDataFrame([(i, text, 2024) for i, text in enumerate(texts)], "i int, text string, season int")
    path = os.path.join(scratch, "any-text")
    write_text_snapshot(rows, path, ["season"])
    back = read_text_snapshot(spark, path, rows.schema).orderBy("i").collect()
    assert [row.text for row in back] == texts
