"""Fetching page by page, and the build from landed responses.  All responses are made up."""

import json
import tempfile
from collections import defaultdict

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridshare.plans import feed_build
from gridshare.plans.catalogue import FEED, STORED
from gridshare.plans.statements import statement
from gridshare.sources import feed_sessions as sessions
from gridshare.sources.feed_sessions import LiveFeed, RecordedFeed, fetched_pages, land_responses, landed_responses

PAGES = "run_id long, feed string, season int, start long, count int, status int, body string, second int"
PAGE = '[{"gid": 1}]'


def recorded(spark, *responses):
    rows = [(run, feed, season, start, 1000, status, body, i) for i, (run, feed, season, start, status, body) in enumerate(responses)]
    return spark.createDataFrame(rows, PAGES).select("*", F.timestamp_seconds("second").cast("timestamp_ntz").alias("fetched_at")).drop("second")


RESPONSES = [
    (1, "charts", 2024, 0, 503, "{}"), (1, "charts", 2024, 0, 429, "{}"), (1, "charts", 2024, 0, 200, PAGE),
    (1, "charts", 2024, 0, 200, PAGE), (1, "charts", 2024, 1000, 200, PAGE), (1, "charts", 2024, 2000, 200, "[]"),
    (1, "charts", 2024, 3000, 200, PAGE),
    (2, "plays", None, 0, 200, PAGE), (2, "plays", None, 1000, 200, "[]"),
    (3, "plays", 2024, 0, 401, "{}"), (3, "plays", 2024, 0, 200, PAGE), (3, "plays", 2024, 1000, 200, "[]"),
    (4, "participation", 2024, 0, 200, PAGE), (4, "participation", 2024, 1000, 503, "{}"),
    (5, "charts", 2023, 0, 200, '[{"gid": 1'), (6, "charts", 2022, 0, 200, '{"error": 1}'),
    (7, "charts", 2021, 1000, 200, PAGE), (8, "charts", 2020, 0, 200, PAGE), (8, "charts", 2020, 2000, 200, "[]"),
    (8, "charts", 2019, 0, 200, "[]"),
]


def expected_requests(responses):
    """The requests of every run, followed by hand."""
    runs = defaultdict(lambda: defaultdict(list))
    for run, feed, season, start, status, body in responses:
        runs[run, feed, season][start].append((status, body))
    rows = []
    for run, answers in runs.items():
        start, asked, complete = 0, [], False
        while True:
            attempt = sum(1 for row in asked if row[0] == start)
            if attempt >= len(answers[start]):
                break
            status, body = answers[start][attempt]
            asked.append((start, attempt + 1, status, body))
            if status in (429, 503):
                continue
            try:
                page = json.loads(body)
            except ValueError:
                break
            if status != 200 or not isinstance(page, list):
                break
            if not page:
                complete = True
                break
            start += 1000
        rows += [(*run, *row, complete) for row in asked]
    return sorted(rows, key=str)


def landed_rows(spark, path):
    return sorted(map(tuple, fetched_pages(landed_responses(spark, path).read()).collect()), key=str)


def runs_of(pages):
    return pages.select(*sessions.RUN).distinct().withColumn("start", F.lit(0).cast("long"))


@pytest.fixture
def path(scratch):
    return tempfile.mkdtemp(prefix="landed-", dir=scratch)


def test_each_answer_decides_the_next_request(spark, path):
    pages = recorded(spark, *RESPONSES)
    land_responses(spark, RecordedFeed(pages), runs_of(pages), path)
    assert landed_rows(spark, path) == expected_requests(RESPONSES)
    reasons = {(r.run_id, r.season): (r.stopped_at, r.reason) for r in sessions.stopped_runs(landed_responses(spark, path).read()).collect()}
    assert reasons == {(3, 2024): (0, "status 401"), (4, 2024): (1000, "no answer"), (5, 2023): (0, "malformed page"),
                       (6, 2022): (0, "not a page"), (7, 2021): (0, "no answer"), (8, 2020): (1000, "no answer")}


def test_interrupted_fetch_goes_on_and_asks_for_nothing_twice(spark, path):
    pages = recorded(spark, *RESPONSES)
    rounds = 0
    while land_responses(spark, RecordedFeed(pages), runs_of(pages), path, requests=1, rounds=1):
        rounds += 1
    assert rounds == 5 and landed_rows(spark, path) == expected_requests(RESPONSES)
    nothing = recorded(spark, *RESPONSES[:1]).limit(0)
    assert land_responses(spark, RecordedFeed(nothing), runs_of(pages), path) == 0


def test_stopped_run_is_resumed_and_a_run_can_start_later(spark, path):
    first, later = RESPONSES[12:14], [*RESPONSES[12:14], (4, "participation", 2024, 1000, 200, "[]")]
    for responses in (first, later):
        pages = recorded(spark, *responses)
        land_responses(spark, RecordedFeed(pages), runs_of(pages), path, resume_stopped=True)
    assert landed_rows(spark, path) == expected_requests(later)
    late = recorded(spark, *RESPONSES[:7])
    land_responses(spark, RecordedFeed(late), runs_of(late).withColumn("start", F.lit(1000).cast("long")), path)
    assert [r[3] for r in landed_rows(spark, path) if r[0] == 1] == [1000, 2000]


def test_live_feed_is_asked_in_the_same_way(spark, path, tmp_path, monkeypatch):
    folder = tmp_path / "charts" / "2024"
    folder.mkdir(parents=True)
    for start, body in ((0, PAGE), (1000, PAGE), (2000, "[]")):
        (folder / f"{start}.json").write_text(body)
    runs = spark.createDataFrame([(1, "charts", 2024, 0), (2, "charts", 1999, 0)], "run_id long, feed string, season int, start long")
    land_responses(spark, LiveFeed(path=str(tmp_path)), runs, path)
    got = landed_rows(spark, path)
    assert [r[3:6] + r[7:] for r in got] == [(0, 1, 200, True), (1000, 1, 200, True), (2000, 1, 200, True), (0, 1, 404, False)]
    assert sessions.as_feed_pages(landed_responses(spark, path).read()).columns == [
        "run_id", "feed", "season", "start", "count", "status", "fetched_at", "body"]


CHARTED = [{"gid": 1, "pid": pid, "off": "ARZ", "def": team, "type": kind, "concept": concept, "shell": "2M", "rte": "9 - Go",
            "ttp": "2.6", "ttpr": 2.1, "pap": 1, "qbp": "1", "pru": 4, "box": 7, "qb_pos": "S"}
           for pid, team, kind, concept in [(1, "KC", "PASS", ""), (2, "KC", "RUSH", "Power"), (2, "KC", "RUSH", "Power"),
                                            (None, "LV", "PASS", None), (3, None, "PASS", "Trap")]]
PLAYED = [{"gid": 1, "pid": pid, "type": "PASS"} for pid in (1, 1, 2, None)]
LISTED = [{"gid": 1, "seas": 2024, "week": 3}, {"gid": 1, "seas": 2024, "week": 3}, {"gid": 2, "seas": 2024, "week": 4}]


def season_pages(season, run, charts=CHARTED, plays=PLAYED, games=LISTED):
    for number, (feed, objects) in enumerate((("charts", charts), ("plays", plays), ("games", games))):
        if objects is not None:
            yield (run + number, feed, season, 0, 200, json.dumps(objects))
            if feed != "games":
                yield (run + number, feed, season, 1000, 200, "[]")


def metric_rows(season, charts, plays, games):
    """The metrics' own SQL over one season's objects."""
    con = duckdb.connect()
    text = {"off", "def", "type", "concept", "shell", "rte", "qb_pos"}
    names = {"charts": list(CHARTED[0]), "plays": ["gid", "pid"], "games": ["gid", "seas", "week"]}
    for name, objects in (("charts", charts), ("plays", plays), ("games", games)):
        columns = ", ".join(f'"{c}" {"VARCHAR" if c in text else "DOUBLE" if c.startswith("ttp") else "BIGINT"}' for c in names[name])
        con.execute(f"CREATE TABLE {name} ({columns})")
        for row in objects or []:
            con.execute(f"INSERT INTO {name} VALUES ({', '.join('?' * len(names[name]))})", [row.get(c) for c in names[name]])
    parts = [con.execute(statement(m.key)).fetchdf().assign(season=season) for m in STORED if m.source == FEED]
    return pd.concat([part for part in parts if len(part)])[feed_build.BUILD_COLUMNS]


def test_rebuilt_season_leaves_the_others(spark, path):
    pages = recorded(spark, *season_pages(2024, 10), *season_pages(2023, 20), *season_pages(None, 30))
    feed_build.run_feed_build(spark, pages, path)
    stored = feed_build.stored_feed_shares(spark, path)
    whole = stored.read().count()
    fewer = recorded(spark, *season_pages(2024, 10), *season_pages(2023, 20, charts=[]), *season_pages(None, 30, charts=[]))
    feed_build.run_feed_build(spark, fewer, path, [2023, None])
    assert {r.season for r in stored.read().collect()} == {2024} and stored.read().count() == whole // 3
    with pytest.raises(Exception, match="made up"):
        feed_build.run_feed_build(spark, pages.withColumn("body", F.raise_error(F.lit("made up")).cast("string")), path)
    assert stored.read().count() == whole // 3
