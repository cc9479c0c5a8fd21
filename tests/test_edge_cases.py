"""Hand-computed cases: bin edges, NULL categories, defaults and denominators,
on small made-up rows built here."""


import pytest

from gridshare.plans.catalogue import BY_KEY
from gridshare.plans.shares import family_shares, feed_plays, pbp_plays
from gridshare.sources.tables import CHARTS_SCHEMA, GAMES_SCHEMA, PBP_SCHEMA, PLAYS_SCHEMA


def pbp_rows(spark, rows):
    """Play-by-play rows for one team-week, made up for the test; unspecified columns are NULL."""
    full = []
    for i, r in enumerate(rows):
        base = {"game_id": "g", "play_id": i, "season": 2023, "week": 1, "posteam": "NYG",
                "defteam": "DAL", "epa": 0.1, "down": 1, "pass": 1, "rush": 0}
        base.update(r)
        full.append(tuple(_typed(base.get(f.name), f) for f in PBP_SCHEMA.fields))
    return spark.createDataFrame(full, PBP_SCHEMA)


def _typed(value, field):
    from pyspark.sql.types import DoubleType
    return float(value) if value is not None and isinstance(field.dataType, DoubleType) else value


def shares_of(spark, key, rows):
    m = BY_KEY[key]
    out = family_shares(pbp_plays(pbp_rows(spark, rows)), [m]).collect()
    return {r.category: (r.plays, r.rate) for r in out}


def test_air_yards_bins_and_gaps(spark):
    values = [-2, 0, 1, 5, 5.5, 6, 20, 21, None]
    got = shares_of(spark, "metric_air_yards", [{"air_yards": v} for v in values])
    assert {k: r for k, (_, r) in got.items()} == {
        "Behind LOS": 0.25, "1-5": 0.25, None: 0.125, "6-10": 0.125, "16-20": 0.125, "21+": 0.125}


@pytest.mark.parametrize("key,column,values,expected", [
    ("metric_win_probability", "wp", [0.2, 0.6, 0.8, None],
     ["20%-40%", "60%-80%", "More than 80%", None]),
    ("metric_distance_to_sticks", "ydstogo", [6, 7, 10], ["4-6 yards to go", "6-9 yards to go", "10 yards to go"]),
    ("metric_yards_to_go", "ydstogo", [3, 4, 7, 8, 10, 11], ["1-3 yards", "4-7 yards", "4-7 yards",
                                                           "8-10 yards", "8-10 yards", "11+ yards"]),
    ("metric_yards_gained", "yards_gained", [-1, 0, 3, 4, 19, 20],
     ["Loss of yards ", "No Gain ", "1-3 yards ", "4-8 yards ", "13-19 yards ", "20+ yards "]),
])
def test_pbp_bin_edges(spark, key, column, values, expected):
    for value, label in zip(values, expected):
        got = shares_of(spark, key, [{column: value}])
        assert list(got) == [label], (value, got)


def test_pass_rush_filter_and_defaults(spark):
    rows = [{"pass": 1, "rush": 0}, {"pass": 0, "rush": 1}, {"pass": 1, "rush": 1},
            {"pass": 0, "rush": 0}, {"pass": None, "rush": 1}]
    got = shares_of(spark, "metric_downs", rows)
    assert got == {"1st": (2, 1.0)}
    # A missing no_huddle stays a NULL category; a missing run location is Middle.
    got = shares_of(spark, "metric_no_huddle", [{"no_huddle": None}, {"no_huddle": 1}])
    assert got == {None: (1, 0.5), "Yes": (1, 0.5)}
    got = shares_of(spark, "metric_run_gap", [{"pass": 0, "rush": 1, "run_location": None}])
    assert got == {"Middle": (1, 1.0)}


def test_dropback_first_rule_wins(spark):
    got = shares_of(spark, "metric_dropback_result", [{"sack": 1, "interception": 1}])
    assert got == {"Sack": (1, 1.0)}


def feed(spark, charts, plays=None, games=None):
    # Charted snaps, feed plays and games made up for the test.
    def frame(rows, schema, defaults):
        full = [tuple(_typed({**defaults, **r}.get(f.name), f) for f in schema.fields) for r in rows]
        return spark.createDataFrame(full, schema)
    c = frame(charts, CHARTS_SCHEMA, {"gid": 1, "pid": 1, "off": "NYG", "def": "DAL", "type": "PASS"})
    p = frame(plays or [{"gid": 1, "pid": 1}], PLAYS_SCHEMA, {})
    g = frame(games or [{"gid": 1, "seas": 2023, "week": 1}], GAMES_SCHEMA, {})
    return feed_plays(c, p, g)


def feed_shares(spark, key, charts, **kw):
    out = family_shares(feed(spark, charts, **kw), [BY_KEY[key]]).collect()
    return {(r.team, r.opp, r.category): (r.plays, r.rate) for r in out}


def test_time_bins(spark):
    ttp = [0.9, 1, 1.5, 2, 3, 4, 4.1, float("nan"), None]
    expected = ["Less than 1s", "1s-1.5s", "1s-1.5s", "1.6s-2s", "2.1s-3s", "3.1s-4s", "Longer than 4s"]
    got = feed_shares(spark, "metric_time_to_pass", [{"pid": i, "ttp": v} for i, v in enumerate(ttp)],
                      plays=[{"gid": 1, "pid": i} for i in range(len(ttp))])
    assert sum(p for p, _ in got.values()) == 7
    assert {k[2] for k in got} == set(expected)
    ttpr = [1.4, 1.5, 2, 2.5, 3]
    got = feed_shares(spark, "metric_time_to_pressure", [{"pid": i, "ttpr": v} for i, v in enumerate(ttpr)],
                      plays=[{"gid": 1, "pid": i} for i in range(len(ttpr))])
    assert {k[2]: p for k, (p, _) in got.items()} == {"Less than 1.5s": 1, "1.5s-2.0s": 2,
                                                      "2.1s-2.5s": 1, "2.5s-3s": 1}


def test_shell_coverage_divides_by_offence(spark):
    charts = [{"pid": i, "off": "AAA", "def": "BBB", "shell": "1"} for i in range(3)] + \
             [{"pid": 9, "off": "AAA", "def": "CCC", "shell": "1"}]
    got = feed_shares(spark, "metric_shell_coverages", charts,
                      plays=[{"gid": 1, "pid": i} for i in (0, 1, 2, 9)])
    assert got == {("BBB", "AAA", "Cover 1"): (3, 0.75), ("CCC", "AAA", "Cover 1"): (1, 0.25)}


def test_feed_fan_out_and_null_keys(spark):
    # 2 charts and 3 plays share a key; 1 chart has no play; 1 chart and 2 plays share a NULL pid.
    charts = [{"pid": 10, "qbp": 1}, {"pid": 10, "qbp": 1}, {"pid": 11}, {"pid": None}]
    plays = [{"gid": 1, "pid": 10}] * 3 + [{"gid": 1, "pid": None}] * 2
    got = feed_shares(spark, "metric_pressure_allowed", charts, plays=plays)
    assert got == {("NYG", "DAL", "Yes"): (6, 6 / 9), ("NYG", "DAL", "No"): (3, 3 / 9)}


def test_team_codes_recoded_and_missing_game(spark):
    charts = [{"off": "CLV", "def": "BLT"}, {"gid": 2, "off": "HST", "def": "ARZ"}, {"off": None}]
    got = family_shares(feed(spark, charts, plays=[{"gid": 1, "pid": 1}, {"gid": 2, "pid": 1}]),
                        [BY_KEY["metric_play_action"]]).collect()
    assert sorted((r.seas, r.team, r.opp) for r in got if r.seas) == [(2023, "CLE", "BAL")]
    assert [(r.seas, r.week, r.team) for r in got if r.seas is None] == [(None, None, "HOU")]
