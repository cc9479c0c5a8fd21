"""Field changes between fetch runs and personnel of the offences, on made-up responses."""

import json

from pyspark.sql import functions as F
from gridshare.plans.participation import personnel_groupings_of

PAGE = "run_id long, feed string, season int, start long, count int, status int, body string, s int"


def landed(spark, pages):
    rows = [(run, feed, season, start, 1000, 200, body if isinstance(body, str) else json.dumps(body), i)
            for i, (run, feed, season, start, body) in enumerate(pages)]
    return spark.createDataFrame(rows, PAGE).withColumn("fetched_at", F.timestamp_seconds("s").cast("timestamp_ntz"))


def test_personnel_counts_backs_and_ends(spark):
    players = [{"id": 1, "pos": "RB"}, {"id": 2, "pos": "TE"}, {"id": 3, "pos": "TE"}, {"id": 4, "pos": "QB"}, {"id": 5, "pos": None},
               {"id": 1, "pos": "TE"}, {"id": 6, "pos": "rb"}]
    snaps = [{"gid": 1, "team": "KC", "offense": [1, 2, 3, 4]}, {"gid": 1, "team": "KC", "offense": ["3", 2, 1, 1, None]},
             {"gid": 1, "team": "KC", "offense": [1, 5, 6]}, {"gid": 1, "team": "KC", "offense": [1, 77, 88]},
             {"gid": 1, "team": "KC", "offense": []}, {"gid": 1, "team": "KC", "defense": [1]}, {"gid": 1, "offense": [4]}]
    pages = landed(spark, [(1, "participation", 2024, 0, snaps), (1, "participation", 2024, 1000, []), (2, "players", None, 0, players)])
    assert {tuple(r) for r in personnel_groupings_of(pages).collect()} == {
        (2024, "KC", "12", 2, 0.5, 0), (2024, "KC", "10", 2, 0.5, 2), (2024, None, "00", 1, 1.0, 0)}
