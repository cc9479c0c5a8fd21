"""Label and annotation expressions of the share chart."""

from pyspark.sql import functions as F

from gridshare.functions.labels import (chart_title, label_size, metric_slug, result_color,
                                        score_text)
from gridshare.functions.teams import league_code


def test_label_size_scale_and_steps(spark):
    df = spark.createDataFrame([(5, 0.30), (17, 0.01), (10, 0.15), (15, 0.02)], "span int, rate double")
    got = [round(r[0], 9) for r in df.select(label_size(F.col("span"), F.col("rate"))).collect()]
    assert got == [5.0, 1.2, 3.2, 2.1]


def test_result_colour_and_score_text(spark):
    df = spark.createDataFrame([("W", 17, 24), ("L", None, 3), ("T", None, None), (None, 1, 1)],
                               "result string, home int, away int")
    rows = df.select(result_color(F.col("result")), score_text(F.col("home"), F.col("away"))).collect()
    assert [tuple(r) for r in rows] == [("#0072B2", "17-24"), ("#D55E00", "NA-3"),
                                        ("#D55E00", "NA-NA"), (None, "1-1")]


def test_slug_title_and_team_codes(spark):
    # Made-up team names and codes.
    df = spark.createDataFrame([("Air Yards", "New York", "CLV"), ("Run Gap", None, "nyg")],
                               "m string, name string, code string")
    rows = df.select(metric_slug(F.col("m")), chart_title(None, F.col("name"), F.col("m")),
                     chart_title("Mine", F.col("name"), F.col("m")), league_code(F.col("code"))).collect()
    assert [tuple(r) for r in rows] == [("Air_Yards", "New York Air Yards", "Mine", "CLE"),
                                        ("Run_Gap", None, "Mine", "nyg")]
