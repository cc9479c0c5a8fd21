"""Declared schemas and readers for the league tables.

Each table is read from ``<root>/<name>.parquet`` (a file or a folder of
Parquet parts) and projected onto its declared schema, so downstream code never
depends on inference and Catalyst prunes every column a job does not use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PBP_SCHEMA = _schema(
    ("game_id", S), ("play_id", L), ("season", I), ("week", I), ("season_type", S),
    ("home_team", S), ("away_team", S), ("posteam", S), ("defteam", S), ("qtr", I),
    ("down", I), ("ydstogo", I), ("yardline_100", I), ("play_type", S), ("desc", S),
    ("epa", D), ("wp", D), ("pass", I), ("rush", I), ("air_yards", D),
    ("yards_gained", I), ("run_location", S), ("run_gap", S), ("sack", I),
    ("interception", I), ("complete_pass", I), ("incomplete_pass", I),
    ("qb_scramble", I), ("no_huddle", I), ("shotgun", I), ("updated_at", TS),
)

CHARTS_SCHEMA = _schema(
    ("gid", L), ("pid", L), ("off", S), ("def", S), ("type", S), ("concept", S),
    ("shell", S), ("rte", S), ("ttp", D), ("ttpr", D), ("pap", I), ("qbp", I),
    ("pru", I), ("box", I), ("qb_pos", S), ("charted_at", TS),
)

PLAYS_SCHEMA = _schema(
    ("gid", L), ("pid", L), ("off", S), ("def", S), ("type", S), ("qtr", I),
    ("clock", S), ("down", I), ("dist", I), ("los", I), ("hash", S),
)

GAMES_SCHEMA = _schema(
    ("gid", L), ("seas", I), ("week", I), ("home", S), ("away", S), ("kickoff", TS),
)

GAME_LINKS_SCHEMA = _schema(("gid", L), ("game_id", S))

SCHEDULE_SCHEMA = _schema(
    ("game_id", S), ("season", I), ("game_type", S), ("week", I), ("gameday", T.DateType()),
    ("gametime", S), ("away_team", S), ("away_score", I), ("home_team", S),
    ("home_score", I), ("location", S),
)

TEAMS_SCHEMA = _schema(
    ("team_abbr", S), ("team_name", S), ("team_conf", S), ("team_division", S),
    ("team_color", S), ("team_color2", S), ("team_color3", S), ("team_logo_espn", S),
)

FEED_PAGES_SCHEMA = _schema(
    ("run_id", L), ("feed", S), ("season", I), ("start", L), ("count", I),
    ("status", I), ("fetched_at", TS), ("body", S),
)

SCHEMAS = {
    "pbp": PBP_SCHEMA,
    "charts": CHARTS_SCHEMA,
    "plays": PLAYS_SCHEMA,
    "games": GAMES_SCHEMA,
    "game_links": GAME_LINKS_SCHEMA,
    "schedule": SCHEDULE_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "feed_pages": FEED_PAGES_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, add missing ones as NULL."""
    present = set(df.columns)
    return df.select([
        (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` in its declared schema.

    Declaring the schema skips footer inference; only declared columns are
    read, and Catalyst prunes the ones a job does not use.
    """
    path = os.path.join(root, f"{name}.parquet")
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
