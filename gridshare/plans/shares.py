"""Metric share jobs and the stored share tables.

Two input families feed the catalogue:

* play-by-play rows with ``epa`` and ``down`` present (every row counts,
  repeated deliveries and corrections included);
* charted snaps with league team codes, left-joined to feed plays on
  (gid, pid) and feed games on gid, NULL keys matching.  A snap counts once
  per matching play × game pair.  Instead of materialising that fan-out the
  job joins each snap to the *multiplicity* of its keys and carries the
  product as a weight: the counts are identical and a repeated key never
  multiplies rows across the shuffle.

``share_tables`` classifies each family under all its metrics in a single
scan (an array of per-metric entries, exploded and aggregated together), so a
full build reads each input once instead of once per metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.functions.teams import league_code
from gridshare.operators.joins import key_multiplicity, null_safe_left_join
from gridshare.operators.shares import category_share
from gridshare.plans.catalogue import FEED, METRICS, PBP, STORED, Metric, metric
from gridshare.sources.published import PublishedTable
from gridshare.sources.tables import Tables

SHARE_COLUMNS = ["seas", "team", "opp", "week", "category", "plays", "rate", "metric_type"]
SHARE_SCHEMA = ("seas int, team string, opp string, week int, category string, plays bigint, "
                "rate double, metric_type string")
SHARE_KEYS = ["seas", "team", "opp", "week", "category"]
WEIGHT = "weight"

PBP_ATTRIBUTES = ["game_id", "home_team", "away_team", "qtr", "down", "ydstogo",
                  "yardline_100", "epa", "wp", "pass", "rush", "air_yards", "yards_gained",
                  "run_location", "run_gap", "sack", "interception", "complete_pass",
                  "incomplete_pass", "qb_scramble", "no_huddle", "shotgun"]
FEED_ATTRIBUTES = ["type", "concept", "shell", "rte", "ttp", "ttpr", "pap", "qbp", "pru",
                   "box", "qb_pos"]


def pbp_plays(pbp: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Play-by-play rows eligible for any metric, in the family's column names, with ``extra`` columns."""
    return (pbp.where(F.col("epa").isNotNull() & F.col("down").isNotNull())
            .select(F.col("season").alias("seas"), "week",
                    F.col("posteam").alias("off"), F.col("defteam").alias("def"),
                    *[F.col(f"`{n}`") for n in [*PBP_ATTRIBUTES, *extra]]))


def recode_charts(charts: DataFrame) -> DataFrame:
    """Charts with ``off``/``def`` in league team codes (other values unchanged)."""
    return (charts.withColumn("off", league_code(F.col("off")))
            .withColumn("def", league_code(F.col("def"))))


def feed_plays(charts: DataFrame, plays: DataFrame, games: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Charted snaps with both teams present, weighted by their feed join fan-out.

    ``weight`` = (matching feed plays, or 1) × (matching game listings, or 1);
    ``seas`` and ``week`` come from the game listing, NULL when it is missing.
    ``per`` names columns that all three tables have and that keep rows apart,
    such as the season that a feed was asked for.
    """
    snaps = (recode_charts(charts)
             .where(F.col("off").isNotNull() & F.col("def").isNotNull())
             .select(*per, "gid", "pid", "off", "def", *FEED_ATTRIBUTES))
    play_keys = key_multiplicity(plays, [*per, "gid", "pid"], "_plays")
    game_keys = key_multiplicity(games, [*per, "gid", "seas", "week"], "_games")
    joined = null_safe_left_join(null_safe_left_join(snaps, play_keys, [*per, "gid", "pid"]),
                                 game_keys, [*per, "gid"])
    weight = F.coalesce(F.col("_plays"), F.lit(1)) * F.coalesce(F.col("_games"), F.lit(1))
    return joined.select(*per, "seas", "week", "gid", "pid", "off", "def", *FEED_ATTRIBUTES,
                         weight.cast("long").alias(WEIGHT))


def family_input(t: Tables, source: str) -> DataFrame:
    if source == PBP:
        return pbp_plays(t.pbp)
    return feed_plays(t.charts, t.plays, t.games)


def _weight(source: str) -> str | None:
    return WEIGHT if source == FEED else None


def eligible_rows(base: DataFrame, metrics: Sequence[Metric], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (eligible play, metric): metric_type, seas, week, team, opp,
    side (the denominator team), category, plus ``extra`` columns and the weight.

    With several metrics the plays are read once: each play carries an array of
    per-metric entries that is exploded and filtered on eligibility in the same
    stage, ahead of the partial aggregation.
    """
    sources = {m.source for m in metrics}
    if len(sources) != 1:
        raise ValueError("metrics of one source family expected")
    weight = [WEIGHT] if _weight(sources.pop()) else []
    carry = ["seas", "week", *extra, *weight]

    def fields(m: Metric):
        return [F.lit(m.name).alias("metric_type"), F.col(m.team).alias("team"),
                F.col(m.opp).alias("opp"), F.col(m.denominator).alias("side"),
                m.category().alias("category")]

    if len(metrics) == 1:
        m = metrics[0]
        return base.where(m.eligible()).select(*carry, *fields(m))
    # One struct per metric with its eligibility flag; inline + filter are both
    # code-generated (unlike a higher-order filter over the array).
    entries = F.array(*[F.struct(F.coalesce(m.eligible(), F.lit(False)).alias("_eligible"),
                                 *fields(m)) for m in metrics])
    return (base.select(*carry, F.inline(entries)).where(F.col("_eligible"))
            .drop("_eligible"))


def family_shares(base: DataFrame, metrics: Sequence[Metric], per: Sequence[str] = ()) -> DataFrame:
    """Share rows of ``metrics`` (one source family) over ``base``, for each value of ``per`` alone."""
    rows = eligible_rows(base, metrics, per)
    weight = _weight(metrics[0].source)
    shares = category_share(rows, [*per, "metric_type", *SHARE_KEYS, "side"],
                            [*per, "metric_type", "seas", "week", "side"], weight=weight)
    return shares.select(*per, *SHARE_COLUMNS)


def metric_shares(t: Tables, m: Metric | str) -> DataFrame:
    """The weekly share table of one metric."""
    m = metric(m) if isinstance(m, str) else m
    return family_shares(family_input(t, m.source), [m])


def share_tables(t: Tables, metrics: Sequence[Metric] = STORED) -> DataFrame:
    """Share rows of several metrics, each family classified in one scan."""
    parts = []
    for source in (FEED, PBP):
        chosen = [m for m in metrics if m.source == source]
        if chosen:
            parts.append(family_shares(family_input(t, source), chosen))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def eligible_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Eligible plays of every weekly denominator group, for all 21 metrics."""
    t = Tables(spark, root)
    parts = []
    for source in (FEED, PBP):
        chosen = [m for m in METRICS if m.source == source]
        rows = eligible_rows(family_input(t, source), chosen)
        count = F.sum(WEIGHT) if source == FEED else F.count(F.lit(1))
        parts.append(rows.groupBy("metric_type", "seas", "week", F.col("side").alias("side_team"))
                     .agg(count.cast("long").alias("snaps")))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- storage

def stored_shares(spark: SparkSession, path: str) -> PublishedTable:
    """The share tables stored at ``path``: folders by season, then by metric."""
    return PublishedTable(spark, path, SHARE_SCHEMA, ["seas"], ["metric_type"])


def store_share_tables(shares: DataFrame, path: str, seasons: Sequence[int] | None = None) -> None:
    """Store share rows, to take the place of all seasons or of the listed ones.

    A listed season is replaced as a whole, so a metric that became empty in it
    loses its old rows; other seasons stay untouched.  All changes show at
    once, after the last file is written: a failure leaves the stored tables
    as they were.
    """
    table = stored_shares(shares.sparkSession, path)
    if seasons is None:
        table.publish(shares, replaced=None)
    else:
        table.publish(shares.where(F.col("seas").isin(*seasons)), [table.part(season) for season in seasons])


def read_share_tables(spark: SparkSession, path: str, metric_type: str | None = None) -> DataFrame:
    """The stored share tables (the combined table), or one metric's table.

    Filtering on ``metric_type`` prunes to that metric's partition folders.
    """
    df = stored_shares(spark, path).read()
    if metric_type is not None:
        df = df.where(F.col("metric_type") == metric_type)
    return df


# ------------------------------------------------------------------- jobs

def build_share_tables(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share tables of the 20 stored metrics for every team and season."""
    return share_tables(Tables(spark, root), STORED)

