"""One job per catalogue metric: the weekly share table of that metric.

Each job returns ``seas team opp week category plays rate metric_type``:
one row per (season, team, opponent, week, category) with eligible plays,
``rate`` being the row's plays over the eligible plays of its denominator
group.  NULL is an ordinary group value, and an eligible play whose category
no rule matches keeps a NULL category and stays in the denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridshare.plans.shares import metric_shares
from gridshare.sources.tables import Tables


def metric_run_concepts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of each offence's run plays by run concept."""
    return metric_shares(Tables(spark, root), "metric_run_concepts")


def metric_shell_coverages(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of coverage shells a defence showed, over the offence's charted plays."""
    return metric_shares(Tables(spark, root), "metric_shell_coverages")


def metric_air_yards(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of an offence's passes by air-yards bin."""
    return metric_shares(Tables(spark, root), "metric_air_yards")


def metric_targeted_routes(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of targeted route types per offence."""
    return metric_shares(Tables(spark, root), "metric_targeted_routes")


def metric_time_to_pass(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of an offence's plays by time-to-pass bin."""
    return metric_shares(Tables(spark, root), "metric_time_to_pass")


def metric_time_to_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of an offence's pressured plays by time-to-pressure bin."""
    return metric_shares(Tables(spark, root), "metric_time_to_pressure")


def metric_downs(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of an offence's runs and passes by down."""
    return metric_shares(Tables(spark, root), "metric_downs")


def metric_yards_to_go(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of an offence's runs and passes by yards to go."""
    return metric_shares(Tables(spark, root), "metric_yards_to_go")


def metric_run_gap(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of an offence's runs by direction and gap."""
    return metric_shares(Tables(spark, root), "metric_run_gap")


def metric_play_action(spark: SparkSession, root: str) -> DataFrame:
    """Weekly play-action share of an offence's pass plays."""
    return metric_shares(Tables(spark, root), "metric_play_action")


def metric_pressure_allowed(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of an offence's pass plays with quarterback pressure."""
    return metric_shares(Tables(spark, root), "metric_pressure_allowed")


def metric_pass_rushers(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of a defence's pass plays faced by number of pass rushers."""
    return metric_shares(Tables(spark, root), "metric_pass_rushers")


def metric_men_in_box(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of a defence's run and pass plays by men in the box."""
    return metric_shares(Tables(spark, root), "metric_men_in_box")


def metric_qb_position(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of an offence's run and pass plays by quarterback alignment."""
    return metric_shares(Tables(spark, root), "metric_qb_position")


def metric_win_probability(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of an offence's runs and passes by win-probability bin."""
    return metric_shares(Tables(spark, root), "metric_win_probability")


def metric_yards_gained(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of an offence's runs and passes by yards gained."""
    return metric_shares(Tables(spark, root), "metric_yards_gained")


def metric_field_position(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of an offence's runs and passes by field zone."""
    return metric_shares(Tables(spark, root), "metric_field_position")


def metric_run_vs_pass(spark: SparkSession, root: str) -> DataFrame:
    """Weekly split of an offence's plays between designed runs and dropbacks."""
    return metric_shares(Tables(spark, root), "metric_run_vs_pass")


def metric_dropback_result(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of an offence's dropbacks by outcome."""
    return metric_shares(Tables(spark, root), "metric_dropback_result")


def metric_no_huddle(spark: SparkSession, root: str) -> DataFrame:
    """Weekly no-huddle share of an offence's runs and passes."""
    return metric_shares(Tables(spark, root), "metric_no_huddle")


def metric_distance_to_sticks(spark: SparkSession, root: str) -> DataFrame:
    """Weekly share of an offence's runs and passes by distance to the first-down line; computed but not stored."""
    return metric_shares(Tables(spark, root), "metric_distance_to_sticks")
