"""Chart data of all selectable metrics, published from the stored share tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.plans.catalogue import BY_NAME, metric
from gridshare.plans.reports import DEFAULT_WEEKS, REPORT_KEYS, chart_summary_of, report_rows, stacked_segments
from gridshare.plans.shares import read_share_tables, share_tables, store_share_tables
from gridshare.session import job_dir
from gridshare.sources.published import PublishedTable
from gridshare.sources.tables import Tables

#: The metrics a reader can choose from, by the group of the menu they stand in.
MENU = {
    "Passing Offense": ["Air Yards", "Targeted Routes", "Time to Pass", "Play Action", "Pressure Allowed"],
    "Rushing Offense": ["Run Concepts", "Run Gap"],
    "General Offense": ["Downs", "QB Position", "Win Probability", "Yards Gained", "Yards to Go"],
    "Defense": ["Shell Coverages", "Time to Pressure", "Pass Rushers", "Men in Box"],
}
SELECTABLE = [name for names in MENU.values() for name in names]

REPORT_SCHEMA = ("menu_group string, metric_type string, seas int, team string, opp string, week int, category string, "
                 "plays bigint, rate double, category_rank int, y_min double, y_max double, y_mid double, rate2 string, "
                 "label_size double, opp_color string, title string, subtitle string")


def report_tables(shares: DataFrame, teams: DataFrame, lo: int = DEFAULT_WEEKS[0], hi: int = DEFAULT_WEEKS[1]) -> DataFrame:
    """Chart rows with menu group and titles for every selectable metric, team and season of ``shares``.

    All metrics go through one plan.  Every value depends on its own report
    alone, so filtered shares give exactly the filtered reports.
    """
    rows = report_rows(shares.where(F.col("metric_type").isin(SELECTABLE)), lo, hi)
    series = stacked_segments(rows, teams, [BY_NAME[name] for name in SELECTABLE], lo, hi)
    titles = chart_summary_of(rows, teams).select(*[F.col(name).alias(f"_{name}") for name in REPORT_KEYS], "title", "subtitle")
    same_report = ((F.col("metric_type") == F.col("_metric_type")) & (F.col("team") == F.col("_team"))
                   & F.col("seas").eqNullSafe(F.col("_seas")))
    group = F.coalesce(*[F.when(F.col("metric_type").isin(names), name) for name, names in MENU.items()])
    columns = [field.split()[0] for field in REPORT_SCHEMA.split(", ")]
    return series.join(titles, same_report, "left").withColumn("menu_group", group).select(*columns)


def published_reports(spark: SparkSession, path: str) -> PublishedTable:
    """The published reports at ``path``: folders by metric, then by season, each loadable alone."""
    return PublishedTable(spark, path, REPORT_SCHEMA, ["metric_type"], ["seas"])


def publish_report_tables(spark: SparkSession, store: str, teams: DataFrame, path: str,
                          metrics: Sequence[str] | None = None) -> None:
    """Publish the reports of all selectable metrics, or of ``metrics`` alone, from the share tables at ``store``.

    Only the folders of the metrics asked for are read.
    """
    table = published_reports(spark, path)
    shares = read_share_tables(spark, store)
    if metrics is None:
        table.publish(report_tables(shares, teams), replaced=None)
    else:
        names = [metric(name).name for name in metrics]
        table.publish(report_tables(shares.where(F.col("metric_type").isin(names)), teams), [table.part(name) for name in names])


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store the share tables, and publish the chart data of all selectable metrics from them."""
    tables = Tables(spark, root)
    folder = job_dir(spark, "reports", uuid.uuid4().hex)
    store_share_tables(share_tables(tables, [BY_NAME[name] for name in SELECTABLE]), f"{folder}/shares")
    publish_report_tables(spark, f"{folder}/shares", tables.teams, f"{folder}/reports")
    return published_reports(spark, f"{folder}/reports").read()
