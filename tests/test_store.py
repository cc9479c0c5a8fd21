"""Stored share tables: layout, per-metric reads and season rebuilds."""

import os
import tempfile

from pyspark.sql import functions as F

from gridshare.plans import audits, reports
from gridshare.plans.shares import (SHARE_COLUMNS, build_share_tables, read_share_tables,
                                    store_share_tables)
from gridshare.sources.tables import Tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_store_and_rebuild_seasons(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="store-", dir=scratch), "shares")
    built = build_share_tables(spark, root)
    store_share_tables(built, path)
    stored = read_share_tables(spark, path)
    assert stored.columns == SHARE_COLUMNS
    assert same(stored, built.select(*SHARE_COLUMNS))
    air = read_share_tables(spark, path, "Air Yards")
    assert same(air, built.where(F.col("metric_type") == "Air Yards"))
    plan = air._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "metric_type" in plan

    seasons = sorted(r.seas for r in built.select("seas").where("seas IS NOT NULL").distinct().collect())
    rebuilt_season, other = seasons[-1], seasons[0]
    # Rebuild one season from inputs in which one metric has no rows for it.
    changed = built.where(~((F.col("seas") == rebuilt_season) & (F.col("metric_type") == "Downs")))
    store_share_tables(changed, path, seasons=[rebuilt_season])
    after = read_share_tables(spark, path)
    assert after.where((F.col("seas") == rebuilt_season) & (F.col("metric_type") == "Downs")).count() == 0
    assert same(after.where(F.col("seas") == other), built.where(F.col("seas") == other))
    assert same(after.where(F.col("seas") == rebuilt_season), changed.where(F.col("seas") == rebuilt_season))


def test_quarantine_unknown_teams(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    normalized = audits.normalize_charts(spark, root)
    path = os.path.join(tempfile.mkdtemp(prefix="quarantine-", dir=scratch), "bad")
    valid = audits.quarantine_charts(normalized, path)
    bad = spark.read.parquet(path)
    assert bad.count() + valid.count() == spark.read.parquet(os.path.join(root, "charts.parquet")).count()
    assert bad.where("valid").count() == 0 and valid.where("NOT valid").count() == 0


def test_run_build_checks_then_stores(spark, data_dir, scratch):
    from gridshare.plans.build import run_build
    root = os.path.join(data_dir, "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="build-", dir=scratch), "shares")
    checks = run_build(spark, root, path)
    assert checks.where("NOT ok").count() == 0
    assert same(read_share_tables(spark, path), build_share_tables(spark, root).select(*SHARE_COLUMNS))


def test_reports_from_stored_shares(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="reports-", dir=scratch), "shares")
    store_share_tables(build_share_tables(spark, root), path)
    tables = Tables(spark, root)
    rows = reports.stored_report_rows(spark, path, "Downs", 1, 9)
    assert same(reports.with_team_report(rows, tables.teams, reports.results_of(tables.schedule)),
                reports.team_report(spark, root, "Downs", 1, 9))
    assert same(reports.ordered_categories(rows, "Downs"), reports.category_order(spark, root, "Downs", 1, 9))
    assert same(reports.chart_summary_of(rows, tables.teams), reports.chart_summary(spark, root, "Downs", 1, 9))

    some = rows.where("team IS NOT NULL AND seas IS NOT NULL").first()
    one = reports.stored_report_rows(spark, path, "Downs", 1, 9, some.team, some.seas)
    assert same(reports.chart_series_of(one, tables.teams, "Downs", 1, 9),
                reports.chart_series(spark, root, "Downs", 1, 9).where(
                    (F.col("team") == some.team) & (F.col("seas") == some.seas)))
    read = {name.split("/build=")[1].split("/", 1)[1].rsplit("/", 1)[0] for name in one.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert read == {f"seas={some.seas}/metric_type=Downs"}
    filters = one._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1].split("]")[0]
    assert "metric_type" in filters and "seas" in filters
