"""Plan checks: pruned scans, pushed filters, partial aggregation, no Python
evaluation and no single-partition exchanges in the share jobs."""

import os

import pytest

from gridshare.plans import analytics, metrics, reports, shares


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_metric_scan_is_pruned_and_filtered(spark, root):
    plan = plan_of(metrics.metric_air_yards(spark, root))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "IsNotNull(epa)" in scan and "IsNotNull(down)" in scan
    assert "desc" not in scan.split("ReadSchema")[1] and "game_id" not in scan.split("ReadSchema")[1]


@pytest.mark.parametrize("job", [shares.build_share_tables, reports.team_report,
                                 reports.chart_series, analytics.team_vs_league,
                                 analytics.rolling_shares])
def test_share_jobs_stay_on_the_jvm_and_partitioned(spark, root, job):
    plan = plan_of(job(spark, root))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Counting is split into partial and final aggregation around the shuffle.
    assert "partial_count" in plan or "partial_sum" in plan


def test_feed_metrics_do_not_join_raw_plays(spark, root):
    df = shares.build_share_tables(spark, root)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # The plays side of the join is the per-key multiplicity (an aggregate), not raw rows.
    join_lines = [line for line in optimized.splitlines() if "Join LeftOuter" in line]
    assert len(join_lines) == 2
    assert "count(1) AS _plays" in optimized and "count(1) AS _games" in optimized
