"""Every catalogue metric against its row-level DuckDB formulation."""

import os

import pytest

from gridshare.plans import metrics
from gridshare.plans.catalogue import STORED
from gridshare.plans.shares import build_share_tables


def test_single_scan_build_equals_union_of_metrics(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    built = build_share_tables(spark, root)
    union = None
    for m in STORED:
        part = getattr(metrics, m.key)(spark, root)
        union = part if union is None else union.unionByName(part)
    assert built.exceptAll(union).count() == 0
    assert union.exceptAll(built).count() == 0
    assert built.select("metric_type").distinct().count() == 20
