"""Audits, the charted feed join and the corrections merge."""

import os

import pytest
from pyspark.sql import functions as F

from gridshare.plans import audits, corrections
from tests.support import assert_same_rows, oracle

JOBS = [(audits, "normalize_charts"), (audits, "charted_feed"), (audits, "feed_join_audit"),
        (audits, "team_code_audit"), (audits, "charts_pbp_reconciliation"),
        (corrections, "upsert_pbp_corrections")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_audit_matches_oracle(spark, data_dir, module, name, folder):
    root = os.path.join(data_dir, folder)
    actual = getattr(module, name)(spark, root).toPandas()
    assert_same_rows(actual, oracle(root, name))


def test_charted_feed_counts_every_match(spark):
    # Made-up keys: 2 charts and 3 plays share a key; 1 chart has no play;
    # 1 chart and 2 plays share a gid with a NULL pid.
    charts = spark.createDataFrame(
        [(1, 10, "CLV", "NYG"), (1, 10, "CLV", "NYG"), (1, 11, "BLT", "NYG"), (2, None, "KC", "BUF")],
        "gid bigint, pid bigint, off string, def string")
    for name in ["type", "concept", "shell", "rte", "qb_pos"]:
        charts = charts.withColumn(name, F.lit(None).cast("string"))
    for name in ["ttp", "ttpr"]:
        charts = charts.withColumn(name, F.lit(None).cast("double"))
    for name in ["pap", "qbp", "pru", "box"]:
        charts = charts.withColumn(name, F.lit(None).cast("int"))
    plays = spark.createDataFrame([(1, 10, "A", "B", "PASS")] * 3 + [(2, None, "C", "D", "RUSH")] * 2,
                                  "gid bigint, pid bigint, off string, def string, type string")
    games = spark.createDataFrame([(1, 2023, 1), (2, 2023, 2)], "gid bigint, seas int, week int")
    joined = audits.charted_feed_of(charts, plays, games)
    assert joined.count() == 6 + 1 + 2
    assert {r.off for r in joined.collect()} == {"CLE", "BAL", "KC"}


def test_merge_is_idempotent_and_keeps_newest(spark, data_dir, scratch):
    import tempfile
    root = os.path.join(data_dir, "sf0.001")
    target = tempfile.mkdtemp(prefix="merge-", dir=scratch)
    pbp = spark.read.parquet(os.path.join(root, "pbp.parquet"))
    older = pbp.where(F.col("updated_at") < F.lit("2024-01-01").cast("timestamp_ntz"))
    expected = corrections.latest_versions(pbp)
    cols = expected.columns
    corrections.merge_into(spark, target, pbp)
    first = corrections.current_plays(spark, target).read().select(cols)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    # Merging older versions again must change nothing.
    corrections.merge_into(spark, target, older)
    again = corrections.current_plays(spark, target).read().select(cols)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0
