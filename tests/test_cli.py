"""The command line drives the build and report jobs end to end."""

import os
import tempfile

from gridshare.__main__ import main
from gridshare.plans.shares import read_share_tables


def test_build_and_report_commands(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="cli-", dir=scratch)
    main(["build", root, os.path.join(out, "shares")])
    assert read_share_tables(spark, os.path.join(out, "shares")).count() > 0
    main(["report", root, os.path.join(out, "reports"), "--metric", "Run Gap", "--weeks", "1", "6"])
    series = spark.read.parquet(os.path.join(out, "reports", "chart_series"))
    assert series.where("metric_type <> 'Run Gap' OR week > 6").count() == 0
    main(["analytics", os.path.join(out, "shares"), os.path.join(out, "analytics")])
    from gridshare.plans import analytics
    stored_tvl = spark.read.parquet(os.path.join(out, "analytics", "team_vs_league"))
    direct = analytics.team_vs_league(spark, root)
    assert stored_tvl.select(*direct.columns).exceptAll(direct).count() == 0
    assert direct.exceptAll(stored_tvl.select(*direct.columns)).count() == 0
