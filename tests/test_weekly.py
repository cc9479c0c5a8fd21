"""The weekly run and the feed commands."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridshare.__main__ import main
from gridshare.plans import weekly
from gridshare.plans.audits import normalize_charts_of
from gridshare.plans.corrections import current_plays
from gridshare.plans.shares import read_share_tables
from gridshare.sources.feed_sessions import as_feed_pages, landed_responses
from gridshare.sources.tables import Tables


def test_charts_are_shuffled_once(spark, data_dir):
    tables = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = weekly.latest_charts(normalize_charts_of(tables.charts, tables.teams))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(gid") == 1 and "Window" in plan


def test_second_run_changes_nothing_and_a_failed_check_publishes_nothing(spark, data_dir, scratch, monkeypatch):
    root, store = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="week-", dir=scratch)

    def tables():
        return [table.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in table.columns}).toPandas()
                .sort_values(table.columns).values.tolist() for table in (
            read_share_tables(spark, f"{store}/shares"), current_plays(spark, f"{store}/plays").read().drop("desc"),
            weekly.quarantine(spark, store).read())]

    main(["week", root, store])
    first = tables()
    main(["week", root, store])
    assert tables() == first
    # A check that fails, whatever the shares.
    monkeypatch.setattr(weekly, "share_table_checks_of", lambda shares, _: shares.withColumn("ok", F.lit(False)))
    with pytest.raises(ValueError, match="checks failed"):
        weekly.run_week(spark, root, store)
    assert tables() == first


def test_feeds_are_fetched_and_built_from_the_command_line(spark, scratch):
    out = tempfile.mkdtemp(prefix="fetched-", dir=scratch)
    for feed, page in (("charts", [{"gid": 1, "pid": 2, "off": "KC", "def": "LV", "type": "PASS", "pap": 1}]), ("plays", [])):
        folder = os.path.join(out, "recorded", feed, "2024")
        os.makedirs(folder)
        for start, body in ((0, page), (1000, [])):
            with open(os.path.join(folder, f"{start}.json"), "w") as file:
                json.dump(body, file)
    main(["fetch", f"{out}/landed", "--season", "2024", "--feeds", "charts", "plays", "--options", f"path={out}/recorded"])
    as_feed_pages(landed_responses(spark, f"{out}/landed").read()).write.parquet(f"{out}/feed_pages.parquet")
    main(["feeds", out, f"{out}/built"])
    from gridshare.plans.feed_build import stored_feed_shares
    built = {r.metric_type: (r.season, r.team, r.plays) for r in stored_feed_shares(spark, f"{out}/built").read().collect()}
    assert built["Play Action"] == (2024, "KC", 1)
