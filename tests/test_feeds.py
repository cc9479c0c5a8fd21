"""Feed ingestion against a brute-force reading of the landed responses."""

import json
import math
import os

import pandas as pd
import pytest

from gridshare.plans import feeds

PAGED = {"charts", "plays", "participation"}


def flatten(obj, prefix=""):
    out = {}
    for key, value in obj.items():
        name = prefix + key
        if isinstance(value, dict):
            out.update(flatten(value, name + "_"))
        elif isinstance(value, list):
            out[name] = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        elif isinstance(value, str):
            out[name] = value
        elif value is None:
            out[name] = None
        else:
            out[name] = json.dumps(value)
    return out


def parse(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def brute_runs(pages: pd.DataFrame):
    runs = {}
    for run_id, g in pages.groupby("run_id"):
        feed = g.feed.iloc[0]
        season = g.season.iloc[0]
        ok = g[g.status == 200].sort_values("fetched_at")
        accepted = {s: parse(r.body) for s, r in ok.groupby("start").tail(1).set_index("start").iterrows()}
        starts_requested = set(g.start)
        unanswered = starts_requested - set(accepted)
        if any(v is None for v in accepted.values()):
            state = "malformed"
        elif unanswered:
            state = "failed"
        else:
            if feed in PAGED:
                k, complete = 0, False
                while k * 1000 in accepted:
                    items = accepted[k * 1000]
                    if len(items) == 0:
                        complete = max(accepted) == k * 1000
                        break
                    k += 1
                state = "complete" if complete else "stopped"
            else:
                state = "complete" if 0 in accepted else "stopped"
        runs[run_id] = dict(feed=feed, season=season, accepted=accepted, state=state,
                            requests=len(g), failed=int((g.status != 200).sum()),
                            last=g.fetched_at.max())
    return runs


@pytest.fixture(params=["sf0.01", "sf0.1", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_run_audit(spark, root):
    pages = pd.read_parquet(os.path.join(root, "feed_pages.parquet"))
    runs = brute_runs(pages)
    got = feeds.feed_run_audit(spark, root).toPandas().set_index("run_id")
    assert set(got.index) == set(runs)
    for run_id, r in runs.items():
        row = got.loc[run_id]
        assert row.state == r["state"], (run_id, row.state, r["state"])
        assert row.requests == r["requests"] and row.failed_requests == r["failed"]
        assert row.accepted_pages == len(r["accepted"])
        assert row.objects == sum(len(v) for v in r["accepted"].values() if v is not None)


def test_ingest_pages_and_documents(spark, root):
    pages = pd.read_parquet(os.path.join(root, "feed_pages.parquet"))
    runs = brute_runs(pages)
    expected, documents = {}, {}
    for run_id, r in runs.items():
        if r["feed"] in PAGED and r["state"] == "complete":
            for start, items in r["accepted"].items():
                for pos, obj in enumerate(items):
                    expected[(run_id, start, pos)] = flatten(obj)
        if r["feed"] not in PAGED and r["accepted"].get(0) is not None:
            for pos, obj in enumerate(r["accepted"][0]):
                documents[(run_id, pos)] = flatten(obj)
    got = {(row.run_id, row.start, row.position): dict(row.fields)
           for row in feeds.ingest_feed_pages(spark, root).collect()}
    assert got == expected
    got_docs = {(row.run_id, row.position): dict(row.fields)
                for row in feeds.ingest_json_documents(spark, root).collect()}
    assert got_docs == documents


def test_resume_offsets(spark, root):
    pages = pd.read_parquet(os.path.join(root, "feed_pages.parquet"))
    runs = brute_runs(pages)
    got = feeds.next_page_offsets(spark, root).toPandas().set_index("run_id")
    unfinished = {k: r for k, r in runs.items() if r["feed"] in PAGED and r["state"] != "complete"}
    assert set(got.index) == set(unfinished)
    for run_id, r in unfinished.items():
        k = 0
        while r["accepted"].get(k * 1000) is not None:
            k += 1
        assert got.loc[run_id].next_start == k * 1000
        done = sum(1 for s, v in r["accepted"].items() if v and s < k * 1000)
        assert got.loc[run_id].pages_done == done


def test_land_charts_types_values(spark, root):
    landed = feeds.land_charts_feed(spark, root).toPandas()
    assert list(landed.columns)[:4] == ["season", "run_id", "start", "position"]
    assert landed.groupby("season").run_id.nunique().max() <= 1 if len(landed) else True
    for v in landed.ttp.dropna():
        assert not math.isnan(v)


def test_text_snapshot_round_trip(spark, scratch):
    import tempfile
    # Made-up rows: a label with a trailing space, an empty string and a NULL.
    rows = [(2023, "6 ", "x"), (2023, "", "y"), (2024, None, " z ")]
    df = spark.createDataFrame(rows, "season int, shell string, qb_pos string")
    path = tempfile.mkdtemp(prefix="snap-", dir=scratch)
    feeds.write_text_snapshot(df, path, ["season"])
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("shell", T.StringType()), T.StructField("qb_pos", T.StringType()),
                           T.StructField("season", T.IntegerType())])
    back = feeds.read_text_snapshot(spark, path, schema).collect()
    assert sorted(((r.season, r.shell, r.qb_pos) for r in back), key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("name", ["feed_run_audit", "next_page_offsets"])
def test_run_jobs_match_sql(spark, root, name):
    from tests.support import assert_same_rows, oracle
    actual = getattr(feeds, name)(spark, root).toPandas()
    assert_same_rows(actual, oracle(root, name))


def test_reporting_of_unusable_runs(spark, root):
    pages = spark.read.parquet(os.path.join(root, "feed_pages.parquet"))
    runs = brute_runs(pd.read_parquet(os.path.join(root, "feed_pages.parquet")))
    quarantined = {r.run_id: r.reason for r in feeds.quarantined_runs(pages).collect()}
    assert quarantined == {k: r["state"] for k, r in runs.items()
                           if r["feed"] in PAGED and r["state"] != "complete"}
    unusable = {r.run_id for r in feeds.unusable_documents(pages).collect()}
    assert unusable == {k for k, r in runs.items()
                        if r["feed"] not in PAGED and r["accepted"].get(0) is None}


def test_typed_objects_and_document_snapshots(spark, data_dir, scratch):
    import tempfile
    from pyspark.sql import functions as F
    root = os.path.join(data_dir, "sf0.01")
    pages = spark.read.parquet(os.path.join(root, "feed_pages.parquet"))
    plays = feeds.typed_objects(feeds.complete_objects(pages).where(F.col("feed") == "plays"), "plays")
    assert plays.where(F.col("gid").isNull()).count() == 0
    assert dict(plays.dtypes)["situation_los"] == "int"
    docs = feeds.document_objects(pages)
    path = tempfile.mkdtemp(prefix="docs-", dir=scratch)
    feeds.write_document_snapshots(docs, path)
    back = spark.read.schema(docs.schema).json(path)
    assert back.count() == docs.count()
    games = feeds.typed_objects(docs.where(F.col("feed") == "games"), "games")
    assert games.where(F.col("seas").isNull()).count() == 0


def test_charts_snapshot_reads_back_unchanged(spark, data_dir, scratch):
    import tempfile
    from pyspark.sql import types as T
    root = os.path.join(data_dir, "odd")
    path = tempfile.mkdtemp(prefix="charts-snap-", dir=scratch)
    landed = feeds.snapshot_charts_feed(spark, root, path)
    fields = [f for f in landed.schema.fields if f.name != "season"]
    schema = T.StructType(fields + [T.StructField("season", T.IntegerType())])
    back = feeds.read_text_snapshot(spark, os.path.join(path, "charts"), schema).select(*landed.columns)
    assert landed.count() > 0
    assert landed.exceptAll(back).count() == 0 and back.exceptAll(landed).count() == 0


def _number(value):
    if value is None:
        return None
    try:
        x = float(str(value).strip())
    except ValueError:
        return None
    return None if math.isnan(x) else x


def _integer(value):
    x = _number(value)
    return int(x) if x is not None and x == int(x) else None


def test_land_charts_matches_brute_force_typing(spark, root):
    pages = pd.read_parquet(os.path.join(root, "feed_pages.parquet"))
    pages = pages[pages.feed == "charts"]
    runs = brute_runs(pages)
    last_ok = pages[pages.status == 200].groupby("run_id").fetched_at.max()
    chosen = {}
    for run_id, r in runs.items():
        if r["state"] == "complete":
            best = chosen.get(r["season"])
            if best is None or (last_ok[run_id], run_id) > (last_ok[best], best):
                chosen[r["season"]] = run_id
    ints = ["gid", "pid", "pap", "qbp", "pru", "box", "meta_rev"]
    doubles = ["ttp", "ttpr"]
    texts = ["off", "def", "type", "concept", "shell", "rte", "qb_pos", "meta_charter"]
    expected = {}
    for season, run_id in chosen.items():
        for start, items in runs[run_id]["accepted"].items():
            for pos, obj in enumerate(items):
                f = flatten(obj)
                expected[(run_id, start, pos)] = (
                    tuple(_integer(f.get(c)) for c in ints) + tuple(_number(f.get(c)) for c in doubles)
                    + tuple(f.get(c) for c in texts))
    got = {}
    for r in feeds.land_charts_feed(spark, root).collect():
        got[(r.run_id, r.start, r.position)] = (
            tuple(getattr(r, c) for c in ints) + tuple(getattr(r, c) for c in doubles)
            + tuple(getattr(r, c) for c in texts))
    assert got == expected
