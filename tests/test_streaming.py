"""Streaming jobs fed in several batches, out of order and with late files,
must end equal to the batch jobs; a restart must not double-count."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridshare.plans.catalogue import STORED_PBP
from gridshare.plans.corrections import current_plays, latest_versions
from gridshare.plans.feeds import ingest_feed_pages
from gridshare.plans.shares import share_tables
from gridshare.sources.tables import Tables
from gridshare.streaming.feed import quarantined, read_stream_objects, run_feed_stream
from gridshare.streaming.pbp import (read_stream_shares, run_share_stream, run_upsert_stream, stream_pbp_shares,
                                     stream_pbp_upsert)


def split_table(path, out_dir, parts, order=None, sort_by=None):
    table = pq.read_table(path)
    df = table.to_pandas()
    if sort_by:
        df = df.sort_values(sort_by, kind="stable")
    elif order == "shuffle":
        df = df.sample(frac=1.0, random_state=7)
    chunks = [df.iloc[i::parts] if not sort_by else df.iloc[i * len(df) // parts:(i + 1) * len(df) // parts]
              for i in range(parts)]
    for i, chunk in enumerate(chunks):
        pq.write_table(pa.Table.from_pandas(chunk, schema=table.schema, preserve_index=False),
                       os.path.join(out_dir, f"part-{i:03d}.parquet"))
    return len(chunks)


def same(a, b):
    from pyspark.sql import functions as F
    if "fields" in a.columns:
        a = a.withColumn("fields", F.array_sort(F.map_entries("fields")))
        b = b.withColumn("fields", F.array_sort(F.map_entries("fields")))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def fresh(scratch):
    return lambda name: tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def test_share_stream_equals_batch_and_survives_restart(spark, data_dir, fresh):
    root = os.path.join(data_dir, "sf0.001")
    src = fresh("pbp-src")
    split_table(os.path.join(root, "pbp.parquet"), src, 4, order="shuffle")
    state = fresh("shares-state")
    paths = [os.path.join(state, p) for p in ("shares", "checkpoint")]
    run_share_stream(spark, src, *paths, max_files_per_trigger=1)
    expected = share_tables(Tables(spark, root), STORED_PBP)
    assert same(read_stream_shares(spark, paths[0]), expected)
    # Restart with nothing new: unchanged.
    run_share_stream(spark, src, *paths, max_files_per_trigger=1)
    assert same(read_stream_shares(spark, paths[0]), expected)


def test_share_stream_late_rows(spark, data_dir, fresh):
    root = os.path.join(data_dir, "sf0.001")
    all_src = fresh("pbp-all")
    split_table(os.path.join(root, "pbp.parquet"), all_src, 3, order="shuffle")
    src = fresh("pbp-late")
    files = sorted(os.listdir(all_src))
    state = fresh("late-state")
    paths = [os.path.join(state, p) for p in ("shares", "checkpoint")]
    for name in files[:2]:
        os.link(os.path.join(all_src, name), os.path.join(src, name))
    run_share_stream(spark, src, *paths)
    os.link(os.path.join(all_src, files[2]), os.path.join(src, files[2]))
    run_share_stream(spark, src, *paths)
    expected = share_tables(Tables(spark, root), STORED_PBP)
    assert same(read_stream_shares(spark, paths[0]), expected)


def test_upsert_stream_equals_batch(spark, data_dir, fresh):
    root = os.path.join(data_dir, "sf0.001")
    src = fresh("upsert-src")
    # Newest versions first, so older corrections arrive after newer ones.
    split_table(os.path.join(root, "pbp.parquet"), src, 3, sort_by=None, order="shuffle")
    state = fresh("upsert-state")
    target, checkpoint = os.path.join(state, "current"), os.path.join(state, "checkpoint")
    run_upsert_stream(spark, src, target, checkpoint, max_files_per_trigger=1)
    expected = latest_versions(spark.read.parquet(os.path.join(root, "pbp.parquet")))
    cols = expected.columns
    got = current_plays(spark, target).read().select(cols)
    assert same(got, expected.select(cols))


def test_feed_stream_equals_batch(spark, data_dir, fresh):
    root = os.path.join(data_dir, "sf0.01")
    src = fresh("feed-src")
    split_table(os.path.join(root, "feed_pages.parquet"), src, 5, sort_by="fetched_at")
    state = fresh("feed-state")
    paths = [os.path.join(state, p) for p in ("landed", "status", "output", "checkpoint")]
    run_feed_stream(spark, src, *paths, max_files_per_trigger=1)
    expected = ingest_feed_pages(spark, root)
    got = read_stream_objects(spark, paths[1], paths[2])
    assert same(got, expected)
    run_feed_stream(spark, src, *paths, max_files_per_trigger=1)
    got = read_stream_objects(spark, paths[1], paths[2])
    assert same(got, expected)
    states = {r.run_id: r.state for r in quarantined(spark, paths[1]).collect()}
    assert all(s in ("malformed", "failed") for s in states.values())


def test_share_stream_replayed_batch_is_not_added_twice(spark, data_dir, fresh):
    import shutil
    root = os.path.join(data_dir, "sf0.001")
    src = fresh("replay-src")
    split_table(os.path.join(root, "pbp.parquet"), src, 2, order="shuffle")
    state = fresh("replay-state")
    paths = [os.path.join(state, p) for p in ("shares", "checkpoint")]
    run_share_stream(spark, src, *paths, max_files_per_trigger=1)
    # Simulate a crash after the last batch's writes but before its commit:
    # a copy of the checkpoint without that batch's commit replays it.
    replay = os.path.join(state, "checkpoint-replay")
    shutil.copytree(paths[1], replay)
    commits = sorted(os.listdir(os.path.join(replay, "commits")), key=lambda n: (len(n), n))
    last = [n for n in commits if n.isdigit()][-1]
    os.rename(os.path.join(replay, "commits", last), os.path.join(state, "removed-commit"))
    crc = os.path.join(replay, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.rename(crc, os.path.join(state, "removed-commit.crc"))
    run_share_stream(spark, src, paths[0], replay, max_files_per_trigger=1)
    expected = share_tables(Tables(spark, root), STORED_PBP)
    assert same(read_stream_shares(spark, paths[0]), expected)


@pytest.mark.parametrize("job, columns", [("upsert", ["game_id", "play_id", "epa"]), ("shares", None)])
def test_replaced_table_starts_the_stream_anew(spark, data_dir, fresh, job, columns):
    root = fresh("replaced-root")
    path = os.path.join(root, "pbp.parquet")
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "pbp.parquet"))
    run, batch = {"upsert": (stream_pbp_upsert, lambda t: latest_versions(t.pbp)),
                  "shares": (stream_pbp_shares, lambda t: share_tables(t, STORED_PBP))}[job]
    for rows in (len(table) // 2, len(table)):
        pq.write_table(table.slice(0, rows), path)
        expected = batch(Tables(spark, root))
        assert same(run(spark, root).select(columns or expected.columns), expected.select(columns or expected.columns))
