"""The paged-feed data source over a file transport."""

import json
import os
import tempfile

import pytest

from gridshare.plans.feeds import complete_objects
from gridshare.sources.paged_feed import PagedFeedReader, fetch_feed_pages, land_feed_pages, resume_feed_pages


def write_pages(root, feed, season, sizes, fail_at=None):
    folder = os.path.join(root, feed, str(season))
    os.makedirs(folder, exist_ok=True)
    for i, n in enumerate(sizes):
        if i == fail_at:
            continue
        # Made-up charted snaps for the test.
        page = [{"gid": 1, "pid": i * 1000 + j, "off": "NYG", "meta": {"rev": 1}} for j in range(n)]
        with open(os.path.join(folder, f"{i * 1000}.json"), "w") as handle:
            json.dump(page, handle)


def test_pages_until_empty(spark, scratch):
    root = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    write_pages(root, "charts", 2023, [1000, 1000, 5, 0])
    pages = fetch_feed_pages(spark, ["charts"], [2023], path=root, pages_per_partition=2,
                             max_pages=10, run_id=7)
    rows = pages.collect()
    assert sorted(r.start for r in rows) == [0, 1000, 2000, 3000]
    objects = complete_objects(pages)
    assert objects.count() == 2005
    assert objects.where("fields['meta_rev'] = '1'").count() == 2005


def test_failed_page_raises(spark, scratch):
    root = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    write_pages(root, "charts", 2023, [1000, 1000, 5, 0], fail_at=1)
    with pytest.raises(Exception, match="status 404"):
        fetch_feed_pages(spark, ["charts"], [2023], path=root, max_pages=10).collect()


def test_feed_longer_than_the_page_bound_raises(spark, scratch):
    root = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    write_pages(root, "charts", 2023, [1000, 1000, 5, 0])
    with pytest.raises(Exception, match="goes on after 2 pages"):
        fetch_feed_pages(spark, ["charts"], [2023], path=root, max_pages=2, run_id=3).collect()


def test_http_transport_builds_requests_and_keeps_the_secret_out_of_options(monkeypatch):
    import io
    import urllib.request
    from gridshare.sources.paged_feed import http_transport
    seen = []

    class Response(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(request, timeout):
        seen.append((request.full_url, request.get_header("X-api-key"), timeout))
        return Response(b"[]")

    # Made-up endpoint and credential for the test.
    monkeypatch.setenv("FEED_TEST_KEY", "not-a-real-key")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    options = {"url_template": "https://feeds.example/{feed}?season={season}&start={start}&count={count}",
               "auth_header": "X-Api-Key", "auth_env": "FEED_TEST_KEY"}
    fetch = http_transport(options)
    assert fetch("charts", 2023, 1000, 1000) == (200, "[]")
    assert seen == [("https://feeds.example/charts?season=2023&start=1000&count=1000", "not-a-real-key", 60.0)]
    assert "not-a-real-key" not in repr(options)


def test_stopped_run_resumes_to_the_rows_of_an_uninterrupted_one(spark, scratch):
    root = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    write_pages(root, "charts", 2023, [1000, 1000, 5, 0], fail_at=1)
    write_pages(root, "charts", 2024, [3, 0])
    landed = os.path.join(root, "landed")
    options = {"path": root, "max_pages": 6, "pages_per_partition": 2}
    land_feed_pages(spark, landed, ["charts"], [2023, 2024], run_id=7, **options)
    pages = spark.read.parquet(landed)
    assert sorted((r.run_id, r.start, r.status) for r in pages.collect()) == [
        (7, 0, 200), (7, 1000, 404), (8, 0, 200), (8, 1000, 200)]
    assert complete_objects(pages).count() == 3

    write_pages(root, "charts", 2023, [1000, 1000, 5, 0])
    assert resume_feed_pages(spark, landed, **options) == 1
    whole = complete_objects(fetch_feed_pages(spark, ["charts"], [2023, 2024], run_id=7, **options))
    rows = {tuple(r[:5]) + (str(r.fields),) for r in complete_objects(spark.read.parquet(landed)).collect()}
    assert len(rows) == 2008 and rows == {tuple(r[:5]) + (str(r.fields),) for r in whole.collect()}
    assert resume_feed_pages(spark, landed, **options) == 0


def test_busy_feed_is_asked_again():
    answers = [(429, ""), (503, ""), (200, "[]")]
    reader = PagedFeedReader({"runs": "[]", "retry_seconds": "0"})
    assert reader.answer(lambda *request: answers.pop(0), "charts", 2023, 0, 1000) == (200, "[]")
    reader = PagedFeedReader({"runs": "[]", "retry_seconds": "0", "retries": "2"})
    assert reader.answer(lambda *request: (503, "busy"), "charts", 2023, 0, 1000) == (503, "busy")
