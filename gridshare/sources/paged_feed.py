"""Fetch feed responses with a Spark data source, in parallel on the executors.

A paged feed has no total row count, so the reader plans *blocks* of page
offsets up to a page bound: each input partition fetches its block's pages in
order and stops at the first empty page (the end of the feed) or at a status
the caller declared as end-of-feed.  A busy feed (429, 503) is asked again after
a growing pause; any other failure raises, or with ``failures="keep"`` ends the
block with its response.  Blocks past the end cost one request each.  Rows have
the ``feed_pages`` layout, so the landed responses feed straight into the
ingestion jobs, and ``resume_feed_pages`` continues the runs that stopped.

The transport is pluggable: ``"files"`` reads ``<path>/<feed>/<season>/<start>.json``
(landed or recorded responses); ``"http"`` requests a URL template;
``"package.module:factory"`` names a factory
that receives the reader options and returns ``fetch(feed, season, start,
count) -> (status, body)``.  Credentials belong inside the transport (for
example read from the executor's environment), never in the options, so they
stay out of query plans and logs.
"""

from __future__ import annotations

import datetime
import importlib
import json
import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from gridshare.executors import ship_by_value
from gridshare.session import staged
from gridshare.sources.feed_pages import PAGE_SIZE, PAGED_FEEDS, resume_offsets, run_states

ship_by_value(__name__)

SCHEMA = ("run_id bigint, feed string, season int, start bigint, count int, status int, "
          "fetched_at timestamp_ntz, body string")
BUSY = (429, 503)


class FeedFetchError(RuntimeError):
    """A page request failed with a status not declared as end-of-feed."""


def file_transport(options: dict):
    """Recorded responses, one file per page.  Like the feed, an offset past
    the recorded empty page answers ``[]``; a missing page before it is 404."""
    root = options["path"]

    def recorded_end(folder: str) -> int | None:
        ends = []
        for name in os.listdir(folder) if os.path.isdir(folder) else []:
            if name.endswith(".json"):
                with open(os.path.join(folder, name), encoding="utf-8") as handle:
                    if handle.read(16).strip() == "[]":
                        ends.append(int(name[:-5]))
        return min(ends) if ends else None

    def fetch(feed: str, season: int | None, start: int, count: int) -> tuple[int, str]:
        folder = os.path.join(root, feed, "none" if season is None else str(season))
        path = os.path.join(folder, f"{start}.json")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as handle:
                return 200, handle.read()
        end = recorded_end(folder)
        if end is not None and start > end:
            return 200, "[]"
        return 404, '{"error":"not found"}'
    return fetch


def http_transport(options: dict):
    """HTTP GET per page.  ``url_template`` holds ``{feed} {season} {start}
    {count}`` placeholders; the credential is read on the executor from the
    environment variable named by ``auth_env`` and sent in the header named by
    ``auth_header``, so it never appears in options, plans or logs.
    """
    import urllib.error
    import urllib.request

    template = options["url_template"]
    header = options.get("auth_header")
    secret = os.environ.get(options["auth_env"]) if options.get("auth_env") else None
    timeout = float(options.get("timeout_seconds", 60))

    def fetch(feed: str, season: int | None, start: int, count: int) -> tuple[int, str]:
        url = template.format(feed=feed, season="" if season is None else season,
                              start=start, count=count)
        request = urllib.request.Request(url)
        if header and secret:
            request.add_header(header, secret)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", errors="replace")
    return fetch


def resolve_transport(options: dict):
    name = options.get("transport", "files")
    if name == "files":
        return file_transport(options)
    if name == "http":
        return http_transport(options)
    module, _, factory = name.partition(":")
    return getattr(importlib.import_module(module), factory)(options)


@dataclass
class PageBlock(InputPartition):
    run_id: int
    feed: str
    season: int | None
    first_page: int
    last_page: int        # inclusive
    paged: bool


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.runs = json.loads(self.options["runs"])
        self.page_size = int(self.options.get("page_size", PAGE_SIZE))
        self.max_pages = int(self.options.get("max_pages", 10000))
        self.block = int(self.options.get("pages_per_partition", 20))
        self.retries = int(self.options.get("retries", 4))
        self.pause = float(self.options.get("retry_seconds", 1))

    def partitions(self):
        blocks = []
        for run_id, feed, season, start in self.runs:
            if feed not in PAGED_FEEDS:
                blocks.append(PageBlock(run_id, feed, season, 0, 0, False))
                continue
            for first in range(start // self.page_size, self.max_pages, self.block):
                last = min(first + self.block, self.max_pages) - 1
                blocks.append(PageBlock(run_id, feed, season, first, last, True))
        return blocks

    def answer(self, fetch, *request) -> tuple[int, str]:
        """The response to a page request, asked again while the feed is busy."""
        for attempt in range(self.retries):
            status, body = fetch(*request)
            if status not in BUSY:
                return status, body
            time.sleep(self.pause * 2**attempt)
        return fetch(*request)

    def read(self, partition: PageBlock):
        fetch = resolve_transport(self.options)
        keep_failures = self.options.get("failures") == "keep"
        end_statuses = {int(s) for s in self.options.get("end_statuses", "").split(",") if s.strip()}
        for page in range(partition.first_page, partition.last_page + 1):
            start = page * self.page_size
            status, body = self.answer(fetch, partition.feed, partition.season, start, self.page_size)
            fetched_at = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
            if status != 200 and status not in end_statuses and not keep_failures:
                raise FeedFetchError(f"{partition.feed} {partition.season} start {start}: status {status}")
            yield (partition.run_id, partition.feed, partition.season, start, self.page_size, status,
                   fetched_at, body)
            if status != 200 or not partition.paged or body.strip() in ("[]", ""):
                return
        if partition.last_page == self.max_pages - 1:
            raise FeedFetchError(f"{partition.feed} {partition.season} goes on after {self.max_pages} pages; "
                                 "raise max_pages")


class PagedFeedSource(DataSource):
    """``spark.read.format("paged_feed")``: raw responses of feed requests."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedFeedReader(self.options)


def fetch_runs(spark: SparkSession, runs: list[tuple], **options: str) -> DataFrame:
    """Fetch each run (run_id, feed, season, start) from its start to the feed's end.

    Every page is requested once: the responses are stored below the shared
    checkpoint folder.  Blocks are fetched side by side, so pages that follow a
    run's first empty or failed one are dropped, and the result reads like
    sequential runs.
    """
    spark.dataSource.register(PagedFeedSource)
    reader = spark.read.format("paged_feed").option("runs", json.dumps(runs))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    pages = staged(spark, reader.load())
    last = (F.col("status") != 200) | F.trim("body").isin("[]", "")
    ends = pages.groupBy("run_id").agg(F.min(F.when(last, F.col("start"))).alias("_end"))
    return (pages.join(ends, "run_id")
            .where(F.col("_end").isNull() | (F.col("start") <= F.col("_end"))).drop("_end"))


def fetch_feed_pages(spark: SparkSession, feeds: list[str], seasons: list[int] | None = None,
                     run_id: int = 0, **options: str) -> DataFrame:
    """Responses of every requested feed and season, up to each feed's end.

    Each feed and season is a run of its own, numbered from ``run_id``.
    """
    wanted = [(feed, season) for feed in feeds for season in seasons or [None]]
    return fetch_runs(spark, [(run_id + i, *run, 0) for i, run in enumerate(wanted)], **options)


def land_feed_pages(spark: SparkSession, table: str, feeds: list[str], seasons: list[int] | None = None,
                    run_id: int = 0, **options: str) -> None:
    """Append the raw responses to the Parquet table at ``table``, failed ones included."""
    fetch_feed_pages(spark, feeds, seasons, run_id, failures="keep", **options).write.mode("append").parquet(table)


def resume_feed_pages(spark: SparkSession, table: str, **options: str) -> int:
    """Continue the unfinished paged runs landed at ``table``; return how many there were.

    Each is fetched from its first missing page on, and the responses are
    appended, so that the run ends with the rows of an uninterrupted one.
    """
    landed = spark.read.schema(SCHEMA).parquet(table)
    unfinished = resume_offsets(landed).join(run_states(landed).where("NOT pages_complete"), "run_id", "left_semi")
    runs = [tuple(run) for run in unfinished.select("run_id", "feed", "season", "next_start").collect()]
    if runs:
        fetch_runs(spark, runs, failures="keep", **options).write.mode("append").parquet(table)
    return len(runs)
