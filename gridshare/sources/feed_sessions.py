"""Fetch paged feeds one request after the other and land every response once.

A feed run asks for offset 0, then for the next page, until an empty page ends
it; each answer decides the next request.  Runs go on side by side, each in a
Spark task, in *rounds* of a bounded number of requests.  A round is published
in one step, and the next one goes on from what is landed.  A job that is
interrupted can therefore be started again at any time: it asks for what is
missing, and landed responses are only read.

The answers come from a *service*: ``LiveFeed`` asks the feed itself, and
``RecordedFeed`` plays back the responses of earlier runs.  Credentials stay in
the transport of the live feed, which reads them on the executor.
"""

from __future__ import annotations

import datetime
import json
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridshare.executors import ship_by_value
from gridshare.operators.joins import null_safe_left_join
from gridshare.sources.feed_pages import PAGE_SIZE
from gridshare.sources.paged_feed import BUSY, resolve_transport
from gridshare.sources.published import PublishedTable

RUN = ["run_id", "feed", "season"]
RUN_SCHEMA = "run_id bigint, feed string, season int"
ANSWER_SCHEMA = (f"{RUN_SCHEMA}, start bigint, attempt int, status int, fetched_at timestamp_ntz, body string, "
                 "outcome string")
LANDED_SCHEMA = f"{ANSWER_SCHEMA}, round int"

# What a response means for its run.  All other outcomes stop the run and say why.
AGAIN, NEXT_PAGE, COMPLETE = "again", "next page", "complete"
NO_ANSWER = "no answer"


def _no_number(name: str):
    raise ValueError(name)


def outcome_of(status: int | None, body: str | None) -> str:
    """The next step after a response, or the reason to stop."""
    if status is None:
        return NO_ANSWER
    if status in BUSY:
        return AGAIN
    if status != 200:
        return f"status {status}"
    try:
        page = json.loads(body, parse_constant=_no_number)
    except (TypeError, ValueError):
        return "malformed page"
    if not isinstance(page, list):
        return "not a page"
    return NEXT_PAGE if page else COMPLETE


def conversation(ask: Callable, start: int, attempt: int, requests: int, page_size: int) -> Iterator[tuple]:
    """Up to ``requests`` requests of one run, from attempt ``attempt`` at offset
    ``start``: start, attempt, status, time, body and outcome of each."""
    for _ in range(requests):
        status, when, body = ask(start, attempt)
        outcome = outcome_of(status, body)
        yield start, attempt, status, when, body, outcome
        if outcome == AGAIN:
            attempt += 1
        elif outcome == NEXT_PAGE:
            start, attempt = start + page_size, 1
        else:
            return


def _batch(run: tuple, answers: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    rows = [(*run, *answer) for answer in answers]
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), field.type) for c, field in zip(columns, schema)], schema=schema)


ARROW_ANSWER = pa.schema([
    ("run_id", pa.int64()), ("feed", pa.string()), ("season", pa.int32()), ("start", pa.int64()),
    ("attempt", pa.int32()), ("status", pa.int32()), ("fetched_at", pa.timestamp("us")), ("body", pa.string()),
    ("outcome", pa.string())])


class LiveFeed:
    """The feed itself, asked through a transport (see ``paged_feed``).

    ``pause`` seconds pass before a busy feed is asked again, and twice as many
    each further time, up to ``longest``.
    """

    def __init__(self, pause: float = 1, longest: float = 60, **options: str):
        self.pause, self.longest, self.options = pause, longest, options

    def answers(self, runs: DataFrame, requests: int, page_size: int) -> DataFrame:
        pause, longest, options = self.pause, self.longest, self.options

        def fetch(batches):
            transport = resolve_transport(options)
            for run in (row for batch in batches for row in batch.to_pylist()):
                def ask(start: int, attempt: int):
                    if attempt > 1:
                        time.sleep(min(pause * 2 ** (attempt - 2), longest))
                    try:
                        status, body = transport(run["feed"], run["season"], start, page_size)
                    except OSError:  # no connection; what it says may hold the request's header
                        status, body = None, None
                    return status, datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None), body

                who = tuple(run[name] for name in RUN)
                for answer in conversation(ask, run["next_start"], run["next_attempt"], requests, page_size):
                    yield _batch(who, [answer], ARROW_ANSWER)

        return runs.repartition(*RUN).mapInArrow(fetch, ANSWER_SCHEMA)


class RecordedFeed:
    """Recorded responses (in the layout of ``feed_pages``), played back.

    The nth request of a run for an offset gets the nth response recorded for
    it; a request beyond them gets no answer.
    """

    def __init__(self, pages: DataFrame):
        self.pages = pages

    def answers(self, runs: DataFrame, requests: int, page_size: int) -> DataFrame:
        open_runs = runs.select(*[F.col(name).alias(f"_{name}") for name in RUN], "next_start", "next_attempt")
        same_run = F.col("run_id") == F.col("_run_id")
        for name in RUN[1:]:
            same_run &= F.col(name).eqNullSafe(F.col(f"_{name}"))
        reached = F.col("start").between(F.col("next_start"), F.col("next_start") + requests * page_size)
        recorded = open_runs.join(self.pages.select(*RUN, "start", "status", "fetched_at", "body"), same_run & reached, "left")

        def play(group: pa.Table) -> pa.Table:
            first = group.slice(0, 1).to_pylist()[0]
            by_start: dict = {}
            for row in group.select(["start", "fetched_at", "status", "body"]).sort_by(
                    [("start", "ascending"), ("fetched_at", "ascending")]).to_pylist():
                by_start.setdefault(row["start"], []).append((row["status"], row["fetched_at"], row["body"]))

            def ask(start: int, attempt: int):
                given = by_start.get(start, ())
                return given[attempt - 1] if attempt <= len(given) else (None, None, None)

            who = tuple(first[f"_{name}"] for name in RUN)
            talk = list(conversation(ask, first["next_start"], first["next_attempt"], requests, page_size))
            return pa.Table.from_batches([_batch(who, talk, ARROW_ANSWER)])

        return recorded.groupBy(*[f"_{name}" for name in RUN]).applyInArrow(play, ANSWER_SCHEMA)


def landed_responses(spark: SparkSession, path: str) -> PublishedTable:
    """The table of landed responses at ``path``, one folder a round."""
    return PublishedTable(spark, path, LANDED_SCHEMA, ["round"])


def last_answers(landed: DataFrame) -> DataFrame:
    """The last request of every run, with its outcome."""
    last = F.max(F.struct("round", "start", "attempt", "outcome"))
    return landed.groupBy(*RUN).agg(last.alias("last")).select(
        *RUN, F.col("last.start").alias("last_start"), F.col("last.attempt").alias("attempt"), "last.outcome")


def open_requests(runs: DataFrame, landed: DataFrame, page_size: int, stopped: bool = False) -> DataFrame:
    """The next request of every run that goes on (or, if ``stopped``, of those that stopped too).

    A run that is not landed yet starts at its own ``start``.
    """
    outcome = F.col("outcome")
    goes_on = outcome.isNull() | (outcome != COMPLETE if stopped else outcome.isin(AGAIN, NEXT_PAGE))
    start = F.when(outcome == NEXT_PAGE, F.col("last_start") + page_size).otherwise(F.coalesce("last_start", "start"))
    attempt = F.when(outcome.isNull() | (outcome == NEXT_PAGE), 1).otherwise(
        F.col("attempt") + F.when(outcome == NO_ANSWER, 0).otherwise(1))
    return (null_safe_left_join(runs, last_answers(landed), RUN).where(goes_on)
            .select(*RUN, start.alias("next_start"), attempt.alias("next_attempt")))


def land_responses(spark: SparkSession, service, runs: DataFrame, path: str, requests: int = 50,
                   rounds: int | None = None, resume_stopped: bool = False, page_size: int = PAGE_SIZE) -> int:
    """Fetch ``runs`` (run_id, feed, season, start) to their ends and land the responses at ``path``.

    Each round takes up to ``requests`` requests of every open run.  Runs that
    are landed in full cost no request.  ``resume_stopped`` asks once more for
    the page at which a run stopped.  Ends when no run is open, or after
    ``rounds`` rounds; returns how many rounds it took.
    """
    table = landed_responses(spark, path)
    done = 0
    while rounds is None or done < rounds:
        asked = open_requests(runs, table.read(), page_size, resume_stopped and done == 0)
        if asked.isEmpty():
            break
        number = max(table.versions(), default=0) + 1
        table.publish(service.answers(asked, requests, page_size).withColumn("round", F.lit(number)))
        done += 1
    return done


def stopped_runs(landed: DataFrame) -> DataFrame:
    """Runs that ended before their empty page: where, and for what reason."""
    return (last_answers(landed).where(~F.col("outcome").isin(AGAIN, NEXT_PAGE, COMPLETE))
            .select(*RUN, F.col("last_start").alias("stopped_at"), F.col("outcome").alias("reason")))


def fetched_pages(landed: DataFrame) -> DataFrame:
    """One row per answered request, with whether its run was completed.

    That is decided without the bodies, which are only read.
    """
    complete = landed.where(F.col("outcome") == COMPLETE).select(*RUN, F.lit(True).alias("complete")).distinct()
    return (null_safe_left_join(landed.where(F.col("status").isNotNull()), complete, RUN)
            .select(*RUN, "start", "attempt", "status", "body", F.coalesce("complete", F.lit(False)).alias("complete")))


def as_feed_pages(landed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Landed responses in the layout of ``feed_pages``, ready for ingestion."""
    return landed.where(F.col("status").isNotNull()).select(
        *RUN, "start", F.lit(page_size).alias("count"), "status", "fetched_at", "body")


ship_by_value(__name__)
