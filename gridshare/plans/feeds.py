"""Feed ingestion jobs over landed responses (``feed_pages``).

* ``ingest_feed_pages``: objects of complete paged runs, one row each.
* ``ingest_json_documents``: objects of the unpaged documents (games, players).
* ``feed_run_audit``: requests, failures, pages, objects and state per run.
* ``next_page_offsets``: where each unfinished paged run resumes.
* ``land_charts_feed``: typed charts rows of the latest complete run per season.

The storage helpers land parsed rows once (so later reads never refetch or
reparse), quarantine incomplete runs with their reason, and write text
snapshots that read back exactly, empty strings and trailing spaces included.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridshare.sources.feed_pages import (PAGED_FEEDS, UNPAGED_FEEDS, accepted_pages,
                                          page_objects, resume_offsets, run_states, with_bodies)
from gridshare.sources.tables import Tables

OBJECT_COLUMNS = ["run_id", "feed", "season", "start", "position", "fields"]


def complete_objects(feed_pages: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Objects of the accepted non-empty pages of complete paged runs.

    ``runs`` optionally narrows the result to the listed run ids.
    """
    accepted = accepted_pages(feed_pages)
    complete = (run_states(feed_pages, accepted=accepted)
                .where(F.col("feed").isin(*PAGED_FEEDS) & F.col("pages_complete"))
                .select("run_id"))
    if runs is not None:
        complete = complete.join(runs.select("run_id"), "run_id", "left_semi")
    pages = accepted.where("valid AND objects > 0").join(complete, "run_id", "left_semi")
    return page_objects(with_bodies(pages, feed_pages)).select(*OBJECT_COLUMNS)


def ingest_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Turn landed responses of the paged feeds into one row per returned object."""
    return complete_objects(Tables(spark, root).feed_pages)


def quarantined_runs(feed_pages: DataFrame) -> DataFrame:
    """Paged runs left out of ingestion, with the reason (their state)."""
    return (run_states(feed_pages).where(F.col("feed").isin(*PAGED_FEEDS)
                                         & ~F.col("pages_complete"))
            .select("run_id", "feed", "season", F.col("state").alias("reason")))


def document_objects(feed_pages: DataFrame) -> DataFrame:
    """Objects of the valid accepted offset-0 page of every unpaged run."""
    pages = accepted_pages(feed_pages).where(F.col("feed").isin(*UNPAGED_FEEDS)
                                             & (F.col("start") == 0) & F.col("valid"))
    return page_objects(with_bodies(pages, feed_pages)).select("run_id", "feed", "season", "position", "fields")


def unusable_documents(feed_pages: DataFrame) -> DataFrame:
    """Unpaged runs without a usable document: none accepted at offset 0, or invalid."""
    runs = feed_pages.where(F.col("feed").isin(*UNPAGED_FEEDS)).groupBy("run_id").agg(
        F.first("feed").alias("feed"), F.first("season").alias("season"))
    first = accepted_pages(feed_pages).where(F.col("start") == 0).select("run_id", "valid")
    reason = F.when(F.col("valid").isNull(), "no accepted document").when(~F.col("valid"),
                                                                          "malformed document")
    return (runs.join(first, "run_id", "left").select("run_id", "feed", "season",
                                                       reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def write_document_snapshots(objects: DataFrame, path: str) -> None:
    """Overwrite one JSON-lines snapshot per feed and season of document objects."""
    (objects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed", "season").json(path))


def ingest_json_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read the unpaged feed documents (game lists, player lookups) into one row per object."""
    return document_objects(Tables(spark, root).feed_pages)


def feed_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Validate every fetch run: requests, failures, pages, objects and state."""
    return run_states(Tables(spark, root).feed_pages).drop("last_accepted_at", "pages_complete")


def next_page_offsets(spark: SparkSession, root: str) -> DataFrame:
    """For each unfinished paged run, the offset at which fetching must resume."""
    return resume_offsets(Tables(spark, root).feed_pages)


# ------------------------------------------------------------ typed landing

def _number(value: Column) -> Column:
    """A JSON number or numeric string as DOUBLE; blank, malformed or NaN → NULL."""
    d = F.trim(value).try_cast("double")
    return F.when(~F.isnan(d), d)


def _integer(value: Column, dtype: str) -> Column:
    """A whole number in range, exactly; anything else → NULL."""
    d = F.trim(value).try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d).try_cast(dtype)


# Declared object schema of each feed: flattened field name → type.  Nested
# objects are flattened to parent_child names; arrays stay JSON text.
FEED_SCHEMAS = {
    "charts": [("gid", "bigint"), ("pid", "bigint"), ("off", "string"), ("def", "string"),
               ("type", "string"), ("concept", "string"), ("shell", "string"), ("rte", "string"),
               ("ttp", "double"), ("ttpr", "double"), ("pap", "int"), ("qbp", "int"),
               ("pru", "int"), ("box", "int"), ("qb_pos", "string"), ("meta_rev", "int"),
               ("meta_charter", "string")],
    "plays": [("gid", "bigint"), ("pid", "bigint"), ("off", "string"), ("def", "string"),
              ("type", "string"), ("qtr", "int"), ("clock", "string"), ("situation_down", "int"),
              ("situation_dist", "int"), ("situation_los", "int")],
    "participation": [("gid", "bigint"), ("pid", "bigint"), ("team", "string"),
                      ("offense", "string"), ("defense", "string")],
    "games": [("gid", "bigint"), ("seas", "int"), ("week", "int"), ("home", "string"),
              ("away", "string"), ("venue_name", "string"), ("venue_roof", "string")],
    "players": [("id", "bigint"), ("name", "string"), ("team", "string"), ("pos", "string")],
}


def typed_field(value: Column, dtype: str) -> Column:
    """A flattened field in its declared type: integers and doubles from numbers
    or numeric strings (blank, malformed, NaN → NULL); strings exactly as sent."""
    if dtype in ("int", "bigint"):
        return _integer(value, dtype)
    if dtype == "double":
        return _number(value)
    return value


def typed_objects(objects: DataFrame, feed: str) -> DataFrame:
    """Objects of one feed with one column per declared field."""
    f = F.col("fields")
    keys = [c for c in ("season", "run_id", "start", "position") if c in objects.columns]
    return objects.select(
        *keys, *[typed_field(f[name], dtype).alias(name) for name, dtype in FEED_SCHEMAS[feed]])


def type_charts(objects: DataFrame) -> DataFrame:
    """Charts feed objects in the charts schema; strings kept exactly as sent."""
    return typed_objects(objects, "charts")


def latest_complete_runs(feed_pages: DataFrame, feed: str) -> DataFrame:
    """Per season, the complete run of ``feed`` whose last accepted fetch is latest."""
    runs = run_states(feed_pages).where((F.col("feed") == feed) & F.col("pages_complete"))
    order = Window.partitionBy("season").orderBy(F.col("last_accepted_at").desc(),
                                                 F.col("run_id").desc())
    return runs.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1) \
        .select("run_id")


def land_charts_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed charts rows of the latest complete run per season."""
    pages = Tables(spark, root).feed_pages.where(F.col("feed") == "charts")
    objects = complete_objects(pages, latest_complete_runs(pages, "charts"))
    return type_charts(objects)


# ------------------------------------------------------------------ storage

def snapshot_charts_feed(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the typed charts rows as CSV text, one snapshot per season, below
    ``<path>/charts``; each season's snapshot is replaced as a whole."""
    landed = land_charts_feed(spark, root)
    write_text_snapshot(landed, os.path.join(path, "charts"), ["season"])
    return landed



def land_objects(objects: DataFrame, path: str) -> None:
    """Land parsed objects once, replacing only the runs present in ``objects``.

    Partitioned by feed and run, written with dynamic partition overwrite: a
    re-landed run replaces its own folder and no other.
    """
    (objects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed", "run_id").parquet(path))


def append_resumed_pages(objects: DataFrame, resume: DataFrame, path: str) -> None:
    """Append the objects of pages at or after each run's resume offset.

    ``resume`` is ``next_page_offsets`` taken before the new pages were
    fetched; pages already landed (below ``next_start``) are never rewritten,
    so a resumed run yields the same rows as an uninterrupted one.
    """
    fresh = (objects.join(resume.select("run_id", "next_start"), "run_id")
             .where(F.col("start") >= F.col("next_start")).drop("next_start"))
    fresh.write.mode("append").partitionBy("feed", "run_id").parquet(path)


# Text is written with these characters escaped, so that a row stays on one line
# and no text looks like the NULL marker.  The backslash comes first.
SNAPSHOT_ESCAPES = [("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r")]
SNAPSHOT_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Written only: an empty string is a quoted empty field, unlike NULL.
SNAPSHOT_WRITE_OPTIONS = {**SNAPSHOT_OPTIONS, "emptyValue": '""'}


def write_text_snapshot(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite CSV snapshots per partition value (e.g. feed and season).

    NULL is written as ``\\N`` and '' as a quoted empty string; backslashes and
    line breaks in text are escaped, and whitespace is never trimmed, so
    ``read_text_snapshot`` returns the rows unchanged.
    """
    texts = {f.name: F.col(f.name) for f in df.schema if f.dataType == T.StringType()}
    for plain, escaped in SNAPSHOT_ESCAPES:
        texts = {name: F.replace(text, F.lit(plain), F.lit(escaped)) for name, text in texts.items()}
    writer = df.withColumns(texts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    for key, value in SNAPSHOT_WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.partitionBy(*partition_by).csv(path)


def read_text_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows that ``write_text_snapshot`` wrote, in ``schema``."""
    reader = spark.read.schema(schema)
    for key, value in SNAPSHOT_OPTIONS.items():
        reader = reader.option(key, value)
    rows = reader.csv(path)
    texts = {f.name: F.col(f.name) for f in schema if f.dataType == T.StringType()}
    for plain, escaped in reversed(SNAPSHOT_ESCAPES):
        texts = {name: F.replace(text, F.lit(escaped), F.lit(plain)) for name, text in texts.items()}
    return rows.withColumns(texts)
