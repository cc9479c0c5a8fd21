"""Remove long byte strings that occur more than once in a corpus.

The corpus is indexed by a logarithmic family of suffix arrays.  A batch of
documents gets an array of its own; it is grouped by hash with the arrays
already there, which finds the suffixes that share a long beginning;
then arrays of equal size merge, so that n batches leave at most log2(n)
arrays and each suffix is rewritten at most log2(n) times.

The arrays are sparse.  Of every ``length``-byte string one suffix, picked by
content, is listed, which is about one in two hundred; equal strings pick the
same one, so none is missed.  Suffixes are ordered by the fingerprint of their
first bytes (``key``) and of all text that their windows cover (``region``).
Equal suffixes take one row with a count, so a passage with any number of
copies costs one row per array.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridshare.executors import ship_by_value
from gridshare.llm.repeats import (BYTES, ID, identified, one_of_each_region, whole_copies, window_runs,
                                   with_places, without_spans)
from gridshare.llm.scratch import Scratch
from gridshare.llm.text import BYTE_VALUES, WINDOWS, blocks, prefix_sums, span_hash

PREFIX = 64


@dataclass
class Level:
    batches: int
    array: DataFrame


class SuffixArrayFamily:
    """Suffix arrays of geometrically growing size over batches of documents."""

    def __init__(self, scratch: Scratch):
        self.scratch = scratch
        self.levels: list[Level] = []

    def add(self, runs: DataFrame) -> DataFrame:
        """Index a batch of suffixes and return its matches.

        The result lists every suffix, new or old, whose first bytes occur
        both in this batch and anywhere else: ``copies`` of its whole region,
        and the number of different ``regions`` behind the same first bytes.
        """
        array = self.sorted_array(runs.groupBy("key", "region").agg(F.count(F.lit(1)).alias("copies")))
        matches = self.scratch.put(self.scan(array))
        self.levels.append(Level(1, array))
        while len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches:
            self.merge()
        return matches

    def sorted_array(self, rows: DataFrame) -> DataFrame:
        return self.scratch.put(rows.sortWithinPartitions("key", "region"))

    def scan(self, array: DataFrame) -> DataFrame:
        both = array.withColumn("new", F.lit(True))
        for level in self.levels:
            both = both.unionByName(level.array.withColumn("new", F.lit(False)))
        same_start = Window.partitionBy("key")
        return (both.repartition("key").groupBy("key", "region")
                .agg(F.sum("copies").alias("copies"), F.max("new").alias("new"))
                .select("key", "region", "copies", F.sum("copies").over(same_start).alias("suffixes"),
                        F.count(F.lit(1)).over(same_start).alias("regions"),
                        F.max("new").over(same_start).alias("touched"))
                .where("touched AND suffixes > 1").select("key", "region", "copies", "regions"))

    def merge(self) -> None:
        new, old = self.levels.pop(), self.levels.pop()
        merged = self.sorted_array(new.array.unionByName(old.array).groupBy("key", "region")
                                   .agg(F.sum("copies").alias("copies")))
        self.levels.append(Level(new.batches + old.batches, merged))
        self.scratch.drop(new.array)
        self.scratch.drop(old.array)


def _window_places(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Row, start and fingerprint of every window in the bodies of ``batch``."""
    bodies = batch.column("body").cast(pa.large_binary())
    edges = np.frombuffer(bodies.buffers()[1], np.int64)[bodies.offset:bodies.offset + len(bodies) + 1]
    data = np.frombuffer(bodies.buffers()[2], np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    counts = np.diff(edges) - length + 1
    row = np.repeat(np.arange(len(bodies)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = edges[:-1][row] + within
    marks = span_hash(prefix_sums(BYTE_VALUES[data]), at, at + length).view(np.int64)
    return row, within + batch.column("first").to_numpy()[row], marks


def _repeated(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Spans of the lone regions in ``batch`` whose windows occur in it again."""
    row, start, marks = _window_places(batch, length)
    order = np.argsort(marks, kind="stable")
    same = marks[order][1:] == marks[order][:-1]
    again = np.zeros(len(marks), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again &= batch.column("lone").to_numpy(zero_copy_only=False)[row]
    row, start = row[again], start[again]
    breaks = np.ones(len(row) + 1, bool)
    breaks[1:-1] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    first, last = np.flatnonzero(breaks[:-1]), np.flatnonzero(breaks[1:])
    owner = pa.array(row[first])
    return pa.RecordBatch.from_arrays(
        [batch.column(name).take(owner) for name in ID] + [pa.array(start[first]), pa.array(start[last] + length)],
        names=[*ID, "start", "stop"])


def partial_matches(docs: DataFrame, places: DataFrame, length: int, group_limit: int) -> DataFrame:
    """Compare the windows of different regions that begin alike.

    ``places`` has one place of each region.  The regions of a key are
    compared in one task, as their text; where a key has more than
    ``group_limit`` regions, their windows are counted by fingerprint over the
    whole cluster instead.
    """
    def bodies(batches):
        for batch in (block for whole in batches for block in blocks(whole, "text")):
            texts, places = batch.column("text"), batch.column("places")
            parent = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy(zero_copy_only=False))
            inner = places.flatten()
            first, last = inner.field(0).to_numpy(), inner.field(1).to_numpy()
            cut, raw, at = [], b"", -1
            for i, a, b in zip(parent.tolist(), first.tolist(), last.tolist()):
                if i != at:
                    raw, at = texts[i].as_py().encode(), i
                cut.append(raw[a:b + length])
            owner = pa.array(parent)
            yield pa.RecordBatch.from_arrays(
                [batch.column(name).take(owner) for name in ID]
                + [inner.field(0), inner.field(2), inner.field(3), inner.field(4), pa.array(cut, pa.binary())],
                names=[*ID, "first", "key", "regions", "lone", "body"])

    def compare(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column("key").to_numpy()
            split = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if split:
                yield from together([*held, batch.slice(0, split)])
                held = []
            held.append(batch.slice(split))
        if held and sum(map(len, held)):
            yield from together(held)

    def together(held: list[pa.RecordBatch]):
        batch = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        keys = batch.column("key").to_numpy()
        edges = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
        for block in blocks(batch, "body", WINDOWS, edges):
            yield _repeated(block, length)

    def windows(batches):
        # Cut out and fingerprinted in one go, so that a task needs one Python process.
        crowded = (whole.filter(pc.greater(whole.column("regions"), group_limit)) for whole in bodies(batches))
        for batch in (block for whole in crowded for block in blocks(whole, "body", WINDOWS)):
            row, start, marks = _window_places(batch, length)
            owner = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(name).take(owner) for name in [*ID, "lone"]] + [pa.array(start), pa.array(marks)],
                names=[*ID, "lone", "start", "mark"])

    who = [docs.schema[name] for name in ID]
    number = [T.StructField(name, T.LongType()) for name in ("first", "key", "regions", "start", "stop", "mark")]
    lone = T.StructField("lone", T.BooleanType())
    texts = with_places(docs.select(*ID, "text"), places.select(*ID, "first", "last", "key", "regions", "lone"), "inner")
    few = (texts.mapInArrow(bodies, T.StructType([*who, *number[:3], lone, T.StructField("body", T.BinaryType())]))
           .where(F.col("regions") <= group_limit).repartition("key").sortWithinPartitions("key")
           .mapInArrow(compare, T.StructType([*who, *number[3:5]])))
    each = texts.mapInArrow(windows, T.StructType([*who, lone, number[3], number[5]]))
    often = each.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
    many = each.where("lone").join(often, "mark").select(*ID, "start", (F.col("start") + length).alias("stop"))
    return few.unionByName(many)


def remove_repeated_bytes(spark: SparkSession, documents: DataFrame, length: int = 400, batches: int = 4,
                          group_limit: int = 2_000) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts elsewhere.

    Texts count as UTF-8 bytes, whole; a NULL text is empty.  Matches never
    cross documents, may lie in the same one and may overlap, and are judged on
    the input.  All copies go, the first included.  Returns per row of
    ``documents`` (equal rows included, which are copies of each other): its
    other columns in the struct ``row``, ``total`` and ``removed`` bytes, the
    maximal removed ``spans`` and the ``kept`` bytes.
    """
    if length < 2 * PREFIX:
        raise ValueError(f"length must be at least {2 * PREFIX}")
    scratch = Scratch(spark, "suffix-arrays")
    docs = identified(documents)
    batch = F.pmod(F.xxhash64("text_key"), F.lit(batches)).alias("batch")
    runs = scratch.put(window_runs(docs, BYTES, length, PREFIX).select("*", batch))
    family = SuffixArrayFamily(scratch)
    found = [family.add(runs.where(F.col("batch") == number)) for number in range(batches)]
    # A later scan sees at least as many copies and regions as an earlier one.
    matches = scratch.put(reduce(DataFrame.unionByName, found).groupBy("key", "region")
                          .agg(F.max("copies").alias("copies"), F.max("regions").alias("regions")))
    hits = scratch.put(runs.drop("batch").join(matches, ["key", "region"]))
    for table in (runs, matches, *found, *(level.array for level in family.levels)):
        scratch.drop(table)
    matched = partial_matches(docs, one_of_each_region(hits), length, group_limit)
    spans = scratch.put(whole_copies(hits, length).unionByName(matched))
    scratch.drop(hits)
    return without_spans(docs, spans, BYTES)


ship_by_value(__name__)
