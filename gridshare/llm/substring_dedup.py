"""Remove passages of words that occur more than once in a corpus.

A passage repeats where two suffixes of the corpus begin with the same
``length`` words.  Suffixes are compared in parts.  Those that begin with the same words
go to the same part; the number of words is as small as keeps a part within
``group_size`` suffixes, so frequent beginnings are split by longer prefixes.
Each part is sorted by the hashes of these beginnings, and neighbours are compared.

Only suffixes that can repeat are carried along: passages that
are copied as a whole are counted before (see ``repeats``) and send one copy,
and text that begins like no other sends none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridshare.executors import ship_by_value
from gridshare.llm.repeats import (ID, WORDS, identified, one_of_each_region, units_of, whole_copies, window_runs,
                                   with_places, without_spans)
from gridshare.llm.scratch import Scratch
from gridshare.llm.text import prefix_sums, span_hash

#: Words that are compared first to find passages that may repeat.
SIEVE = 10


def repeated_beginnings(runs: DataFrame) -> DataFrame:
    """Regions whose key occurs again, with their copies and the key's regions."""
    same_start = Window.partitionBy("key")
    return (runs.groupBy("key", "region").agg(F.count(F.lit(1)).alias("copies"))
            .select("*", F.sum("copies").over(same_start).alias("suffixes"),
                    F.count(F.lit(1)).over(same_start).alias("regions"))
            .where("suffixes > 1").drop("suffixes"))


def suffixes(docs: DataFrame, places: DataFrame, depths: tuple[int, ...]) -> DataFrame:
    """The suffixes that start in ``places``: one row each, with the fingerprint
    ``p<n>`` of its first n words for every n in ``depths``."""
    names = [f"p{depth}" for depth in depths]

    def listed(batches):
        for batch in batches:
            words, offsets = units_of(batch.column("text"), WORDS)
            sums = prefix_sums(words)
            places = batch.column("places")
            doc = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy(zero_copy_only=False))
            first, last, lone = (places.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
            counts = last - first + 1
            place = np.repeat(np.arange(len(first)), counts)
            start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)
            owner, at = pa.array(doc[place]), start + offsets[doc[place]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name).take(owner) for name in ID] + [pa.array(start), pa.array(lone[place])]
                + [pa.array(span_hash(sums, at, at + depth).view(np.int64)) for depth in depths],
                names=[*ID, "start", "lone", *names])

    schema = T.StructType([*(docs.schema[name] for name in ID), T.StructField("start", T.LongType()),
                           T.StructField("lone", T.BooleanType()), *(T.StructField(n, T.LongType()) for n in names)])
    return with_places(docs.select(*ID, "text"), places.select(*ID, "first", "last", "lone"), "inner").mapInArrow(listed, schema)


def deep_leaves(part: DataFrame, depths: tuple[int, ...]) -> DataFrame:
    """Leaves below inner nodes at the greatest depth, of suffixes sorted by prefix."""
    names = [f"p{depth}" for depth in depths]

    def leaves(batches):
        held = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            shared = np.ones(len(table) - 1, bool)  # neighbours part below the greatest depth
            for name in names:
                column = table.column(name).to_numpy()
                shared &= column[1:] == column[:-1]
            inner = np.r_[False, shared] | np.r_[shared, False]
            if held is not None and held_inner:
                inner[0] = True
            # The last leaf waits for its next neighbour.
            found = np.flatnonzero(inner[:-1] & table.column("lone").to_numpy(zero_copy_only=False)[:-1])
            yield table.take(pa.array(found)).select([*ID, "start"])
            held, held_inner = table.slice(len(table) - 1), bool(inner[-1])
        if held is not None and held_inner and held.column("lone")[0].as_py():
            yield held.select([*ID, "start"])

    return part.mapInArrow(leaves, part.select(*ID, "start").schema)


def repeated_suffixes(rows: DataFrame, depths: tuple[int, ...], group_size: int, scratch: Scratch) -> DataFrame:
    """Places of the ``lone`` suffixes whose first ``depths[-1]`` words recur."""
    names = [f"p{depth}" for depth in depths]
    group = F.lit(None).cast("long")
    split = rows
    for name in reversed(names[:-1]):
        # Few prefixes are as frequent; once they are written, their size decides how they are joined.
        large = scratch.put(rows.groupBy(name).count().where(F.col("count") > group_size)
                            .select(name, F.lit(True).alias(f"{name}_large")))
        split = split.join(large, name, "left")
        group = F.when(F.col(f"{name}_large").isNull(), F.col(name)).otherwise(group)
    split = split.select(*rows.columns, group.alias("part"))
    part = split.where("part IS NOT NULL").repartition("part").sortWithinPartitions("part", *names)
    # What still exceeds a part at the last split is counted by its whole prefix.
    rest = split.where("part IS NULL")
    deep = rest.groupBy(names[-1]).count().where("count > 1").select(names[-1])
    return (deep_leaves(part, depths)
            .unionByName(rest.where("lone").join(deep, names[-1]).select(*ID, "start")))


def remove_repeated_words(spark: SparkSession, documents: DataFrame, length: int = 35,
                          group_size: int = 200_000) -> DataFrame:
    """Remove each word covered by a run of ``length`` words that also starts elsewhere.

    Words are runs of other characters than ASCII white space, unchanged; a
    NULL text has none.  Runs never cross documents, may lie in the same one
    and may overlap, and are judged on the input.  All copies go, the first
    included.  Returns per row of ``documents`` (equal rows are copies of each
    other): its other columns in the struct ``row``, ``total`` and ``removed``
    words, the maximal removed ``spans`` of words and the ``kept`` text, its
    words joined by one blank.
    """
    if length < 2 * SIEVE:
        raise ValueError(f"length must be at least {2 * SIEVE}")
    depths = (SIEVE // 2, length // 2, length)
    scratch = Scratch(spark, "suffix-trees")
    docs = identified(documents)
    runs = scratch.put(window_runs(docs, WORDS, length, SIEVE).drop("anchor"))
    matches = scratch.put(repeated_beginnings(runs))
    hits = scratch.put(runs.join(matches, ["key", "region"]))
    scratch.drop(runs)
    scratch.drop(matches)
    rows = scratch.put(suffixes(docs, one_of_each_region(hits), depths))
    again = scratch.put(repeated_suffixes(rows, depths, group_size, scratch))
    scratch.drop(rows)
    spans = scratch.put(whole_copies(hits, length)
                        .unionByName(again.select(*ID, "start", (F.col("start") + length).alias("stop"))))
    scratch.drop(hits)
    scratch.drop(again)
    return without_spans(docs, spans, WORDS)


ship_by_value(__name__)
