"""How much the sources of each language differ in the words they use.

Every source of a language has a sparse array of term ids and counts, sorted by
id and split into blocks of ids.  A task takes the arrays of two sources for
one block: a galloping search of the shorter array in the longer one finds the
common terms, and these, the terms of either side alone and (by their number)
the terms of neither are priced.  The price is the same seen from both sources,
so each unordered pair is merged once.

The price of a term compares its smoothed frequencies ``p`` and ``q`` in parts
of a billion: floor((p-q)² / (p+q)).  All arithmetic is on whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridshare.executors import ship_by_value
from gridshare.llm.features import LOWER
from gridshare.llm.scratch import Scratch
from gridshare.llm.text import word_spans
from gridshare.llm.words import LOWER_BYTES, coded, column_of, grouped, owners, summed, text_slices

#: Terms are runs of ASCII letters and other characters beyond ASCII.
NO_TERM = (np.arange(256) < 128) & ~((LOWER >= 97) & (LOWER <= 122))

#: Most terms in a block of ids, which bounds the arrays that a task holds.
BLOCK_TERMS = 1 << 16

def group_terms(documents: DataFrame, least: int) -> DataFrame:
    """Occurrences ``n`` in each (lang, source) of the terms in at least ``least``
    documents of their language, and all their occurrences ``in_lang``."""
    def count(batches):
        for batch in batches:
            groups = [coded(batch.column(name)) for name in ("lang", "source")]
            for low, data, offsets in text_slices(batch.column("text")):
                data = LOWER_BYTES[data]
                starts, ends, firsts = word_spans(data, offsets, NO_TERM)
                if not len(starts):
                    continue
                terms = column_of(data[~NO_TERM[data]], ends - starts)
                doc, (code, size) = owners(firsts), coded(terms)
                one, times, _ = grouped((doc, len(offsets)), (code, size))
                row = doc[one] + low
                first, docs, group = grouped(*[(codes[row], width) for codes, width in groups], (code[one], size))
                n = np.bincount(group, times).astype(np.int64)
                row = pa.array(row[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(row), batch.column("source").take(row), terms.take(pa.array(one[first])).cast(pa.string()),
                     pa.array(n), pa.array(docs, pa.int64())], names=["lang", "source", "term", "n", "docs"])

    def keep(batches):
        found = summed(batches, ["lang", "source", "term"], ["n", "docs"])
        if found is None:
            return
        _, _, group = grouped(coded(found.column("lang")), coded(found.column("term")))
        n, docs = (np.bincount(group, found.column(name).to_numpy()).astype(np.int64)[group] for name in ("n", "docs"))
        rows = pa.array(np.flatnonzero(docs >= least))
        yield pa.RecordBatch.from_arrays([*[found.column(name).take(rows) for name in ("lang", "source", "term", "n")],
                                          pa.array(n).take(rows)], names=["lang", "source", "term", "n", "in_lang"])

    return (documents.mapInArrow(count, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
            .mapInArrow(keep, "lang string, source string, term string, n long, in_lang long"))


def frequency(count: str, size: str, terms: str) -> str:
    """SQL for one plus ``count`` + 2 in parts of a billion of ``size`` + 2 · ``terms``, rounded down."""
    return (f"(1 + (cast({count} + 2 as decimal(20,0)) * cast(1000000000 as decimal(10,0))) "
            f"div greatest(cast({size} as decimal(20,0)) + 2 * {terms}, 1))")


PRICE = "((p - q) * (p - q)) div (p + q)"


def prices(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def merged_price(ids: np.ndarray, p: np.ndarray, p_none: int, other_ids: np.ndarray, q: np.ndarray, q_none: int) -> tuple[int, int]:
    """The price of all terms that either of two sorted arrays has, and their number."""
    if len(ids) > len(other_ids):
        ids, p, p_none, other_ids, q, q_none = other_ids, q, q_none, ids, p, p_none
    at = np.searchsorted(other_ids, ids)
    common = np.zeros(len(ids), bool)
    inside = at < len(other_ids)
    common[inside] = other_ids[at[inside]] == ids[inside]
    alone = np.ones(len(other_ids), bool)
    alone[at[common]] = False
    total = (prices(p[common], q[at[common]]).sum() + prices(p[~common], np.int64(q_none)).sum()
             + prices(q[alone], np.int64(p_none)).sum())
    return int(total), len(ids) + int(alone.sum())


def pair_prices(arrays: DataFrame) -> DataFrame:
    """Price and number of the terms that either source of a pair has, block by block."""
    sides = [arrays.select("lang", "block", *[F.col(name).alias(f"{side}_{name}") for name in ("source", "none", "ids", "p")])
             for side in "ab"]
    pairs = sides[0].join(sides[1], ["lang", "block"]).where("a_source < b_source").drop("block")

    def merge(batches):
        for batch in batches:
            lists = {}
            for name in ("a_ids", "a_p", "b_ids", "b_p"):
                column = batch.column(name)
                edges = np.r_[0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]
                lists[name] = column.flatten().to_numpy(zero_copy_only=False), edges
            none = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("a_none", "b_none")]
            found = []
            for i in range(len(batch)):
                a_ids, a_p, b_ids, b_p = (values[edges[i]:edges[i + 1]] for values, edges in lists.values())
                found.append(merged_price(a_ids, a_p, none[0][i], b_ids, b_p, none[1][i]))
            price, terms = (pa.array([row[k] for row in found], pa.int64()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in ("lang", "a_source", "b_source")], price, terms],
                                             names=["lang", "a_source", "b_source", "price", "terms"])

    text, number = T.StringType(), T.LongType()
    schema = T.StructType([T.StructField(name, text) for name in ("lang", "a_source", "b_source")]
                          + [T.StructField(name, number) for name in ("price", "terms")])
    return pairs.mapInArrow(merge, schema)


def audit_sources(spark: SparkSession, documents: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """Compare every source of a language with the others, and with the language.

    Terms in at least ``least`` documents of their language count.  Part
    ``pair`` has, for each source, every other one with the price of all terms;
    part ``term`` the ``top`` terms that the source uses more than its language
    does.  Both are ranked by value, ties by the item.

    NULL texts, languages and sources are ''.  Repeated rows are documents of
    their own.  A source without terms is compared like any other; a language
    without such terms has prices of 0.  Empty tables give no rows.
    """
    scratch = Scratch(spark, "source-terms")
    rows = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counts = scratch.put(group_terms(rows, least))
    # Written with their ids, which Spark would number otherwise if it made them again.
    terms = scratch.put(counts.select("lang", "term", "in_lang").distinct().withColumn("id", F.monotonically_increasing_id()))
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("in_lang").alias("lang_size"))
    kept = counts.drop("in_lang").join(terms, ["lang", "term"])
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = scratch.put(
        rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
        .select("lang", "source", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("v", F.lit(0)).alias("v"),
                F.coalesce("lang_size", F.lit(0)).alias("lang_size"))
        .withColumn("none", F.expr(frequency("0", "size", "v"))))
    priced = scratch.put(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", F.col("id").bitwiseAND(BLOCK_TERMS - 1).cast("int").alias("id"),
        F.floor(F.col("id") / BLOCK_TERMS).alias("block"), F.expr(frequency("n", "size", "v")).alias("p"),
        F.expr(frequency("in_lang", "lang_size", "v")).alias("q")))

    # A source without terms in a block still meets those of the others.
    entry = F.sort_array(F.collect_list(F.struct("id", "p"))).alias("entries")
    sparse = priced.groupBy("lang", "source", "block").agg(entry)
    arrays = (groups.join(priced.select("lang", "block").distinct(), "lang").join(sparse, ["lang", "source", "block"], "left")
              .select("lang", "source", "block", "none",
                      F.coalesce("entries.id", F.array().cast("array<int>")).alias("ids"),
                      F.coalesce("entries.p", F.array().cast("array<bigint>")).alias("p")))
    merged = pair_prices(arrays).groupBy("lang", "a_source", "b_source").agg(F.sum("price").alias("price"), F.sum("terms").alias("terms"))
    named = groups.select("lang", "v", *[F.col(name).alias(f"_{name}") for name in ("source", "none")])
    pairs = (named.withColumnsRenamed({"_source": "a_source", "_none": "p"})
             .join(named.drop("v").withColumnsRenamed({"_source": "b_source", "_none": "q"}), "lang").where("a_source < b_source")
             .join(merged, ["lang", "a_source", "b_source"], "left")
             .withColumn("value", F.expr(f"coalesce(price, 0) + (v - coalesce(terms, 0)) * ({PRICE})")))
    both = F.inline(F.array(F.struct(F.col("a_source").alias("source"), F.col("b_source").alias("item")),
                            F.struct(F.col("b_source").alias("source"), F.col("a_source").alias("item"))))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = F.row_number().over(order).alias("rank")
    parts = {"pair": pairs.select("lang", both, "value").select("*", ranked),
             "term": (priced.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(PRICE).alias("value"))
                      .select("*", ranked).where(F.col("rank") <= top))}
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pair.unionByName(term)


ship_by_value(__name__)
