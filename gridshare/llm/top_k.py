"""Exact search for the vectors with the greatest inner products.

Queries go out in blocks of bounded size, and every task searches its part of
the vectors for a whole block.  Vectors are taken by descending length.  All
are rotated to the main axes of the data, so that the first few components
carry most of a product; by Cauchy-Schwarz the rest adds at most the product
of the remaining lengths.  What cannot reach the scores a query already has is
pruned by its length alone, then by this bound, and only the rest is computed
in full, in integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridshare.executors import ship_by_value
from gridshare.llm.scratch import Scratch

#: Queries that are sent to every task at once.
QUERY_BLOCK = 16_384
ROWS, HEAD = 2048, 16
#: Queries that a task compares with ``ROWS`` vectors at once.
QUERIES = 2048


def unpacked(column: pa.Array) -> np.ndarray:
    """Equally long lists of a column as a matrix of long integers."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.int64) if len(column) else np.zeros((0, 0), np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of rows; in floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class Best:
    """The ``k`` best (score, id) of every query so far; ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), np.iinfo(np.int64).min)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def take(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates, which are given pair by pair."""
        rows = np.unique(query)
        query = np.r_[np.repeat(rows, self.k), query]
        scores, ids = np.r_[self.scores[rows].ravel(), scores], np.r_[self.ids[rows].ravel(), ids]
        order = np.lexsort((ids, -1 - scores, query))
        firsts = np.searchsorted(query[order], rows)
        chosen = order[firsts[:, None] + np.arange(self.k)]
        self.scores[rows], self.ids[rows] = scores[chosen], ids[chosen]


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, axes: np.ndarray,
           k: int, floor: np.ndarray | None = None) -> Best:
    """The ``k`` best vectors for every query, but the query's own row.

    ``floor`` has scores that the results of each query reach in any case;
    vectors below are left out.
    """
    best = Best(len(queries), k)
    floor = best.scores[:, -1].copy() if floor is None else floor
    length = np.linalg.norm(vectors.astype(np.float64), axis=1)
    order = np.argsort(-length, kind="stable")
    turned = queries.astype(np.float64) @ axes
    rest = np.linalg.norm(turned[:, HEAD:], axis=1)
    whole = np.linalg.norm(turned, axis=1)
    for low in range(0, len(order), ROWS):
        rows = order[low:low + ROWS]
        least = np.maximum(floor, best.scores[:, -1])
        slack = 1e-9 * whole * length[rows[0]] + 1e-6  # of rounding
        active = np.flatnonzero(whole * length[rows[0]] + slack >= least)
        if not len(active):
            break  # no shorter vector can do better
        head = vectors[rows].astype(np.float64) @ axes
        tail = np.linalg.norm(head[:, HEAD:], axis=1)
        for part in np.split(active, range(QUERIES, len(active), QUERIES)):
            bound = turned[part, :HEAD] @ head[:, :HEAD].T + np.outer(rest[part], tail)
            near = (bound + slack[part, None] >= least[part, None]) & (query_ids[part, None] != ids[rows])
            some = np.flatnonzero(near.any(axis=1))
            if len(some):
                scores = products(queries[part[some]], vectors[rows])
                query, row = np.nonzero(near[some] & (scores >= least[part[some], None]))
                if len(query):
                    best.take(part[some][query], scores[query, row], ids[rows][row])
    return best


def squares(vectors: DataFrame, size: int) -> DataFrame:
    """The sum of all vectors' outer products with themselves: a row ``at`` of the matrix each.

    Every task adds up its own vectors first, so one matrix a task is shuffled.
    """
    def rows_of(at: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * size, pa.array(rows.ravel()))
        return pa.RecordBatch.from_arrays([pa.array(at), lists], names=["at", "row"])

    def multiplied(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                own = unpacked(batch.column("vector")).astype(np.float64)
                total += own.T @ own
        yield rows_of(np.arange(size), total)

    def added(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = batch.column("row").flatten().to_numpy().reshape(len(batch), size)
            for at, row in zip(batch.column("at").to_pylist(), rows):
                total[at] = total[at] + row if at in total else row.copy()
        if total:
            yield rows_of(np.array(list(total)), np.stack(list(total.values())))

    kind = "at long, row array<double>"
    return vectors.select("vector").mapInArrow(multiplied, kind).repartition("at").mapInArrow(added, kind)


def top_products(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` greatest inner products of every query with all other vectors.

    ``vectors`` and ``queries`` have ``vec_id`` and ``vector``, an array of
    whole numbers; shorter ones count as if zeros followed, and rows with NULL
    in either column take no part.  Returns query_id, ``rank`` from 1, vec_id and ``score``, ties to the
    smaller vec_id, and fewer rows where there are fewer vectors.  A vector is
    never matched with rows of its own id; rows that repeat an id and a vector
    count once.
    """
    scratch = Scratch(spark, "top-products")
    size = max(frame.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0] for frame in (vectors, queries))

    def clean(rows: DataFrame) -> DataFrame:
        zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))
        return rows.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(
            F.col("vec_id").cast("long").alias("vec_id"), F.concat(F.col("vector").cast("array<bigint>"), zeros).alias("vector"))

    vectors = scratch.put(clean(vectors).withColumn(
        "length", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)).distinct())
    queries = scratch.put(clean(queries).distinct().withColumn("block", F.floor((F.row_number().over(
        Window.partitionBy(F.pmod(F.xxhash64("vec_id"), F.lit(64))).orderBy("vec_id")) - 1) * 64 / QUERY_BLOCK)))
    longest = vectors.orderBy(F.desc("length"), "vec_id").limit(ROWS).toArrow()
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("query_id", "vec_id", "score")])
    found = spark.createDataFrame([], schema)
    if not longest.num_rows or not size:
        return ranked(found, k)

    total = np.zeros((size, size))
    for at, row in squares(vectors, size).collect():
        total[at] = row
    axes = np.linalg.svd(total)[0]
    head = unpacked(longest.column("vector").combine_chunks()), longest.column("vec_id").to_numpy()
    for block in range(queries.agg(F.coalesce(F.max("block"), F.lit(-1))).first()[0] + 1):
        asked = queries.where(F.col("block") == block).toArrow()  # about QUERY_BLOCK rows
        if not asked.num_rows:
            continue
        asked = unpacked(asked.column("vector").combine_chunks()), asked.column("vec_id").to_numpy()
        floor = search(*asked, *head, axes, k).scores[:, -1]
        sent = spark.sparkContext.broadcast((*asked, floor))
        found = found.unionByName(vectors.select("vec_id", "vector").mapInArrow(_searcher(sent, axes, k), schema))
    return ranked(found, k)


def _searcher(sent, axes: np.ndarray, k: int):
    def searched(batches):
        asked, asked_ids, floor = sent.value
        for batch in batches:
            if len(batch):
                best = search(asked, asked_ids, unpacked(batch.column("vector")), batch.column("vec_id").to_numpy(), axes, k, floor)
                query, place = np.nonzero(best.ids < np.iinfo(np.int64).max)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (asked_ids[query], best.ids[query, place], best.scores[query, place])],
                    names=["query_id", "vec_id", "score"])
    return searched


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


ship_by_value(__name__)
