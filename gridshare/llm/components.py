"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.llm.scratch import Scratch


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(a, root) for every linked node but the roots, from ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the least node it knows.  The
    number of steps grows with the logarithm of the longest path, and the
    links never outgrow the input.
    """
    links = scratch.put(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("root"))
        larger = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                  .distinct())
        larger = scratch.put(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = (larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
                   .unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        smaller = scratch.put(smaller)
        scratch.drop(links)
        scratch.drop(larger)
        links, after = smaller, _state(smaller)
        if after == before:
            return links.select("a", F.col("b").alias("root"))
        before = after
