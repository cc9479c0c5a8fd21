"""Mix the sources of a corpus to target weights.

Every source is to contribute words in proportion to its weight, but no
document may be repeated more than ``most`` times.  Filling works like water
in vessels of different heights: sources that reach their limit are clamped,
and what they cannot take is shared out again by weight among the others,
until no source is above its limit.  Each document then goes in as often as
its source needs: whole repetitions first, and one more for a seeded choice of
documents that makes up the fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a document's seeded place that name its bucket, and its part of the bucket.
BUCKET_BITS, PART_BITS = 10, 20


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words that each source is to contribute.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources by
    code point, NULL last, take ``weights`` in turn.  Sorted by the water level
    at which they are full, the clamped sources come first, so one pass of
    running sums finds the level at which all the others stay.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    turn = F.array(*[F.lit(float(weight)) for weight in weights])
    filled = (sizes.withColumn("weight", turn[(F.row_number().over(by_name) - 1) % len(weights)])
              .withColumn("limit", F.col("source_size") * F.lit(float(most)))
              .withColumn("full_at", F.col("limit") / F.col("weight"))
              .withColumn("wanted", F.sum("source_size").over(every) * F.lit(float(share)))
              .withColumn("below", F.sum("limit").over(by_level) - F.col("limit"))
              .withColumn("open", F.sum("weight").over(every) - F.sum("weight").over(by_level) + F.col("weight"))
              .withColumn("level", (F.col("wanted") - F.col("below")) / F.col("open"))
              .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"),
                                                F.struct(F.row_number().over(by_level).alias("n"), "level")))
                          .over(every)["level"]))
    return filled.select("source", "source_size", F.coalesce(
        F.least("limit", F.col("level") * F.col("weight")), F.col("limit")).alias("target"))


def mix_sources(spark: SparkSession, documents: DataFrame, weights: list[float], share: float = 1.5,
                most: int = 2, seed: int = 9) -> DataFrame:
    """How often every document goes into the mix.

    The mix has ``share`` times the words of ``documents``, as far as the limit
    of ``most`` repetitions allows.  Returns all columns of ``documents`` in
    the struct ``row``, with ``size`` in words (of a NULL text: 0), the
    ``source_size`` and ``target`` of its source, and ``copies``.  The same
    seed gives the same mix.  NULL is a source of its own, a source without
    words has target 0, and equal rows go in together.
    """
    scratch = Scratch(spark, "mixing")
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")), 1)
    rows = documents.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"),
                            size.alias("size"), place.alias("place"))
    narrow = scratch.put(rows.select("source", "size", "place"))
    bucket = F.shiftrightunsigned("place", 63 - BUCKET_BITS).alias("bucket")
    counted = scratch.put(narrow.groupBy("source", bucket).agg(F.sum("size").alias("words")))
    targets = source_targets(counted.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = scratch.put(targets.withColumn("whole", F.floor(times))
                          .withColumn("extra", (times - F.col("whole")) * F.col("source_size"))
                          .withColumnRenamed("source", "name"))
    # Documents lie in seeded order.  Those before the place where the words of
    # their source reach the fraction go in once more.  It is looked for in the
    # buckets, then in the parts of one bucket, then among the rows of one part.
    of_source = F.col("source").eqNullSafe(F.col("name"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    turns = "before <= extra AND extra < before + words"
    turning = (counted.withColumn("before", before).join(targets, of_source)
               .where(turns).select("name", "bucket", "before", "extra"))
    part = F.shiftrightunsigned("place", 63 - PART_BITS)
    parts = (narrow.withColumn("own", bucket).join(turning, of_source & (F.col("own") == F.col("bucket")))
             .groupBy("name", "before", "extra", part.alias("part")).agg(F.sum("size").alias("words")))
    within = F.sum("words").over(Window.partitionBy("name").orderBy("part")) - F.col("words")
    turning = scratch.put(parts.withColumn("before", F.col("before") + within).where(turns).select("name", "part", "before", "extra"))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("name").orderBy("place")) - F.col("size") / 2
    ends = (narrow.withColumn("own", part).join(turning, of_source & (F.col("own") == F.col("part")))
            .withColumn("end", F.when(reached <= F.col("extra"), F.col("place"))
                        .otherwise(F.shiftleft("part", 63 - PART_BITS) - 1))
            .groupBy(F.col("name").alias("ended")).agg(F.max("end").alias("end")))
    plan = scratch.put(targets.join(ends, F.col("name").eqNullSafe(F.col("ended")), "left"))
    again = F.coalesce(F.col("place") <= F.col("end"), F.lit(False)).cast("int")
    return rows.join(plan, of_source).select("row", "size", "source_size", "target",
                                             (F.col("whole").cast("int") + again).alias("copies"))


def mixed_documents(mix: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it goes in."""
    return (mix.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row.*"))
