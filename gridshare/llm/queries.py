"""Each operator applied to a whole table folder, with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.llm import (collocations, divergence, fingerprints, language, line_labels, mixing, packing, quality,
                           simhash_dedup, substring_dedup, suffix_array_dedup, top_k)
from gridshare.llm.features import is_part
from gridshare.sources.tables import read_table


def remove_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once."""
    cut = suffix_array_dedup.remove_repeated_bytes(spark, read_table(spark, root, "documents"), 400)
    return cut.select("row.doc_id", F.col("total").alias("n_bytes"), F.col("removed").alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of 35 words that occur more than once."""
    cut = substring_dedup.remove_repeated_words(spark, read_table(spark, root, "documents"), 35)
    return cut.select("row.doc_id", F.col("total").alias("n_words"), F.col("removed").alias("n_removed"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token sequences of 1024 that hold every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(spark, read_table(spark, root, "documents"), tokenizer, 1024, 2)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited copies and neighbours."""
    return fingerprints.fingerprint_documents(spark, read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints that differ in 3 bits at most."""
    return simhash_dedup.near_duplicate_groups(spark, read_table(spark, root, "documents"), 3, 3)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, learned from the labels of two thirds of the ids."""
    documents, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    held_out = is_part("doc_id", 3, 1)
    model = quality.fit_quality(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), quality.quality_of(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of all documents, learned from three quarters of the ids."""
    documents = read_table(spark, root, "documents")
    held_out = is_part("doc_id", 4, 2)
    model = language.fit_languages(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language.language_of(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The five greatest integer inner products of every fiftieth vector."""
    rows = read_table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.where(finite).select("vec_id", whole.alias("vector"))
    return top_k.top_products(spark, vectors, vectors.where("vec_id % 50 = 0"), 5)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document gives to a mix of one and a half times the corpus."""
    mix = mixing.mix_sources(spark, read_table(spark, root, "documents"), [5, 2, 1], 1.5, 2)
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words are most bound to each other."""
    return collocations.mine_phrases(spark, read_table(spark, root, "documents"))


def judge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Counts for quality rules, and whether most lines of a document are content."""
    documents, labels = (read_table(spark, root, name) for name in ("documents", "labels"))
    return (line_labels.judge_documents(line_labels.fit_line_field(documents, labels), documents)
            .select("row.doc_id", *line_labels.RULES, "base_failed", "kept", "content"))


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ, and in which terms."""
    return divergence.audit_sources(spark, read_table(spark, root, "documents"))
