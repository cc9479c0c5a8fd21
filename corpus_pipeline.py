"""From raw documents to packed training sequences.

Each stage of ``STAGES`` takes (spark, docs, sf_dir), where ``docs`` is what
the stage before it kept, and ``sf_dir`` the folder of the input tables.  All
but the last return the columns of ``documents``.  NULL ids and equal rows
pass like any others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.llm import language, mixing, packing, simhash_dedup, suffix_array_dedup
from gridshare.llm.repeats import readable
from gridshare.llm.scratch import Scratch
from gridshare.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or far from every language; name the language found."""
    model = language.fit_languages(docs)
    found = docs.select(F.struct("*").alias("row"), language.language_of(model, F.col("text")).alias("found"))
    return found.where("found.accepted").select(
        *[F.col("found.lang") if name == "lang" else F.col(f"row.`{name}`") for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-equal SimHash fingerprints."""
    # Written, as the numbers would differ if Spark split the input otherwise when it computes them again.
    numbered = Scratch(spark, "numbered-documents").put(
        docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    texts = numbered.select(F.struct("row.doc_id", "number").alias("doc_id"), "row.text")
    groups = simhash_dedup.near_duplicate_groups(spark, texts, shingle=3, max_bits=3)
    first = groups.where("doc_id = component_id").select("doc_id.number")
    return numbered.join(first, "number", "left_semi").select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut byte strings that occur more than once; documents left without text go.

    Where a cut splits a character, its remaining bytes go too.
    """
    cut = suffix_array_dedup.remove_repeated_bytes(spark, docs, 400)
    cut = cut.withColumn("text", readable(F.col("kept")))
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")}
    return cut.where("removed < total").select(*[columns.get(name, F.col(f"row.`{name}`")) for name in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights."""
    return mixing.mixed_documents(mixing.mix_sources(spark, docs, [5, 2, 1], share=1.5, most=2))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(spark, docs, tokenizer, 1024, 2)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each keeps is written and read again."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.put(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
