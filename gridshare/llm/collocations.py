"""Phrases whose words occur together more often than chance would have it.

The corpus is a weighted de Bruijn graph for each language.  Its nodes are
phrases one word shorter than the longest ones, and an edge joins two nodes
that overlap; it weighs as much as the longest phrase that both spell occurs.
Only edges are counted over the corpus.  A shorter phrase occurs as often as
the edges that begin with it do, and once more for each piece of text that
ends with it, so pieces end in edges of their own.

A node is compacted if all that flows in leaves by one edge: the longer phrase
then says the same, and the shorter one is no candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridshare.executors import ship_by_value
from gridshare.llm.scratch import Scratch
from gridshare.llm.text import word_spans
from gridshare.llm.words import LOWER_BYTES, byte_table, coded, column_of, grouped, owners, summed, text_slices

PIECE_ENDS = byte_table(".,;:!?\n\v\f\r")
BREAKS = PIECE_ENDS | byte_table(" \t")

#: Parts in which the best phrases of a language are found first.
PARTS = 64


def edges_of(text: pa.Array, lang: pa.Array) -> Iterator[pa.RecordBatch]:
    """Edges of some texts with their weights: the first two words, and the third.

    Where a piece ends before, ``next`` is NULL and ``node`` may be one word.
    """
    languages = coded(lang)
    for low, data, offsets in text_slices(text):
        data = LOWER_BYTES[data]
        starts, ends, firsts = word_spans(data, offsets, BREAKS)
        if not len(starts):
            continue
        words = column_of(data[~BREAKS[data]], ends - starts)
        doc = owners(firsts)
        piece = np.cumsum(PIECE_ENDS[data])[starts]
        code, size = coded(words)
        after = np.zeros((2, len(code)), np.int64)  # the next word and the one after it, 0 behind the end of the piece
        same = (doc[1:] == doc[:-1]) & (piece[1:] == piece[:-1])
        after[0, :-1] = np.where(same, code[1:], 0)
        after[1, :-1] = np.where(same, after[0, 1:], 0)
        first, count, _ = grouped((languages[0][doc + low], languages[1]), (code, size), (after[0], size), (after[1], size))
        one, two, three = (words.take(pa.array(first + i, mask=gone)) for i, gone in
                           enumerate((np.zeros(len(first), bool), after[0, first] == 0, after[1, first] == 0)))
        node = pc.coalesce(pc.binary_join_element_wise(one, two, pa.scalar(" ", pa.large_string())), one)
        yield pa.RecordBatch.from_arrays(
            [lang.take(pa.array(doc[first] + low)), node.cast(pa.string()), three.cast(pa.string()), pa.array(count, pa.int64())],
            names=["lang", "node", "next", "n"])


def count_phrases(documents: DataFrame, least: int) -> DataFrame:
    """How often phrases of one to three words occur, by their number of ``words``.

    The edges of a node meet in one task, which sums them, and takes from them
    the node and its share of the words.  Two and three words are listed if they
    occur ``least`` times, with the ``heaviest`` edge of a node; of words, each
    task gives its part.  A node has at most one edge for every word there is.
    """
    def edges(batches):
        for batch in batches:
            yield from edges_of(batch.column("text"), batch.column("lang"))

    def totals(batches):
        found = summed(batches, ["lang", "node", "next"], ["n"])
        if found is None:
            return
        lang, node, following, n = found.columns
        n, goes_on = n.to_numpy(), following.is_valid().to_numpy(zero_copy_only=False)
        often = goes_on & (n >= least)
        yield phrases(lang, pc.binary_join_element_wise(node, following, " "), n, n * 0, np.flatnonzero(often), 3)

        first, _, group = grouped(coded(lang), coded(node))
        flow = np.bincount(group, n).astype(np.int64)
        heaviest = np.zeros(len(first), np.int64)
        np.maximum.at(heaviest, group[often], n[often])
        lang, node = lang.take(pa.array(first)), node.take(pa.array(first))
        pair = pc.match_substring(node, " ").to_numpy(zero_copy_only=False)
        yield phrases(lang, node, flow, heaviest, np.flatnonzero(pair & (flow >= least)), 2)

        word = pc.list_element(pc.split_pattern(node, " ", max_splits=1), 0)
        first, _, group = grouped(coded(lang), coded(word))
        flow = np.bincount(group, flow).astype(np.int64)
        yield phrases(lang.take(pa.array(first)), word.take(pa.array(first)), flow, flow * 0, np.arange(len(first)), 1)

    def phrases(lang, phrase, f, heaviest, rows, words):
        at = pa.array(rows)
        return pa.RecordBatch.from_arrays([lang.take(at), phrase.take(at), pa.array(f[rows]), pa.array(heaviest[rows]),
                                           pa.array(np.full(len(rows), words, np.int32))], names=["lang", "phrase", "f", "heaviest", "words"])

    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                            F.col("text").cast("string").alias("text"))
    return (rows.mapInArrow(edges, "lang string, node string, next string, n long").repartition("lang", "node")
            .mapInArrow(totals, "lang string, phrase string, f long, heaviest long, words int"))


def first_word(phrase: str) -> Column:
    return F.substring_index(phrase, " ", 1)


def rest_of(phrase: Column) -> Column:
    """A phrase without its first word."""
    return phrase.substr(F.instr(phrase, " ") + 1, F.length(phrase))


def candidate_phrases(pairs: DataFrame, triples: DataFrame, contained: int) -> DataFrame:
    """Frequent phrases that are not mostly parts of one longer frequent phrase, with their cuts."""
    ending = triples.groupBy("lang", rest_of(F.col("phrase")).alias("phrase")).agg(F.max("a").alias("before"))
    longer = F.greatest("heaviest", F.coalesce("before", F.lit(0)))
    open_pairs = (pairs.where("heaviest < a")  # the others are compacted
                  .join(ending, ["lang", "phrase"], "left").where(100 * longer < contained * F.col("a")))
    return open_pairs.select("lang", "phrase", "a").unionByName(triples)


def mine_phrases(spark: SparkSession, documents: DataFrame, least: int = 10, contained: int = 50,
                 best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two or three words in each language.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends
    and into words at blanks and tabs.  A phrase that occurs ``a`` times, at
    least ``least``, is cut in two where its parts are most frequent by
    themselves: ``score`` is floor(1,000,000·a² / (l·r)) for parts that occur l
    and r times, and the lowest one counts (ties: the earliest cut).  A phrase
    goes if one longer phrase holds ``contained`` percent of it.

    NULL texts are empty, and NULL languages are ``und``.  Repeated rows count
    as often as they occur.  Languages without such a phrase, and empty tables,
    give no rows.  ``n`` is the number of words of the language.
    """
    scratch = Scratch(spark, "phrase-graph")
    counts = scratch.put(count_phrases(documents, least))
    words = scratch.put(counts.where("words = 1").groupBy("lang", F.col("phrase").alias("part")).agg(F.sum("f").alias("f")))
    sizes = words.groupBy("lang").agg(F.sum("f").alias("n"))
    pairs = counts.where("words = 2").select("lang", "phrase", F.col("f").alias("a"), "heaviest")
    triples = counts.where("words = 3").select("lang", "phrase", F.col("f").alias("a"))
    phrase = F.col("phrase")
    after_one = F.struct(F.lit(1).alias("k"), first_word("phrase").alias("left"), rest_of(phrase).alias("right"))
    after_two = F.struct(F.lit(2).alias("k"), F.substring_index(phrase, " ", 2).alias("left"),
                         F.substring_index(phrase, " ", -1).alias("right"))
    cuts = F.when(F.length(phrase) - F.length(F.replace(phrase, F.lit(" "))) > 1, F.array(after_one, after_two)).otherwise(F.array(after_one))
    parts = words.where(F.col("f") >= least).unionByName(pairs.select("lang", phrase.alias("part"), F.col("a").alias("f")))
    sides = {side: parts.withColumnsRenamed({"part": side, "f": side[0]}) for side in ("left", "right")}
    cut = (candidate_phrases(pairs, triples, contained).select("lang", "phrase", "a", F.inline(cuts))
           .join(sides["left"], ["lang", "left"]).join(sides["right"], ["lang", "right"])
           .withColumn("score", F.expr(SCORE)))
    scored = (cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    order = [F.col("score").desc(), F.col("a").desc(), phrase]
    # The best of many parts first, so that no task sorts all phrases of a language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    few = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return (few.withColumn("rank", rank).where(F.col("rank") <= best).join(sizes, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


# Products of counts may pass 64 bits; decimals hold them exactly, and ``div`` drops the fraction.
SCORE = ("(cast(a as decimal(19,0)) * cast(a as decimal(19,0)) * cast(1000000 as decimal(7,0))) "
         "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")

ship_by_value(__name__)
