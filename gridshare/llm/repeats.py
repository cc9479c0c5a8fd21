"""Shared steps of the operators that remove repeated passages.

A *window* is a fixed number of consecutive units (bytes or words) of one
document.  ``window_runs`` lists all windows of all documents in runs (see
``text.sampled_runs``): two equal windows always lie in runs of the same
``key``, and two runs of the same ``region`` cover equal text throughout.
Hence whole copies are found by counting runs, and single windows have to be
compared only where one key has several regions.

Rows are identified by ``doc_id`` and a fingerprint of the text, so NULL or
repeated ids are safe: equal rows are copies of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridshare.executors import ship_by_value
from gridshare.llm.text import blocks, buffer_of, sampled_runs, word_hashes, word_spans

ID = ["doc_id", "text_key"]
RUN = ["first", "last", "anchor", "key", "region"]
BYTES, WORDS = "bytes", "words"
#: The bytes of a whole character beyond ASCII in UTF-8.
CHARACTER = (r"[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
             r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}")


def identified(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``text_key``, the fingerprint that tells equal ids apart;
    all columns but the text are kept in the struct ``row``."""
    text = F.col("text").cast("string")
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("row")
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"), others)


def units_of(column: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """One number per byte or word of a text column, and each row's first unit."""
    data, offsets = buffer_of(column)
    if unit == BYTES:
        return data, offsets
    starts, ends, offsets = word_spans(data, offsets)
    return word_hashes(data, starts, ends), offsets


def window_runs(docs: DataFrame, unit: str, window: int, prefix: int) -> DataFrame:
    """The runs of all windows of ``identified`` documents."""
    def runs(batches):
        for batch in (block for whole in batches for block in blocks(whole, "text")):
            found = sampled_runs(*units_of(batch.column("text"), unit), window, prefix)
            doc = pa.array(found["doc"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(name).take(doc) for name in ID] + [pa.array(found[name]) for name in RUN],
                names=ID + RUN)

    schema = T.StructType([docs.schema[name] for name in ID]
                          + [T.StructField(name, T.LongType()) for name in RUN])
    return docs.select(*ID, "text").mapInArrow(runs, schema)


def same_row(left: DataFrame, right: DataFrame):
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Documents with the array ``places`` of their rows in ``places``."""
    fields = [name for name in places.columns if name not in ID]
    by_doc = places.groupBy(*ID).agg(F.collect_list(F.struct(*fields)).alias("places"))
    return docs.join(by_doc, same_row(docs, by_doc), how).select(docs["*"], by_doc["places"])


def whole_copies(hits: DataFrame, length: int) -> DataFrame:
    """The spans of runs whose whole region occurs more than once."""
    return hits.where("copies > 1").select(*ID, F.col("first").alias("start"), (F.col("last") + length).alias("stop"))


def one_of_each_region(hits: DataFrame) -> DataFrame:
    """One place of every region that shares its key with other regions; it is
    ``lone`` if the region has no copy, so that its windows are undecided."""
    place = F.struct(*ID, "first", "last", "regions", (F.col("copies") == 1).alias("lone"))
    return (hits.where("regions > 1").groupBy("key", "region").agg(F.min(place).alias("place"))
            .select("key", "place.*"))


def merged_spans(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans as maximal, ascending, disjoint spans."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > reach[:-1]
    return start[new], reach[np.r_[new[1:], True]]


def without_spans(docs: DataFrame, spans: DataFrame, unit: str) -> DataFrame:
    """Cut ``spans`` (doc_id, text_key, start, stop, in units) out of the documents.

    Returns per document: its other columns as ``row``, ``total`` units,
    ``removed`` units, the maximal removed ``spans``, and ``kept``, the
    remaining UTF-8 bytes (of words: joined by one blank).
    """
    def cut(batches):
        for batch in (block for whole in batches for block in blocks(whole, "text")):
            data, offsets = buffer_of(batch.column("text"))
            places = batch.column("places")
            inner = places.flatten()
            start, stop = (inner.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            sizes = places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            at = np.r_[0, np.cumsum(sizes)]
            totals, removed, kept, counts, spans = [], [], [], [0], []
            raw_all = data.tobytes()
            for i in range(len(batch)):
                raw = raw_all[offsets[i]:offsets[i + 1]]
                parts = raw if unit == BYTES else raw.split()
                totals.append(len(parts))
                gone = 0
                if sizes[i]:
                    low, high = merged_spans(start[at[i]:at[i + 1]], stop[at[i]:at[i + 1]])
                    spans.append((low, high))
                    counts.append(len(low))
                    gone = int((high - low).sum())
                    edges = zip([0, *high.tolist()], [*low.tolist(), len(parts)])
                    rest = [parts[a:b] for a, b in edges]
                    parts = b"".join(rest) if unit == BYTES else [word for piece in rest for word in piece]
                else:
                    counts.append(0)
                removed.append(gone)
                kept.append(parts if unit == BYTES else b" ".join(parts))
            low, high = (np.concatenate([s[k] for s in spans] or [np.zeros(0, np.int64)]) for k in (0, 1))
            pairs = pa.StructArray.from_arrays([pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["start", "stop"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pairs), pa.array(kept, pa.binary())],
                names=["row", "total", "removed", "spans", "kept"])

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])
    schema = T.StructType([docs.schema["row"], T.StructField("total", T.LongType()),
                           T.StructField("removed", T.LongType()), T.StructField("spans", T.ArrayType(span)),
                           T.StructField("kept", T.BinaryType())])
    return with_places(docs, spans.select(*ID, "start", "stop"), "left").mapInArrow(cut, schema)


def readable(kept: Column) -> Column:
    """``kept`` bytes as text, without what is left of characters that a cut split."""
    text = kept.cast("string")  # the bytes as they are
    latin = F.decode(kept, "ISO-8859-1")  # one character for each byte
    whole = F.encode(F.regexp_replace(latin, f"({CHARACTER})|[\\x80-\\xFF]", "$1"), "ISO-8859-1")
    return F.when(F.is_valid_utf8(text), text).otherwise(whole.cast("string"))


ship_by_value(__name__)
