"""Content-defined fingerprints of documents, and how much of one is in another.

A text is cut where a gear hash of the last bytes meets a mask, so that the
cuts move with the text and an edit changes only the chunks it touches.  The
chunk sizes are normalised: before the usual size a stricter mask applies,
after it a looser one.  The fingerprint is the set of chunk digests with their
lengths; the share of its length that another fingerprint holds as well
measures containment.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridshare.executors import ship_by_value
from gridshare.llm.text import BLOCK, BYTE_VALUES, prefix_sums, span_hash

#: Bytes that a gear hash reaches back.
REACH = 16
#: Chunk sizes in bytes; the least keeps bytes before the text out of the first hash.
LEAST, USUAL, MOST = REACH, 40, 240
STRICT, LOOSE = np.uint32(0x7F << 9), np.uint32(0x0F << 9)
GEAR = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash of the last ``REACH`` bytes at every byte."""
    value, reach = GEAR[data], 1
    while reach < REACH:
        value[reach:] += value[:-reach].copy() << np.uint32(reach)
        reach *= 2
    return value


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[list[int], list[int]]:
    """End byte of every chunk of all texts, and how many chunks each text has."""
    value = gear_hashes(data)
    at = np.flatnonzero((value & LOOSE) == 0)
    strict = ((value[at] & STRICT) == 0).tolist()
    at = (at + 1).tolist()
    at.append(2**62)
    strict.append(True)
    ends: list[int] = []
    counts = []
    i = 0
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        before = len(ends)
        while start < stop:
            low, usual, most = start + LEAST, start + USUAL, min(start + MOST, stop)
            while at[i] < low:
                i += 1
            while at[i] < usual and not strict[i]:
                i += 1
            start = min(at[i], most)
            ends.append(start)
        counts.append(len(ends) - before)
    return ends, counts


def chunk_sets(texts: list[bytes]) -> list[dict[int, int]]:
    """Per text its chunk digests with the bytes they stand for."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.r_[0, np.cumsum([len(text) for text in texts])].astype(np.int64)
    if not len(data):
        return [{} for _ in texts]
    ends, counts = chunk_ends(data, offsets)
    ends = np.array(ends)
    starts = np.r_[0, ends[:-1]]
    digests = (span_hash(prefix_sums(BYTE_VALUES[data]), starts, ends) >> np.uint64(24)).tolist()
    sizes = (ends - starts).tolist()
    sets, at = [], 0
    for count in counts:
        sets.append(dict(zip(digests[at:at + count], sizes[at:at + count])))
        at += count
    return sets


def written(chunks: dict[int, int]) -> str:
    """A fingerprint as text: 10 hex digits of digest and 2 of length for each chunk."""
    return "".join(f"{digest:010x}{size:02x}" for digest, size in sorted(chunks.items()))


def containment(chunks: dict[int, int], other: dict[int, int]) -> float:
    """Share of ``chunks``, by length, that ``other`` holds; of two empty sets: 1."""
    if not chunks:
        return float(not other)
    return sum(chunks[digest] for digest in chunks.keys() & other.keys()) / sum(chunks.values())


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def with_following(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Documents dealt out by descending doc_id, each part closed by the next one's first.

    Rows of a partition come sorted by ``part`` and place; the closing row of
    a part (``guest``) repeats the document that follows it.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("place", order)
    steps = [i / parts for i in range(1, parts)]
    edges = docs.select(F.percentile_approx("doc_id", steps, 100 * parts)).first()[0] if steps else None
    edges = sorted(set(edges or []))

    def part_of(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            number = np.searchsorted(np.array(edges), ids.fill_null(0).to_numpy(zero_copy_only=False), "right") + 1
            number = np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, number)
            yield batch.append_column("part", pa.array(-number, pa.int64()))

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(part_of, T.StructType([*rows.schema, T.StructField("part", T.LongType())]))

    tops = {row["part"]: row["top"] for row in
            dealt(docs.select("doc_id", "place")).groupBy("part").agg(F.max("place").alias("top")).collect()}
    order_of_parts = sorted(tops)  # one row for each part
    following = dict(zip(order_of_parts, order_of_parts[1:] + order_of_parts[:1]))
    guests = spark.createDataFrame(
        [(tops[after]["doc_id"], tops[after]["text_key"], part) for part, after in following.items()],
        T.StructType([T.StructField("guest_id", docs.schema["doc_id"].dataType), T.StructField("guest_key", T.LongType()),
                      T.StructField("part", T.LongType())]))
    guests = docs.join(F.broadcast(guests), docs["doc_id"].eqNullSafe(guests["guest_id"])
                       & (docs["place.text_key"] == guests["guest_key"]))
    rows = (dealt(docs).withColumn("guest", F.lit(False))
            .unionByName(guests.select("doc_id", "text", "place", "part", F.lit(True).alias("guest"))))
    return (rows.repartitionById(parts + 1, (-F.col("part")).cast("int")).sortWithinPartitions("part", "guest", F.desc("place"))
            .select("doc_id", "text", "part", "guest"))


def fingerprint_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and its neighbour.

    The neighbour is the next document by descending doc_id (after the last:
    the first; of equal ids, by a hash of the text; NULL ids last).  The edited
    copy has the last third of the code points replaced by as many from the
    neighbour's beginning.  Returns per row of ``documents``: doc_id, n_chars,
    ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (see
    ``written``), and the containment of the document in its edited copy
    (``near_edited``) and in its neighbour (``near_next``).  A NULL text is
    empty; an empty text has an empty fingerprint.  Other columns are ignored.
    """
    def compared(batches):
        last = None
        for batch in batches:
            sizes = np.r_[0, np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))]
            low = 0
            while low < len(batch):  # about BLOCK bytes of text at a time, one row at least
                high = min(max(int(np.searchsorted(sizes, sizes[low] + BLOCK, "right")) - 1, low + 1), low + 500)
                rows = batch.slice(low, high - low).to_pylist()
                low = high
                if last is not None:
                    rows.insert(0, last)
                last = rows[-1]
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a["guest"] and a["part"] == b["part"]]
                if not pairs:
                    continue
                texts = [(row["text"] or "") for row in rows]
                place = {id(row): i for i, row in enumerate(rows)}
                changed = [edited(a["text"] or "", b["text"] or "").encode() for a, b in pairs]
                sets = chunk_sets([text.encode() for text in texts] + changed)
                own, of_edited = sets[:len(rows)], sets[len(rows):]
                out = []
                for (a, b), new, chunks in zip(pairs, changed, of_edited):
                    mine = own[place[id(a)]]
                    out.append((a["doc_id"], len(a["text"] or ""), hashlib.sha256(new).hexdigest(), written(mine),
                                written(chunks), containment(mine, chunks), containment(mine, own[place[id(b)]])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], names=schema.names)

    text, number = T.StringType(), T.DoubleType()
    schema = T.StructType([documents.schema["doc_id"], T.StructField("n_chars", T.LongType())]
                          + [T.StructField(n, text) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")]
                          + [T.StructField(n, number) for n in ("near_edited", "near_next")])
    kinds = [None, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    return with_following(spark, documents).mapInArrow(compared, schema)


ship_by_value(__name__)
