"""Pack tokenised documents into as few sequences of a fixed length as possible.

Only how many pieces there are of each length decides how they pack, and there
are no more lengths than tokens in a sequence.  So the plan is made from the
counts: pieces longer than a third of a sequence, of which two at most share
one, are matched greedily, each with the longest partner that fits; shorter
ones then go to the smallest gap that holds them.  The plan gives ranges of
equal pieces their sequences, and every piece finds its place by its number
among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridshare.executors import ship_by_value
from gridshare.llm.scratch import Scratch
from gridshare.llm.text import BLOCK, BYTE_VALUES, buffer_of, prefix_sums, span_hash

#: Distinct stretches of text whose tokens a task remembers.
REMEMBERED = 500_000


class RepeatingTokenizer:
    """Token ids of many texts, encoding each distinct stretch of text once.

    A byte-level BPE with the usual split pattern always starts a new token at
    a blank that a printing character follows, on both sides of such a line
    feed, and at punctuation after a letter or digit.  Texts are cut there, outside of the
    tokenizer's added tokens, and the stretches encoded on their own.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [str(token.content).encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.bytes_of[number] = len(token)  # one character stands for one byte
        every = np.arange(256)
        # Non-ASCII: the first bytes of characters that are surely no space.
        self.printing = (every > 0x20) & (every < 0x7F) | (every >= 0xC3) & (every < 0xE0)
        self.word = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
        self.mark = (every > 0x20) & (every < 0x7F) & ~self.word
        self.forget()

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where stretches of text begin."""
        cut = np.zeros(len(data) + 1, bool)
        left, right = data[:-1], data[1:]
        follows = self.printing[right]
        follows[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False  # another document
        cut[1:-1] = (left == 0x0A) & follows | self.word[left] & self.mark[right]
        cut[:-2] |= ((left == 0x20) | (left == 0x0A)) & follows
        raw = data.tobytes()
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                cut[at + 1:at + len(token)] = False
                cut[max(at, 1) - 1] &= data[max(at, 1) - 1] not in (0x20, 0x0A)  # space before it stays whole
                cut[at] = True
                at = raw.find(token, at + 1)
        cut[offsets] = True
        return np.flatnonzero(cut[:-1])

    def forget(self) -> None:
        self.known, self.edges, self.ids = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64), np.zeros(0, np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in the buffer, and each document's first id."""
        starts = self.cuts(data, offsets) if len(data) else offsets[:0]
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        stops = np.r_[starts[1:], len(data)]
        marks = span_hash(prefix_sums(BYTE_VALUES[data]), starts, stops)
        distinct, example, which = np.unique(marks, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != distinct[at < len(self.known)]
        if new.any():
            self.learn(data, distinct[new], starts[example[new]], stops[example[new]])
            at = np.searchsorted(self.known, distinct)
        edges = self.edges[at[which]]
        sizes = edges[:, 1] - edges[:, 0]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(edges[:, 0] - ends + sizes, sizes)]
        return ids, np.r_[0, ends][np.searchsorted(starts, offsets)]

    def learn(self, data: np.ndarray, marks: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> None:
        """Encode new stretches, many at once where their tokens stay apart."""
        raw = data.tobytes()
        first, last = data[starts], data[stops - 1]
        after_blank = (first == 0x20) & self.printing[data[np.minimum(starts + 1, len(data) - 1)]] & (stops - starts > 1)
        in_line = ~after_blank & (self.word | self.mark)[first] & (self.word | self.mark)[last]
        texts, order, lead = [], [], []
        for chosen, between, size in ((after_blank, b"", 2000), (in_line, b"\n", 2000), (~after_blank & ~in_line, b"", 1)):
            rows = np.flatnonzero(chosen)
            parts = [between + raw[a:b] for a, b in zip(starts[rows].tolist(), stops[rows].tolist())]
            texts += [b"".join(parts[i:i + size]).decode() for i in range(0, len(parts), size)]
            order.append(rows)
            lead.append(np.full(len(rows), len(between)))
        order, lead = np.concatenate(order), np.concatenate(lead)
        ids = [np.zeros(0, np.int32)]
        for i in range(0, len(texts), 16):
            ids += [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts[i:i + 16], add_special_tokens=False)]
        ids = np.concatenate(ids)
        reach = np.r_[0, np.cumsum(self.bytes_of[ids])]
        sizes = (stops - starts)[order]
        ends = np.cumsum(sizes + lead)
        edges = np.stack([np.searchsorted(reach, ends - sizes), np.searchsorted(reach, ends)], axis=1) + len(self.ids)
        known = np.r_[self.known, marks[order]]
        sort = np.argsort(known)
        self.known, self.edges, self.ids = known[sort], np.r_[self.edges, edges][sort], np.r_[self.ids, ids]


def token_pieces(spark: SparkSession, documents: DataFrame, tokenizer: str, capacity: int, end_id: int,
                 with_ids: bool) -> DataFrame:
    """Tokenise documents and cut the longer ones into pieces of ``capacity``."""
    with open(tokenizer, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast({"definition": file.read()})

    def pieces(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks share out the cores
        held = sent.value  # lives as long as the worker, and so does what the tokenizer remembers
        if "encoder" not in held:
            held["encoder"] = RepeatingTokenizer(held["definition"])
        encoder = held["encoder"]
        for batch in batches:
            data, offsets = buffer_of(batch.column("text"))
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BLOCK, "right")) - 1)
                ids, firsts = encoder.encode(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                rows, piece, start, length, crc, kept = [], [], [], [], [], []
                for i in range(high - low):
                    own = np.append(ids[firsts[i]:firsts[i + 1]], end_id).astype("<u4")
                    at, size = 0, len(own) % capacity or capacity
                    while at < len(own):
                        part = own[at:at + size]
                        rows.append(low + i)
                        piece.append(0 if at == 0 else piece[-1] + 1)
                        start.append(at)
                        length.append(len(part))
                        crc.append(zlib.crc32(part))
                        if with_ids:
                            kept.append(part.view(np.int32))
                        at, size = at + size, capacity
                columns = [batch.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()),
                           pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                if with_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                low = high

    number = T.LongType()
    schema = T.StructType([documents.schema["doc_id"], T.StructField("piece", T.IntegerType()),
                           T.StructField("start", number), T.StructField("length", number),
                           T.StructField("ids_crc32", number)])
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(pieces, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, in as few sequences as
    matching and best fit find.

    Each entry (length, rank, sequence, offset) places the pieces of a length
    from ``rank`` on, up to the next entry of that length, at ``offset`` in
    consecutive sequences from ``sequence`` on.
    """
    left = {length: count for length, count in counts.items() if count}
    used = dict.fromkeys(left, 0)
    places: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges of sequences
    sizes: list[int] = []                        # the gaps there are, ascending
    sequences = 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        places.append((length, used[length], sequence, offset))
        used[length] += count
        left[length] -= count

    def free(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((sequence, count))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        fits = bisect_left(large, capacity - length + 1) - 1
        while fits >= 0 and (not left[large[fits]] or large[fits] == length and left[length] < 2):
            fits -= 1
        if fits < 0:
            count, partner = left[length], 0
        elif large[fits] == length:
            count, partner = left[length] // 2, length
        else:
            count, partner = min(left[length], left[large[fits]]), large[fits]
        put(length, count, sequences, 0)
        if partner:
            put(partner, count, sequences, length)
        free(capacity - length - partner, sequences, count)
        sequences += count
    for length in sorted((length for length in left if left[length]), reverse=True):
        while left[length]:
            fits = bisect_left(sizes, length)
            if fits == len(sizes):
                count = -(-left[length] // (capacity // length))
                free(capacity, sequences, count)
                sequences += count
                continue
            gap = sizes[fits]
            sequence, room = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[fits]
            count = min(left[length], room)
            put(length, count, sequence, capacity - gap)
            free(gap - length, sequence, count)
            free(gap, sequence + count, room - count)
    return places


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer: str, capacity: int = 1024,
                   end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE definition for ``tokenizers``;
    ``end_id`` follows each document, so an empty or NULL text has one token.
    Only documents longer than a sequence are cut, into full pieces after a
    first one that may be shorter.  Returns per piece: doc_id, ``piece``,
    ``start`` and ``length`` in the document's ids, ``ids_crc32`` of the ids as
    little-endian 32-bit numbers, ``sequence_id`` and ``offset`` there, and
    with ``with_ids`` the ``ids``.  Every row of ``documents`` is packed, equal
    rows and NULL ids included.  Other columns are ignored.
    """
    scratch = Scratch(spark, "packing")
    # The pieces of one length are numbered in as many buckets as tasks.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = scratch.put(token_pieces(spark, documents, tokenizer, capacity, end_id, with_ids)
                         .withColumn("bucket", F.pmod(F.monotonically_increasing_id(), F.lit(buckets))))
    counted = scratch.put(pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n")))
    counts = {row["length"]: row["n"] for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")
    plan = np.array(sorted(plan_sequences(counts, capacity)) or np.zeros((0, 4)), np.int64)
    marks = plan[:, 0] << 40 | plan[:, 1]

    def placed(batches):
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            at = np.searchsorted(marks, length << 40 | rank, "right") - 1
            names = [name for name in batch.schema.names if name != "rank"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names] + [pa.array(plan[at, 2] + rank - plan[at, 1]), pa.array(plan[at, 3])],
                names=[*names, "sequence_id", "offset"])

    same = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    kept = [f for f in pieces.schema if f.name != "bucket"]
    ranked = (pieces.withColumn("number", F.row_number().over(same))
              .join(counted.select("length", "bucket", earlier.alias("earlier")), ["length", "bucket"])
              .select(*[f.name for f in kept], (F.col("earlier") + F.col("number") - 1).alias("rank")))
    return ranked.mapInArrow(placed, T.StructType([*kept, *[T.StructField(n, T.LongType()) for n in ("sequence_id", "offset")]]))


ship_by_value(__name__)
