"""Group documents whose SimHash fingerprints differ in few bits.

Fingerprints are cut into a ring of segments.  If two of them differ in at
most ``max_bits`` bits, then from some segment on every chain of l consecutive
segments differs in at most l * max_bits / segments bits (the pigeonring
principle).  The first segments of that chain must therefore be equal, and of
the next few only one may differ.  These equal segments are the keys that
candidates share; the budgets of all longer chains prune them before the full
distance is taken.

Equal fingerprints are one node from the start, so copies cost nothing, and
the candidates of a key are reduced to a spanning forest where they are found,
so a group never sends out all its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridshare.executors import ship_by_value
from gridshare.llm.components import connected_components
from gridshare.llm.scratch import Scratch
from gridshare.llm.text import buffer_of

SEED = 42
SEGMENTS, WIDTH = 8, 8
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Per document the bits that are set in over half of its hashes."""
    out = np.zeros(len(firsts) - 1, np.uint64)
    sizes = np.diff(firsts)
    some = np.flatnonzero(sizes)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts = np.add.reduceat(bits, firsts[some], axis=0, dtype=np.int32)
        most = counts * 2 > sizes[some][:, None]
        out[some] = np.packbits(most, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id and the ``fingerprint`` (as a signed long) of every document."""
    def marked(batches):
        for batch in batches:
            data, offsets = buffer_of(batch.column("text"))
            raw = data.tobytes().translate(LOWER)
            hashes, firsts, out = [], [0], []
            for i in range(len(batch)):
                words = raw[offsets[i]:offsets[i + 1]].split()
                if words:
                    text = b" ".join(words)
                    ends = np.cumsum([len(word) + 1 for word in words]) - 1
                    starts = [0, *(ends[:-1] + 1).tolist()]
                    ends = ends[min(shingle, len(words)) - 1:].tolist()
                    hashes += [xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in zip(starts, ends)]
                firsts.append(firsts[-1] + len(words) - min(shingle, len(words)) + 1 if words else firsts[-1])
                if len(hashes) > 200_000 or i == len(batch) - 1:
                    out.append(simhash(np.array(hashes, np.uint64), np.array(firsts)))
                    hashes, firsts = [], [0]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.concatenate(out).view(np.int64))], names=["doc_id", "fingerprint"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(marked, schema)


def chain_budgets(max_bits: int) -> list[int]:
    """Bits in which a chain of 1, 2, ... segments may differ."""
    return [length * max_bits // SEGMENTS for length in range(1, SEGMENTS + 1)]


def ring_keys(max_bits: int) -> list[tuple[int, int]]:
    """(start segment, mask over the rotated fingerprint) of every candidate key."""
    budgets = chain_budgets(max_bits)
    equal = budgets.count(0)
    loose = range(equal, equal + budgets.count(1))
    keep = [set(range(equal)) | set(chosen) for chosen in combinations(loose, max(len(loose) - 1, 0))]
    masks = [sum(0xFF << (WIDTH * segment) for segment in segments) for segments in keep]
    return [(start, mask) for start in range(SEGMENTS) for mask in masks]


def rotated(x: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The fingerprint with segment ``start`` in the lowest place."""
    shift = (start * WIDTH).astype(np.uint64)
    return (x >> shift) | (x << ((np.uint64(64) - shift) & np.uint64(63)))


def forest(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of ``roots`` that the links a-b connect."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        open_ = low < high
        if not open_.any():
            return roots
        a, b = a[open_], b[open_]
        np.minimum.at(roots, high[open_], low[open_])
        while (roots[roots] != roots).any():
            roots = roots[roots]


def linked(keys: np.ndarray, starts: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """The root row of every row, where rows of one key link within ``max_bits``."""
    roots = np.arange(len(keys))
    budgets = chain_budgets(max_bits)
    turned = rotated(prints, starts)
    left, right, held = [], [], 0
    row, step = np.arange(len(keys)), 1
    while len(row):
        row = row[row + step < len(keys)]
        row = row[keys[row] == keys[row + step]]
        near = row
        for length, budget in enumerate(budgets, 1):
            chain = np.uint64(2**(WIDTH * length) - 1)
            near = near[np.bitwise_count((turned[near] ^ turned[near + step]) & chain) <= budget]
        left.append(near)
        right.append(near + step)
        held += len(near)
        if held > 1_000_000:
            roots, left, right, held = forest(roots, np.concatenate(left), np.concatenate(right)), [], [], 0
        step += 1
    return forest(roots, np.concatenate(left), np.concatenate(right)) if held else roots


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``prints`` within ``max_bits``."""
    ring = ring_keys(max_bits)

    def keyed(batches):
        for batch in batches:
            own = batch.column("fingerprint").to_numpy().view(np.uint64)
            for number, (start, mask) in enumerate(ring):
                key = rotated(own, np.full(len(own), start)) & np.uint64(mask)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), number, np.int32)), pa.array(key.view(np.int64)), batch.column("fingerprint")],
                    names=["ring", "key", "fingerprint"])

    def links(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            ring_of, keys = batch.column("ring").to_numpy(), batch.column("key").to_numpy()
            changes = np.flatnonzero((ring_of[1:] != ring_of[:-1]) | (keys[1:] != keys[:-1]))
            new = bool(held) and (held[-1].column("ring")[-1].as_py(), held[-1].column("key")[-1].as_py()) != (ring_of[0], keys[0])
            split = int(changes[-1]) + 1 if len(changes) else 0
            if split or new:
                yield found([*held, batch.slice(0, split)])
                held = []
            held.append(batch.slice(split))
        if held:
            yield found(held)

    def found(parts):
        table = pa.Table.from_batches(parts)
        ring_of, keys, own = (table.column(n).to_numpy() for n in ("ring", "key", "fingerprint"))
        group = np.cumsum(np.r_[False, (ring_of[1:] != ring_of[:-1]) | (keys[1:] != keys[:-1])])
        starts = np.array([start for start, _ in ring])[ring_of]
        roots = linked(group, starts, own.view(np.uint64), max_bits)
        tied = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.RecordBatch.from_arrays([pa.array(own[tied]), pa.array(own[roots[tied]])], names=["a", "b"])

    long = T.LongType()
    rows = prints.select("fingerprint").mapInArrow(keyed, T.StructType([
        T.StructField("ring", T.IntegerType()), T.StructField("key", long), T.StructField("fingerprint", long)]))
    return (rows.repartition("ring", "key").sortWithinPartitions("ring", "key")
            .mapInArrow(links, T.StructType([T.StructField("a", long), T.StructField("b", long)])))


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint all documents and group those that near fingerprints connect.

    Words are runs of other characters than ASCII white space, A-Z in lower
    case.  Each ``shingle`` of words, repeats included, votes with the XXH64 of
    its words joined by blanks; a shorter text is one shingle, and one without
    words (or NULL) has fingerprint zero and links like any other.  Returns per
    row of ``documents``: doc_id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the least doc_id that links of at most ``max_bits``
    differing bits reach, over any number of documents.  Other columns are
    ignored; NULL ids never name a group unless it has no other.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 0 to {SEGMENTS - 1}")
    scratch = Scratch(spark, "simhash")
    marked = scratch.put(fingerprints(documents, shingle))
    prints = scratch.put(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = connected_components(near_links(prints, max_bits), scratch)
    rooted = prints.join(roots.withColumnRenamed("a", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = scratch.put(rooted.join(least, "root").select("fingerprint", "component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return marked.join(named, "fingerprint").select("doc_id", digits, "component_id")


ship_by_value(__name__)
