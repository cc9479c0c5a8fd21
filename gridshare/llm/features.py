"""Hashed text features, and bounded samples of labelled rows to learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridshare.executors import ship_by_value
from gridshare.llm.text import BLOCK, buffer_of

GRAMS = 4096
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32
#: The same, with a blank for every ASCII character but letters.
LETTERS = np.where((np.arange(256) >= 128) | (LOWER >= 97) & (LOWER <= 122), LOWER, 32).astype(np.uint32)


def slices(column: pa.Array, rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The documents of a text column in slices of bounded size (a single
    document at least): their bytes and offsets."""
    data, offsets = buffer_of(column)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + BLOCK, "right")) - 1
        high = min(max(high, low + 1), low + rows, len(column))
        yield data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def hashed_grams(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """The hashed byte trigrams of all documents in order, and each one's document.

    ``table`` maps the bytes first; of ``LETTERS``, grams with two blanks in a
    row do not count, so that what stands between words does not matter.
    """
    if len(data) < 3:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    value = table[data]
    grams = (value[:-2] * np.uint32(0x9E3779B1) + value[1:-1] * np.uint32(0x85EBCA77)
             + value[2:] * np.uint32(0xC2B2AE3D))
    grams = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(20)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = doc[:-2] == doc[2:]
    if table is LETTERS:
        blank = value == 32
        inside &= ~(blank[1:-1] & (blank[:-2] | blank[2:]))
    return grams[inside], doc[:-2][inside]


def gram_counts(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = LOWER) -> np.ndarray:
    """Counts of the hashed byte trigrams of every document."""
    rows = len(offsets) - 1
    grams, doc = hashed_grams(data, offsets, table)
    return np.bincount(doc * GRAMS + grams, minlength=rows * GRAMS).reshape(rows, GRAMS).astype(np.float32)


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay zero."""
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def is_part(column: str, parts: int, part: int):
    """Whether a row's id falls into one of ``parts`` parts, by the CRC-32 of its text."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == part, F.lit(False))


def sampled(labelled: DataFrame, label: str, rows: int, parts: int = 8) -> DataFrame:
    """Up to ``rows`` rows of every label, picked by a hash of doc_id.

    Each label is split into parts that give equally many rows; these are few
    enough for Spark to pick them in each task before the shuffle.
    """
    mark = F.xxhash64("doc_id")
    order = Window.partitionBy(label, F.pmod(mark, F.lit(parts))).orderBy(mark, "doc_id")
    return (labelled.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
            .select("doc_id", F.col(label).alias("label"), F.row_number().over(order).alias("n"))
            .where(F.col("n") <= -(-rows // parts)).drop("n"))


def learning_rows(documents: DataFrame, sample: DataFrame, kind: str, features: Callable) -> list:
    """(features, label) of the sampled documents, computed where they lie.

    ``features`` maps an iterator of text columns to binary columns.  The
    sample holds a bounded number of rows, so it is sent to every task.
    """
    made = F.arrow_udf(features, kind)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    return sorted((bytes(row[0]), row[1]) for row in rows.select(made("text"), "label").collect())


ship_by_value(__name__)
