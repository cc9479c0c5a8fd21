"""Word columns cut out of text columns, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from gridshare.executors import ship_by_value
from gridshare.llm.features import LOWER
from gridshare.llm.text import buffer_of

#: Text handled at once.  Larger slices hold more repeats, which are counted before the shuffle.
SLICE = 4 << 20

LOWER_BYTES = LOWER.astype(np.uint8)


def byte_table(characters: str) -> np.ndarray:
    """Which bytes are one of these ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


def text_slices(column: pa.Array, size: int = SLICE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first row, the bytes and the offsets of successive slices of whole texts (NULL: empty)."""
    data, offsets = buffer_of(column)
    low = 0
    while low < len(column):
        high = max(int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1, low + 1)
        yield low, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def column_of(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A text column of consecutive stretches of ``data``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(pa.large_string(), len(lengths),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def owners(firsts: np.ndarray) -> np.ndarray:
    """The document of every word, from the first word of each document."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def coded(column: pa.Array) -> tuple[np.ndarray, int]:
    """A number for every value of a column (0: NULL), and how many numbers there may be."""
    column = column.dictionary_encode()
    return column.indices.cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False) + 1, len(column.dictionary) + 1


def grouped(*keys: tuple[np.ndarray, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of rows that are equal in all ``keys`` (numbers below a size): the
    first row and the size of each group, and the group of every row."""
    code, size = keys[0]
    for more, width in keys[1:]:
        if size * width >= 2**63:
            code = np.unique(code, return_inverse=True)[1]
            size = len(code)
        code, size = code * width + more, size * width
    _, first, group, count = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
    return first, count, group


def _summed(batches: list[pa.RecordBatch], keys: list[str], sums: list[str]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    first, _, group = grouped(*[coded(table.column(name)) for name in keys])
    columns = [table.column(name).take(pa.array(first)) for name in keys]
    columns += [pa.array(np.bincount(group, table.column(name).to_numpy()).astype(np.int64)) for name in sums]
    return pa.RecordBatch.from_arrays(columns, names=[*keys, *sums])


def summed(batches: Iterator[pa.RecordBatch], keys: list[str], sums: list[str], held: int = 1 << 22) -> pa.RecordBatch | None:
    """Totals of a task's rows by ``keys``, in one batch; None if there are no rows.

    Where most keys are rare, this takes a fraction of the time of a hash
    aggregation by strings.  More than ``held`` rows are summed as they come,
    so that the memory goes by the number of different keys.
    """
    parts, rows, limit = [], 0, held
    for batch in batches:
        if len(batch):
            parts.append(batch)
            rows += len(batch)
        if rows > limit:
            parts = [_summed(parts, keys, sums)]
            rows = len(parts[0])
            limit = max(held, 2 * rows)
    return _summed(parts, keys, sums) if parts else None


ship_by_value(__name__)
