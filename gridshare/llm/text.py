"""Vectorised reading of text columns inside Spark tasks.

Texts are handled as one byte buffer per Arrow batch with the offsets of the
documents in it.  Spans of bytes or words are compared by polynomial
fingerprints modulo 2**64, which prefix sums give for any span at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridshare.executors import ship_by_value

#: Bytes handled at once; temporary arrays take eight times as much each.
BLOCK = 1 << 20

#: Windows fingerprinted at once, which takes a dozen such arrays.
WINDOWS = 1 << 18

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

RATIO = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_POWERS: dict[str, np.ndarray] = {}


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row (NULL: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, name: str, size: int = BLOCK, edges: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes each in the column ``name``.

    They start at rows that ``edges`` lists in ascending order, from 0 to the
    number of rows (default: at any row), and have one such part at least.
    """
    edges = np.arange(len(batch) + 1) if edges is None else edges
    lengths = pc.binary_length(batch.column(name)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.r_[0, np.cumsum(lengths, dtype=np.int64)][edges]
    i = 0
    while edges[i] < len(batch):
        j = max(int(np.searchsorted(ends, ends[i] + size, "right")) - 1, i + 1)
        yield batch.slice(edges[i], edges[j] - edges[i])
        i = j


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(name: str, ratio: int, n: int) -> np.ndarray:
    have = _POWERS.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, 1024), ratio, np.uint64)
        have[0] = 1
        _POWERS[name] = have = np.multiply.accumulate(have)
    return have[:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` takes the fingerprint of any span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers("up", RATIO, len(values)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start, stop) -> np.ndarray:
    """Fingerprints of the spans [start, stop); equal spans have equal ones."""
    down = _powers("down", pow(RATIO, -1, 2**64), len(sums))
    return mixed((sums[stop] - sums[start]) * down[start])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (run of bytes outside ``breaks``) in the
    buffer, and the index of each document's first word (one more entry at the end)."""
    space = breaks[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = True, True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every word, block by block."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        low = starts[i]
        sums = prefix_sums(BYTE_VALUES[data[low:ends[j - 1]]])
        out[i:j] = span_hash(sums, starts[i:j] - low, ends[i:j] - low)
        i = j
    return out


def sampled_runs(values: np.ndarray, offsets: np.ndarray, window: int, prefix: int) -> dict[str, np.ndarray]:
    """Group all windows of each document into runs around sampled positions.

    ``values`` holds one number per unit (a byte, or a word's fingerprint) and
    ``offsets`` the first unit of each document.  Every stretch of ``window``
    units picks one of its positions by its content alone: the one whose next
    ``prefix`` units have the least fingerprint.  Equal windows therefore pick
    the same place in themselves, wherever they stand.  Consecutive windows
    that pick the same position form a run: its first and last window, the
    position (``anchor``), the fingerprint ``key`` of the prefix there and
    ``region`` of all units that the run's windows cover.
    """
    parts = []
    lengths = np.diff(offsets)
    long_enough = np.flatnonzero(lengths >= window)
    begin, final = offsets[:-1][long_enough], offsets[1:][long_enough] - window
    width = window - prefix + 1
    total = len(values) - window + 1
    for low in range(0, max(total, 0), WINDOWS):
        count = min(WINDOWS, total - low)
        here = values[low:low + count + window - 1]
        sums = prefix_sums(BYTE_VALUES[here] if here.dtype == np.uint8 else here)
        at = np.arange(len(here) - prefix + 1)
        keys = span_hash(sums, at, at + prefix)
        order = (keys & np.uint64(0xFFFFFFFFFF000000)) | at.astype(np.uint64)
        padded = np.full(-(-len(order) // width) * width, np.uint64(2**64 - 1))
        padded[:len(order)] = order
        padded = padded.reshape(-1, width)
        left = np.minimum.accumulate(padded, axis=1).ravel()
        right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(right[:count], left[width - 1:width - 1 + count])
        chosen = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        inside = np.zeros(count + 1, np.int8)
        touched = (final >= low) & (begin < low + count)
        inside[np.maximum(begin[touched] - low, 0)] += 1
        inside[np.minimum(final[touched] - low + 1, count)] -= 1
        inside = np.cumsum(inside[:count], dtype=np.int8) > 0
        new = np.ones(count + 1, bool)
        new[1:-1] = (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])
        first, last = np.flatnonzero(inside & new[:-1]), np.flatnonzero(inside & new[1:])
        anchor = chosen[first]
        shape = ((last - first) * window + anchor - first).astype(np.uint64)
        region = mixed(span_hash(sums, first, last + window) + mixed(shape + np.uint64(1)))
        doc = long_enough[np.searchsorted(begin, first + low, "right") - 1]
        shift = low - offsets[doc]
        parts.append((doc, first + shift, last + shift, anchor + shift, keys[anchor].view(np.int64), region.view(np.int64)))
    names = ("doc", "first", "last", "anchor", "key", "region")
    if not parts:
        return {name: np.zeros(0, np.int64) for name in names}
    return dict(zip(names, map(np.concatenate, zip(*parts))))


ship_by_value(__name__)
