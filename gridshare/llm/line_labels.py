"""Tell content lines from boilerplate, and keep documents that are mostly content.

A linear-chain conditional random field reads the lines of a document in order.
Each line speaks for content or against it by its symbols, repetitions, length
and letters, and each pair of neighbours by how often such labels follow each
other.  Viterbi decoding finds the likeliest labels of all lines together, so
that an odd line within good text stays, and so does its document.

The field learns from documents marked as good or bad.  Its training sequences
join stretches of lines from both, so that it sees labels change.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshare.executors import ship_by_value
from gridshare.llm.features import learning_rows, sampled
from gridshare.llm.text import SPACE, word_spans
from gridshare.llm.words import byte_table, coded, column_of, grouped, owners, text_slices

SYMBOLS = byte_table("#*$%&|<>")
LETTERS = (np.arange(256) >= 128) | byte_table("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
CAPITALS = byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = byte_table("0123456789")
CODE_POINT = (np.arange(256) & 0xC0) != 0x80  # the first byte of a character

RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _between(flags: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """How many flags are set in each [start, stop)."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[stop] - sums[start]


def read_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Count what the rules need in each document, and describe its lines.

    Returns the counts, the features and the words of every line that has a
    word, and the first such line of each document (one more entry at the end).
    """
    starts, ends, firsts = word_spans(data, offsets)
    doc = owners(firsts)
    words = coded(column_of(data[~SPACE[data]], ends - starts))
    code, size = words

    # Words in windows of three that the document has twice or more.
    window = np.flatnonzero(doc[2:] == doc[:-2])
    _, count, group = grouped((doc[window], len(offsets)), *[(code[window + i], size) for i in range(3)])
    again = window[count[group] > 1]
    repeated = np.zeros(len(starts), bool)
    for i in range(3):
        repeated[again + i] = True

    # Lines that have words, from line end (or document start) to line end.
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, starts)
    new = np.ones(len(starts), bool)
    new[1:] = (line[1:] != line[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(starts)]
    owner = doc[first]
    edges = np.r_[-1, breaks, len(data)]
    low = np.maximum(edges[line[first]] + 1, offsets[owner])
    high = np.minimum(edges[line[first] + 1], offsets[owner + 1])
    inside = np.zeros(len(data) + 1, np.int32)
    np.add.at(inside, low, 1)
    np.add.at(inside, high, -1)
    text = coded(column_of(data[np.cumsum(inside[:-1]) > 0], high - low))
    original, _, _ = grouped((owner, len(offsets)), text)
    copy = np.ones(len(first), bool)
    copy[original] = False

    def per_document(flags: np.ndarray) -> np.ndarray:
        return _between(flags, offsets[:-1], offsets[1:])

    counts = {
        "n_words": np.diff(firsts), "word_chars": per_document(CODE_POINT[data] & ~SPACE[data]),
        "n_symbols": per_document(SYMBOLS[data]), "n_dup_lines": np.bincount(owner[copy], minlength=len(offsets) - 1),
        "n_repeat_words": _between(repeated, firsts[:-1], firsts[1:]),
    }
    n, width = last - first, np.maximum(high - low, 1)
    same_as_before = np.r_[False, (code[1:] == code[:-1]) & (doc[1:] == doc[:-1])][:len(code)]
    features = np.column_stack([
        np.ones(len(first)), np.sqrt(_between(SYMBOLS[data], low, high) / width), _between(LETTERS[data], low, high) / width,
        _between(CAPITALS[data], low, high) / width, _between(DIGITS[data], low, high) / width,
        _between(same_as_before, first, last) / n, _between(repeated, first, last) / n, np.log1p(n) / 4,
        np.minimum(width / n, 50) / 10, copy]).astype(np.float32)
    return counts, features, n, np.searchsorted(owner, np.arange(len(offsets)))


@dataclass
class LineField:
    """Weights of the features for content, and of each label after each other (``follows[before, after]``)."""

    weights: np.ndarray
    follows: np.ndarray

    def labels(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The likeliest labels (True: content) of the lines of each document.

        All documents are decoded side by side, longest first.  With two
        labels, one number a document says how far content leads.
        """
        own = features @ self.weights
        sizes = np.diff(firsts)
        order = np.argsort(-sizes, kind="stable")
        begin, longest = firsts[:-1][order], int(sizes.max(initial=0))
        active = np.searchsorted(-sizes[order], -np.arange(longest), "left")
        back = np.zeros((2, len(own)), bool)
        result = np.zeros(len(own), bool)
        lead = np.zeros(len(order))
        (bb, bc), (cb, cc) = self.follows
        for t in range(longest):
            k = active[t]
            at = begin[:k] + t
            if t:
                before = lead[:k]
                back[1, at], back[0, at] = before + cc >= bc, before + cb >= bb
                lead[:k] = own[at] + np.maximum(before + cc, bc) - np.maximum(before + cb, bb)
            else:
                lead[:k] = own[at]
        label = lead >= 0
        for t in range(longest - 1, -1, -1):
            k = active[t]
            at = begin[:k] + t
            result[at] = label[:k]
            label[:k] = np.where(label[:k], back[1, at], back[0, at])
        return result


def spliced(lines: list[tuple[np.ndarray, int]], sequences: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of stretches of up to eight lines, from documents of both labels in turn."""
    draw = np.random.default_rng(12)
    by_label = [[rows for rows, label in lines if label == value and len(rows)] for value in (0, 1)]
    x = np.zeros((sequences, length, lines[0][0].shape[1]), np.float32)
    y = np.zeros((sequences, length), np.int64)
    for i in range(sequences):
        at, label = 0, int(draw.integers(2))
        while at < length:
            rows = by_label[label][draw.integers(len(by_label[label]))]
            first = draw.integers(len(rows))
            piece = rows[first:first + min(int(draw.integers(1, 9)), length - at)]
            x[i, at:at + len(piece)], y[i, at:at + len(piece)] = piece, label
            at, label = at + len(piece), 1 - label if draw.random() < 0.5 else label
    return x, y


def train_field(x: np.ndarray, y: np.ndarray, steps: int = 300, rate: float = 0.1) -> LineField:
    """Maximise the likelihood of the labels ``y`` by gradient ascent with forward-backward sums."""
    count, length, width = x.shape
    theta = np.zeros(width + 4)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1], y[:, 1:]), 1)
    wanted = np.r_[np.einsum("blf,bl->f", x, y), seen.ravel()] / count
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        own = np.stack([np.zeros((count, length)), x @ theta[:width]], axis=2)
        follows = theta[width:].reshape(2, 2)
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, length):
            ahead[:, t] = own[:, t] + np.logaddexp(ahead[:, t - 1, 0, None] + follows[0], ahead[:, t - 1, 1, None] + follows[1])
            back = length - 1 - t
            reach = own[:, back + 1] + behind[:, back + 1]
            behind[:, back] = np.logaddexp(reach[:, 0, None] + follows[:, 0], reach[:, 1, None] + follows[:, 1])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total)
        pairs = np.exp(ahead[:, :-1, :, None] + follows + (own + behind)[:, 1:, None, :] - total[:, :, None, None])
        slope = wanted - np.r_[np.einsum("blf,bl->f", x, content), pairs.sum(axis=(0, 1)).ravel()] / count - 0.01 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return LineField(theta[:width], theta[width:].reshape(2, 2))


def _line_features(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        rows = []
        for _, data, offsets in text_slices(column):
            _, features, _, firsts = read_lines(data, offsets)
            rows += [features[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
        yield pa.array(rows, pa.binary())


def fit_line_field(documents: DataFrame, labels: DataFrame, rows: int = 400, sequences: int = 800, length: int = 32) -> LineField | None:
    """Learn from up to ``rows`` documents of each value of ``labels.quality`` (1: content).

    None if either value has no document with a line to learn from.
    """
    found = learning_rows(documents, sampled(labels, "quality", rows), "binary", _line_features)
    width = read_lines(np.zeros(0, np.uint8), np.zeros(1, np.int64))[1].shape[1]
    lines = [(np.frombuffer(row, np.float32).reshape(-1, width), int(label == 1)) for row, label in found if row]
    return train_field(*spliced(lines, sequences, length)) if len({label for _, label in lines}) == 2 else None


def judge_documents(field: LineField | None, documents: DataFrame, least_words: int = 50, most_repeated: int = 50,
                    least_content: float = 0.5) -> DataFrame:
    """Counts and verdict for every document, beside its other columns in ``row``.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated windows of three.  The others
    are ``kept`` if lines labelled as content hold ``least_content`` of their
    words, which is ``content``; without a field, all lines do.

    NULL texts have no words and fail, like empty ones.  Repeated rows are
    judged alike, one by one; empty tables give no rows.
    """
    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = []
            for _, data, offsets in text_slices(column):
                counts, features, words, firsts = read_lines(data, offsets)
                good = field.labels(features, firsts) if field else np.ones(len(words), bool)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
                content = np.bincount(owner, words * good, minlength=len(offsets) - 1) / np.maximum(counts["n_words"], 1)
                parts.append([*[counts[name] for name in RULES], content])
            joined = [np.concatenate(column) for column in zip(*parts)] or [np.zeros(0)] * (len(RULES) + 1)
            yield pa.StructArray.from_arrays([*[pa.array(values.astype(np.int64)) for values in joined[:-1]],
                                              pa.array(joined[-1].astype(np.float64))], [*RULES, "content"])

    schema = ", ".join(f"{name} long" for name in RULES) + ", content double"
    others = F.struct(*[F.col(f"`{name}`") for name in documents.columns if name != "text"]).alias("row")
    judged = documents.select(others, F.arrow_udf(judge, schema)(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("found"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (judged.select("row", "found.*").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("content") >= least_content)))


ship_by_value(__name__)
