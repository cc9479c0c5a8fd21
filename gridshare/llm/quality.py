"""Score text quality by the votes of the nearest labelled documents.

Documents become latent-semantic vectors: TF-IDF weighted hashed trigrams and
a count of immediately repeated words, projected on the main singular vectors
of the labelled sample.  The sample's vectors go to every task, which takes
the exact cosine of each of its documents with all of them, in blocks.  The
nearest ones vote for their label with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshare.executors import ship_by_value
from gridshare.llm.features import gram_counts, learning_rows, sampled, slices, unit_rows
from gridshare.llm.text import word_hashes, word_spans


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Trigram counts, then the number of words that repeat the one before."""
    starts, ends, firsts = word_spans(data, offsets)
    marks = word_hashes(data, starts, ends)
    again = np.r_[0, np.cumsum(np.r_[False, marks[1:] == marks[:-1]][:len(marks)])]
    repeats = again[firsts[1:]] - again[np.minimum(firsts[:-1] + 1, firsts[1:])]
    return np.column_stack([gram_counts(data, offsets), repeats.astype(np.float32)])


def _terms(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array([row.tobytes() for part in slices(column)
                        for row in term_counts(*part).astype(np.uint32)], pa.binary())


@dataclass
class QualityModel:
    """Labelled ``points`` in the space of ``axes``, with one vote each."""

    weights: np.ndarray
    axes: np.ndarray
    points: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    neighbours: int
    usual: float

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(unit_rows(np.sqrt(counts) * self.weights) @ self.axes)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        own = self.vectors(term_counts(data, offsets))
        cosines = own @ self.points.T
        near = np.argpartition(-cosines, self.neighbours - 1, axis=1)[:, :self.neighbours]
        weight = np.take_along_axis(cosines, near, axis=1).clip(0) ** 8 * self.votes[near]
        total = weight.sum(axis=1)
        some = total > 0
        return np.where(some, (weight * self.labels[near]).sum(axis=1) / np.where(some, total, 1), self.usual).clip(0, 1)


def main_axes(x: np.ndarray, count: int, rounds: int = 3) -> np.ndarray:
    """The first right singular vectors of ``x``, by subspace iteration."""
    basis = np.random.default_rng(6).standard_normal((x.shape[1], count)).astype(x.dtype)
    for _ in range(rounds):
        basis = np.linalg.qr(x.T @ (x @ basis))[0]
    return basis


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = 2000, axes: int = 64,
                neighbours: int = 25) -> QualityModel | None:
    """Learn from up to ``rows`` labelled documents of each value of ``labels.quality``.

    The votes of a label are weighted so that they count as often as it
    occurs in ``labels``.  Labels without a document, or NULL, teach nothing; if
    no others are left, there is no model (None).
    """
    found = learning_rows(documents, sampled(labels, "quality", rows), "binary", _terms)
    if not found:
        return None
    counts = np.stack([np.frombuffer(row, np.uint32) for row, _ in found])
    answers = np.array([label for _, label in found], np.float32)
    good, known = labels.agg(F.count_if(F.col("quality") == 1), F.count("quality")).first()
    usual = good / known
    share = answers.mean()
    votes = np.where(answers == 1, usual / max(share, 1e-9), (1 - usual) / max(1 - share, 1e-9)).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    x = unit_rows(np.sqrt(counts.astype(np.float32)) * weights)
    basis = main_axes(x, min(axes, len(x)))
    return QualityModel(weights, basis, unit_rows(x @ basis), answers, votes, min(neighbours, len(x)), usual)


def quality_of(model: QualityModel | None, text: Column) -> Column:
    """Score of a text column from 0 to 1, higher where label 1 is likelier.

    Texts without a trigram (NULL and empty ones too) get the share of label 1.
    Without a model, all texts get 0.5.
    """
    if model is None:
        return F.lit(0.5)

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [model.scores(*part) for part in slices(column)]
            yield pa.array(np.concatenate(parts or [np.zeros(0)]), pa.float64())

    return F.arrow_udf(score, "double")(F.coalesce(text.cast("string"), F.lit("")))


ship_by_value(__name__)
