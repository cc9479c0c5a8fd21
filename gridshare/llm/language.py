"""Identify the language of texts by their nearest centroid.

Texts are vectors of hashed byte trigrams, weighted by TF-IDF and scaled to
length one.  Each language has several centroids, found by clustering its
sample, and a text takes the language of the centroid with the greatest
cosine.  A text that lies much farther from that centroid than the language's
own texts of its length do is rejected; how far these lie is measured on samples
that the centroids were not made of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshare.executors import ship_by_value
from gridshare.llm.features import GRAMS, LETTERS, gram_counts, hashed_grams, learning_rows, sampled, slices, unit_rows

UNKNOWN = "und"
#: Text lengths for which limits are learned, in different trigrams: a text
#: that repeats a few words says no more about its language than these words.
LENGTHS = 2 ** np.arange(10)
#: Samples that a language needs at a length for a limit of its own.
ENOUGH = 20


@dataclass
class LanguageModel:
    """``centroids`` (trigrams x centroids) of the language ``names``.

    ``reach`` (languages x ``LENGTHS``) has the least cosines to accept.
    """

    names: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    reach: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(np.sqrt(counts) * self.weights)

    def nearest(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest centroid of every document, the cosine, and the least one to accept."""
        counts = gram_counts(data, offsets, LETTERS)
        likeness = self.vectors(counts) @ self.centroids
        best = likeness.argmax(axis=1)
        return best, likeness[np.arange(len(best)), best].clip(0, 1), self.limits(self.owner[best], (counts > 0).sum(axis=1))

    def limits(self, language: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Least cosines for texts of any ``length``, between those of ``LENGTHS``."""
        place = np.log2(length.clip(1, LENGTHS[-1]))
        low = place.astype(int)
        high = np.minimum(low + 1, len(LENGTHS) - 1)
        return self.reach[language, low] * (1 - place + low) + self.reach[language, high] * (place - low)


def first_places(grams: np.ndarray) -> np.ndarray:
    """Where each different trigram occurs first, in ascending order."""
    return np.sort(np.unique(grams, return_index=True)[1])


def _counts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Trigram counts of every text, followed by its trigrams in order, up to the
    last of ``LENGTHS`` different ones or to its end."""
    for column in columns:
        out = []
        for part in slices(column):
            counts = gram_counts(*part, LETTERS).astype(np.uint32)
            grams, doc = hashed_grams(*part, LETTERS)
            edges = np.searchsorted(doc, np.arange(len(counts) + 1))
            for row, low, high in zip(counts, edges[:-1], edges[1:]):
                new = first_places(grams[low:high])
                end = new[LENGTHS[-1] - 1] + 1 if len(new) >= LENGTHS[-1] else high - low
                out.append(row.tobytes() + grams[low:low + end].astype(np.uint16).tobytes())
        yield pa.array(out, pa.binary())


def clustered(vectors: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Spherical k-means: unit centroids of groups of alike vectors."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit_rows(np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centroids[i]
                                        for i in range(len(centroids))]))
    return centroids


def held_out_cosines(model: LanguageModel, counts: np.ndarray, grams: list[np.ndarray], centroids: int) -> list[np.ndarray]:
    """For each of ``LENGTHS``, cosines of a language's samples cut to it.

    Each half of the samples is compared with centroids of the other half.
    """
    found = [[np.zeros(0, np.float32)] for _ in LENGTHS]
    new = [first_places(row) for row in grams]
    for half in (0, 1) if len(counts) > 1 else ():
        others = clustered(model.vectors(counts[1 - half::2]), centroids).T
        for length, cosines in zip(LENGTHS, found):
            cut = [np.bincount(row[:at[length - 1] + 1], minlength=GRAMS)
                   for row, at in zip(grams[half::2], new[half::2]) if len(at) >= length]
            if cut:
                cosines.append((model.vectors(np.stack(cut).astype(np.float32)) @ others).max(axis=1))
    return [np.concatenate(cosines) for cosines in found]


def least_cosines(cosines: list[list[np.ndarray]], slack: float) -> np.ndarray:
    """Limits (languages x ``LENGTHS``): ``slack`` times what nine in ten samples reach.

    Where a language has few samples of a length, those of all languages
    decide, and where these are few as well, the next shorter length.
    """
    reach = np.zeros((len(cosines), len(LENGTHS)))
    for at in range(len(LENGTHS)):
        everyone = np.concatenate([own[at] for own in cosines])
        for number, own in enumerate(cosines):
            usual = own[at] if len(own[at]) >= ENOUGH else everyone
            if len(usual) >= ENOUGH or at == 0 and len(usual):
                reach[number, at] = slack * np.quantile(usual, 0.1)
            elif at:
                reach[number, at] = reach[number, at - 1]
    return reach


def fit_languages(documents: DataFrame, rows: int = 800, centroids: int = 3, slack: float = 0.5) -> LanguageModel:
    """Learn from up to ``rows`` documents of every language in ``documents.lang``.

    A text is rejected under the share ``slack`` of the cosine that nine in ten
    of the language's samples reach at its length.  Samples that are equal
    count once for this.  Rows without text or lang teach nothing.
    """
    found = learning_rows(documents, sampled(documents, "lang", rows), "binary", _counts)
    if not found:
        return LanguageModel([UNKNOWN], np.ones(GRAMS, np.float32), np.zeros((GRAMS, 1), np.float32), np.zeros(1, int),
                             np.zeros((1, len(LENGTHS))))
    counts = np.stack([np.frombuffer(row, np.uint32, GRAMS) for row, _ in found])
    grams = [np.frombuffer(row, np.uint16, offset=4 * GRAMS) for row, _ in found]
    labels = np.array([label for _, label in found])
    first = np.array([i == 0 or found[i] != found[i - 1] for i in range(len(found))])
    names = sorted(set(labels))
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = LanguageModel(names, weights, np.zeros((GRAMS, 0), np.float32), np.zeros(0, int), np.zeros((0, len(LENGTHS))))
    parts, owner, cosines = [], [], []
    for number, name in enumerate(names):
        parts.append(clustered(model.vectors(counts[labels == name].astype(np.float32)), centroids))
        owner += [number] * len(parts[-1])
        different = np.flatnonzero((labels == name) & first)
        cosines.append(held_out_cosines(model, counts[different].astype(np.float32), [grams[i] for i in different], centroids))
    model.centroids, model.owner, model.reach = np.concatenate(parts).T.copy(), np.array(owner), least_cosines(cosines, slack)
    return model


def language_of(model: LanguageModel, text: Column) -> Column:
    """struct(lang, score, accepted) of a text column.

    ``lang`` is the nearest language and ``score`` its cosine, from 0 to 1.
    Without a letter (NULL and empty texts too) ``lang`` is ``und``, the score
    0, and the text is not accepted; nor is one much less like the language than
    its own texts of that length.
    """
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(model.names)
        for column in columns:
            found = [model.nearest(*part) for part in slices(column)]
            best, score, least = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(3))
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(model.owner[best])), pa.array(score, pa.float64()), pa.array(score >= least)],
                ["lang", "score", "accepted"])

    kind = "lang string, score double, accepted boolean"
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    # Declared so, or Spark predicts once for a filter on the result and again for the result.
    predicted = F.arrow_udf(predict, kind).asNondeterministic()(F.coalesce(text.cast("string"), F.lit("")))
    return F.when(text.cast("string").rlike(r"\p{L}"), predicted).otherwise(nothing)


ship_by_value(__name__)
