"""A quality classifier for graded documents: ordinal regression on hashed text.

A document has one score, the sum of the weights of the hashed features that it holds. Ordered
thresholds cut the scores into grades (a cumulative-link model): P(grade <= j) = logistic(t[j] - score).
The model gives the expected grade and the tail probability of the top grade, by which to select.

Features are the distinct words without case and punctuation, the distinct runs of punctuation, and the
shares of repeated and of upper-case words in tenths. Weights are drawn to zero unless the labels need
them, so that long documents don't gather noise.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
PARTS = regex.compile(r"\p{L}+|[^\s\p{L}\p{N}]+")
REMEMBERED_WORDS = 400_000
#: Labelled documents whose features are weighed at a time; it bounds the fit's working memory.
FIT_BLOCK = 512


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % BUCKETS


class Features:
    """Texts to the buckets of their features; remembers the parts of words it has seen."""

    def __init__(self) -> None:
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        if not words:
            return np.empty(0, dtype=np.int32)
        distinct = set(words)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in distinct.difference(self.known):
            self.known[word] = tuple(_bucket(part) for part in PARTS.findall(word.lower()))
        found = set().union(*map(self.known.__getitem__, distinct))
        repeated = 10 * sum(map(operator.eq, words, words[1:])) // len(words)
        upper = 10 * sum(map(str.isupper, words)) // len(words)
        found.update((_bucket(f"repeated {repeated}"), _bucket(f"upper {upper}")))
        return np.fromiter(found, dtype=np.int32, count=len(found))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class GradeModel:
    """Weights by bucket and the rising thresholds between grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def below(self, scores: np.ndarray) -> np.ndarray:
        """P(grade <= j) for each score and each threshold."""
        return _logistic(self.thresholds[None, :] - scores[:, None])


def fit(features: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 200, penalty: float = 2e-4,
        rate: float = 0.3) -> GradeModel:
    """Fit weights and thresholds by proximal AdaGrad on the mean log-likelihood with an L1 penalty.

    Each grade starts with a little weight, most at the top: without labels nothing is rejected.
    """
    prior = np.bincount(grades, minlength=n_grades).astype(float) + np.r_[np.full(n_grades - 1, 0.5), 2.0]
    share = np.cumsum(prior / prior.sum())[:-1]
    thresholds, weights = np.log(share / (1 - share)), np.zeros(BUCKETS)
    if not len(features):
        return GradeModel(weights, thresholds)
    n, levels = len(features), np.arange(n_grades - 1)
    blocks = [(grades[i:i + FIT_BLOCK], np.array([len(f) for f in features[i:i + FIT_BLOCK]]),
               np.concatenate(features[i:i + FIT_BLOCK]).astype(np.intp)) for i in range(0, n, FIT_BLOCK)]
    w_sum, t_sum = np.full(BUCKETS, 1e-8), np.full(n_grades - 1, 1e-8)
    for _ in range(steps):
        slope, rise = np.zeros(BUCKETS), np.zeros(n_grades - 1)
        for own, lengths, columns in blocks:
            scores, documents, filled = np.zeros(len(own)), np.arange(len(own)), lengths > 0
            if len(columns):
                scores[filled] = np.add.reduceat(weights[columns], (np.cumsum(lengths) - lengths)[filled])
            below = np.pad(_logistic(thresholds[None, :] - scores[:, None]), ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1)))
            low, high = below[documents, own], below[documents, own + 1]
            slope += np.bincount(columns, np.repeat(high + low - 1, lengths), minlength=BUCKETS) / n
            bend = below[:, 1:-1] * (1 - below[:, 1:-1]) / np.maximum(high - low, 1e-9)[:, None]
            rise += (bend * ((own[:, None] == levels) * 1.0 - (own[:, None] == levels + 1))).sum(axis=0) / n
        w_sum += slope**2
        step = rate / np.sqrt(w_sum)
        weights = weights + step * slope
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - step * penalty)
        t_sum += rise**2
        thresholds = np.maximum.accumulate(thresholds + rate / np.sqrt(t_sum) * rise + 1e-6 * levels)
    return GradeModel(weights, thresholds)


def train(docs: DataFrame, grades: DataFrame, n_grades: int, sample: int = 20_000) -> GradeModel:
    """A model from labelled documents: docs (doc_id, text), grades (doc_id, grade from 0 to n_grades - 1).

    At most ``sample`` labelled rows are used, chosen by the hash of their id; only their feature buckets
    reach the driver. Rows with a null id or grade are left out.
    """
    chosen = (grades.select("doc_id", "grade").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    @F.pandas_udf("binary")
    def buckets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = Features()
        for texts in batches:
            yield pd.Series([features(text).tobytes() for text in texts], dtype=object)

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", buckets("text").alias("buckets")).toArrow()
    features = [np.frombuffer(own.as_py(), dtype=np.int32) for own in rows["buckets"]]
    return fit(features, rows["grade"].to_numpy().astype(np.int64), n_grades)


def grade_text(text: Column | str, model: GradeModel) -> Column:
    """A struct of expected_grade and top_probability, P(top grade). A null or empty text gets the labels' average."""
    used = np.flatnonzero(model.weights)
    values, thresholds = model.weights[used], model.thresholds

    @F.pandas_udf("expected_grade double, top_probability double")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = np.zeros(BUCKETS)
        weights[used] = values
        features, own = Features(), GradeModel(weights, thresholds)
        for texts in batches:
            below = own.below(np.array([weights[features(text)].sum() for text in texts]))
            yield pd.DataFrame({"expected_grade": (1 - below).sum(axis=1), "top_probability": 1 - below[:, -1]})

    return graded(text)


def document_grades(labels: DataFrame) -> DataFrame:
    """Grades from labels (doc_id, quality, toxic): 0 toxic, 1 poor, 2 good. A row without either label has none."""
    toxic, quality = F.col("toxic"), F.col("quality")
    grade = F.when(toxic == 1, 0).when(toxic.isNull() | quality.isNull(), None).when(quality == 0, 1).otherwise(2)
    return labels.select("doc_id", grade.alias("grade"))


def grade_documents(docs: DataFrame, labels: DataFrame, keep_from: float = 0.5, sample: int = 20_000) -> DataFrame:
    """All documents with expected_grade (0 to 2), top_probability and keep (top_probability >= keep_from).

    Columns of these names are replaced, others pass through. Repeated rows are graded alike. Without
    labels every document is kept. No rows give no rows.
    """
    model = train(docs, document_grades(labels), 3, sample)
    columns = [c for c in docs.columns if c not in ("expected_grade", "top_probability", "keep")]
    graded = docs.select(*columns, grade_text("text", model).alias("graded_text"))
    return graded.select(*columns, "graded_text.expected_grade", "graded_text.top_probability",
                         (F.col("graded_text.top_probability") >= keep_from).alias("keep"))
