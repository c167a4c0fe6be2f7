"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Every class gets a
mean and a covariance shrunk towards the pooled one and its diagonal; a
document's score is the logistic of the difference of the two log densities,
whose Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotesight.llm.frames import annotate, texts
from quotesight.llm.labels import labelled_texts

#: Labelled documents used for a fit, at most.
TRAINING_ROWS = 20_000
#: What a single word may add to the log odds, at most: very short texts stay near the classes' shares.
EVIDENCE = 0.3
STATISTICS = (
    "words", "word_length", "upper", "digits", "symbols", "stops", "lines",
    "distinct", "repeats", "top_word",
)
_UPPER, _DIGIT = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91], _DIGIT[48:58] = True, True
_SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,'\"-" for b in range(256)])


def statistics(text: str) -> list[float]:
    """Transformed statistics of one whole text, in the order of ``STATISTICS``."""
    words = text.split()
    n = len(words)
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    size = max(1, int(counts.sum()))
    upper = sum(map(str.isupper, words))
    times = Counter(words)
    repeats = sum(map(eq, words, words[1:]))
    top = max(times.values(), default=0)
    share = lambda part, whole: np.log((part + 0.5) / (whole + 10.0))
    return [
        np.log1p(n), np.log((size + 1) / (n + 1)), share(upper, n), share(counts[_DIGIT].sum(), size),
        share(counts[_SYMBOL].sum(), size), share(counts[46], n), share(counts[10], n),
        np.log((len(times) + 1) / (n + 1) ** 0.9), share(repeats, n), share(top, n),
    ]


@dataclass
class Discriminant:
    """Two Gaussian classes: means, inverse Cholesky factors and constants by class."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 of each row."""
        densities = [
            constant - 0.5 * (((x - mean) @ whiten.T) ** 2).sum(axis=1)
            for mean, whiten, constant in zip(self.means, self.whiten, self.constants, strict=True)
        ]
        most = EVIDENCE * np.expm1(x[:, 0])
        return 1 / (1 + np.exp(-np.clip(self.prior + np.clip(densities[1] - densities[0], -most, most), -500, 500)))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrink: float = 0.1, ridge: float = 0.05) -> Discriminant:
    """Fit from the number of rows, the sums and the sums of products of each class."""
    means = sums / counts[:, None]
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(axis=0) / counts.sum()
    whiten, constants = [], []
    for n, own in zip(counts, scatter, strict=True):
        weight = max(shrink, len(pooled) / (len(pooled) + n))
        covariance = (1 - weight) * own / n + weight * pooled
        covariance = (1 - ridge) * covariance + ridge * np.diag(np.diag(covariance)) + 1e-6 * np.eye(len(pooled))
        factor = np.linalg.cholesky(covariance)
        whiten.append(np.linalg.inv(factor))
        constants.append(-np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiten), np.array(constants), float(np.log(counts[1] / counts[0])))


def fit_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS
) -> Discriminant | None:
    """Fit on at most ``rows`` labelled documents that aren't held out; None unless both classes occur."""
    known = labelled_texts(docs, labels, label, rows, key, text)

    def start():
        return lambda batch: [pa.array([statistics(t) for t in texts(batch, "text")], pa.list_(pa.float64()))]

    x = annotate(known, start, [T.StructField("x", T.ArrayType(T.DoubleType()))], keep=["label"])
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    moments = x.groupBy("label").agg(
        F.expr("count(1)"), F.expr(f"array({','.join(f'sum(x[{i}])' for i in range(size))})"),
        F.expr(f"array({','.join(f'sum(x[{i}]*x[{j}])' for i, j in pairs)})"),
    )
    found = sorted(moments.collect())
    if len(found) < 2:
        return None
    products = np.zeros((2, size, size))
    for k, row in enumerate(found):
        for (i, j), value in zip(pairs, row[3], strict=True):
            products[k, i, j] = products[k, j, i] = value
    return discriminant(np.array([float(r[1]) for r in found]), np.array([r[2] for r in found]), products)


def score_quality(
    docs: DataFrame, model: Discriminant | None, text: str = "text", keep: list[str] | None = None, output: str = "score"
) -> DataFrame:
    """Add ``output``, the probability that a text is of good quality, to every row.

    Null and empty texts hold no evidence and get the share of good labels.
    Without a model (no labels of one class) every score is 0.5. An
    existing column named like ``output`` is replaced.
    """

    def start():
        def compute(batch: pa.RecordBatch) -> list:
            if model is None:
                return [pa.array(np.full(batch.num_rows, 0.5))]
            return [pa.array(model.score(np.array([statistics(t) for t in texts(batch, text)])))]

        return compute

    return annotate(docs, start, [T.StructField(output, T.DoubleType())], keep)
