"""Text quality by positive-unlabelled learning.

Good texts are known from labels; web text at large is a mix of good and bad
ones.  The classifier minimises the non-negative unbiased risk: the loss on
trusted positives, weighted by the estimated share of good texts, plus the loss
of calling unlabelled texts bad, less the part of it that the good ones among
them cause, never below zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log1p
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.language import id_remainder
from cohortlab.llm.tables import read_table

_GROUPS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?'\"-()", "bar": b"|",
           "space": b" \t\r", "line": b"\n", "mark": b"!#$%&*+/<=>@[\\]^_`{}~"}


def text_features(text: str | None) -> list[float]:
    """Character shares, word and line repetition, and sizes of a whole text."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    shares = [float(counts[list(g)].sum()) / size for g in _GROUPS.values()]
    letters = float(counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum())
    words = data.split()
    n = max(1, len(words))
    found = Counter(words)
    lines = data.split(b"\n")
    return [*shares, letters / size, float(counts[65:91].sum()) / max(1.0, letters), log1p(len(data)), log1p(len(words)),
            len(data) / n, len(found) / n, sum(map(eq, words, words[1:])) / n, max(found.values(), default=0) / n,
            len(set(lines)) / len(lines), len(words) / len(lines), sum(found[w] for w in (b"|", b"-", b"*")) / n]


def feature_rows(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts], float).reshape(len(texts), -1)


class QualityModel:
    """A sum of one weight per feature and range of its values, through a logistic function."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, ranges: int = 16,
                 steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> None:
        every = np.vstack([positive, unlabelled])
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, ranges + 1)[1:-1])) for c in every.T]
        self.starts = np.cumsum([0, *(len(e) + 1 for e in self.edges)])
        self.weights, self.bias = np.zeros(self.starts[-1]), 0.0
        self._fit(self._cells(positive), self._cells(unlabelled), prior, steps, rate, decay)

    def _cells(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([s + np.searchsorted(e, c, "left") for s, e, c in zip(self.starts, self.edges, rows.T)], 1)

    def _fit(self, p: np.ndarray, u: np.ndarray, prior: float, steps: int, rate: float, decay: float) -> None:
        first, second, size = np.zeros(len(self.weights) + 1), np.zeros(len(self.weights) + 1), len(self.weights)

        def gradient(cells: np.ndarray, slope: np.ndarray) -> np.ndarray:
            spread = np.bincount(cells.ravel(), np.repeat(slope, cells.shape[1]), size)
            return np.append(spread, slope.sum()) / len(cells)
        for step in range(1, steps + 1):
            at_p, at_u = self.weights[p].sum(1) + self.bias, self.weights[u].sum(1) + self.bias
            good_p, good_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
            bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
            bad = gradient(u, good_u) - prior * gradient(p, good_p)
            # below zero the model fits noise in the sample: step back instead
            g = prior * gradient(p, good_p - 1) + bad if bad_risk >= 0 else -bad
            g[:-1] += decay * self.weights
            first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
            move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            self.weights, self.bias = self.weights - move[:-1], self.bias - move[-1]

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[self._cells(rows)].sum(1) + self.bias)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> QualityModel | None:
    """Fit on about ``sample`` texts labelled 1 and twice as many of all texts, chosen by a hash of the id.

    The share of good texts is estimated from all labels.  Returns None if no
    label is 1 or there are no texts.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label IS NOT NULL")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    known, good = labels.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).head()
    total = texts.count()
    if not good or not total:
        return None
    drawn = lambda rows, n, size: rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < int(size / n * 1_000_003) + 1)
    chosen = drawn(labels.where("label = 1").select("id"), good, sample).distinct()
    extract = F.pandas_udf(lambda column: pd.Series(feature_rows(column).tolist()), "array<double>")

    def features(rows: DataFrame) -> np.ndarray:
        found = rows.select("id", extract("text").alias("f")).orderBy("id").collect()  # bounded by ``sample``
        return np.array([r.f for r in found], float)
    positive, unlabelled = features(texts.join(F.broadcast(chosen), "id")), features(drawn(texts, total, 2 * sample))
    if not len(positive) or not len(unlabelled):
        return None
    return QualityModel(positive, unlabelled, good / known)


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """Add score (0 to 1, higher is better) and predicted (1 from ``threshold`` on) to every row.

    Null texts score as empty ones.  Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(feature_rows(texts)) if shared.value else np.full(len(texts), 0.5))
    scored = docs.withColumn("score", F.pandas_udf(score, "double")(F.col(text_col).cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    model = fit_quality(docs.where(~held_out), labels.where(~held_out))
    return score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "score", "predicted")
