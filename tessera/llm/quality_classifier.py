"""Quality classifier that learns from preferences: of two documents, the one labelled good
should score higher (Bradley-Terry model over text statistics)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_stats import SHAPES, with_text_stats
from tessera.session import materialize

# A document at the threshold gets this score, so that "score >= KEEP_SCORE" accepts.
KEEP_SCORE = 0.3
# While pairs are compared, scores this close together count as one, and none is further from 0.
SCORE_STEP, SCORE_LIMIT = 0.05, 20.0


@dataclass(frozen=True)
class PreferenceModel:
    """Weights of the standardised statistics and the threshold on their weighted sum."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float
    slope: float

    def total(self) -> Column:
        """Weighted sum of the columns named in ``SHAPES``, above the threshold if positive."""
        total = F.lit(-self.threshold)
        for name, m, s, w in zip(SHAPES, self.centre, self.spread, self.weights):
            total = total + (F.col(name) - float(m)) * float(w / s)
        return total

    def score(self) -> Column:
        """Score between 0 and 1 from the columns named in ``SHAPES``."""
        odds = float(np.log(KEEP_SCORE / (1 - KEEP_SCORE)))
        # Rounded up a little: a document exactly at the threshold counts as accepted.
        return F.lit(1.0) / (F.exp(-(self.total() * self.slope + odds + 1e-12)) + 1.0)


def compare_pairs(rows: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the mean log-likelihood of all pairs of a good and a bad row.

    ``rows`` has the column ``good`` and the standardised statistics. Their number is linear in the
    input, that of the pairs is not, so rows are summed up by score first: those of one label
    within ``SCORE_STEP`` count with their mean score. Only these sums leave the cluster.
    """
    k = len(SHAPES)
    total = sum((F.col(name) * float(w) for name, w in zip(SHAPES, weights)), F.lit(0.0))
    step = F.round(F.least(F.greatest(total, F.lit(-SCORE_LIMIT)), F.lit(SCORE_LIMIT)) / SCORE_STEP)
    products = [F.sum(F.col(a) * F.col(b)) for a, b in combinations_with_replacement(SHAPES, 2)]
    found = rows.groupBy("good", step.alias("step")).agg(F.count("*"), *map(F.sum, SHAPES), *products).collect()
    above, below = np.triu_indices(k)

    def sums(good: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = np.array(sorted(tuple(r)[1:] for r in found if r["good"] == good))
        squares = np.zeros((len(table), k, k))
        squares[:, above, below] = squares[:, below, above] = table[:, 2 + k:]
        return table[:, 1], table[:, 2:2 + k], squares

    (n_good, good, good_squares), (n_bad, bad, bad_squares) = sums(True), sums(False)
    lead = (good @ weights / n_good)[:, None] - bad @ weights / n_bad
    doubt = 1 / (1 + np.exp(np.clip(lead, -30, 30)))
    bend = doubt * (1 - doubt)
    pairs = n_good.sum() * n_bad.sum()
    slope = good.T @ (doubt @ n_bad) - bad.T @ (n_good @ doubt)
    mixed = good.T @ bend @ bad
    curve = np.tensordot(bend @ n_bad, good_squares, 1) + np.tensordot(n_good @ bend, bad_squares, 1) - mixed - mixed.T
    return slope / pairs, curve / pairs


def fit_preferences(rows: DataFrame, ridge: float = 1e-3) -> PreferenceModel:
    """Fit on all rows, which have the column ``good`` and the statistics named in ``SHAPES``.

    Every good row is compared with every bad one. The weights minimise the logistic loss of the
    pairs' differences, with a ridge penalty, by Newton steps. The threshold is the score that
    accepts as large a share of the rows as is labelled good. With one label only there is no
    preference: every score is then equal and accepted.
    """
    k = len(SHAPES)
    n, n_good, *moments = rows.agg(F.count("*"), F.count_if("good"), *map(F.avg, SHAPES), *map(F.stddev_pop, SHAPES)).first()
    centre = np.array(moments[:k]) if n else np.zeros(k)
    spread = np.maximum(moments[k:], 1e-6) if n else np.ones(k)
    weights = np.zeros(k)
    if n_good in (0, n):
        return PreferenceModel(centre, spread, weights, 0.0, 1.0)
    standard = rows.select("good", *[((F.col(name) - float(m)) / float(s)).alias(name)
                                     for name, m, s in zip(SHAPES, centre, spread)])
    for _ in range(25):
        slope, curve = compare_pairs(standard, weights)
        change = np.linalg.solve(curve + ridge * np.eye(k), slope - ridge * weights)
        weights = weights + change
        # Scores that move to the next step keep the weights from settling any closer.
        if np.abs(change).max() < 1e-3:
            break
    total = PreferenceModel(centre, spread, weights, 0.0, 1.0).total()
    scores = rows.select(total.alias("total"))
    deviation = scores.agg(F.stddev_pop("total")).first()[0]
    return PreferenceModel(centre, spread, weights, value_at(scores, "total", n - n_good), 1 / max(deviation, 1e-6))


def value_at(rows: DataFrame, column: str, place: int, steps: int = 10_000) -> float:
    """The value at ``place``, from 0, of a column without nulls in ascending order.

    Each pass counts the values in ``steps`` equal ranges and goes on in the one that has the
    place, until that holds a single value.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        at = F.floor((F.col(column) - low) / (high - low) * steps)
        ranges = (rows.where(F.col(column).between(low, high)).groupBy(at.alias("at"))
                  .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for part in sorted(ranges, key=lambda r: r["at"]):
            if place < part["n"]:
                low, high = part["low"], part["high"]
                break
            place -= part["n"]
    return float(low)


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality") -> PreferenceModel:
    """Learn from every document that is labelled 0 or 1.

    Texts are measured where they lie; only their statistics are joined to the labels, and stored
    for the passes of the fit.
    """
    measured = with_text_stats(docs.select("doc_id", "text")).select("row.doc_id", *SHAPES)
    known = labels.select(labels["doc_id"], labels[label].alias("label")).where(F.col("label").isin(0, 1))
    rows = measured.join(known, "doc_id").select((F.col("label") == 1).alias("good"), *SHAPES)
    return fit_preferences(materialize(docs.sparkSession, rows, "quality-statistics"))


def score_quality(docs: DataFrame, model: PreferenceModel) -> DataFrame:
    """Every document as the struct ``row`` with its ``score`` and ``predicted`` (1: accepted).

    Reads whole texts in one pass without a shuffle. Null and empty texts have statistics of
    zero and are scored like others; repeated rows are scored alike.
    """
    scored = with_text_stats(docs).withColumn("score", model.score())
    return scored.select("row", "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
