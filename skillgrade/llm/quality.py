"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel, which reduces training to a small linear system. Each
partition computes partial sums of the normal equations, so all labelled rows are used. Calibration is fitted on
leave-one-out scores, which have a closed form for ridge regression, so no separate calibration set is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.llm.arrays import to_list_array
from skillgrade.llm.corpus import read_corpus_table, store
from skillgrade.llm.text_statistics import STATISTICS, text_statistics
from skillgrade.session import register_module_by_value
from skillgrade.sources.workspace import scoped

register_module_by_value(__name__)

_SCORE_BINS = 1000
_MIN_SPREAD = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner products approximate a Gaussian kernel on the standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, n_features: int, bandwidth: float, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(stddevs), n_features)) / (
            bandwidth * stddevs[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, batch: pa.RecordBatch) -> np.ndarray:
        statistics = (
            batch["statistics"].flatten().to_numpy().reshape(-1, len(self.frequencies))
        )
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier. Raw scores for out-of-distribution texts fall back to ``prior``, the positive label rate."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the positive-class probability, for each ``text_statistics`` row."""
        return statistics.mapInArrow(self._score_rows, "doc_id long, score double")

    def _score_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_score = self.prior + self.features.of(batch) @ self.weights
            score = np.interp(raw_score, self.raw_scores, self.probabilities)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": score})


def fit_quality_model(
    examples: DataFrame,
    n_features: int = 384,
    bandwidth: float = 5.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit on materialised rows of ``statistics`` and a 0/1 ``label``. With no training rows, every score is 0.5."""
    stddevs = F.array(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    )
    prior, stddevs = examples.select(
        F.coalesce(F.avg("label"), F.lit(0.5)), stddevs
    ).first()
    features = FourierFeatures.draw(
        np.fmax(np.array(stddevs, float), _MIN_SPREAD), n_features, bandwidth, seed
    )

    schema = "equation long, terms array<double>"
    partial_sums = examples.mapInArrow(
        partial(_partial_normal_equations, features, prior), schema
    )
    equations = np.zeros((n_features, n_features + 1))
    for row in (
        partial_sums.groupBy("equation")
        .applyInArrow(_sum_partial_equations, schema)
        .collect()
    ):
        equations[row.equation] = row.terms
    inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(n_features))
    weights = inverse @ equations[:, -1]

    scores = examples.mapInArrow(
        partial(_leave_one_out_scores, features, prior, inverse, weights),
        "raw double, label int",
    )
    bins = scores.groupBy(F.round(F.col("raw") * _SCORE_BINS) / _SCORE_BINS).agg(
        F.sum("label"), F.count("*")
    )
    return QualityModel(
        features,
        weights,
        prior,
        *fit_isotonic_curve(sorted(bins.collect()) or [(0.0, prior, 1)])
    )


def _partial_normal_equations(
    features: FourierFeatures, prior: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n = len(features.phases)
    sums = np.zeros((n, n + 1))
    for batch in batches:
        z = features.of(batch)
        sums += z.T @ np.column_stack([z, batch["label"].to_numpy() - prior])
    yield pa.record_batch(
        {
            "equation": np.arange(n),
            "terms": to_list_array(sums.ravel(), np.full(n, n + 1)),
        }
    )


def _sum_partial_equations(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        batch["terms"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        for batch in batches
    )
    yield pa.record_batch({"equation": [key[0].as_py()], "terms": [total]})


def _leave_one_out_scores(
    features: FourierFeatures,
    prior: float,
    inverse: np.ndarray,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        z = features.of(batch)
        label = batch["label"].to_numpy()
        leverage = np.einsum("ij,ij->i", z @ inverse, z)
        raw_score = label - (label - prior - z @ weights) / (1 - leverage)
        yield pa.record_batch({"raw": np.clip(raw_score, -1, 2), "label": label})


def fit_isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to ascending (score, positives, total) bins by pooling adjacent violators."""
    pools = []
    for _, positives, total in bins:
        n_bins = 1
        while pools and pools[-1][0] * total >= positives * pools[-1][1]:
            positives, total, n_bins = np.add(
                pools.pop(), (positives, total, n_bins)
            ).tolist()
        pools.append((positives, total, n_bins))
    positives, total, n_bins = np.array(pools).T
    return np.array([score for score, _, _ in bins]), np.repeat(
        positives / total, n_bins.astype(int)
    )


@scoped
def classify_quality(
    docs: DataFrame, labels: DataFrame, **hyperparams: float
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and return ``score`` and ``predicted`` for every document.

    Scores depend only on the text, and ``predicted`` is 1 when the score is at least 0.5. ``hyperparams`` are
    passed to ``fit_quality_model``.

    Null text is scored as empty. Rows with a null ``doc_id`` are dropped, as are labels other than 0 and 1.
    If a document has several labels, the lowest is used. Duplicate rows are each scored, extra columns are
    ignored, and empty input returns no rows. With no labels, every document is predicted as 1. Statistics are
    computed over the full text, without truncation.
    """
    statistics = store(text_statistics(docs), "statistics")
    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).where("label IN (0, 1)")
    examples = statistics.join(
        valid_labels.groupBy("doc_id").agg(F.min("label").alias("label")), "doc_id"
    )
    model = fit_quality_model(store(examples.drop("doc_id"), "examples"), **hyperparams)
    return model.score(statistics).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def is_held_out() -> Column:
    """Return a predicate selecting the third of the documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained without the held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    scores = classify_quality(read_corpus_table(spark, data_dir, "documents"), labels)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
