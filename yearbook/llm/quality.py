"""Document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and unlabelled text is a mixture of positives and negatives.
Given the class prior, the negative risk is the unlabelled risk minus the prior-weighted risk on
the positives. Training minimises this unbiased estimate, clamped at zero to prevent overfitting.
See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import log, log1p, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.batches import chunked_udf, values
from yearbook.llm import corpus

SAMPLE_ROWS = 20_000

_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b" ",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES], float
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 6
_SCORE_BINS = 1000
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
# L2 regularisation (a Gaussian prior on the weights). With few trusted documents, it prevents
# text from being rejected just for being unusual.
_WEIGHT_PRECISION = 0.5


def text_features() -> Column:
    """Compute document-level features of ``text`` that apply to any space-delimited language."""
    return chunked_udf(lambda: _extract_features, "array<double>")(corpus.utf8_text())


@dataclass(frozen=True)
class QualityModel:
    """Logistic model over ``text_features``. ``prior`` is the estimated fraction of positives."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def probability(self, features: Column) -> Column:
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.bias))))

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, keeping all columns. Does not shuffle."""
        features_df = docs.select(
            F.struct("*").alias("row"), text_features().alias("features")
        )
        return features_df.filter(
            self.probability(F.col("features")) >= min_score
        ).select("row.*")


def score_quality(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> tuple[QualityModel, DataFrame]:
    """Train a model and return it along with each row's ``doc_id`` and ``score`` in [0, 1].

    ``trusted`` lists the ``doc_id`` of known high-quality documents, and all of ``docs`` is used
    as the unlabelled set. Weights are fitted on a hash-based sample of at most ``sample_rows``
    from each. The prior is estimated on all documents. A score depends only on the text.

    Every row is scored, including duplicates and rows with a null id. Null text is treated as
    empty. With no trusted documents there is no training signal, so every score is 1.
    """
    trusted_ids = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    features_df = docs.select("doc_id", text_features().alias("features")).join(
        trusted_ids, "doc_id", "left"
    )
    features_df = corpus.stored(
        features_df.fillna(False, "trusted"), "quality-features"
    )
    model = _fit_model(features_df, sample_rows)
    return model, features_df.select(
        "doc_id", model.probability(F.col("features")).alias("score")
    )


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive class prior from two histograms binned by ascending score.

    Above a threshold that no negative reaches, the unlabelled tail fraction equals the prior times
    the trusted tail fraction. Uses the threshold that minimises the upper confidence bound of that
    ratio, as in Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).
    """
    trusted_tail, unlabelled_tail = (
        counts[::-1].cumsum() / counts.sum() for counts in (trusted, unlabelled)
    )
    margin = sum(sqrt(log(40) / (2 * counts.sum())) for counts in (trusted, unlabelled))
    trusted_tail, unlabelled_tail = (
        trusted_tail[trusted_tail > 0],
        unlabelled_tail[trusted_tail > 0],
    )
    best_idx = ((unlabelled_tail + margin) / trusted_tail).argmin()
    return min(float(unlabelled_tail[best_idx] / trusted_tail[best_idx]), 1.0)


def _fit_model(df: DataFrame, sample_rows: int) -> QualityModel:
    trusted = _sample(df.filter("trusted"), sample_rows)
    unlabelled = _sample(df, sample_rows)
    if not len(trusted):
        return QualityModel((0.0,) * _NUM_FEATURES, float("inf"), 1.0)
    model = _minimise_with_adam(trusted, unlabelled, _logistic_loss_gradients)
    # Alternate prior estimation and refitting, since a better ranking gives a better estimate.
    for _ in range(2):
        prior = estimate_prior(*_score_histograms(df, model))
        model = replace(
            _minimise_with_adam(
                trusted, unlabelled, _non_negative_risk_gradients(prior)
            ),
            prior=prior,
        )
    return model


def _sample(df: DataFrame, size: int) -> np.ndarray:
    """Sample up to ``size`` rows by hash, pre-filtering so tasks don't each send that many."""
    bucket = F.pmod(F.xxhash64("doc_id", "features"), F.lit(max(df.count(), 1)))
    sample_df = (
        df.filter(bucket < size + 100)
        .orderBy(bucket, "features")
        .limit(size)
        .select("features")
    )
    return np.array([features for (features,) in sample_df.collect()]).reshape(
        -1, _NUM_FEATURES
    )


def _score_histograms(df: DataFrame, model: QualityModel) -> np.ndarray:
    """Return score histograms for the trusted documents and for all documents."""
    bins = df.groupBy(F.floor(model.probability(F.col("features")) * _SCORE_BINS))
    counts = np.zeros((2, _SCORE_BINS + 1))
    for bin_idx, *bin_counts in bins.agg(F.count_if("trusted"), F.count("*")).collect():
        counts[:, bin_idx] = bin_counts
    return counts


def _logistic_loss_gradients(
    trusted: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the logistic loss gradients, treating all unlabelled documents as negative."""
    return trusted - 1, unlabelled


def _non_negative_risk_gradients(prior: float) -> Callable:
    """Build the per-logit gradient function for the non-negative risk with sigmoid loss."""

    def gradient_fn(
        trusted: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        trusted_grad = trusted * (1 - trusted)
        unlabelled_grad = unlabelled * (1 - unlabelled)
        if unlabelled.mean() < prior * trusted.mean():
            return -prior * trusted_grad, 0 * unlabelled_grad
        return -2 * prior * trusted_grad, unlabelled_grad

    return gradient_fn


def _minimise_with_adam(
    trusted: np.ndarray, unlabelled: np.ndarray, gradient_fn: Callable
) -> QualityModel:
    """Minimise a risk with Adam. ``gradient_fn`` maps both samples' scores to logit gradients."""
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.01
    samples = [
        np.c_[(rows - mean) / scale, np.ones(len(rows))]
        for rows in (trusted, unlabelled)
    ]
    weights, moment1, moment2 = np.zeros((3, _NUM_FEATURES + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        scores = (0.5 + 0.5 * np.tanh(sample @ weights / 2) for sample in samples)
        grads_and_samples = zip(gradient_fn(*scores), samples, strict=True)
        gradient = sum(
            grad @ sample / len(sample) for grad, sample in grads_and_samples
        )
        gradient[:-1] += _WEIGHT_PRECISION / len(trusted) * weights[:-1]
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        update = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * update
    raw_weights = weights[:-1] / scale
    return QualityModel(
        tuple(raw_weights.tolist()), float(weights[-1] - raw_weights @ mean), 1.0
    )


def _extract_features(texts: pa.Array) -> list[np.ndarray]:
    compressor = zstandard.ZstdCompressor(1)
    return [_text_statistics(text, compressor) for text in values(texts)]


def _text_statistics(text: bytes, compressor: zstandard.ZstdCompressor) -> np.ndarray:
    """Compute a feature vector, with additive smoothing to avoid extreme ratios on short texts."""
    words, lines = text.split(), text.splitlines()
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    byte_ratios = (
        _BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / (len(text) + 20)
    )
    other_features = (
        log1p(len(words)),
        log((word_lengths.sum() + 25) / (len(words) + 5)),
        (np.count_nonzero(word_lengths <= 3) + 2) / (len(words) + 5),
        (len(set(words)) + 4) / (len(words) + 5),
        (len(set(lines)) + 1) / (len(lines) + 1),
        (len(compressor.compress(text)) + 100) / (len(text) + 250),
    )
    return np.append(byte_ratios, other_features)
