"""Text quality classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

The corpus is a mixture of positive (good) and negative (bad) text. If a fraction ``prior`` is positive, the risk on the
negatives is the risk on the whole corpus minus ``prior`` times the risk on trusted positives. This estimate is clamped
at zero because an overfitted model would drive it negative (Kiryo et al., 2017). The class prior comes from best-bin
estimation (Garg et al., 2021).

Training uses every distinct text in the corpus. Feature rows are hash-partitioned into shards of bounded size, a model
is fitted on each shard against the trusted positives, and the per-shard priors and weights are averaged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode, xxhash64

from stocklight.llm.arrays import to_binary_array, flatten_bytes, map_texts
from stocklight.llm.labelled import sample_labelled_texts
from stocklight.llm.skew import repartition_and_group
from stocklight.llm.text_features import FEATURE_COUNT, text_features
from stocklight.storage import MaterializedFrame

THRESHOLD = 0.5
MAX_POSITIVES = 10_000
SHARD_ROWS = 25_000

_CONTRAST_PENALTY = 0.01
_START_PENALTY = 0.001
_RISK_PENALTY = 0.01
_PRIOR_CONFIDENCE = 0.9
_LOWERED_PRIOR = 0.9


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``text_features``. ``prior`` is the estimated fraction of good texts in the training corpus."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: Column | str = "text") -> Column:
        """Return a quality score from 0 to 1 (higher is better). Text is never truncated; null is scored as empty."""
        return map_texts(text, self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid((text_features(texts) * self.weights).sum(axis=1) + self.bias)
        )


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    max_positives: int = MAX_POSITIVES,
    shard_rows: int = SHARD_ROWS,
) -> QualityModel:
    """Fit a model using all ``documents`` as unlabelled data and those whose ``doc_id`` is in ``trusted`` as positives.

    At most ``max_positives`` distinct trusted texts are used. Duplicate texts and rows count once in both sets, null
    ids are never trusted, and other columns are ignored. With no trusted documents there is no basis for rejecting
    anything, so every text scores exactly 0.5.
    """
    features = map_texts("text", _extract_packed_features, "binary").alias("features")
    positives_df = sample_labelled_texts(
        documents, trusted.select("doc_id", lit(1).alias("label")), max_positives
    )
    positives = _unpack_features(positives_df.select("digest", features).toArrow())
    if not len(positives):
        return QualityModel(np.zeros(FEATURE_COUNT), 0.0, 1.0)
    positives_broadcast = documents.sparkSession.sparkContext.broadcast(positives)

    def fit_shard(shard: pa.Table) -> pa.Table:
        model = fit_positive_unlabelled(
            positives_broadcast.value, _unpack_features(shard)
        )
        return pa.table(
            {
                "rows": [len(shard)],
                "values": [[*model.weights, model.bias, model.prior]],
            }
        )

    with MaterializedFrame(documents.select(features).distinct()) as unlabelled:
        num_shards = math.ceil(unlabelled.frame.count() / shard_rows)
        digest = xxhash64("features")
        sharded_df = unlabelled.frame.withColumns(
            {"digest": digest, "shard": pmod(digest, num_shards)}
        )
        models_df = repartition_and_group(sharded_df, "shard").applyInArrow(
            fit_shard, "rows bigint, values array<double>"
        )
        weighted_mean = F.sum(col("rows") * col("col")) / F.sum("rows")
        mean_params = (
            models_df.select("rows", posexplode("values"))
            .groupBy("pos")
            .agg(weighted_mean)
            .collect()
        )
    *weights, bias, prior = (value for _, value in sorted(mean_params))
    return QualityModel(np.array(weights), bias, prior)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and without a shuffle."""
    return documents.filter(model.score() >= threshold)


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray
) -> QualityModel:
    """Minimise the non-negative PU risk under the sigmoid loss. Both arguments hold feature rows in random order.

    The sigmoid loss saturates far from the decision boundary, so gradient descent could converge to a model that
    accepts rare kinds of low-quality text. It is therefore warm-started from the minimum of the convex logistic risk,
    using a reduced prior to keep that minimum finite.
    """
    centre = positives.mean(axis=0)
    x_positive, x_unlabelled = (
        np.column_stack([(x - centre) / 255, np.ones(len(x))])
        for x in (positives, unlabelled)
    )
    prior = estimate_prior(x_positive, x_unlabelled)
    features = np.vstack([x_positive, x_unlabelled])
    l2_penalty = _RISK_PENALTY / math.sqrt(len(x_positive))
    positive_weights = np.append(
        np.full(len(x_positive), prior / len(x_positive)), np.zeros(len(x_unlabelled))
    )
    unlabelled_weights = np.append(
        np.zeros(len(x_positive)), np.full(len(x_unlabelled), 1 / len(x_unlabelled))
    )

    def logistic_loss_grad(scores: np.ndarray) -> np.ndarray:
        return unlabelled_weights * scores - _LOWERED_PRIOR * positive_weights

    def sigmoid_loss_grad(scores: np.ndarray) -> np.ndarray:
        negative_risk = (unlabelled_weights - positive_weights) @ scores
        return (
            scores
            * (1 - scores)
            * (
                (unlabelled_weights - positive_weights) * (negative_risk >= 0)
                - positive_weights
            )
        )

    warm_start = _run_gradient_descent(
        features,
        logistic_loss_grad,
        _START_PENALTY,
        np.zeros(features.shape[1]),
        steps=100,
    )
    *weights, bias = _run_gradient_descent(
        features, sigmoid_loss_grad, l2_penalty, warm_start, steps=300
    )
    rescaled_weights = np.array(weights) / 255
    return QualityModel(rescaled_weights, bias - centre @ rescaled_weights, prior)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of ``unlabelled`` that belongs to the positive class, using best-bin estimation.

    Very few negatives get top scores, so the prior is the fraction of unlabelled rows above a high threshold divided by
    the fraction of positives above it. The threshold with the lowest upper confidence bound is used. Scores are
    cross-fitted: each half of the rows is scored by a model trained on the other half.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 1.0
    models = [
        _fit_logistic_regression(positives[fold::2], unlabelled[fold::2])
        for fold in (1, 0)
    ]
    thresholds, scores = (
        np.sort(np.concatenate([x[i::2] @ models[i] for i in (0, 1)]))
        for x in (positives, unlabelled)
    )
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(values, thresholds) / len(values)
        for values in (thresholds, scores)
    )
    margin = sum(
        math.sqrt(math.log(4 / (1 - _PRIOR_CONFIDENCE)) / (2 * len(x)))
        for x in (positives, unlabelled)
    )
    best = np.argmin((unlabelled_tail + margin) / positive_tail)
    return min(unlabelled_tail[best] / positive_tail[best], 1.0)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression of positive versus unlabelled rows with balanced class weights."""
    is_positive = np.arange(len(positives) + len(unlabelled)) < len(positives)
    sample_weights = np.where(is_positive, 0.5 / len(positives), 0.5 / len(unlabelled))
    features = np.vstack([positives, unlabelled])
    initial_weights = np.zeros(positives.shape[1])
    return _run_gradient_descent(
        features,
        lambda scores: sample_weights * (scores - is_positive),
        _CONTRAST_PENALTY,
        initial_weights,
        steps=100,
    )


def _run_gradient_descent(
    features: np.ndarray,
    loss_grad: Callable[[np.ndarray], np.ndarray],
    l2_penalty: float,
    weights: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run Nesterov accelerated gradient descent.

    ``loss_grad`` returns the derivative of the loss with respect to each row's logit. The last weight is the bias.
    """
    momentum, learning_rate = 0.9, 4.0
    features = features.astype(np.float32)
    penalties = np.append(np.full(len(weights) - 1, l2_penalty), 0)
    velocity = np.zeros_like(weights)
    for _ in range(steps):
        lookahead = (weights + momentum * velocity).astype(np.float32)
        gradient = (
            loss_grad(sigmoid(features @ lookahead)).astype(np.float32) @ features
            + penalties * lookahead
        )
        velocity = momentum * velocity - learning_rate * gradient
        weights = weights + velocity
    return weights


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    return to_binary_array(
        text_features(texts).ravel(), np.arange(len(texts) + 1) * FEATURE_COUNT
    )


def _unpack_features(table: pa.Table) -> np.ndarray:
    return flatten_bytes(table.sort_by("digest")["features"].combine_chunks())[
        0
    ].reshape(-1, FEATURE_COUNT)
