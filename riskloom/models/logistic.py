"""Train the production model, an L2-regularized logistic regression on unscaled features.

Feature scales range from credit limits in the tens of thousands to fraud rates that vary in the
third decimal place, and the penalty applies to the unscaled weights. MLlib's `LogisticRegression`
needs hundreds of passes over such data. Newton's method needs about seven, each a simple
aggregation: tasks sum the loss, gradient and Hessian, and only those sums reach the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.models.linear import LinearModel
from riskloom.models.training_set import TrainingSet

_MAX_ITERATIONS = 100
# The tolerance is tight because one outlier can keep the steps tiny until its probability saturates.
_RELATIVE_TOLERANCE = 1e-12
# Log-odds at which a probability is exactly 0 or 1 in double precision.
_SATURATION_LOG_ODDS = 750.0


def fit_logistic(train_set: TrainingSet, l2_penalty: float = 1.0) -> LinearModel:
    """Minimize the total log loss plus `l2_penalty` times half the sum of squared weights.

    The intercept is not regularized. Single-class data yields a model that predicts that class
    with probability 1.
    """
    if not train_set.has_both_labels:
        intercept = (
            _SATURATION_LOG_ODDS if train_set.n_frauds else -_SATURATION_LOG_ODDS
        )
        return LinearModel(intercept, dict.fromkeys(train_set.inputs, 0.0))

    df = train_set.rows.select("is_fraud", *train_set.inputs)
    ridge = np.diag([0.0, *(l2_penalty for _ in train_set.inputs)])
    best_coefs = np.zeros(len(ridge))
    best_loss = math.inf
    step = np.zeros(len(ridge))
    best_coefs[0] = math.log(train_set.n_frauds / train_set.n_genuine)
    for _ in range(_MAX_ITERATIONS):
        candidate = best_coefs + step
        loss, gradient, hessian = _log_loss(df, candidate)
        loss += candidate @ ridge @ candidate / 2
        if not math.isfinite(loss):
            raise ValueError(
                "the inputs of a logistic regression must be finite numbers"
            )
        if loss <= best_loss:
            best_coefs = candidate
            best_loss = loss
            penalized_gradient = gradient + ridge @ candidate
            step = _newton_step(penalized_gradient, hessian + ridge)
        else:
            step /= 2
        if -penalized_gradient @ step <= _RELATIVE_TOLERANCE * best_loss:
            intercept, *weights = (best_coefs + step).tolist()
            return LinearModel(
                intercept, dict(zip(train_set.inputs, weights, strict=True))
            )
    raise ArithmeticError(
        f"the logistic regression did not converge in {_MAX_ITERATIONS} passes"
    )


def _log_loss(
    df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log loss, gradient and Hessian over `TrainingSet` rows, intercept first."""
    n_coefs = len(coefficients)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n_coefs + n_coefs * n_coefs)
        for batch in batches:
            label, *features = (
                np.asarray(column, dtype=float) for column in batch.columns
            )
            x = np.array([np.ones_like(label), *features])
            log_odds = coefficients @ x
            softplus = np.logaddexp(0, log_odds)
            probability = np.exp(log_odds - softplus)
            sums[0] += np.sum(softplus - label * log_odds)
            sums[1 : 1 + n_coefs] += x @ (probability - label)
            sums[1 + n_coefs :] += (x * (probability * (1 - probability)) @ x.T).ravel()
        yield pa.record_batch({"position": np.arange(len(sums)), "value": sums})

    partial_sums_df = df.mapInArrow(sum_partition, "position bigint, value double")
    totals = sorted(partial_sums_df.groupBy("position").sum("value").collect())
    sums = np.array([total for _, total in totals])
    return sums[0], sums[1 : 1 + n_coefs], sums[1 + n_coefs :].reshape(n_coefs, n_coefs)


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, using diagonal preconditioning to equalize feature scales."""
    scale = np.sqrt(np.diag(hessian))
    step, *_ = np.linalg.lstsq(
        hessian / np.outer(scale, scale), -gradient / scale, rcond=None
    )
    return step / scale
