"""Convert log-odds to probabilities, and probabilities to risk bands."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numbers import count_true

# Lower probability thresholds of bands 1 to 9 for the deployed model. Retrained models define
# their own.
DEPLOYED_BAND_CUTS = (
    0.385489,
    0.353303,
    0.329823,
    0.311192,
    0.293415,
    0.276721,
    0.260741,
    0.241245,
    0.217986,
)


def is_scored(score: Column) -> Column:
    """Check that the score is neither null nor NaN. Spark sorts NaN above every number."""
    return score.isNotNull() & ~F.isnan(score)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability. Extreme values saturate at exactly 0 or 1."""
    return 1 / (1 + F.exp(-log_odds))


def risk_band(
    probability: Column, cuts: Sequence[float] = DEPLOYED_BAND_CUTS
) -> Column:
    """Return the first band whose threshold the probability meets. Band 1 is the highest risk.

    Probabilities that are missing or below every threshold are assigned to the last band.
    """
    num_cuts_above = count_true(probability < cut for cut in cuts)
    return F.when(is_scored(probability), num_cuts_above).otherwise(len(cuts)) + 1
