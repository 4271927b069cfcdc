"""Exact and approximate quantiles of groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import array_literal, integer_divide
from riskloom.operators.ordering import bucket_by_range, get_values_at_positions
from riskloom.schemas import DOUBLE

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
DEFAULT_RANK_ERROR = 0.0005


def quantile_floor_index(n_values: Column, probability: Fraction) -> Column:
    """Return the integer part of `probability * (n_values - 1)` without floating-point error."""
    return integer_divide(
        (n_values - 1) * probability.numerator, probability.denominator
    )


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    column: str,
    probabilities: Sequence[Fraction],
    weight: str | None = None,
) -> DataFrame:
    """Return `n_values` and an array of linearly interpolated `quantiles` per group, ignoring nulls.

    Unlike Spark's `percentile`, this does not collect all of a group's distinct values in one task.
    If given, `weight` names a column of frequency weights.
    """

    def get_bounding_positions(n_values: Column) -> list[Column]:
        lower_positions = [
            quantile_floor_index(n_values, probability) for probability in probabilities
        ]
        return lower_positions + [
            F.least(position + 1, n_values - 1) for position in lower_positions
        ]

    def interpolate(index: int, probability: Fraction) -> Column:
        low = F.col("picked")[index]
        high = F.col("picked")[index + len(probabilities)]
        remainder = (
            (F.col("n_values") - 1) * probability.numerator % probability.denominator
        )
        return low + (high - low) * (remainder / probability.denominator)

    bucketed_df = bucket_by_range(df.filter(F.col(column).isNotNull()), column)
    bounding_values = get_values_at_positions(
        bucketed_df, groups, column, get_bounding_positions, weight
    )
    quantiles = F.array(*(interpolate(*entry) for entry in enumerate(probabilities)))
    return bounding_values.select(*groups, "n_values", quantiles.alias("quantiles"))


def approximate_quantiles(
    column: Column,
    probabilities: Sequence[Fraction],
    rank_error: float = DEFAULT_RANK_ERROR,
) -> Column:
    """Build an aggregate that estimates quantiles in one pass, within the relative `rank_error`."""
    probability_array = array_literal(map(float, probabilities), DOUBLE)
    return F.percentile_approx(column, probability_array, round(1 / rank_error))
