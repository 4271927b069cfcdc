"""Arithmetic and literal helpers shared by the operators."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null where the denominator is 0."""
    return F.try_divide(numerator, denominator)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division without losing precision on large values."""
    return F.call_function("div", dividend.cast("long"), F.lit(divisor))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions for each row, treating null as false."""
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def array_literal(values: Iterable, element_type: DataType) -> Column:
    """Build an array literal sent to the JVM in one call; `lit` makes several per element."""
    return F.from_json(
        F.lit(json.dumps(list(values))), f"array<{element_type.simpleString()}>"
    )


def to_sql_double(value: float) -> str:
    """Format a number as a SQL double constant without losing precision.

    Wide expressions are built as SQL strings, which need one JVM call instead of a dozen per
    operator.
    """
    return f"double('{float(value)!r}')"


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage such as '12.50%', preserving nulls."""
    return F.when(
        fraction.isNotNull(), F.format_string("%.2f%%", F.bround(fraction * 100, 2))
    )
