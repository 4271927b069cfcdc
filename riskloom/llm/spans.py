"""Regular expression matches with their positions, from built-in functions alone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used.

    An expression that is named inside an array function is otherwise computed for each element.
    """
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def cumulative_sums(values: Column) -> Column:
    """For each element of an integer array, the sum up to and including it.

    A fold copies its array at every step, so the values are folded in blocks of about √n.
    """

    def fold(numbers: Column, start: Column) -> Column:
        def extend(sums: Column, number: Column) -> Column:
            return F.array_append(sums, F.element_at(sums, -1) + number)

        return F.aggregate(numbers, F.array(start), extend)

    def cut(numbers: Column) -> Column:
        width = F.sqrt(F.size(numbers)).cast("int") + 1
        firsts = F.sequence(F.lit(1), F.size(numbers) + 1, width)
        return F.transform(firsts, lambda first: F.slice(numbers, first, width))

    def sum_up(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
        )
        starts = F.slice(fold(totals, F.lit(0)), 1, F.size(blocks))
        return F.zip_with(
            blocks,
            starts,
            lambda block, start: F.slice(fold(block, start), 2, F.size(block)),
        )

    return F.flatten(let(let(values, cut), sum_up))


def find_matches(text: Column, pattern: Column) -> Column:
    """The leftmost non-overlapping matches, as `start`, `end` and `value`.

    Positions count code points from 0, and ends are exclusive. The pattern must not match empty.
    """

    def locate(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.when(F.size(values) > 0, cumulative_sums(steps)).otherwise(F.array())
        return F.zip_with(values, ends, span)

    def span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    return let(F.regexp_extract_all(text, pattern, 0), locate)


def replace_matches(text: Column, pattern: Column, replacements: Column) -> Column:
    """Replace the matches by the elements of an array, in turn. Spare elements are appended."""
    parts = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(parts, "")
