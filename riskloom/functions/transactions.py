"""Calendar flags and missing-value handling for a single transaction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# With Monday as 0, the shopping weekend is Friday, Saturday and Sunday.
WEEKEND_DAYS = (4, 5, 6)
# Night runs from this hour until midnight; early morning hours are excluded.
FIRST_NIGHT_HOUR = 18
# Placeholder category for a missing merchant or city, also used in stored lookups.
MISSING_CATEGORY = "Nulo"


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_weekend(date: Column) -> Column:
    """Return 1 for Friday through Sunday, otherwise 0."""
    return flag(F.weekday(date).isin(*WEEKEND_DAYS))


def is_night(hour: Column) -> Column:
    """Return 1 for 18:00 or later, otherwise 0."""
    return flag(hour >= FIRST_NIGHT_HOUR)


def fill_missing_category(category: Column) -> Column:
    """Fill nulls with `MISSING_CATEGORY`, for columns where they are too common to ignore."""
    return F.coalesce(category, F.lit(MISSING_CATEGORY))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports predicate pushdown."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
