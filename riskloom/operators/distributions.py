"""Distribution statistics for numeric columns: summaries, histograms and box plots."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import array_literal, to_sql_double, safe_divide
from riskloom.functions.transactions import all_not_null
from riskloom.operators.profiling import aggregate_per_column
from riskloom.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
)
from riskloom.operators.row_features import filter_labelled
from riskloom.runtime import (
    limit_partitions_to_cores,
    materialize,
    create_small_dataframe,
)
from riskloom.schemas import DOUBLE, INT, MEASURES, STRING, schema

SUMMARY_COLUMNS = ("tx_hour", *MEASURES)
MONEY_COLUMNS = ("amount", "discount", "cashback", "credit_line")
CORRELATION_COLUMNS = (*SUMMARY_COLUMNS, "is_prime", "is_fraud")

_DENSITY_SCHEMA = schema(point_no=INT, grid_amount=DOUBLE, density=DOUBLE)
# Beyond this many bandwidths the Gaussian kernel is exactly 0 in double precision.
_KERNEL_CUTOFF = 39
_MIN_DENSITY = 1e-15


def value_counts(df: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Materialize the count `n` per `column_name`, non-null `value` and label, if present.

    The counts take one pass and are sufficient for summaries, histograms, densities and box plots.
    Each of those functions recomputes them unless they are passed as `counts`.
    """
    label_cols = [
        name for name in df.columns if name == "is_fraud" and name not in columns
    ]
    long_df = _unpivot_values(df, columns, label_cols)
    return materialize(long_df.groupBy(*long_df.columns).agg(F.count("*").alias("n")))


def numeric_summary(
    df: DataFrame,
    columns: Sequence[str] = SUMMARY_COLUMNS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    counts = _get_value_counts(df, columns, counts)
    names_df = create_small_dataframe(
        df.sparkSession, zip(columns), schema(column_name=STRING)
    )
    quartiles = exact_quantiles(counts, ["column_name"], "value", QUARTILES, "n").drop(
        "n_values"
    )
    summary_df = _compute_moments(counts).join(quartiles, "column_name")
    return names_df.join(summary_df, "column_name", "left").select(
        "column_name",
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        "mean_value",
        "std_value",
        "min_value",
        *_quartile_columns(),
        "max_value",
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS
) -> DataFrame:
    """Compute each column's approximate quartiles and exact count, min and max in one pass."""
    summary_df = aggregate_per_column(
        limit_partitions_to_cores(df),
        columns,
        lambda name: {
            **_count_and_extremes(name),
            "quantiles": approximate_quantiles(F.col(name).cast("double"), QUARTILES),
        },
    )
    return summary_df.select(
        "column_name", "n_values", "min_value", *_quartile_columns(), "max_value"
    )


def histogram(
    df: DataFrame,
    columns: Sequence[str] = MONEY_COLUMNS,
    bins: int = 100,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the count and density of equal-width bins between each column's min and max.

    Empty bins are included, the max falls in the last bin, and a constant column gets a range of
    width 1.
    """
    counts = _get_value_counts(df, columns, counts)
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    range_per_column = counts.groupBy("column_name").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_no = F.least(
        F.floor(safe_divide(bins * (F.col("value") - low), span)), F.lit(bins - 1)
    )
    bin_width = span / bins
    bin_low = low + F.col("bin_no") * bin_width
    n_values = F.coalesce(F.try_element_at("filled_bins", "bin_no"), F.lit(0))
    # Safe to broadcast: one row per column.
    return (
        counts.join(F.broadcast(range_per_column), "column_name")
        .groupBy("column_name", "low", "high", bin_no.cast("int").alias("bin_no"))
        .agg(F.sum("n").alias("count"))
        .groupBy("column_name", "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "filled_bins"
            ),
            F.sum("count").alias("total"),
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .select(
            "column_name",
            "bin_no",
            bin_low.alias("bin_low"),
            (bin_low + bin_width).alias("bin_high"),
            n_values.alias("n_values"),
            safe_divide(n_values, bin_width * F.col("total")).alias("density"),
        )
    )


def density_estimate(
    df: DataFrame,
    column: str = "amount",
    n_points: int = 200,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a uniform grid, using Scott's bandwidth.

    The grid extends three bandwidths past the min and max. The kernel is evaluated once per
    distinct value, at the grid points within its cutoff. The result is empty if the column has
    fewer than two distinct values.
    """
    spark = df.sparkSession
    counts = _get_value_counts(df, [column], counts)
    non_constant_df = _compute_moments(counts).filter(
        F.col("min_value") < F.col("max_value")
    )
    moments = non_constant_df.select(
        "n_values", "std_value", "min_value", "max_value"
    ).first()
    if moments is None:
        return create_small_dataframe(spark, [], _DENSITY_SCHEMA)

    n_values, std, min_value, max_value = moments
    bandwidth = std * n_values**-0.2
    start = min_value - 3 * bandwidth
    step = (max_value + 3 * bandwidth - start) / (n_points - 1)
    grid_amount = start + F.col("point_no") * step
    grid_position = (F.col("value") - start) / step
    radius = _KERNEL_CUTOFF * bandwidth / step
    points_in_radius = F.sequence(
        F.greatest(F.floor(grid_position - radius), F.lit(0)),
        F.least(F.ceil(grid_position + radius), F.lit(n_points - 1)),
    )
    offset = (grid_amount - F.col("value")) / bandwidth
    weights_df = counts.withColumn("point_no", F.explode(points_in_radius)).select(
        "point_no", (F.col("n") * F.exp(-offset * offset / 2)).alias("weight")
    )
    grid_df = spark.range(n_points, numPartitions=1).select("id", F.lit(0.0))
    density = F.sum("weight") / (n_values * bandwidth * math.sqrt(2 * math.pi))
    return (
        weights_df.union(grid_df)
        .groupBy(F.col("point_no").cast("int").alias("point_no"))
        .agg(F.when(density < _MIN_DENSITY, 0.0).otherwise(density).alias("density"))
        .select("point_no", grid_amount.alias("grid_amount"), "density")
    )


def box_stats(
    df: DataFrame,
    columns: Sequence[str] = MONEY_COLUMNS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return quartiles, whiskers and the outlier count (1.5 IQR rule) per column and label."""
    group_keys = ["column_name", "is_fraud"]
    labelled_counts = filter_labelled(_get_value_counts(df, columns, counts))
    quartiles = exact_quantiles(
        labelled_counts, group_keys, "value", QUARTILES, "n"
    ).select(*group_keys, "n_values", *_quartile_columns())
    q25 = F.col("q25")
    q75 = F.col("q75")
    value = F.col("value")
    is_inlier = value.between(q25 - 1.5 * (q75 - q25), q75 + 1.5 * (q75 - q25))
    # Safe to broadcast: two rows per column.
    return (
        labelled_counts.join(F.broadcast(quartiles), group_keys)
        .groupBy(*quartiles.columns)
        .agg(
            F.least(F.min(F.when(is_inlier, value)), q25).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), q75).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair, excluding nulls pairwise.

    The result is null if either column is constant over the remaining rows. Booleans count as 0
    and 1. Rows are aggregated once by null pattern; each pair then combines the groups in which
    both of its columns are non-null.
    """

    def aggregate_pairwise(agg_sql: str) -> Column:
        return F.expr(f"{agg_sql} FILTER (WHERE products[a][b] IS NOT NULL)")

    def comoment(x: str, y: str) -> Column:
        mean_correction = (
            aggregate_pairwise(f"sum(sums[{x}])")
            * aggregate_pairwise(f"sum(sums[{y}])")
            / aggregate_pairwise("sum(n)")
        )
        return aggregate_pairwise(f"sum(products[{x}][{y}])") - mean_correction

    def has_variance(x: str) -> Column:
        return aggregate_pairwise(f"min(lows[{x}])") < aggregate_pairwise(
            f"max(highs[{x}])"
        )

    coefficient = safe_divide(
        comoment("a", "b"), F.sqrt(comoment("a", "a") * comoment("b", "b"))
    )
    column_names = array_literal(columns, STRING)
    return (
        _aggregate_by_null_pattern(df, columns)
        .select("*", F.posexplode(column_names).alias("a", "column_a"))
        .select("*", F.posexplode(column_names).alias("b", "column_b"))
        .groupBy("column_a", "column_b")
        .agg(
            F.coalesce(aggregate_pairwise("sum(n)"), F.lit(0)).alias("n_pairs"),
            F.when(has_variance("a") & has_variance("b"), coefficient).alias("r"),
        )
        .withColumn(
            "correlation", F.when(F.abs("r") > 1, F.signum("r")).otherwise(F.col("r"))
        )
        .drop("r")
    )


def _aggregate_by_null_pattern(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n` and the arrays `sums`, `lows`, `highs` and `products` for each null pattern.

    Arrays are indexed by column position. Values are centred on their column's approximate median
    to keep the sums of products numerically stable. The all-null pattern is always present, even
    for empty input.
    """
    cast_exprs = [f"double(`{column}`)" for column in columns]
    median_exprs = (
        f"coalesce(percentile_approx({expr}, 0.5, 10), 0)" for expr in cast_exprs
    )
    medians = limit_partitions_to_cores(df).selectExpr(*median_exprs).first()
    aliases = [f"x{position}" for position in range(len(columns))]
    centred_df = df.selectExpr(
        *(
            f"{expr} - {to_sql_double(median)}"
            for expr, median in zip(cast_exprs, medians, strict=True)
        )
    )
    all_null_df = create_small_dataframe(
        df.sparkSession,
        [[None] * len(aliases)],
        schema(**dict.fromkeys(aliases, DOUBLE)),
    )

    def sum_products(x: str) -> Column:
        # A canonical operand order lets Spark compute each product only once.
        return F.array(*(F.expr(f"sum({min(x, y)} * {max(x, y)})") for y in aliases))

    return (
        all_null_df.union(centred_df)
        .groupBy(*map(F.isnull, aliases))
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.sum, aliases)).alias("sums"),
            F.array(*map(F.min, aliases)).alias("lows"),
            F.array(*map(F.max, aliases)).alias("highs"),
            F.array(*map(sum_products, aliases)).alias("products"),
        )
    )


def _get_value_counts(
    df: DataFrame, columns: Sequence[str], counts: DataFrame | None
) -> DataFrame:
    if counts is None:
        return value_counts(df, columns)
    return counts.filter(F.col("column_name").isin(*columns))


def _compute_moments(counts: DataFrame) -> DataFrame:
    """Derive per-column count, mean, sample standard deviation, min and max from `value_counts`."""
    value, n = F.col("value"), F.col("n")
    # Clamp to [min, max] so that rounding error cannot shift the mean of a constant column.
    mean = F.least(F.greatest(F.sum(n * value) / F.sum(n), F.min(value)), F.max(value))
    stats_df = counts.groupBy("column_name").agg(
        F.sum(n).alias("n_values"),
        mean.alias("mean_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    variance = safe_divide(
        F.sum(n * (value - F.col("mean_value")) ** 2), F.col("n_values") - 1
    )
    # Safe to broadcast: one row per column.
    joined_df = counts.join(F.broadcast(stats_df), "column_name")
    return joined_df.groupBy(*stats_df.columns).agg(F.sqrt(variance).alias("std_value"))


def _unpivot_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to `id_cols`, `column_name` and `value` (as a double), dropping null values."""
    doubles_df = df.select(*id_cols, *(F.col(name).cast("double") for name in columns))
    long_df = doubles_df.unpivot(list(id_cols), list(columns), "column_name", "value")
    return long_df.filter(all_not_null("value"))


def _count_and_extremes(column: str) -> dict[str, Column]:
    return {
        "n_values": F.count(column),
        "min_value": F.min(column).cast("double"),
        "max_value": F.max(column).cast("double"),
    }


def _quartile_columns() -> list[Column]:
    return [
        F.col("quantiles")[i].alias(name)
        for i, name in enumerate(("q25", "q50", "q75"))
    ]
