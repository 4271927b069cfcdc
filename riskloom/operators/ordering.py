"""Ranks and running totals over groups that are too large for one task.

A window sorts each group in a single task. These operators first split the sort key into range
buckets. Each bucket is sorted independently, and only the per-bucket totals are sorted globally.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import array_literal
from riskloom.operators.joins import Lookup, get_planning_sample_fraction
from riskloom.runtime import (
    limit_partitions_to_cores,
    materialize,
    get_shuffle_partitions,
    get_range_bucket_count,
)
from riskloom.schemas import DOUBLE

RANGE_BUCKET_COLUMN = "_slice"
# Positional lookups sort only the buckets containing those positions, so smaller buckets save work.
FINE_RANGE_BUCKETS = 1024

_SAMPLES_PER_BUCKET = 20
_TOP_K_SALTS_PER_TASK = 128


def bucket_by_range(df: DataFrame, column: str) -> DataFrame:
    """Add `RANGE_BUCKET_COLUMN`, splitting a numeric column into ascending buckets of similar size.

    Equal values share a bucket. Nulls get a separate bucket that sorts first.
    """
    # Adding 0.0 normalizes negative zero, which would otherwise land in a different bucket.
    numeric_df = df.withColumn("_sliced_value", F.col(column).cast("double") + 0.0)
    splits = sorted(
        {
            -math.inf,
            0.0,
            *_estimate_bucket_boundaries(numeric_df, "_sliced_value"),
            math.inf,
        }
    )
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_sliced_value", outputCol=RANGE_BUCKET_COLUMN
    ).transform(numeric_df)
    bucket_id = F.coalesce(F.col(RANGE_BUCKET_COLUMN).cast("int"), F.lit(-1))
    return bucketed_df.withColumn(RANGE_BUCKET_COLUMN, bucket_id).drop("_sliced_value")


def _estimate_bucket_boundaries(df: DataFrame, column: str) -> list[float]:
    """Estimate quantiles from a single sketch of a sample, regardless of input size.

    Their accuracy only affects bucket balance.
    """
    spark = df.sparkSession
    min_buckets = get_range_bucket_count(spark)
    max_buckets = max(min_buckets, FINE_RANGE_BUCKETS)
    probabilities = array_literal((n / max_buckets for n in range(max_buckets)), DOUBLE)
    sample = (
        df.select(column)
        .dropna()
        .sample(fraction=get_planning_sample_fraction(spark), seed=0)
    )
    sketch = F.percentile_approx(column, probabilities, 2 * max_buckets)
    n_sampled, boundaries = (
        limit_partitions_to_cores(sample)
        .agg(F.count("*"), sketch.alias("limits"))
        .first()
    )
    n_buckets = max(min_buckets, min(n_sampled // _SAMPLES_PER_BUCKET, max_buckets))
    return (boundaries or [])[:: max_buckets // n_buckets]


def bucket_by_random_key(df: DataFrame, column: str, min_buckets: int = 1) -> DataFrame:
    """Add `RANGE_BUCKET_COLUMN` from the uniformly distributed high bits of a `random_long` column."""
    bits = math.ceil(
        math.log2(max(min_buckets, get_range_bucket_count(df.sparkSession)))
    )
    return df.withColumn(
        RANGE_BUCKET_COLUMN, F.shiftright(column, 64 - bits).cast("int")
    )


def add_running_totals(
    bucketed_df: DataFrame,
    groups: Sequence[str],
    order_by: str,
    value_columns: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add per-group `running_<column>` (including the current row) and `total_<column>` sums.

    `bucketed_df` must have a `RANGE_BUCKET_COLUMN` derived from `order_by`. Each bucket is prefixed
    with an offset row holding the sum of the preceding buckets, so one shuffle suffices and no join
    is needed.
    """
    direction = F.desc if descending else F.asc
    bucket_window = Window.partitionBy(*groups).orderBy(direction(RANGE_BUCKET_COLUMN))
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        bucketed_df.groupBy(*groups, RANGE_BUCKET_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in value_columns))
        .select(
            *groups,
            RANGE_BUCKET_COLUMN,
            F.lit(True).alias("_is_opening"),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_columns
            ),
            *(F.sum(name).over(preceding_window).alias(name) for name in value_columns),
        )
    )
    running_window = (
        Window.partitionBy(*groups, RANGE_BUCKET_COLUMN)
        .orderBy(F.asc_nulls_last("_is_opening"), direction(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.sum(name).over(running_window) for name in value_columns
    }
    group_totals = {
        f"total_{name}": F.first(f"total_{name}").over(running_window)
        for name in value_columns
    }
    return (
        bucketed_df.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(running_totals | group_totals)
        .filter(F.col("_is_opening").isNull())
        .drop("_is_opening", RANGE_BUCKET_COLUMN)
    )


def get_values_at_positions(
    bucketed_df: DataFrame,
    groups: Sequence[str],
    column: str,
    get_positions: Callable[[Column], Sequence[Column]],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's size (`n_values`) and its values at 0-based sorted positions (`picked`).

    `get_positions` maps the group size to the target positions; out-of-range positions are omitted.
    Bucket counts identify the buckets containing a target position, and only those are sorted, after
    aggregating duplicate values. The group keys and `column` must be non-null. If given, `weight`
    names a column of frequency weights.
    """
    count = (F.sum(weight) if weight else F.count("*")).alias("count")
    bucket_window = Window.partitionBy(*groups).orderBy(RANGE_BUCKET_COLUMN)
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_positions = F.array(
        *(position.cast("long") for position in get_positions(F.col("n_values")))
    )

    def is_in_range(position: Column) -> Column:
        return (position >= F.col("_start")) & (
            position < F.col("_start") + F.col("count")
        )

    target_buckets = (
        bucketed_df.groupBy(*groups, RANGE_BUCKET_COLUMN)
        .agg(count)
        .withColumns(
            {
                "_start": F.sum("count").over(bucket_window) - F.col("count"),
                "n_values": F.sum("count").over(group_window),
            }
        )
        .filter(F.exists(target_positions, is_in_range))
        .drop("count")
    )
    value_window = Window.partitionBy(*groups, RANGE_BUCKET_COLUMN).orderBy(column)
    return (
        Lookup.computed(target_buckets, [*groups, RANGE_BUCKET_COLUMN])
        .join(
            bucketed_df.select(
                *groups, RANGE_BUCKET_COLUMN, column, *filter(None, [weight])
            ),
            "inner",
        )
        .groupBy(*groups, RANGE_BUCKET_COLUMN, "_start", "n_values", column)
        .agg(count)
        .withColumn(
            "_start",
            F.col("_start") + F.sum("count").over(value_window) - F.col("count"),
        )
        .select("*", F.posexplode(target_positions).alias("_index", "_position"))
        .filter(is_in_range(F.col("_position")))
        .groupBy(*groups, "n_values")
        .agg(
            F.sort_array(F.collect_list(F.struct("_index", column)))[column].alias(
                "picked"
            )
        )
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive 0-based row numbers, ordered by columns of any type that form a unique key."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                RANGE_BUCKET_COLUMN: F.spark_partition_id(),
                output_column: F.monotonically_increasing_id(),
            }
        )
    )
    n_preceding_rows = F.sum("_rows").over(Window.orderBy(RANGE_BUCKET_COLUMN)) - F.col(
        "_rows"
    )
    partition_offsets = (
        partitioned_df.groupBy(RANGE_BUCKET_COLUMN)
        .agg(F.count("*").alias("_rows"), F.min(output_column).alias("_first"))
        .select(
            RANGE_BUCKET_COLUMN, (n_preceding_rows - F.col("_first")).alias("_shift")
        )
    )
    # The offsets are safe to broadcast, as there is only one row per partition.
    return partitioned_df.join(
        F.broadcast(partition_offsets), RANGE_BUCKET_COLUMN
    ).select(*df.columns, (F.col(output_column) + F.col("_shift")).alias(output_column))


def top_k(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based rank in `rank_column`.

    No task processes a whole group. Up to its window group limit threshold, Spark keeps only `k`
    rows per group and partition before the shuffle. For a larger `k`, salted top-k passes reduce
    the data first.
    """

    def filter_top_k(candidates: DataFrame, *partition_by: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return candidates.withColumn(rank_column, rank).filter(F.col(rank_column) <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        row_hash = F.xxhash64(*df.columns)
        n_salts = get_shuffle_partitions(spark)
        while n_salts > 1:
            df = filter_top_k(df, *groups, F.pmod(row_hash, F.lit(n_salts)))
            n_salts //= _TOP_K_SALTS_PER_TASK
    return filter_top_k(df, *groups)
