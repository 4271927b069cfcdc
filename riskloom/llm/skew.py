"""Detection and salting of skewed join keys, such as the key of a large duplicate cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import join_with_hot_key_salting
from riskloom.runtime import get_shuffle_partitions, create_small_dataframe

# Salting requires a broadcast, which is not worth the cost for keys with few rows.
_MIN_ROWS_PER_SALT = 100


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Find the keys that have more than half the rows of an average shuffle partition.

    Returns `_key_hash` and `_pieces`, like `find_hot_keys`, or None if no key is skewed. The
    threshold is based on an exact row count, so fewer than two keys per shuffle partition can
    exceed it. This bounds the size of the result when it is broadcast.
    """
    spark = df.sparkSession
    key_counts = df.groupBy(F.xxhash64(*keys).alias("_key_hash")).count()
    half_partition_rows = F.sum("count") / (2 * get_shuffle_partitions(spark))
    rows_per_salt = key_counts.agg(
        F.greatest(half_partition_rows, F.lit(_MIN_ROWS_PER_SALT))
    ).scalar()
    salt_counts = key_counts.select(
        "_key_hash", F.ceil(F.col("count") / rows_per_salt).alias("_pieces")
    )
    skewed_keys = salt_counts.filter(F.col("_pieces") > 1).collect()
    return (
        create_small_dataframe(spark, skewed_keys, salt_counts.schema)
        if skewed_keys
        else None
    )


def salted_shuffle_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join to a table that scales with the corpus, salting the skewed keys.

    `left_df` is read twice, so it should be materialized first.
    """
    return join_with_hot_key_salting(
        left_df, right_df, keys, how, find_skewed_keys(left_df, keys), hint="merge"
    )
