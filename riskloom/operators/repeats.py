"""Deduplicate a large table with few duplicate keys without shuffling the whole table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.runtime import MAX_BROADCAST_BYTES, materialize, get_setting

# Broadcast size of a row with two numeric columns.
_BYTES_PER_BUCKET = 40


def broadcast_bucket(spark: SparkSession, key: Column | str) -> Column:
    """Return the key's hash bucket. One number per bucket fits in a broadcast at any cardinality."""
    n_buckets = max(1, get_setting(spark, MAX_BROADCAST_BYTES) // _BYTES_PER_BUCKET)
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))


def deduplicate_by_key(
    df: DataFrame, key: str, resolve_duplicates: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate by `key`, applying `resolve_duplicates` only to possible duplicates.

    `resolve_duplicates` must choose among rows with the same key and leave unique rows unchanged.
    Only the keys are shuffled to find duplicates, and each duplicate key sets a bit in a bitmap of
    bounded size. Rows whose bit is set are passed to `resolve_duplicates`; the rest are known to be
    unique. The input is scanned three times, so it should be materialized.
    """
    bucket = broadcast_bucket(df.sparkSession, key)
    bit_mask = F.expr(f"shiftleft(1L, pmod(hash(`{key}`), 64))")
    duplicate_keys = (
        df.groupBy(key).agg(F.count("*").alias("_copies")).filter("_copies > 1")
    )
    bitmap = materialize(
        duplicate_keys.groupBy(bucket.alias("_bucket")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    if bitmap.isEmpty():
        return df
    joined_df = df.withColumn("_bucket", bucket).join(
        F.broadcast(bitmap), "_bucket", "left"
    )
    is_candidate = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    unique_df, candidate_df = (
        joined_df.filter(c).select(*df.columns) for c in (~is_candidate, is_candidate)
    )
    return unique_df.unionByName(resolve_duplicates(candidate_df))
