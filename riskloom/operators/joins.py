"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from riskloom.runtime import (
    HOT_KEY_ROWS,
    MAX_BROADCAST_BYTES,
    materialize,
    get_setting,
    get_shuffle_partitions,
    get_range_bucket_count,
    create_small_dataframe,
)

# Expected number of sampled rows for a key with `hotKeyRows` rows during hot key detection.
_SAMPLE_HITS = 50

_log = logging.getLogger(__name__)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's broadcast size in bytes. Structs and arrays must hold numeric values."""
    size_exprs = [f"{24 + 8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, StructType):
            size_exprs.append(f"{16 * len(field.dataType)}")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"16 + 8 * coalesce(array_size(`{field.name}`), 0)")
    return F.expr(" + ".join(size_exprs))


def get_planning_sample_fraction(spark: SparkSession) -> float:
    """Return the sample fraction used to plan partitioning. It never affects query results."""
    return min(1.0, _SAMPLE_HITS / get_setting(spark, HOT_KEY_ROWS))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Find the keys with too many rows for one task, or return None if there are none.

    Returns `_key_hash` and `_pieces`, the number of salt values for the key. The result is capped
    at `get_range_bucket_count` keys, which bounds its broadcast size. Any omitted key is less
    frequent than those returned, so it has fewer rows than one range bucket and needs no salting.
    """
    spark = df.sparkSession
    row_threshold = get_setting(spark, HOT_KEY_ROWS)
    n_buckets = get_range_bucket_count(spark)
    fraction = get_planning_sample_fraction(spark)
    hot_keys_df = (
        df.select(F.xxhash64(*keys).alias("_key_hash"))
        .sample(fraction=fraction, seed=0)
        .groupBy("_key_hash")
        .agg((F.count("*") / (fraction * row_threshold)).alias("_load"))
        .filter(F.col("_load") > 1)
        .orderBy(F.desc("_load"), "_key_hash")
        .limit(n_buckets)
        .select(
            "_key_hash",
            F.least(F.ceil(4 * F.col("_load")), F.lit(n_buckets)).alias("_pieces"),
        )
    )
    hot_keys = hot_keys_df.collect()
    if not hot_keys:
        return None
    _log.info("spreading %d hot values of %s over several tasks", len(hot_keys), keys)
    return create_small_dataframe(spark, hot_keys, hot_keys_df.schema)


def add_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Add the salt count `_pieces` from a `find_hot_keys` result; it is null for all other keys."""
    hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
    return hashed_df.join(F.broadcast(hot_keys_df), "_key_hash", "left").drop(
        "_key_hash"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    hint: str | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their rows across tasks.

    Hot keys are detected in `df`, or in `keys_from` if given: a DataFrame that is cheaper to scan
    and has a similar key distribution.
    """
    hot_keys_df = find_hot_keys(df if keys_from is None else keys_from, keys)
    return join_with_hot_key_salting(df, lookup_df, keys, how, hot_keys_df, hint=hint)


def join_with_hot_key_salting(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys_df: DataFrame | None,
    *,
    hint: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the keys in `hot_keys_df`, a `find_hot_keys` result.

    A hot key's lookup row is replicated once per salt value. Each input row's salt is a hash of
    its partition ID and first non-key column (usually its ID), so a retried task produces the same
    salt regardless of row order.
    """
    if hot_keys_df is not None:
        lookup_df = lookup_df.withColumns(
            {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
        )
        n_salts = F.coalesce("_pieces", F.lit(1))
        non_key_cols = [name for name in df.columns if name not in keys]
        row_salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *non_key_cols[:1]), n_salts
        )
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        df = (
            add_salt_counts(df, keys, hot_keys_df)
            .withColumn("_salt", row_salt)
            .drop("_pieces")
        )
        lookup_df = (
            add_salt_counts(lookup_df, keys, hot_keys_df)
            .withColumn("_salt", all_salts)
            .drop("_pieces")
        )
        keys = [*keys, "_salt"]
    return df.join(lookup_df.hint(hint) if hint else lookup_df, list(keys), how).drop(
        "_salt"
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per join key, and its estimated size in bytes.

    Uses a broadcast join up to `maxBroadcastBytes`, and a salted shuffle join above that.
    """

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def stored(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup from a DataFrame that is cheap to rescan, estimating its size."""
        return cls(df, keys, df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0)

    @classmethod
    def computed(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize a DataFrame and build a lookup from it, estimating its size."""
        return cls.stored(materialize(df), keys)

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= get_setting(self.table.sparkSession, MAX_BROADCAST_BYTES)

    def join(
        self, df: DataFrame, how: str = "left", *, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` to the lookup table; `how` is left, inner, left_semi or left_anti.

        If `df` is expensive to compute, pass its source as `keys_from` (see `salted_join`).
        """
        spark = df.sparkSession
        broadcast_threshold = get_setting(spark, MAX_BROADCAST_BYTES)
        if self.fits_broadcast:
            joined_df = df.join(F.broadcast(self.table), list(self.keys), how)
        else:
            _log.info(
                "shuffling by %s for a lookup of %d bytes", self.keys, self.n_bytes
            )
            # If each lookup partition fits in memory, use a shuffle hash join to avoid a sort.
            partition_fits = (
                self.n_bytes <= broadcast_threshold * get_shuffle_partitions(spark)
            )
            hint = "shuffle_hash" if partition_fits else "merge"
            joined_df = salted_join(
                df, self.table, self.keys, how, hint=hint, keys_from=keys_from
            )
        return joined_df.select(*dict.fromkeys([*df.columns, *joined_df.columns]))
