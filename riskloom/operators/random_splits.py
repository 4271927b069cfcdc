"""Exact-size random splits that are deterministic regardless of input partitioning.

Rows are identified by a unique integer column, and `strata` columns must not be null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import count_true, integer_divide
from riskloom.functions.randomness import DEFAULT_SEED, random_long
from riskloom.operators.joins import Lookup
from riskloom.operators.ordering import (
    FINE_RANGE_BUCKETS,
    add_running_totals,
    bucket_by_random_key,
    get_values_at_positions,
)

DEFAULT_FOLDS = 4
VALIDATION_SHARE = 0.2


@dataclass(frozen=True)
class RandomParts:
    """Assignment of each stratum's rows to splits 0, 1, 2, ... in order of a `random_long` key.

    Only the keys at the split boundaries are looked up. Each row's key is compared with those
    boundaries, so the rows themselves are neither sorted nor shuffled.
    """

    limits: Lookup
    part: Column

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        strata: Sequence[str],
        random_key: Column,
        get_split_offsets: Callable[[Column], Sequence[Column]],
    ) -> "RandomParts":
        """Compute the split boundaries for each stratum.

        `get_split_offsets` maps a stratum's size to the cumulative row counts at which splits end.
        The remaining rows form the last split.
        """
        bucketed_keys = bucket_by_random_key(
            rows.select(*strata, random_key.alias("_draw")), "_draw", FINE_RANGE_BUCKETS
        )
        boundaries = get_values_at_positions(
            bucketed_keys, strata, "_draw", get_split_offsets
        ).select(*strata, "picked")
        n_boundaries = len(get_split_offsets(F.lit(0)))
        split_index = count_true(
            F.get("picked", index) <= random_key for index in range(n_boundaries)
        )
        return cls(Lookup.computed(boundaries, strata), split_index)

    def assign(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add the split assignment to the rows used to build the splits; other columns may differ."""
        return (
            self.limits.join(rows).withColumn(output_column, self.part).drop("picked")
        )


def stratified_split(
    rows: DataFrame,
    validation_share: float = VALIDATION_SHARE,
    *,
    strata: Sequence[str] = ("is_fraud",),
    row_id: str = "tx_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split_name`: 'validation' for the given share of each stratum, 'train' for the rest."""
    random_key = random_long("split", seed, row_id)
    splits = RandomParts.of(
        rows, strata, random_key, lambda n: [F.round(n * validation_share)]
    )
    split_name = F.when(splits.part == 0, "validation").otherwise("train")
    return replace(splits, part=split_name).assign(rows, "split_name")


def build_fold_splits(
    rows: DataFrame,
    n_folds: int = DEFAULT_FOLDS,
    *,
    held_out_share: float = 0.0,
    strata: Sequence[str] = ("is_fraud",),
    row_id: str = "tx_id",
    seed: int = DEFAULT_SEED,
) -> RandomParts:
    """Build folds, numbered from 0, that differ in size by at most one row within each stratum.

    `held_out_share` of each stratum is held out first and assigned a null fold.
    """
    if n_folds < 1:
        raise ValueError("folds must be at least 1")

    def get_split_offsets(n: Column) -> list[Column]:
        n_held_out = F.round(n * held_out_share).cast("long")
        return [
            n_held_out + integer_divide((n - n_held_out) * i, n_folds)
            for i in range(n_folds)
        ]

    splits = RandomParts.of(
        rows, strata, random_long("fold", seed, row_id), get_split_offsets
    )
    return replace(splits, part=F.nullif(splits.part, F.lit(0)) - 1)


def stratified_folds(
    rows: DataFrame, n_folds: int = DEFAULT_FOLDS, **options
) -> DataFrame:
    """Add a `fold` column. `options` are passed to `build_fold_splits`."""
    return build_fold_splits(rows, n_folds, **options).assign(rows, "fold")


def shuffle(
    rows: DataFrame,
    output_column: str = "shuffle_no",
    *,
    row_id: str = "tx_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add consecutive 0-based row numbers in random order."""
    keyed_df = rows.withColumns(
        {"_draw": random_long("shuffle", seed, row_id), "_one": F.lit(1)}
    )
    numbered_df = add_running_totals(
        bucket_by_random_key(keyed_df, "_draw"), [], "_draw", ["_one"]
    )
    return numbered_df.select(
        *rows.columns, (F.col("running__one") - 1).alias(output_column)
    )
