"""Resampling for fraud class imbalance, with exact row counts and deterministic results."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import (
    DEFAULT_SEED,
    random_below,
    random_long,
    uniform,
)
from riskloom.operators.column_names import takes_column_names
from riskloom.operators.joins import Lookup
from riskloom.operators.neighbours import (
    DEFAULT_NEIGHBOURS,
    to_point_array,
    find_nearest_neighbours,
)
from riskloom.operators.random_splits import RandomParts, shuffle
from riskloom.operators.row_features import filter_labelled
from riskloom.runtime import (
    HOT_KEY_ROWS,
    materialize,
    get_setting,
    get_shuffle_partitions,
)

OVERSAMPLING_FACTOR = 5
# Target fraud-to-genuine ratios after SMOTE and after undersampling, respectively.
SMOTE_RATIO = 0.1
UNDERSAMPLING_RATIO = 0.5


def count_classes(rows: DataFrame) -> tuple[int, int]:
    """Return the fraud and genuine row counts."""
    n_frauds, n_genuine = rows.agg(
        F.count_if("is_fraud"), F.count_if(~F.col("is_fraud"))
    ).first()
    return n_frauds, n_genuine


@takes_column_names
def oversample(
    rows: DataFrame, factor: int = OVERSAMPLING_FACTOR, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample frauds with replacement to `factor` times their count, keeping all genuine rows.

    The samples replace the original frauds. `copy_no` numbers the copies of each row from 1.
    """
    frauds = rows.filter("is_fraud")
    n_frauds = frauds.count()
    genuine_df = rows.filter(~F.col("is_fraud")).withColumn("copy_no", F.lit(1))
    return genuine_df.unionByName(
        _sample_with_replacement(frauds, n_frauds, factor * n_frauds, "copy_no", seed)
    )


@takes_column_names
def undersample(
    rows: DataFrame, ratio: float = UNDERSAMPLING_RATIO, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly undersample genuine rows to the fraud-to-genuine `ratio`, keeping all frauds."""
    frauds = rows.filter("is_fraud")
    return frauds.unionByName(
        _undersample_genuine_rows(rows, frauds.count(), ratio, seed)
    )


@takes_column_names
def smote(
    rows: DataFrame,
    columns: Sequence[str],
    ratio: float = SMOTE_RATIO,
    *,
    undersample_to: float | None = None,
    k: int = DEFAULT_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add synthetic frauds until there are `ratio` frauds per genuine row (Chawla et al., 2002).

    Each synthetic row is interpolated, with weight `mix`, from a random fraud (`tx_id`) towards one
    of its `k` nearest frauds (`neighbour_id`). `synthetic_no` numbers them from 1 per source fraud.
    Labelled input rows are returned with `synthetic_no` 0 and their `columns` cast to double, with
    nulls filled with 0. If `undersample_to` is set, genuine rows are then undersampled to that
    fraud-to-genuine ratio.
    """
    labelled_df = filter_labelled(rows).select(
        "tx_id",
        F.lit(0).alias("synthetic_no"),
        F.lit(None).cast("long").alias("neighbour_id"),
        F.lit(None).cast("double").alias("mix"),
        "is_fraud",
        *(
            F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)
            for name in columns
        ),
    )
    n_frauds, n_genuine = count_classes(labelled_df)
    shortfall = math.floor(n_genuine * _to_fraction(ratio)) - n_frauds
    n_synthetic = max(shortfall, 0) if n_frauds > 1 else 0

    frauds = labelled_df.filter("is_fraud")
    retained_df = labelled_df
    if undersample_to is not None:
        genuine_df = _undersample_genuine_rows(
            labelled_df, n_frauds + n_synthetic, undersample_to, seed
        )
        retained_df = frauds.unionByName(genuine_df)
    if n_synthetic == 0:
        return retained_df
    frauds = materialize(frauds.select("tx_id", *columns))
    base_samples = _sample_with_replacement(
        frauds, n_frauds, n_synthetic, "synthetic_no", seed
    )
    return retained_df.unionByName(
        _interpolate_synthetic_frauds(base_samples, frauds, min(k, n_frauds - 1), seed)
    )


def _to_fraction(ratio: float) -> Fraction:
    """Convert the ratio via its decimal string to avoid float error, so 0.1 of 30 rows is exactly 3."""
    if ratio <= 0:
        raise ValueError("a class ratio must be positive")
    return Fraction(str(ratio))


def _sample_with_replacement(
    rows: DataFrame, n_rows: int, n_samples: int, copy_no_column: str, seed: int
) -> DataFrame:
    """Sample uniformly with replacement. Only the count per row is shuffled, not the copies."""
    spark = rows.sparkSession
    copy_counts = (
        spark.range(n_samples)
        .groupBy(random_below(max(n_rows, 1), "bootstrap", seed, "id").alias("_row_no"))
        .agg(F.count("*").cast("int").alias("_copies"))
    )
    # Generate copies in batches so heavily sampled rows can be spread across partitions.
    batch_size = get_setting(spark, HOT_KEY_ROWS)
    batches = (
        shuffle(rows, "_row_no", seed=seed)
        .join(copy_counts, "_row_no")
        .withColumn(
            "_from", F.explode(F.sequence(F.lit(1), "_copies", F.lit(batch_size)))
        )
    )
    if n_samples > 100 * n_rows:
        batches = batches.repartition(get_shuffle_partitions(spark), "_row_no", "_from")
    copy_numbers = F.sequence(
        "_from", F.least(F.col("_from") + (batch_size - 1), F.col("_copies"))
    )
    return batches.select(*rows.columns, F.explode(copy_numbers).alias(copy_no_column))


def _undersample_genuine_rows(
    rows: DataFrame, n_frauds: int, ratio: float, seed: int
) -> DataFrame:
    target_count = math.floor(n_frauds / _to_fraction(ratio))
    random_key = random_long("undersample", seed, "tx_id")
    genuine_df = rows.filter(~F.col("is_fraud"))
    splits = RandomParts.of(
        genuine_df, ["is_fraud"], random_key, lambda _: [F.lit(target_count)]
    )
    return splits.assign(genuine_df, "_part").filter(F.col("_part") == 0).drop("_part")


def _interpolate_synthetic_frauds(
    base_samples: DataFrame, frauds: DataFrame, k: int, seed: int
) -> DataFrame:
    columns = [name for name in frauds.columns if name != "tx_id"]
    neighbours = find_nearest_neighbours(frauds, columns, k).drop("neighbour_distance")
    neighbour_points = frauds.select(
        F.col("tx_id").alias("neighbour_id"), to_point_array(columns).alias("_to")
    )
    key_columns = ("tx_id", "synthetic_no")
    samples = base_samples.withColumns(
        {
            "neighbour_rank": (
                random_below(k, "neighbour", seed, *key_columns) + 1
            ).cast("int"),
            "mix": uniform("mix", seed, *key_columns),
        }
    )
    pairs = Lookup.computed(neighbours, ["tx_id", "neighbour_rank"]).join(
        samples, "inner"
    )
    interpolated_columns = (
        (F.col(name) + F.col("mix") * (F.col("_to")[index] - F.col(name))).alias(name)
        for index, name in enumerate(columns)
    )
    return (
        Lookup.stored(neighbour_points, ["neighbour_id"])
        .join(pairs, "inner")
        .select(
            *key_columns,
            "neighbour_id",
            "mix",
            F.lit(True).alias("is_fraud"),
            *interpolated_columns,
        )
    )
