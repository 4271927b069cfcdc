"""Expanding-mean target encoding, using only preceding rows in a reproducible random order.

The shuffled rows are split into range buckets (slices). A row's counts combine precomputed totals
from earlier buckets with the preceding rows in its own bucket. One exchange by bucket therefore
serves every column, and rows are never partitioned by category. Within a bucket, NumPy computes
the running counts, since a window function would sort the full rows once per column.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED, random_long
from riskloom.functions.transactions import all_not_null
from riskloom.operators.encoding import GaussianNoise, category_counts
from riskloom.operators.ordering import RANGE_BUCKET_COLUMN, bucket_by_random_key
from riskloom.operators.row_features import filter_labelled
from riskloom.schemas import BIGINT, DOUBLE, encoded_name, schema

# Each bucket must fit in memory, so the number of buckets scales with the row count.
_ROWS_PER_SLICE = 100_000
# A constant category shared by all rows: its running count is a row's position in the shuffle.
_GLOBAL_GROUP = "_everyone"


def encode_expanding(
    df: DataFrame,
    columns: Sequence[str],
    *,
    noise: GaussianNoise | None = None,
    label_col: str = "is_fraud",
    id_col: str = "tx_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Shuffle the labelled rows, and encode each by the fraud rate of its category's earlier rows.

    Also adds `shuffle_no`. Null categories and the first row of each category fall back to the
    overall rate; noise is added to those rows too.
    """
    df = filter_labelled(df, label_col)
    n_rows, prior = df.agg(F.count("*"), F.avg(F.col(label_col).cast("int"))).first()
    keyed_df = df.withColumns(
        {"_draw": random_long("shuffle", seed, id_col), _GLOBAL_GROUP: F.lit(0)}
    )
    bucketed_df = bucket_by_random_key(keyed_df, "_draw", n_rows // _ROWS_PER_SLICE)
    input_cols = df.columns
    encodings = {encoded_name(column): column for column in columns}

    def encode_bucket(bucket: pa.Table, preceding_counts: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("_draw")
        labels = np.asarray(bucket[label_col], dtype=np.int64)

        def exclusive_cumsum_by_group(
            groups: np.ndarray, values: np.ndarray
        ) -> np.ndarray:
            order = np.argsort(groups, kind="stable")
            prefix_sums = np.cumsum(values[order], axis=0) - values[order]
            result = np.empty_like(prefix_sums)
            result[order] = (
                prefix_sums - prefix_sums[np.searchsorted(groups[order], groups[order])]
            )
            return result

        def count_preceding_rows_and_frauds(column: str) -> np.ndarray:
            category_idx = pc.index_in(
                bucket[column], preceding_counts[column], skip_nulls=True
            )
            is_valid = np.asarray(category_idx.is_valid(), dtype=np.int64)
            increments = np.column_stack([is_valid, is_valid * labels])
            offsets = [
                preceding_counts[name].take(category_idx).fill_null(0)
                for name in ("n_rows", "n_frauds")
            ]
            return (
                exclusive_cumsum_by_group(
                    np.asarray(category_idx.fill_null(-1)), increments
                )
                + np.column_stack(offsets)
            ).T

        new_cols = {"shuffle_no": count_preceding_rows_and_frauds(_GLOBAL_GROUP)[0]}
        for name, column in encodings.items():
            n_before, frauds_before = count_preceding_rows_and_frauds(column)
            new_cols[name] = np.where(
                n_before > 0, frauds_before / np.maximum(n_before, 1), prior
            )
        return pa.table({name: bucket[name] for name in input_cols} | new_cols)

    new_cols_schema = schema(shuffle_no=BIGINT, **dict.fromkeys(encodings, DOUBLE))
    encoded_df = (
        bucketed_df.groupBy(RANGE_BUCKET_COLUMN)
        .cogroup(
            _count_preceding_slices(
                bucketed_df, [_GLOBAL_GROUP, *columns], label_col
            ).groupBy(RANGE_BUCKET_COLUMN)
        )
        .applyInArrow(encode_bucket, schema(df.schema.toNullable(), new_cols_schema))
    )
    if noise is None:
        return encoded_df
    return encoded_df.withColumns(
        {name: F.col(name) + noise.draw(c) for name, c in encodings.items()}
    )


def _count_preceding_slices(
    bucketed_df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Sum `n_rows` and `n_frauds` over all preceding buckets, for each category in each bucket.

    Each output row holds its category in the source column; the other category columns are null.
    """
    cumulative_window = Window.partitionBy("column_name", "category").orderBy(
        RANGE_BUCKET_COLUMN
    )
    category_exprs = (
        F.when(F.col("column_name") == column, F.col("category"))
        .cast(bucketed_df.schema[column].dataType)
        .alias(column)
        for column in columns
    )
    preceding_counts = (
        (F.sum(n).over(cumulative_window) - F.col(n)).alias(n)
        for n in ("n_rows", "n_frauds")
    )
    counts = category_counts(
        bucketed_df, columns, label_col, by=[RANGE_BUCKET_COLUMN]
    ).filter(all_not_null("category"))
    return counts.select(
        F.col(RANGE_BUCKET_COLUMN).alias(RANGE_BUCKET_COLUMN),
        *category_exprs,
        *preceding_counts,
    )
