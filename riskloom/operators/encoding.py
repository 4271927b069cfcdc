"""Categorical encoding: ordinal codes and several variants of fraud-rate target encoding.

All columns are counted in one pass. Each is then looked up separately, so a low-cardinality column
such as the hour needs no shuffle even when the device lookup is too large to broadcast.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from riskloom.functions.numbers import array_literal
from riskloom.functions.randomness import DEFAULT_SEED, normal
from riskloom.functions.transactions import all_not_null
from riskloom.operators.joins import Lookup, estimate_row_bytes
from riskloom.operators.ordering import add_row_numbers
from riskloom.operators.random_splits import DEFAULT_FOLDS
from riskloom.operators.row_features import filter_labelled
from riskloom.runtime import materialize
from riskloom.schemas import BIGINT, STRING, encoded_name, schema

# Weight of the prior, in rows, when shrinking a category's fraud rate towards the overall rate.
DEFAULT_SMOOTHING = 5.0

CATEGORY_COUNTS_SCHEMA = schema(
    column_name=STRING, category=STRING, n_rows=BIGINT, n_frauds=BIGINT
)

# About 250 short categories: small enough for a linear scan.
_MAX_INLINE_BYTES = 16 * 1024


def build_ordinal_mapping(df: DataFrame, column: str) -> DataFrame:
    """Map each distinct non-null value to a zero-based `<column>_code`, in sorted order."""
    distinct_df = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return add_row_numbers(distinct_df, [column], f"{column}_code")


def add_ordinal_code(df: DataFrame, mapping_df: DataFrame, column: str) -> DataFrame:
    """Add codes from a stored `build_ordinal_mapping` result; null and unseen values get null."""
    return Lookup.stored(mapping_df, [column]).join(df)


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot `columns` to rows of `id_cols`, `column_name` and `category` (as a string)."""
    strings_df = df.withColumns(
        {column: F.expr(f"string(`{column}`)") for column in columns}
    )
    return strings_df.unpivot(list(id_cols), list(columns), "column_name", "category")


def category_counts(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str = "is_fraud",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count labelled rows and frauds, grouped by column, category and the `by` columns.

    Null categories are included, so each column's counts add up to the total of labelled rows.
    """
    return (
        unpivot_categories(filter_labelled(df, label_col), columns, [label_col, *by])
        .groupBy("column_name", "category", *by)
        .agg(F.count("*").alias("n_rows"), F.count_if(label_col).alias("n_frauds"))
    )


@dataclass(frozen=True)
class GaussianNoise:
    """Gaussian noise for the encodings of training rows, independent for each row and column."""

    mean: float = 0.0
    std: float = 0.1
    row_id: str = "tx_id"
    seed: int = DEFAULT_SEED

    def draw(self, column: str) -> Column:
        """Return the noise expression for one column's encoding."""
        return self.mean + self.std * normal(f"noise/{column}", self.seed, self.row_id)


@dataclass(frozen=True)
class CategoryStatistics:
    """Materialized `category_counts`, with the overall fraud rate and each column's lookup size."""

    counts: DataFrame
    overall_rate: float | None
    n_bytes: Mapping[str, int]

    @classmethod
    def of(cls, counts: DataFrame) -> "CategoryStatistics":
        """Materialize the counts, collecting only one row of totals per column to the driver."""
        counts = materialize(counts)
        totals = (
            counts.groupBy("column_name")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_frauds").alias("n_frauds"),
                F.sum(estimate_row_bytes(counts)).alias("n_bytes"),
            )
            .collect()
        )
        rate = totals[0].n_frauds / totals[0].n_rows if totals else None
        return cls(
            counts,
            rate,
            Counter({total.column_name: total.n_bytes for total in totals}),
        )

    @property
    def prior(self) -> Column:
        """The overall fraud rate, or null if the counts are empty."""
        return F.lit(self.overall_rate).cast("double")

    def smoothed_rate(
        self, n_frauds: Column, n_rows: Column, smoothing: float
    ) -> Column:
        """Return the fraud rate shrunk towards the prior, or null if there are no rows."""
        return F.when(
            n_rows > 0, (n_frauds + smoothing * self.prior) / (n_rows + smoothing)
        )

    def lookup(
        self, column: str, data_type: DataType, *exprs: Column, by: Sequence[str] = ()
    ) -> Lookup:
        """Build a lookup of `exprs` over one column's counts, keyed by category as `data_type`."""
        counts = self.counts.filter(
            (F.col("column_name") == column) & all_not_null("category")
        )
        lookup_df = counts.select(
            F.col("category").try_cast(data_type).alias(column), *by, *exprs
        )
        return Lookup(lookup_df, [column, *by], self.n_bytes[column])


class _CategoryRateEncoder:
    """Adds `enc_<column>` by evaluating an expression over the counts of each row's category.

    Most columns have only a few dozen categories. Their rates are inlined as map literals, which
    avoids one join per column.
    """

    def __init__(
        self, statistics: CategoryStatistics, columns: Sequence[str], rate: Column
    ) -> None:
        self.statistics = statistics
        self.columns = columns
        self.rate = rate
        inline_cols = [
            column
            for column in columns
            if statistics.n_bytes[column] <= _MAX_INLINE_BYTES
        ]
        inline_df = statistics.counts.filter(
            F.col("column_name").isin(inline_cols) & all_not_null("category")
        )
        inline_df = inline_df.select("column_name", "category", rate.alias("rate"))
        self.rate_type = inline_df.schema["rate"].dataType
        self.inlined = defaultdict(dict)
        for column, category, value in inline_df.collect():
            self.inlined[column][category] = value

    def attach(self, df: DataFrame) -> DataFrame:
        inline_exprs = {}
        for column in self.columns:
            output_col = encoded_name(column)
            data_type = df.schema[column].dataType
            if rates := self.inlined.get(column):
                keys = array_literal(list(rates), STRING).cast(ArrayType(data_type))
                values = array_literal(list(rates.values()), self.rate_type)
                inline_exprs[output_col] = F.try_element_at(
                    F.map_from_arrays(keys, values), column
                )
            else:
                df = self.statistics.lookup(
                    column, data_type, self.rate.alias(output_col)
                ).join(df)
        return df.withColumns(inline_exprs)


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes a category by its smoothed fraud rate; null and unseen ones get the overall rate."""

    statistics: CategoryStatistics
    columns: Sequence[str]
    smoothing: float = DEFAULT_SMOOTHING

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        smoothing: float = DEFAULT_SMOOTHING,
        label_col: str = "is_fraud",
    ) -> "TargetEncoder":
        """Fit the encoder on the labelled rows."""
        return cls(
            CategoryStatistics.of(category_counts(df, columns, label_col)),
            columns,
            smoothing,
        )

    def table(self) -> DataFrame:
        """Return the counts of every non-null category, with its encoding as `target_mean`."""
        counts = self.statistics.counts.filter(all_not_null("category"))
        return counts.withColumn("target_mean", self._rate())

    def rates(self, column: str, data_type: DataType = STRING) -> DataFrame:
        """Return one column's known categories with their `enc_<column>` values."""
        rate = self._rate().alias(encoded_name(column))
        return self.statistics.lookup(column, data_type, rate).table

    def transform(self, df: DataFrame, noise: GaussianNoise | None = None) -> DataFrame:
        """Add `enc_<column>` for every column. Rows that fall back to the prior get no noise."""
        encodings = (
            self.encoding(name, F.col(encoded_name(name)), noise)
            for name in self.columns
        )
        return self._category_rates.attach(df).select(*df.columns, *encodings)

    def encoding(
        self, column: str, rate: Column, noise: GaussianNoise | None = None
    ) -> Column:
        """Build the `enc_<column>` expression for rows already joined to the column's `rates`."""
        noisy_rate = rate + noise.draw(column) if noise else rate
        return F.coalesce(noisy_rate, self.statistics.prior).alias(encoded_name(column))

    @cached_property
    def _category_rates(self) -> _CategoryRateEncoder:
        return _CategoryRateEncoder(self.statistics, self.columns, self._rate())

    def _rate(self) -> Column:
        return self.statistics.smoothed_rate(
            F.col("n_frauds"), F.col("n_rows"), self.smoothing
        )


@dataclass(frozen=True)
class OutOfFoldEncoder(TargetEncoder):
    """Target encoder used by `encode_out_of_fold`; requires a `fold` column.

    Each category has an array of rates: element 0 uses all folds, element i + 1 excludes fold i.
    """

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        smoothing: float = DEFAULT_SMOOTHING,
        label_col: str = "is_fraud",
        n_folds: int = DEFAULT_FOLDS,
    ) -> "OutOfFoldEncoder":
        """Fit the encoder on the labelled rows with a non-null `fold`."""
        fold_filters = [
            F.lit(True),
            *(F.col("fold") != fold for fold in range(n_folds)),
        ]

        def sum_per_filter(name: str) -> Column:
            return F.array(
                *(F.sum(F.when(condition, F.col(name))) for condition in fold_filters)
            )

        counts = (
            category_counts(
                df.filter(F.col("fold").isNotNull()), columns, label_col, by=["fold"]
            )
            .groupBy("column_name", "category")
            .agg(
                *(F.sum(name).alias(name) for name in ("n_rows", "n_frauds")),
                sum_per_filter("n_rows").alias("source_rows"),
                sum_per_filter("n_frauds").alias("source_frauds"),
            )
        )
        return cls(CategoryStatistics.of(counts), columns, smoothing)

    def encoding(
        self, column: str, rate: Column, noise: GaussianNoise | None = None
    ) -> Column:
        return super().encoding(
            column, rate[F.coalesce(F.col("fold") + 1, F.lit(0))], noise
        )

    def _rate(self) -> Column:
        return F.zip_with(
            "source_frauds",
            "source_rows",
            lambda n_frauds, n_rows: self.statistics.smoothed_rate(
                n_frauds, n_rows, self.smoothing
            ),
        )


def encode_out_of_fold(
    df: DataFrame,
    columns: Sequence[str],
    n_folds: int = DEFAULT_FOLDS,
    *,
    smoothing: float = DEFAULT_SMOOTHING,
    noise: GaussianNoise | None = None,
    label_col: str = "is_fraud",
) -> DataFrame:
    """Target-encode each row from the other folds, so its label cannot leak into its counts.

    `df` must have a `fold` column with values below `n_folds`. Rows with a null fold are held out:
    they are excluded from the counts and encoded using all folds.
    """
    return OutOfFoldEncoder.fit(df, columns, smoothing, label_col, n_folds).transform(
        df, noise
    )
