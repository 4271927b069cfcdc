"""Build the train and test feature matrices."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.bundles import PLAIN_CATEGORIES, with_dictionary_encoding
from riskloom.operators.card_windows import add_card_windows, compact_history_before
from riskloom.operators.delayed_risk import add_delayed_risk, risk_lookback
from riskloom.operators.encoding import (
    OutOfFoldEncoder,
    TargetEncoder,
    encode_out_of_fold,
)
from riskloom.operators.random_splits import (
    VALIDATION_SHARE,
    RandomParts,
    build_fold_splits,
)
from riskloom.operators.row_features import (
    add_row_features,
    select_model_inputs,
    filter_with_card_and_date,
)
from riskloom.operators.time_splits import DEFAULT_PERIODS, Periods, TemporalSplit
from riskloom.runtime import materialize, run_concurrently
from riskloom.schemas import CATEGORIES
from riskloom.sources.tables import write_parquet

_ROW_COLUMNS = ("tx_id", "card_id", "tx_date", "split_name", "is_fraud", "fold")
_OTHER_CATEGORIES = tuple(column for column in CATEGORIES if column != "device")


@dataclass(frozen=True)
class TrainingMatrix:
    """The stored train and test tables, plus the training rows before target encoding."""

    train: DataFrame
    test: DataFrame
    unencoded_train: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.train.unionByName(self.test)


def build_training_matrix(
    transactions: DataFrame, output: str, periods: Periods = DEFAULT_PERIODS
) -> TrainingMatrix:
    """Write `train` and `test`, target-encoding categories without leaking a row's own label.

    80% of the training rows are assigned to folds and encoded out of fold. The 20% holdout is
    encoded from all folds, and the test rows from all training rows, as at scoring time.
    """
    return build_training_matrices(transactions, {output: periods})[output]


def build_training_matrices(
    transactions: DataFrame, periods_by_output: Mapping[str, Periods]
) -> dict[str, TrainingMatrix]:
    """Build a matrix per output directory, each with its own periods; see `build_training_matrix`.

    A row's window features are the same in every split, so they are computed once. Regardless of
    the number of splits, rows are shuffled once by card and at most once by device.
    """
    spark = transactions.sparkSession
    jobs = {
        output: partial(_Recipe.of, transactions, periods, split_index)
        for split_index, (output, periods) in enumerate(periods_by_output.items())
    }
    recipes = run_concurrently(spark, jobs)
    rates = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (table for recipe in recipes.values() for table in recipe.device_rates()),
    )
    rate_cols = rates.drop("device").columns
    agg_exprs = (F.first(name, ignorenulls=True).alias(name) for name in rate_cols)
    device_rates = rates.groupBy("device").agg(*agg_exprs)
    splits = [recipe.split for recipe in recipes.values()]
    features = materialize(_build_split_features(transactions, splits, device_rates))
    writes = {
        output: partial(r.write, features, output, rate_cols)
        for output, r in recipes.items()
    }
    return run_concurrently(spark, writes)


@dataclass(frozen=True)
class _Recipe:
    """The split, folds and device encoders for one matrix, derived from the source rows alone.

    `device` is the only category whose cardinality is too high to broadcast. Computing its rates
    up front lets them be added in the same join as the device windows.
    """

    number: int
    split: TemporalSplit
    folds: RandomParts
    device_encoders: Mapping[str, TargetEncoder]

    @classmethod
    def of(
        cls, transactions: DataFrame, periods: Periods, split_index: int
    ) -> "_Recipe":
        split = TemporalSplit.of(transactions, periods)
        train_df = split.train(split.name_days(transactions))
        folds = build_fold_splits(train_df, held_out_share=VALIDATION_SHARE)
        # Rows with a null ID get no card windows, so they are excluded from every matrix.
        train_df = train_df.filter(F.col("tx_id").isNotNull())
        fit_jobs = {
            "train": lambda: OutOfFoldEncoder.fit(
                folds.assign(train_df, "fold"), ["device"]
            ),
            "test": lambda: TargetEncoder.fit(train_df, ["device"]),
        }
        return cls(
            split_index,
            split,
            folds,
            run_concurrently(transactions.sparkSession, fit_jobs),
        )

    def device_rates(self) -> list[DataFrame]:
        return [
            encoder.rates("device").withColumnRenamed(
                "enc_device", self._rate_column(name)
            )
            for name, encoder in self.device_encoders.items()
        ]

    def write(
        self, features: DataFrame, output: str, rate_cols: Sequence[str]
    ) -> TrainingMatrix:
        """Encode and write this split's rows. `features` must include its `device_rates`."""
        split_df = self.split.name_days(features)
        train_df = self.split.train(split_df)

        def write_split(name: str, encoded: DataFrame) -> DataFrame:
            enc_device = self.device_encoders[name].encoding(
                "device", F.col(self._rate_column(name))
            )
            inputs = select_model_inputs(encoded.select("*", enc_device), *_ROW_COLUMNS)
            return write_parquet(inputs, f"{output}/{name}", "zstd")

        def write_train() -> DataFrame:
            with_folds = self.folds.assign(train_df, "fold")
            return write_split(
                "train", encode_out_of_fold(with_folds, _OTHER_CATEGORIES)
            )

        def write_test() -> DataFrame:
            test_df = self.split.test(split_df).withColumn(
                "fold", F.lit(None).cast("int")
            )
            return write_split(
                "test",
                TargetEncoder.fit(train_df, _OTHER_CATEGORIES).transform(test_df),
            )

        tables = run_concurrently(
            features.sparkSession, {"train": write_train, "test": write_test}
        )
        return TrainingMatrix(
            tables["train"], tables["test"], train_df.drop(*rate_cols)
        )

    def _rate_column(self, name: str) -> str:
        return f"_{name}_device_rate_{self.number}"


def _build_split_features(
    transactions: DataFrame, splits: Sequence[TemporalSplit], device_rates: DataFrame
) -> DataFrame:
    """Compute features for the train and test rows, matching a build over the full table.

    Later dates are not read. Before the lookback window, only card IDs and dates are read, since
    `day_gap` needs each card's previous transaction regardless of its age.
    """
    df = filter_with_card_and_date(transactions)
    tx_date = F.col("tx_date")
    start = min(split.periods.start for split in splits)
    end = max(split.test_end for split in splits)
    risk_history = df.filter(tx_date.between(start - risk_lookback(), end))

    def add_windows(encoded: DataFrame) -> DataFrame:
        windowed = add_card_windows(encoded, compact_history_before(df, start))
        split_df = windowed.filter(reduce(or_, (split.holds() for split in splits)))
        return add_delayed_risk(split_df, risk_history, attributes=device_rates)

    period_df = df.filter(tx_date.between(start, end))
    return add_row_features(
        with_dictionary_encoding(period_df, PLAIN_CATEGORIES, add_windows)
    )
