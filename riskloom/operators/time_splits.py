"""Time-based train/test splits that exclude cards already known to be compromised."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.transactions import all_not_null
from riskloom.operators.joins import Lookup
from riskloom.operators.row_features import filter_with_card_and_date


@dataclass(frozen=True)
class Periods:
    """Consecutive training, label delay and test periods."""

    start: datetime.date = datetime.date(2020, 1, 2)
    train_days: int = 19
    delay_days: int = 5
    test_days: int = 5

    def __post_init__(self) -> None:
        if self.train_days < 1 or self.delay_days < 0 or self.test_days < 0:
            raise ValueError(
                "periods need at least one training day and no negative length"
            )

    def day(self, offset: int) -> datetime.date:
        """Return the date `offset` days after the start."""
        return self.start + datetime.timedelta(days=offset)

    @property
    def train_end(self) -> datetime.date:
        return self.day(self.train_days - 1)

    @property
    def test_start(self) -> datetime.date:
        return self.day(self.train_days + self.delay_days)

    @property
    def test_end(self) -> datetime.date:
        return self.day(self.train_days + self.delay_days + self.test_days - 1)

    def name_of(self, date: Column) -> Column:
        """Return the period containing `date`: 'train', 'delay', 'test' or 'outside'."""
        return (
            F.when(~date.between(self.start, self.test_end), "outside")
            .when(date <= self.train_end, "train")
            .when(date < self.test_start, "delay")
            .otherwise("test")
        )


DEFAULT_PERIODS = Periods()


def known_fraud_cards(
    df: DataFrame, delay_days: int = DEFAULT_PERIODS.delay_days
) -> DataFrame:
    """Return each compromised card with its `first_fraud_date` and `known_from` date.

    `known_from` is the first day after the label delay has elapsed.
    """
    return (
        filter_with_card_and_date(df)
        .filter("is_fraud")
        .groupBy("card_id")
        .agg(F.min("tx_date").alias("first_fraud_date"))
        .withColumn("known_from", F.date_add("first_fraud_date", delay_days + 1))
    )


def exclude_known_cards(df: DataFrame, known_cards: DataFrame) -> DataFrame:
    """Drop rows of compromised cards unless they are dated before the card's `known_from`."""
    lookup = Lookup.computed(known_cards.select("card_id", "known_from"), ["card_id"])
    not_known_yet = F.col("known_from").isNull() | (
        F.col("tx_date") < F.col("known_from")
    )
    return lookup.join(df).filter(not_known_yet).drop("known_from")


@dataclass(frozen=True)
class TemporalSplit:
    """A table's train and test date ranges, and the cards to exclude from the test set.

    A bank blocks a card once fraud is reported, so detecting that card again says nothing about
    model performance. Fraud before the training period does not exclude a card.
    """

    periods: Periods
    test_start: datetime.date
    test_end: datetime.date
    known_cards: DataFrame

    @classmethod
    def of(
        cls, transactions: DataFrame, periods: Periods = DEFAULT_PERIODS
    ) -> "TemporalSplit":
        """Build the split, offsetting the test period from the first training date with data."""
        tx_date = F.col("tx_date")
        labelled = transactions.filter(all_not_null("card_id", "is_fraud"))
        in_train = tx_date.between(periods.start, periods.train_end)
        first_day = labelled.filter(in_train).agg(F.min(tx_date)).first()[0]
        if first_day is None:
            empty_cards = known_fraud_cards(labelled.limit(0))
            return cls(periods, periods.test_start, periods.train_end, empty_cards)

        shift = first_day - periods.start
        test_start = periods.test_start + shift
        test_end = periods.test_end + shift
        cutoff = test_end - datetime.timedelta(days=periods.delay_days + 1)
        reported = labelled.filter(
            in_train | tx_date.between(periods.train_end + shift, cutoff)
        )
        return cls(
            periods,
            test_start,
            test_end,
            known_fraud_cards(reported, periods.delay_days),
        )

    def holds(self) -> Column:
        """Return a predicate for rows with a card and a label in the train or test period."""
        in_train = F.col("tx_date").between(self.periods.start, self.periods.train_end)
        in_test = F.col("tx_date").between(self.test_start, self.test_end)
        return all_not_null("card_id", "is_fraud") & (in_train | in_test)

    def name_days(self, df: DataFrame) -> DataFrame:
        """Filter to labelled rows in the train and test periods, and add `split_name`."""
        split_name = F.when(
            F.col("tx_date") <= self.periods.train_end, "train"
        ).otherwise("test")
        return df.filter(self.holds()).withColumn("split_name", split_name)

    def train(self, split_df: DataFrame) -> DataFrame:
        """Return the training rows from the output of `name_days`."""
        return split_df.filter(F.col("tx_date") <= self.periods.train_end)

    def test(self, split_df: DataFrame) -> DataFrame:
        """Return the test rows from the output of `name_days`.

        Rows whose card was known to be compromised as of the transaction date are excluded.
        """
        test_df = split_df.filter(F.col("tx_date") >= self.test_start)
        return exclude_known_cards(test_df, self.known_cards)


def temporal_split(
    transactions: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the train and test rows with `split_name`; empty if there are no training rows."""
    split = TemporalSplit.of(transactions, periods)
    split_df = split.name_days(transactions)
    return split.train(split_df).unionByName(split.test(split_df))
