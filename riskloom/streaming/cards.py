"""Compute per-card rolling window features for incoming transactions and score them.

Card history is stored as daily aggregates in a table rather than in executor memory. It has no TTL,
since rows can arrive arbitrarily late, and a hot card is never processed by a single task. The
table is bucketed by card, so each micro-batch reads only the buckets for its own cards.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.arrival_windows import (
    DAILY_SPEND_SCHEMA,
    add_arrival_windows,
    daily_spend,
    merge_daily_spend,
)
from riskloom.operators.row_features import filter_with_card_and_date
from riskloom.plans.scoring import TRANSACTION_KEY, Scorer
from riskloom.schemas import BIGINT, DATE, DOUBLE, INT, card_window_fields, schema
from riskloom.sources.loaded_table import partition_by_bucket
from riskloom.streaming.base import StreamJob

_TRANSACTION_SCHEMA = schema(tx_id=BIGINT, card_id=BIGINT, tx_date=DATE)


class RollingSpend(StreamJob):
    """Appends each transaction to `spend`, with window features as of its arrival."""

    table_name = "spend"
    columns = schema(_TRANSACTION_SCHEMA, schema(day_gap=INT), card_window_fields())

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.emitted = self.table(self.table_name, self.columns)
        self.past = self.table(
            "daily_spend",
            DAILY_SPEND_SCHEMA,
            partition=partition_by_bucket("card_id"),
            fold=merge_daily_spend,
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        valid_df = filter_with_card_and_date(batch_df)
        history_df = self.past.read(parts=self.past.parts_of(valid_df))
        # Update the history last, so a replayed batch does not double-count its own rows.
        self.emitted.add(
            load_id, self.emit(add_arrival_windows(valid_df, history_df), valid_df)
        )
        self.past.add(load_id, daily_spend(valid_df))

    def emit(self, features_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Build the output rows from `features_df`, which is `source_df` plus window features."""
        return features_df

    def result(self) -> DataFrame:
        return self.emitted.read()


class TransactionScoring(RollingSpend):
    """Appends each transaction's score to `scores`. Existing scores are never updated."""

    table_name = "scores"
    columns = schema(_TRANSACTION_SCHEMA, probability=DOUBLE, band=INT)

    def __init__(self, spark: SparkSession, output: str, scorer: Scorer) -> None:
        super().__init__(spark, output)
        self.scorer = scorer

    def emit(self, features_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return self.scorer.score(features_df, *TRANSACTION_KEY, source=source_df)
