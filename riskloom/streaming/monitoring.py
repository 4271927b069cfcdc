"""Streaming jobs that maintain monitoring tables from late and out-of-order data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.transactions import all_not_null
from riskloom.operators.card_precision import DAILY_CAPACITY, rank_cards
from riskloom.operators.ranking_metrics import filter_valid_scores
from riskloom.plans.features import DeviceRiskStore
from riskloom.runtime import materialize
from riskloom.schemas import BIGINT, DATE, DOUBLE, INT, STRING, schema
from riskloom.sources.loaded_table import partition_by_week
from riskloom.streaming.base import StreamJob

_DAY_SCHEMA = schema(model_name=STRING, split_name=STRING, tx_date=DATE)
_CARD_DAY_SCHEMA = schema(tx_date=DATE, card_id=BIGINT)
_DAILY_COUNTS_SCHEMA = schema(n_tx=BIGINT, n_frauds=BIGINT, n_fraud_cards=BIGINT)


class DailyStats(StreamJob):
    """Upsert transaction, fraud and defrauded-card counts for each changed day into `daily_stats`.

    Previously counted cards are tracked in the `fraud_cards` table rather than in executor state,
    so late rows are always counted. Each micro-batch reads only the weekly partitions that its
    fraudulent transactions fall in.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        output_schema = schema(schema(tx_date=DATE), _DAILY_COUNTS_SCHEMA)
        self.days = self.table("daily_stats", output_schema, ["tx_date"])
        self.counted = self.table(
            "fraud_cards", _CARD_DAY_SCHEMA, partition=partition_by_week("tx_date")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(all_not_null("tx_date")).select(
            *_CARD_DAY_SCHEMA.names, "is_fraud"
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        frauds_df = batch_df.filter(F.col("is_fraud") & all_not_null("card_id")).select(
            *_CARD_DAY_SCHEMA.names
        )
        seen_cards_df = self.counted.read(parts=self.counted.parts_of(frauds_df))
        new_cards_df = materialize(
            frauds_df.distinct().join(
                seen_cards_df, _CARD_DAY_SCHEMA.names, "left_anti"
            )
        )
        increments_df = (
            batch_df.unionByName(
                new_cards_df.toDF("tx_date", "new_card"), allowMissingColumns=True
            )
            .groupBy("tx_date")
            .agg(
                F.count("card_id").alias("added_n_tx"),
                F.count_if("is_fraud").alias("added_n_frauds"),
                F.count("new_card").alias("added_n_fraud_cards"),
            )
        )
        totals = {
            name: F.col(f"added_{name}") + F.coalesce(name, F.lit(0))
            for name in _DAILY_COUNTS_SCHEMA.names
        }
        # Write the cards last so a retried batch never treats its own cards as already counted.
        self.days.add(
            load_id,
            increments_df.join(self.days.read(), "tx_date", "left").withColumns(totals),
        )
        self.counted.add(load_id, new_cards_df)

    def result(self) -> DataFrame:
        return self.days.read()


class DeviceRisk(StreamJob):
    """Upsert delayed counts and risk scores per device and day into `device_risk`."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.store = DeviceRiskStore(spark, output)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("tx_id", "card_id", "tx_date", "device", "is_fraud")

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        self.store.add(load_id, batch_df)

    def result(self) -> DataFrame:
        return self.store.read()


class TopCards(StreamJob):
    """Upsert the top-k cards by score for each changed day into `top_cards`.

    The top-k rows are the only state. A day's cutoff score never decreases, so an evicted card can
    re-enter only with a new, higher score, and its earlier scores need not be retained.
    """

    def __init__(
        self, spark: SparkSession, output: str, k: int = DAILY_CAPACITY
    ) -> None:
        super().__init__(spark, output)
        self.k = k
        output_schema = schema(
            _DAY_SCHEMA, card_rank=INT, card_id=BIGINT, max_score=DOUBLE
        )
        self.lists = self.table(
            "top_cards", output_schema, [*_DAY_SCHEMA.names, "card_rank"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_scores(stream_df).select(
            *_DAY_SCHEMA.names, "card_id", F.col("score").alias("max_score")
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        day_keys = _DAY_SCHEMA.names
        current_top_df = self.lists.read().join(
            batch_df.select(*day_keys).distinct(), day_keys, "left_semi"
        )
        card_scores_df = (
            current_top_df.drop("card_rank")
            .unionByName(batch_df)
            .groupBy(*day_keys, "card_id")
            .agg(F.max("max_score").alias("max_score"))
        )
        self.lists.add(load_id, rank_cards(card_scores_df, self.k))

    def result(self) -> DataFrame:
        return self.lists.read()
