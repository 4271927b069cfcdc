"""Streaming join of transactions with their fraud reports."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.transactions import all_not_null
from riskloom.operators.delayed_risk import LABEL_DELAY_DAYS
from riskloom.operators.joins import salted_join
from riskloom.operators.verdicts import delay_days, is_complete_report
from riskloom.runtime import materialize
from riskloom.schemas import BIGINT, BOOLEAN, DATE, INT, TIMESTAMP, schema
from riskloom.sources.loaded_table import (
    VersionedTable,
    partition_by_week,
    get_week_partitions,
)
from riskloom.streaming.base import StreamJob

_TRANSACTION_SCHEMA = schema(tx_id=BIGINT, card_id=BIGINT, tx_date=DATE)
_REPORT_SCHEMA = schema(
    report_id=BIGINT, tx_id=BIGINT, reported_at=TIMESTAMP, is_fraud=BOOLEAN
)
_PAIR_SCHEMA = schema(
    schema(report_id=BIGINT),
    _TRANSACTION_SCHEMA,
    reported_at=TIMESTAMP,
    is_fraud=BOOLEAN,
    delay_days=INT,
)


class LabelJoin(StreamJob):
    """Join deduplicated reports to transactions within the label delay and append to `pairs`.

    Either side may arrive arbitrarily late. A watermarked join would drop late matches, and a join
    without a watermark would hold both streams in executor state. Both sides are therefore stored
    in tables, and each micro-batch reads only the weekly partitions it can match.
    """

    def __init__(
        self, spark: SparkSession, output: str, max_delay_days: int = LABEL_DELAY_DAYS
    ) -> None:
        super().__init__(spark, output)
        self.max_delay_days = max_delay_days
        self.pairs = self.table("pairs", _PAIR_SCHEMA)
        self.transactions = self.table(
            "seen_transactions",
            _TRANSACTION_SCHEMA,
            partition=partition_by_week("tx_date"),
        )
        self.reports = self.table(
            "seen_reports", _REPORT_SCHEMA, partition=partition_by_week(_report_date())
        )

    def prepare(self, transactions_df: DataFrame, reports_df: DataFrame) -> DataFrame:
        valid_transactions_df = transactions_df.filter(all_not_null("tx_date")).select(
            *_TRANSACTION_SCHEMA.names
        )
        valid_reports_df = reports_df.filter(is_complete_report()).select(
            *_REPORT_SCHEMA.names
        )
        return valid_transactions_df.unionByName(
            valid_reports_df, allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, load_id: str) -> None:
        event_date = F.coalesce("tx_date", _report_date())
        min_date, max_date = batch_df.agg(F.min(event_date), F.max(event_date)).first()
        if min_date is None:
            return
        max_delay = datetime.timedelta(days=self.max_delay_days)
        seen_transactions_df = _read_date_range(
            self.transactions, F.col("tx_date"), min_date - max_delay, max_date
        )
        seen_reports_df = _read_date_range(
            self.reports, _report_date(), min_date, max_date + max_delay
        )

        new_transactions_df = batch_df.filter(all_not_null("tx_date")).select(
            *_TRANSACTION_SCHEMA.names
        )
        batch_reports_df = (
            batch_df.filter(all_not_null("report_id"))
            .select(*_REPORT_SCHEMA.names)
            .distinct()
        )
        new_reports_df = materialize(
            batch_reports_df.join(seen_reports_df, "report_id", "left_anti")
        )

        all_reports_df = seen_reports_df.unionByName(new_reports_df)
        pairs_df = salted_join(
            all_reports_df, new_transactions_df, ["tx_id"], "inner"
        ).unionByName(
            salted_join(new_reports_df, seen_transactions_df, ["tx_id"], "inner")
        )
        with_delay_df = pairs_df.withColumn("delay_days", delay_days())
        # Write the pairs first so a retried batch never computes them from its own stored rows.
        self.pairs.add(
            load_id,
            with_delay_df.filter(F.col("delay_days").between(0, self.max_delay_days)),
        )
        self.reports.add(load_id, new_reports_df)
        self.transactions.add(load_id, new_transactions_df)

    def result(self) -> DataFrame:
        return self.pairs.read()


def _report_date() -> Column:
    return F.to_date("reported_at")


def _read_date_range(
    table: VersionedTable,
    date_col: Column,
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    return table.read(
        lambda df: df.filter(date_col.between(start_date, end_date)),
        get_week_partitions(start_date, end_date),
    )
