"""Merge late-arriving verdicts into stored transactions to produce labelled training data."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators.joins import Lookup
from riskloom.operators.verdicts import (
    delay_days,
    is_complete_report,
    get_latest_verdicts,
    recency_key,
)
from riskloom.runtime import materialize, run_concurrently
from riskloom.sources.loaded_table import VersionedTable, partition_by_bucket

_VERDICT_SCHEMA = schemas.schema(
    is_fraud=schemas.BOOLEAN,
    report_id=schemas.BIGINT,
    reported_at=schemas.TIMESTAMP,
    delay_days=schemas.INT,
)


class LabelledStore:
    """Stores `transactions` with their latest verdicts, and rejected reports in `quarantine`."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.transactions = VersionedTable(
            spark,
            f"{output}/transactions",
            schemas.schema(schemas.NEW_TRANSACTIONS, _VERDICT_SCHEMA),
            ["tx_id"],
            partition_by_bucket("tx_id"),
        )
        self.quarantine = VersionedTable(
            spark,
            f"{output}/quarantine",
            schemas.schema(schemas.LABEL_REPORTS, reason=schemas.STRING),
            ["report_id"],
        )

    def add_transactions(self, load_id: str, transactions: DataFrame) -> None:
        """Insert new transactions with a null verdict, leaving existing ones unchanged."""
        new_rows = transactions
        if self.transactions.exists():
            id_lookup = Lookup.computed(transactions.select("tx_id"), ["tx_id"])
            new_rows = transactions.join(
                self._stored_with(id_lookup), "tx_id", "left_anti"
            )
        null_verdict = {name: F.lit(None) for name in _VERDICT_SCHEMA.names}
        self.transactions.add(
            f"transactions_{load_id}", new_rows.withColumns(null_verdict)
        )

    def merge_reports(self, load_id: str, reports: DataFrame) -> None:
        """Merge a load of reports into the stored transactions.

        An older verdict never overwrites a newer one, so loads can be applied in any order.
        Incomplete reports are quarantined as 'undecided', unmatched ones as 'unknown_transaction'.
        """
        report_load_id = f"reports_{load_id}"
        if self.transactions.has(report_load_id) and self.quarantine.has(
            report_load_id
        ):
            return
        incoming = F.struct(
            "is_fraud", "report_id", "reported_at", recency_key().alias("recency")
        )
        verdict_lookup = Lookup.computed(
            get_latest_verdicts(reports).select("tx_id", incoming.alias("incoming")),
            ["tx_id"],
        )
        matched = materialize(self._stored_with(verdict_lookup))

        def upsert_verdicts() -> None:
            is_newer = F.col("report_id").isNull() | (
                F.col("incoming.recency") > recency_key()
            )
            updates = matched.filter(is_newer).select(
                *schemas.NEW_TRANSACTIONS.names, "incoming.*"
            )
            self.transactions.add(
                report_load_id, updates.withColumn("delay_days", delay_days())
            )

        def quarantine_reports() -> None:
            known_ids = Lookup.stored(
                matched.select("tx_id", F.lit(True).alias("is_known")), ["tx_id"]
            )
            reason = F.when(~is_complete_report(), "undecided").when(
                F.col("is_known").isNull(), "unknown_transaction"
            )
            validated = known_ids.join(reports).withColumn("reason", reason)
            rejected = validated.filter(F.col("reason").isNotNull()).dropDuplicates(
                ["report_id"]
            )
            self.quarantine.add(report_load_id, rejected)

        run_concurrently(
            reports.sparkSession,
            {"update": upsert_verdicts, "set aside": quarantine_reports},
        )

    def training_rows(self, genuine_before: datetime.date | None = None) -> DataFrame:
        """Return the stored transactions in the schema expected by the training jobs.

        Most transactions never receive a verdict. Those dated before `genuine_before` are past
        the dispute window and are labelled genuine; the rest remain unlabelled.
        """
        df = self.transactions.read().select(*schemas.CARD_TRANSACTIONS.names)
        if genuine_before is None:
            return df
        default_label = F.when(F.col("tx_date") < genuine_before, False)
        return df.withColumn("is_fraud", F.coalesce("is_fraud", default_label))

    def _stored_with(self, lookup: Lookup) -> DataFrame:
        """Inner join the stored transactions with a lookup keyed by `tx_id`.

        IDs increase in arrival order and files are sorted by ID, so a range filter lets the scan
        skip older rows.
        """
        in_range = F.col("tx_id").between(
            *lookup.table.agg(F.min("tx_id"), F.max("tx_id")).first()
        )
        partitions = self.transactions.parts_of(lookup.table)
        return self.transactions.read(
            lambda df: lookup.join(df.filter(in_range), "inner"), partitions
        )
