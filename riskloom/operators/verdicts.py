"""Late-arriving fraud verdicts, reported to the issuer days after the transaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.transactions import all_not_null


def is_complete_report() -> Column:
    """Return a predicate for reports with a non-null transaction ID, timestamp and verdict."""
    return all_not_null("tx_id", "reported_at", "is_fraud")


def recency_key() -> Column:
    """Return the sort key for a transaction's reports: `reported_at`, then `report_id`."""
    return F.struct("reported_at", "report_id")


def delay_days() -> Column:
    """Return the number of days between the transaction and its report."""
    return F.datediff(F.to_date("reported_at"), "tx_date")


def get_latest_verdicts(reports: DataFrame) -> DataFrame:
    """Return the verdict, ID and timestamp of the latest complete report per transaction."""
    latest = F.max_by(F.struct("is_fraud", "report_id", "reported_at"), recency_key())
    return (
        reports.filter(is_complete_report())
        .groupBy("tx_id")
        .agg(latest.alias("latest"))
        .select("tx_id", "latest.*")
    )
