"""Queries that run the streaming jobs over the stored tables.

Order-independent jobs stream directly from the table's files. For jobs that require transactions
in arrival order or complete submitted files, the table is replayed in batches that guarantee this.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.scoring import Scorer
from riskloom.queries.evaluation import DAILY_TOP_CARDS_SQL
from riskloom.queries.exploration import DAILY_STATS_SQL
from riskloom.queries.features import (
    DATED_HISTORY_SQL,
    card_windows_sql,
    device_days_sql,
)
from riskloom.queries.scoring import DATED_BATCH_SQL, model_inputs_sql, scores_sql
from riskloom.runtime import new_scratch_folder
from riskloom.sources.loads import ascending_loads, mixed_loads
from riskloom.sources.tables import read_table
from riskloom.streaming.base import read_table_stream
from riskloom.streaming.cards import RollingSpend, TransactionScoring
from riskloom.streaming.files import FileScoring
from riskloom.streaming.labels import LabelJoin
from riskloom.streaming.monitoring import DailyStats, DeviceRisk, TopCards

_VISIBLE_ON_ARRIVAL = "o.tx_id <= r.tx_id AND o.tx_date <= r.tx_date"


def stream_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each submitted file once, as it arrives."""
    job = FileScoring(
        spark, new_scratch_folder(spark), Scorer.from_tables(spark, data_dir)
    )
    return job.backfill(
        mixed_loads(read_table(spark, data_dir, "scoring_file_lines"), "file_name")
    )


def stream_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new transaction's recency and rolling spend from the rows received so far."""
    transactions = read_table(spark, data_dir, "new_transactions")
    batches = ascending_loads(
        transactions.select("tx_id", "card_id", "tx_date", "amount"), "tx_id"
    )
    return RollingSpend(spark, new_scratch_folder(spark)).backfill(batches)


SPEND_ON_ARRIVAL_SQL = f"""
SELECT tx_id, card_id, tx_date, w.* EXCLUDE (tx_id)
FROM new_transactions JOIN ({card_windows_sql(DATED_BATCH_SQL, _VISIBLE_ON_ARRIVAL)}) w USING (tx_id)
"""


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new transaction on arrival, using per-card state from earlier transactions."""
    job = TransactionScoring(
        spark, new_scratch_folder(spark), Scorer.from_tables(spark, data_dir)
    )
    return job.backfill(
        ascending_loads(read_table(spark, data_dir, "new_transactions"), "tx_id")
    )


SCORES_ON_ARRIVAL_SQL = scores_sql(
    model_inputs_sql(
        DATED_BATCH_SQL, card_windows_sql("FROM batch", _VISIBLE_ON_ARRIVAL)
    ),
    "tx_id, card_id, tx_date",
)


def stream_device_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each device's delayed volume and fraud rate per day as rows arrive."""
    transactions = read_table_stream(spark, data_dir, "card_transactions")
    return DeviceRisk(spark, new_scratch_folder(spark)).run(transactions)


DEVICE_RISK_BY_DAY_SQL = device_days_sql(f"{DATED_HISTORY_SQL} AND device IS NOT NULL")


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily counts of transactions, frauds and defrauded cards as rows arrive."""
    transactions = read_table_stream(spark, data_dir, "card_transactions")
    return DailyStats(spark, new_scratch_folder(spark)).run(transactions)


DAILY_COUNTS_SQL = f"SELECT * EXCLUDE (day_offset) FROM ({DAILY_STATS_SQL})"


def stream_top_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the 100 highest-risk cards per day as scores arrive."""
    scores = read_table_stream(spark, data_dir, "backtest_scores")
    return TopCards(spark, new_scratch_folder(spark)).run(scores)


SUSPICIOUS_CARDS_SQL = f"SELECT * EXCLUDE (any_fraud) FROM ({DAILY_TOP_CARDS_SQL})"


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join new transactions to labels reported within seven days of the transaction date."""
    transactions = read_table_stream(spark, data_dir, "new_transactions")
    reports = read_table_stream(spark, data_dir, "label_reports")
    return LabelJoin(spark, new_scratch_folder(spark)).run(transactions, reports)


TIMELY_VERDICTS_SQL = """
SELECT DISTINCT report_id, tx_id, card_id, tx_date, reported_at, is_fraud,
    (reported_at::DATE - tx_date)::INT AS delay_days
FROM label_reports JOIN new_transactions USING (tx_id)
WHERE is_fraud IS NOT NULL AND reported_at::DATE BETWEEN tx_date AND tx_date + 7
"""
