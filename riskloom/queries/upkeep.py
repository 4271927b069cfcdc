"""Publishing lookup tables for scoring, and merging new data into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import lookups
from riskloom.plans.labels import LabelledStore
from riskloom.queries.features import FEATURE_TABLE_SQL
from riskloom.runtime import new_scratch_folder
from riskloom.schemas import CATEGORIES, ENCODING_ROWS, WINDOW_DAYS
from riskloom.sources.loads import mixed_loads
from riskloom.sources.tables import read_table

_TRAINING_FEATURES = f"""
SELECT * FROM ({FEATURE_TABLE_SQL})
WHERE is_fraud IS NOT NULL AND tx_date BETWEEN DATE '2020-01-02' AND DATE '2020-01-20'
"""


def publish_device_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each device's highest-volume training windows and their fraud rates.

    The snapshot is written as gzip CSV, then read back and returned.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    return lookups.publish_device_snapshot(transactions, new_scratch_folder(spark))


_BUSIEST_WINDOWS = ", ".join(
    f"""max(t.device_count_{n}d) AS device_count_{n}d,
        first(t.device_risk_{n}d ORDER BY t.device_count_{n}d DESC, tx_id) AS device_risk_{n}d"""
    for n in WINDOW_DAYS
)

DEVICE_SNAPSHOT_SQL = f"""
SELECT device, {_BUSIEST_WINDOWS}
FROM ({_TRAINING_FEATURES}) t WHERE device IS NOT NULL GROUP BY device
"""


def publish_encoding_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training rows' label and ten categorical columns to gzip CSV and read them back."""
    transactions = read_table(spark, data_dir, "card_transactions")
    train_df = lookups.training_categories(transactions)
    return lookups.publish_encoding_rows(train_df, new_scratch_folder(spark))


ENCODING_ROWS_SQL = f"""
SELECT {", ".join(ENCODING_ROWS.names)} FROM (SELECT tx_id AS row_id, * FROM ({_TRAINING_FEATURES}))
"""


def refresh_device_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer training period's snapshot into the device lookup and return the table."""
    table = lookups.device_lookup_table(spark, new_scratch_folder(spark))
    lookups.bootstrap_device_lookup(table, read_table(spark, data_dir, "device_lookup"))
    lookups.refresh_device_lookup(
        table, "newer", read_table(spark, data_dir, "card_transactions")
    )
    return table.read()


REFRESHED_DEVICE_LOOKUP_SQL = f"""
WITH fresh AS ({DEVICE_SNAPSHOT_SQL})
SELECT *, if(device IN (SELECT device FROM device_lookup), 'updated', 'inserted') AS merge_action
FROM fresh
UNION ALL
SELECT *, 'kept' FROM device_lookup WHERE device NOT IN (SELECT device FROM fresh)
"""


def update_encoder_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored per-category counts and target encodings with newly labelled rows."""
    table = lookups.encoder_counts_table(spark, new_scratch_folder(spark))
    lookups.add_encoder_counts(
        table, "encoding_rows", read_table(spark, data_dir, "encoding_rows")
    )
    new_rows = lookups.with_categories(read_table(spark, data_dir, "card_transactions"))
    lookups.add_encoder_counts(table, "card_transactions", new_rows)
    return lookups.load_stored_encoder(table).table()


_COUNTED_CELLS = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, {column}::VARCHAR AS category, is_fraud FROM counted"
    for column in CATEGORIES
)

ENCODER_STATISTICS_SQL = f"""
WITH counted AS (
    SELECT * FROM encoding_rows
    UNION ALL BY NAME SELECT * FROM ({FEATURE_TABLE_SQL}) WHERE is_fraud IS NOT NULL)
SELECT column_name, category, count(*) AS n_rows, count(*) FILTER (is_fraud) AS n_frauds,
    (n_frauds + 5 * (SELECT avg(is_fraud::INT) FROM counted)) / (n_rows + 5) AS target_mean
FROM ({_COUNTED_CELLS}) WHERE category IS NOT NULL GROUP BY column_name, category
"""


def merge_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge label reports in batches and return the new transactions with their latest labels."""
    store = LabelledStore(spark, new_scratch_folder(spark))
    store.add_transactions("new", read_table(spark, data_dir, "new_transactions"))
    batches = mixed_loads(read_table(spark, data_dir, "label_reports"), "report_id")
    for batch_index, batch in enumerate(batches):
        store.merge_reports(f"load_{batch_index}", batch)
    return store.transactions.read().select(
        "tx_id",
        "card_id",
        "tx_date",
        "is_fraud",
        "report_id",
        "reported_at",
        "delay_days",
    )


LATEST_VERDICTS_SQL = """
SELECT tx_id, card_id, tx_date, is_fraud, report_id, reported_at,
    (reported_at::DATE - tx_date)::INT AS delay_days
FROM new_transactions LEFT JOIN (
    SELECT * FROM label_reports WHERE reported_at IS NOT NULL AND is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY reported_at DESC, report_id DESC) = 1
) USING (tx_id)
"""
