"""Train/test splitting and class rebalancing of the labelled transactions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import random_splits, resampling, time_splits
from riskloom.operators.neighbours import APPROXIMATE_REACH, find_nearest_neighbours
from riskloom.operators.row_features import filter_labelled, filter_with_card_and_date
from riskloom.schemas import MEASURES
from riskloom.sources.tables import read_table


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions into 19 training days and five test days, with a five-day gap.

    Cards already known to be compromised are excluded from the test set.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    split_df = time_splits.temporal_split(transactions)
    return split_df.select("tx_id", "card_id", "tx_date", "is_fraud", "split_name")


TEMPORAL_SPLIT_SQL = """
WITH usable AS (
    SELECT tx_id, card_id, tx_date, is_fraud FROM card_transactions
    WHERE card_id IS NOT NULL AND tx_date IS NOT NULL AND is_fraud IS NOT NULL),
train AS (SELECT * FROM usable WHERE tx_date BETWEEN DATE '2020-01-02' AND DATE '2020-01-20'),
numbered AS (SELECT *, tx_date - (SELECT min(tx_date) FROM train) AS day_no FROM usable)
SELECT *, 'train' AS split_name FROM train
UNION ALL
SELECT * EXCLUDE (day_no), 'test' FROM numbered r
WHERE day_no BETWEEN 24 AND 28
    AND card_id NOT IN (SELECT card_id FROM train WHERE is_fraud)
    AND NOT EXISTS (SELECT 1 FROM numbered f WHERE f.card_id = r.card_id AND f.is_fraud
                    AND f.day_no BETWEEN 18 AND r.day_no - 6)
"""


def known_fraud_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each compromised card with the date its first fraud becomes known."""
    return time_splits.known_fraud_cards(
        read_table(spark, data_dir, "card_transactions")
    )


KNOWN_FRAUD_CARDS_SQL = """
SELECT card_id, min(tx_date) AS first_fraud_date, min(tx_date) + 6 AS known_from
FROM card_transactions WHERE is_fraud AND card_id IS NOT NULL AND tx_date IS NOT NULL
GROUP BY card_id
"""


def exclude_known_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude transactions on cards known to be compromised as of the transaction date."""
    transactions = filter_with_card_and_date(
        read_table(spark, data_dir, "card_transactions")
    )
    return time_splits.exclude_known_cards(
        transactions.select("tx_id", "card_id", "tx_date", "amount", "is_fraud"),
        time_splits.known_fraud_cards(transactions),
    )


EXCLUDE_KNOWN_CARDS_SQL = """
SELECT tx_id, card_id, tx_date, amount, is_fraud FROM card_transactions r
WHERE card_id IS NOT NULL AND tx_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM card_transactions f
    WHERE f.card_id = r.card_id AND f.is_fraud AND f.tx_date <= r.tx_date - 6)
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a random 80/20 split, stratified by label."""
    labelled_df = filter_labelled(read_table(spark, data_dir, "card_transactions"))
    return random_splits.stratified_split(labelled_df.select("tx_id", "is_fraud"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to four random folds, stratified by label."""
    labelled_df = filter_labelled(read_table(spark, data_dir, "card_transactions"))
    return random_splits.stratified_folds(labelled_df.select("tx_id", "is_fraud"))


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all genuine rows and sample five times as many fraud rows with replacement."""
    return resampling.oversample(read_table(spark, data_dir, "card_transactions"))


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all fraud rows and randomly sample two genuine rows per fraud row."""
    return resampling.undersample(read_table(spark, data_dir, "card_transactions"))


def fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud row's five nearest neighbours within the fraud class."""
    frauds = read_table(spark, data_dir, "card_transactions").filter("is_fraud")
    return find_nearest_neighbours(frauds, MEASURES)


def fraud_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud row's five approximate nearest fraud neighbours, with high recall."""
    frauds = read_table(spark, data_dir, "card_transactions").filter("is_fraud")
    return find_nearest_neighbours(frauds, MEASURES, reach=APPROXIMATE_REACH)


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply SMOTE to the labelled rows, up to a 1:10 fraud-to-genuine ratio."""
    return resampling.smote(read_table(spark, data_dir, "card_transactions"), MEASURES)


def smote_then_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply SMOTE up to a 1:10 fraud-to-genuine ratio, then undersample genuine rows to 1:2."""
    transactions = read_table(spark, data_dir, "card_transactions")
    return resampling.smote(
        transactions, MEASURES, undersample_to=resampling.UNDERSAMPLING_RATIO
    )
