"""Target encoding queries for the eight categorical transaction columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.encoding import GaussianNoise, TargetEncoder, encode_out_of_fold
from riskloom.operators.expanding_encoding import encode_expanding
from riskloom.operators.random_splits import stratified_folds
from riskloom.operators.row_features import add_row_features, filter_labelled
from riskloom.queries.features import row_features_sql
from riskloom.schemas import SOURCE_CATEGORIES, encoded_name
from riskloom.sources.tables import read_table

_ENCODINGS = tuple(map(encoded_name, SOURCE_CATEGORIES))


def target_encodings_sql(input_sql: str, train_sql: str, columns: Sequence[str]) -> str:
    """Build SQL that target-encodes each `tx_id` in `input_sql`, fitted on `train_sql`."""
    encodings = ", ".join(
        f"""(SELECT (count(*) FILTER (s.is_fraud) + 5 * (SELECT avg(is_fraud::INT) FROM source))
                / (count(*) + 5)
             FROM source s WHERE s.{column} = r.{column}) AS enc_{column}"""
        for column in columns
    )
    return (
        f"WITH source AS ({train_sql}) SELECT r.tx_id, {encodings} FROM ({input_sql}) r"
    )


def _labelled_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    df = filter_labelled(read_table(spark, data_dir, "card_transactions"))
    return df.select("tx_id", "is_fraud", *SOURCE_CATEGORIES)


def target_encode_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each category as its fraud rate, smoothed towards the global rate."""
    df = _labelled_categories(spark, data_dir)
    return (
        TargetEncoder.fit(df, SOURCE_CATEGORIES).transform(df).drop(*SOURCE_CATEGORIES)
    )


_LABELLED = "SELECT * FROM card_transactions WHERE is_fraud IS NOT NULL"

TARGET_ENCODE_SMOOTHED_SQL = f"""
SELECT tx_id, is_fraud, e.* EXCLUDE (tx_id) FROM card_transactions
JOIN ({target_encodings_sql(_LABELLED, _LABELLED, SOURCE_CATEGORIES)}) e USING (tx_id)
"""


def target_encode_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed target encodings with Gaussian noise to reduce overfitting."""
    df = _labelled_categories(spark, data_dir)
    encoder = TargetEncoder.fit(df, SOURCE_CATEGORIES)
    return encoder.transform(df, GaussianNoise()).drop(*SOURCE_CATEGORIES)


def target_encode_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed out-of-fold target encodings for each row from the other three folds."""
    with_folds = stratified_folds(_labelled_categories(spark, data_dir))
    return encode_out_of_fold(with_folds, SOURCE_CATEGORIES).drop(*SOURCE_CATEGORIES)


def target_encode_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each category as its fraud rate over preceding rows in a reproducible random order."""
    df = _labelled_categories(spark, data_dir)
    return encode_expanding(df, SOURCE_CATEGORIES).drop(*SOURCE_CATEGORIES)


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode new transactions with an encoder fitted on the stored training rows."""
    encoder = TargetEncoder.fit(
        read_table(spark, data_dir, "encoding_rows"), SOURCE_CATEGORIES
    )
    df = add_row_features(read_table(spark, data_dir, "new_transactions"))
    return encoder.transform(df).select("tx_id", *_ENCODINGS)


TARGET_ENCODE_APPLY_SQL = target_encodings_sql(
    row_features_sql("SELECT * FROM new_transactions"),
    "SELECT * FROM encoding_rows",
    SOURCE_CATEGORIES,
)
