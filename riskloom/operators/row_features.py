"""Row-level features and final model input selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.transactions import (
    all_not_null,
    fill_missing_category,
    flag,
    is_night,
    is_weekend,
)
from riskloom.schemas import MODEL_INPUTS


def filter_with_card_and_date(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null `card_id` and `tx_date`, both required for card history."""
    return df.filter(all_not_null("card_id", "tx_date"))


def filter_labelled(df: DataFrame, label_column: str = "is_fraud") -> DataFrame:
    """Keep rows with a non-null label."""
    return df.filter(all_not_null(label_column))


def add_row_features(df: DataFrame) -> DataFrame:
    """Add `weekday` and the weekend, night and missing-value flags; fill null merchants and cities."""
    return df.withColumns(
        {
            "weekday": F.weekday("tx_date"),
            "is_weekend": is_weekend(F.col("tx_date")),
            "is_night": is_night(F.col("tx_hour")),
            "merchant_missing": flag(F.col("merchant").isNull()),
            "city_missing": flag(F.col("city").isNull()),
            "merchant": fill_missing_category(F.col("merchant")),
            "city": fill_missing_category(F.col("city")),
        }
    )


def select_model_inputs(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select `leading_columns` followed by the model inputs in order, filling null inputs with 0."""
    return df.select(*leading_columns, *MODEL_INPUTS).fillna(0, subset=MODEL_INPUTS)
