"""Support for custom label and score column names in metric and resampling operators."""

from collections.abc import Callable, Mapping
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Operator = Callable[..., DataFrame]


def takes_column_names(operator: Operator) -> Operator:
    """Add `label` and `score` keyword arguments that override an operator's default column names.

    Labels may be boolean or 0/1. If the result contains these columns, their original names and the
    original label type are restored.
    """

    @wraps(operator)
    def wrapper(
        df: DataFrame, *args, label: str = "is_fraud", score: str = "score", **kwargs
    ) -> DataFrame:
        label_type = dict(df.dtypes).get(label, "boolean")
        if (label, score, label_type) == ("is_fraud", "score", "boolean"):
            return operator(df, *args, **kwargs)

        mapping = {"is_fraud": "_other_label", "score": "_other_score"}
        mapping |= {label: "is_fraud", score: "score"}
        result = operator(
            _cast_label(_rename_columns(df, mapping), "boolean"), *args, **kwargs
        )
        inverse_mapping = {internal: original for original, internal in mapping.items()}
        return _rename_columns(_cast_label(result, label_type), inverse_mapping)

    return wrapper


def _rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def _cast_label(df: DataFrame, data_type: str) -> DataFrame:
    if "is_fraud" not in df.columns:
        return df
    return df.withColumn("is_fraud", F.col("is_fraud").cast(data_type))
