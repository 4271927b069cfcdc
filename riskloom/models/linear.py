"""The production linear model, stored as weights and scored with one compiled column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.codegen import without_whole_stage_codegen
from riskloom.functions.numbers import to_sql_double
from riskloom.functions.scores import sigmoid
from riskloom.runtime import create_small_dataframe
from riskloom.schemas import MODEL_INPUTS, MODEL_WEIGHTS

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight (log-odds per unit) per feature, in order."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def from_table(
        cls, weights_df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
    ) -> "LinearModel":
        """Load a model from `feature` and `weight` columns. Missing weights default to 0."""
        filtered_df = weights_df.filter(F.col("feature").isin(INTERCEPT, *inputs))
        weights = dict(filtered_df.select("feature", "weight").collect())
        return cls(
            weights.get(INTERCEPT, 0.0),
            {name: weights.get(name, 0.0) for name in inputs},
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return `feature`, `feature_no` and `weight` per term, with the intercept as feature 0."""
        terms = [(INTERCEPT, self.intercept), *self.weights.items()]
        rows = [
            (name, feature_no, weight)
            for feature_no, (name, weight) in enumerate(terms)
        ]
        return create_small_dataframe(spark, rows, MODEL_WEIGHTS)

    @property
    def inputs(self) -> Sequence[str]:
        return tuple(self.weights)

    def log_odds(self) -> Column:
        """Build the fraud log-odds expression, which requires all feature columns."""
        terms = (
            f"`{name}` * {to_sql_double(weight)}"
            for name, weight in self.weights.items()
        )
        return F.expr(" + ".join([to_sql_double(self.intercept), *terms]))

    def predict(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a fraud probability column. After rebalancing, it is an uncalibrated ranking score."""
        return df.withColumn(
            output_col, without_whole_stage_codegen(sigmoid(self.log_odds()))
        )
