"""Model explainability: per-transaction feature contributions and feature importance rankings."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import to_sql_double
from riskloom.models.classifiers import Model
from riskloom.models.linear import INTERCEPT, LinearModel
from riskloom.operators.ordering import top_k
from riskloom.runtime import create_small_dataframe
from riskloom.schemas import DOUBLE, STRING, schema

TOP_FEATURES = 8


@dataclass(frozen=True)
class LinearExplainer:
    """SHAP values for a linear model, assuming independent features (Lundberg and Lee, 2017).

    A feature's log-odds contribution is its weight times its deviation from the background mean.
    """

    model: LinearModel
    means: Mapping[str, float]

    @classmethod
    def fit(cls, model: LinearModel, background_df: DataFrame) -> "LinearExplainer":
        """Compute each feature's mean over the background data, which must not contain nulls."""
        # Use the exact value of constant features, since rounding error in the mean would show up
        # as a spurious contribution.
        mean_exprs = (
            f"if(min(`{name}`) = max(`{name}`), min(`{name}`), sum(double(`{name}`)) / count(*))"
            for name in model.inputs
        )
        means = background_df.selectExpr(
            *(f"coalesce({expr}, 0)" for expr in mean_exprs)
        ).first()
        return cls(model, dict(zip(model.inputs, means, strict=True)))

    def main_reason(self) -> Column:
        """Return the feature with the highest contribution for each row, breaking ties by name."""
        structs_sql = ", ".join(
            f"struct(-{self._contribution(name)} AS against, '{name}' AS name)"
            for name in self.model.inputs
        )
        return F.expr(f"array_min(array({structs_sql})).name")

    def explain(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return `feature`, `feature_value` and `contribution` for each input row and feature."""
        unpivot_expr = self._per_input(
            lambda name: f"double(`{name}`), {self._contribution(name)}"
        )
        return df.select(
            *keep_cols, unpivot_expr.alias("feature", "feature_value", "contribution")
        )

    def summarize(self, df: DataFrame) -> DataFrame:
        """Rank features by mean absolute contribution. `direction` is the sign of the weight."""
        weights = self.model.weights
        agg_exprs = (
            f"avg(abs({self._contribution(name)})) AS `{name}`" for name in weights
        )
        unpivot_expr = self._per_input(
            lambda name: f"`{name}`, int(sign({to_sql_double(weights[name])}))"
        )
        rank_window = Window.orderBy(F.desc("mean_abs_contribution"), "feature")
        return (
            df.selectExpr(*agg_exprs)
            .select(unpivot_expr.alias("feature", "mean_abs_contribution", "direction"))
            .filter(F.col("mean_abs_contribution").isNotNull())
            .withColumn("importance_rank", F.row_number().over(rank_window))
        )

    def _contribution(self, name: str) -> str:
        """Build the SQL for a feature's log-odds contribution relative to the background mean."""
        weight = to_sql_double(self.model.weights[name])
        mean = to_sql_double(self.means[name])
        return f"({weight} * (`{name}` - {mean}))"

    def _per_input(self, values_sql: Callable[[str], str]) -> Column:
        """Build a `stack` expression that emits one row per feature with its name and values."""
        stack_args = ", ".join(
            f"'{name}', {values_sql(name)}" for name in self.model.inputs
        )
        return F.expr(f"stack({len(self.model.inputs)}, {stack_args})")


def rank_coefficients(
    spark: SparkSession, model: LinearModel, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Rank features by signed, unscaled coefficient. The intercept is included with a null rank."""
    is_feature = F.col("feature") != INTERCEPT
    rank_window = Window.partitionBy(is_feature).orderBy(F.desc("weight"), "feature")
    rank = F.row_number().over(rank_window)
    return model.to_table(spark).select(
        "feature",
        F.col("weight").alias("coefficient"),
        F.when(is_feature, rank).alias("coefficient_rank"),
        (is_feature & (rank <= top_n)).alias("is_top"),
    )


def tree_importance(
    spark: SparkSession, models: Mapping[str, Model], top_n: int = TOP_FEATURES
) -> DataFrame:
    """Return each tree model's `top_n` features by normalized impurity reduction or gain.

    Non-tree models are skipped.
    """
    importances = [
        (model_name, feature, importance)
        for model_name, model in models.items()
        if not isinstance(model, LinearModel)
        for feature, importance in model.importances.items()
    ]
    df = create_small_dataframe(
        spark, importances, schema(model_name=STRING, feature=STRING, importance=DOUBLE)
    )
    ranked_df = top_k(
        df, ["model_name"], [F.desc("importance"), "feature"], top_n, "importance_rank"
    )
    return ranked_df.select("model_name", "importance_rank", "feature", "importance")
