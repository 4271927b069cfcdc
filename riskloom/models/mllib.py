"""Adapters for training and scoring fraud models with any MLlib estimator."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.training_set import TrainingSet

# Pass this column as an estimator's `weightCol` to give both classes the same total weight.
CLASS_WEIGHT = "class_weight"


@dataclass(frozen=True)
class MllibModel:
    """A fitted two-stage pipeline: a `VectorAssembler` that sets the feature order, then the model."""

    pipeline: PipelineModel

    @property
    def inputs(self) -> Sequence[str]:
        return tuple(self.pipeline.stages[0].getInputCols())

    @property
    def importances(self) -> dict[str, float]:
        """Feature importances, as fractions of total impurity reduction. Empty for non-tree models."""
        importances = getattr(self.pipeline.stages[-1], "featureImportances", None)
        if importances is None:
            return {}
        return dict(zip(self.inputs, importances.toArray().tolist(), strict=True))

    def predict(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a fraud probability column. After rebalancing, it is an uncalibrated ranking score."""
        predictions_df = self.pipeline.transform(df)
        is_classifier = self.pipeline.stages[-1].hasParam("probabilityCol")
        score = (
            vector_to_array(F.col("probability"))[1]
            if is_classifier
            else F.col("prediction")
        )
        return predictions_df.select(*df.columns, score.alias(output_col))


@dataclass(frozen=True)
class MllibClassifier:
    """An estimator class and its parameters. Call an instance to fit on a non-empty training set.

    The estimator must be either a probabilistic classifier or a regressor, whose prediction of the
    0/1 label is used as the probability.
    """

    estimator: type[Estimator]
    parameters: Mapping[str, object] = field(default_factory=dict)

    def __call__(self, train_set: TrainingSet) -> MllibModel:
        train_df = train_set.rows.withColumns(
            {
                "label": F.col("is_fraud").cast("double"),
                CLASS_WEIGHT: F.when(
                    F.col("is_fraud"), train_set.fraud_weight
                ).otherwise(1.0),
            }
        )
        assembler = VectorAssembler(
            inputCols=list(train_set.inputs), outputCol="features"
        )
        return MllibModel(
            Pipeline(stages=[assembler, self.estimator(**self.parameters)]).fit(
                train_df
            )
        )
