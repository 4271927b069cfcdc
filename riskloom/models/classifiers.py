"""The six candidate classifiers, with helpers to fit, save and load their models."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import SparkSession

from riskloom.functions.randomness import DEFAULT_SEED
from riskloom.models.boosting import BoostedTrees, Booster, fit_together
from riskloom.models.linear import INTERCEPT, LinearModel
from riskloom.models.logistic import fit_logistic
from riskloom.models.mllib import MllibClassifier, MllibModel
from riskloom.models.training_set import TrainingSet
from riskloom.models.trees import RegularizationParams
from riskloom.runtime import Key, run_concurrently, create_small_dataframe
from riskloom.schemas import INT, MODEL_WEIGHTS, STRING, schema
from riskloom.sources.folders import exists
from riskloom.sources.tables import read_parquet

Model = LinearModel | MllibModel | BoostedTrees
Classifier = Callable[[TrainingSet], Model]

PRODUCTION_MODEL = "logistic_regression"

# Holds a saved model's feature list. It is written last, so it also acts as a completion marker.
INPUTS_FOLDER = "inputs"
_INPUTS_SCHEMA = schema(feature_no=INT, feature=STRING)

# MLlib's classification trees merge sibling leaves with the same majority class. Fraud is so rare
# that this prunes nearly all leaves and destroys the ranking. A regression tree on a 0/1 label makes
# the same splits (its variance is half the Gini impurity) and preserves each leaf's fraud rate.
_TREE_PARAMS = {"seed": DEFAULT_SEED}
_LARGE_TREE_PARAMS = {**_TREE_PARAMS, "cacheNodeIds": True}

CLASSIFIERS: dict[str, Classifier] = {
    "logistic_regression": fit_logistic,
    "shallow_tree": MllibClassifier(
        DecisionTreeRegressor, {**_TREE_PARAMS, "maxDepth": 2}
    ),
    # 30 is the maximum depth MLlib supports.
    "deep_tree": MllibClassifier(
        DecisionTreeRegressor, {**_LARGE_TREE_PARAMS, "maxDepth": 30}
    ),
    # Limit the depth so the size of the 100 trees does not grow with the data.
    "random_forest": MllibClassifier(
        RandomForestRegressor,
        {
            **_LARGE_TREE_PARAMS,
            "numTrees": 100,
            "maxDepth": 10,
            "featureSubsetStrategy": "sqrt",
            "maxMemoryInMB": 128,
        },
    ),
    "boosted_trees": Booster(max_depth=6, learning_rate=0.3),
    "weighted_boosted_trees": Booster(
        max_depth=10,
        learning_rate=0.01,
        max_leaves=128,
        input_share=0.6,
        balanced=True,
        penalties=RegularizationParams(l1=1.0, l2=1.0, min_leaf_weight=5.0),
    ),
}


def get_classifiers(*names: str) -> dict[str, Classifier]:
    """Return the named subset of `CLASSIFIERS`."""
    return {name: CLASSIFIERS[name] for name in names}


def fit_all(
    fit_specs: Mapping[Key, tuple[Classifier, TrainingSet]],
) -> dict[Key, Model]:
    """Fit the classifiers concurrently, each on its own training set. Empty sets are skipped."""
    fit_specs = {
        key: (classifier, train_set)
        for key, (classifier, train_set) in fit_specs.items()
        if train_set.n_rows
    }
    if not fit_specs:
        return {}
    booster_specs = {
        key: spec for key, spec in fit_specs.items() if isinstance(spec[0], Booster)
    }
    other_fits = {
        key: partial(*spec)
        for key, spec in fit_specs.items()
        if key not in booster_specs
    }
    spark = next(train_set.rows.sparkSession for _, train_set in fit_specs.values())
    models = run_concurrently(
        spark, {Booster: partial(fit_together, booster_specs), **other_fits}
    )
    models |= models.pop(Booster)
    return {key: models[key] for key in fit_specs}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to an unused path as `inputs` plus `weights`, `nodes` or an MLlib `pipeline`."""
    if isinstance(model, MllibModel):
        model.pipeline.save(f"{path}/pipeline")
    else:
        table_name = "weights" if isinstance(model, LinearModel) else "nodes"
        model.to_table(spark).coalesce(1).write.parquet(f"{path}/{table_name}")
    inputs_df = create_small_dataframe(
        spark, enumerate(model.inputs, 1), _INPUTS_SCHEMA
    )
    inputs_df.coalesce(1).write.parquet(f"{path}/{INPUTS_FOLDER}")


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`."""
    if exists(spark, f"{path}/pipeline"):
        return MllibModel(PipelineModel.load(f"{path}/pipeline"))
    feature_rows = sorted(
        read_parquet(spark, f"{path}/{INPUTS_FOLDER}", _INPUTS_SCHEMA).collect()
    )
    inputs = [row.feature for row in feature_rows]
    if exists(spark, f"{path}/nodes"):
        return BoostedTrees.from_table(spark.read.parquet(f"{path}/nodes"), inputs)
    weights_df = read_parquet(spark, f"{path}/weights", MODEL_WEIGHTS)
    weights = dict(weights_df.select("feature", "weight").collect())
    if set(weights) != {INTERCEPT, *inputs}:
        raise ValueError(f"the weights in {path} do not match its inputs")
    return LinearModel(weights[INTERCEPT], {name: weights[name] for name in inputs})
