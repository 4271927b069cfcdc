"""Learning curves: cross-validated accuracy by training set size, to show if more data helps."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED, random_long
from riskloom.models.classifiers import CLASSIFIERS, Classifier, Model, fit_all
from riskloom.models.training_set import TrainingSet
from riskloom.operators.random_splits import RandomParts, stratified_folds
from riskloom.runtime import materialize, run_concurrently, create_small_dataframe
from riskloom.schemas import BIGINT, DOUBLE, INT, MODEL_INPUTS, STRING, schema

TRAIN_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)

_CURVE_POINT_SCHEMA = schema(
    model_name=STRING, size_no=INT, train_fraction=DOUBLE, n_train=BIGINT
)


def learning_curve(
    rows: DataFrame,
    classifiers: Mapping[str, Classifier] = CLASSIFIERS,
    fractions: Sequence[float] = TRAIN_FRACTIONS,
    n_folds: int = 3,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Compute training and validation accuracy (mean and stddev over folds) per model and size.

    Every row is assigned to a fold, without rebalancing. For each held-out fold, models are fitted
    on nested subsets of the other folds, sized by the ascending `fractions`. Every fit is
    distributed, and all boosted models share the same passes over the data.

    As with any fit, a training set larger than `maxFitRows` is downsampled to that size.
    `n_train` is the number of rows actually used. The held-out fold is always scored in full.
    """
    spark = rows.sparkSession
    # Use a separate seed so these folds are independent of those used for feature encoding.
    seed = DEFAULT_SEED + 1
    labelled_df = rows.select("tx_id", "is_fraud", *inputs)
    folds_df = materialize(stratified_folds(labelled_df, n_folds, seed=seed))
    train_counts = folds_df.agg(
        *(F.count_if(F.col("fold") != fold) for fold in range(n_folds))
    ).first()
    sizes = [
        max(1, round(fraction * min(train_counts)))
        for fraction in fractions
        if min(train_counts)
    ]

    def build_cv_split(validation_fold: int) -> DataFrame:
        """Add `first_size`: the index of the smallest training set with the row, null if held out."""
        flagged_df = folds_df.withColumn(
            "is_left_out", F.col("fold") == validation_fold
        )
        random_key = random_long("learning curve", seed, "tx_id")
        parts = RandomParts.of(
            flagged_df, ["is_left_out"], random_key, lambda _: [*map(F.lit, sizes)]
        )
        first_size = F.when(~F.col("is_left_out"), parts.part)
        return replace(parts, part=first_size).assign(flagged_df, "first_size")

    cv_splits = run_concurrently(
        spark, {fold: partial(build_cv_split, fold) for fold in range(n_folds) if sizes}
    )
    train_sets = run_concurrently(
        spark,
        {
            (fold, size_idx): partial(
                TrainingSet.of, split_df.filter(F.col("first_size") <= size_idx), inputs
            )
            for size_idx in range(len(sizes))
            for fold, split_df in cv_splits.items()
        },
    )
    fit_keys = [
        (name, fold, size_idx) for name in classifiers for fold, size_idx in train_sets
    ]
    models = fit_all(
        {
            (name, fold, size_idx): (classifiers[name], train_sets[fold, size_idx])
            for name, fold, size_idx in fit_keys
            if train_sets[fold, size_idx].has_both_labels
        }
    )

    def evaluate(name: str, fold: int, size_idx: int) -> tuple[float, float]:
        return _compute_accuracies(
            models.get((name, fold, size_idx)),
            train_sets[fold, size_idx],
            cv_splits[fold],
        )

    accuracies = run_concurrently(
        spark, {key: partial(evaluate, *key) for key in fit_keys}
    )
    n_train = [
        min(train_sets[fold, size_idx].n_rows for fold in cv_splits)
        for size_idx in range(len(sizes))
    ]
    results_df = create_small_dataframe(
        spark,
        [
            (name, size_idx + 1, fractions[size_idx], n_train[size_idx], *accuracy)
            for (name, _, size_idx), accuracy in accuracies.items()
        ],
        schema(_CURVE_POINT_SCHEMA, train=DOUBLE, validation=DOUBLE),
    )
    return results_df.groupBy(*_CURVE_POINT_SCHEMA.names).agg(
        F.avg("train").alias("train_mean"),
        F.stddev_pop("train").alias("train_std"),
        F.avg("validation").alias("validation_mean"),
        F.stddev_pop("validation").alias("validation_std"),
    )


def _compute_accuracies(
    model: Model | None, train_set: TrainingSet, split_df: DataFrame
) -> tuple[float, float]:
    """Return training and validation accuracy. For a single-class training set, predict that class."""
    is_validation = F.col("is_left_out")
    train_df = train_set.rows.withColumn("is_left_out", F.lit(False))
    df = train_df.union(split_df.filter(is_validation).select(*train_df.columns))
    if model is not None:
        df = model.predict(df)
    else:
        df = df.withColumn("score", F.lit(1.0 if train_set.n_frauds else 0.0))
    is_correct = ((F.col("score") > 0.5) == F.col("is_fraud")).cast("double")
    train_accuracy, validation_accuracy = df.agg(
        F.avg(F.when(~is_validation, is_correct)),
        F.avg(F.when(is_validation, is_correct)),
    ).first()
    return train_accuracy, validation_accuracy
