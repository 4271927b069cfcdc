"""Training jobs that fit and save models on labelled transactions and evaluate them out of time."""

import datetime
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.classifiers import (
    CLASSIFIERS,
    INPUTS_FOLDER,
    PRODUCTION_MODEL,
    Classifier,
    Model,
    get_classifiers,
    save_model,
)
from riskloom.models.explanations import (
    LinearExplainer,
    rank_coefficients,
    tree_importance,
)
from riskloom.models.linear import LinearModel
from riskloom.models.training_set import TrainingSet
from riskloom.operators.leaderboard import leaderboard
from riskloom.operators.ranking_metrics import short_roc_curve
from riskloom.operators.resampling import (
    UNDERSAMPLING_RATIO,
    count_classes,
    oversample,
    smote,
)
from riskloom.operators.time_splits import DEFAULT_PERIODS, Periods
from riskloom.plans import evaluation, lookups
from riskloom.plans.matrix import (
    TrainingMatrix,
    build_training_matrices,
    build_training_matrix,
)
from riskloom.runtime import run_concurrently, create_small_dataframe
from riskloom.schemas import (
    BACKTEST_SCORES,
    BIGINT,
    DATE,
    DOUBLE,
    MODEL_INPUTS,
    STRING,
    schema,
)
from riskloom.sources.runs import finish_run, start_run
from riskloom.sources.tables import write_parquet, write_reports

MODELS_FOLDER = "models"

Rebalance = Callable[[DataFrame], DataFrame]
"""A resampling function applied to the training rows before fitting."""

smote_then_undersample: Rebalance = partial(
    smote, columns=MODEL_INPUTS, undersample_to=UNDERSAMPLING_RATIO
)

_TIMINGS_SCHEMA = schema(model_name=STRING, fit_seconds=DOUBLE, scoring_seconds=DOUBLE)
_SPLIT_SIZES_SCHEMA = schema(
    start_date=DATE,
    n_train=BIGINT,
    n_train_frauds=BIGINT,
    n_test=BIGINT,
    n_test_frauds=BIGINT,
)
_FIT_SETTINGS_SCHEMA = schema(
    fit_partitions=BIGINT, max_fit_rows=BIGINT, n_frauds=BIGINT, n_genuine=BIGINT
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainedModels:
    """Saved models with their stored train and test scores and per-model timings.

    `fit_seconds` includes rebalancing, and `scoring_seconds` covers the test set only.
    """

    models: Mapping[str, Model]
    scores: DataFrame
    timings: DataFrame


def list_scoring_artifacts(*model_names: str) -> list[str]:
    """List the run folders required to score with the given models."""
    return [
        lookups.DEVICE_SNAPSHOT_FOLDER,
        lookups.ENCODING_ROWS_FOLDER,
        lookups.CATEGORY_COUNTS_FOLDER,
        evaluation.BAND_CUTS_FOLDER,
        *(f"{MODELS_FOLDER}/{name}/{INPUTS_FOLDER}" for name in model_names),
    ]


def train_models(
    matrix: TrainingMatrix,
    output: str,
    classifiers: Mapping[str, Classifier] = CLASSIFIERS,
    rebalance: Rebalance = oversample,
    one_at_a_time: bool = False,
) -> TrainedModels:
    """Fit classifiers on the same rebalanced data and write `models` and `scores` by model name.

    Scores cover all original rows rather than the resampled ones. Each model is saved with
    `fit_settings`, which records the partition count, row limit and class counts of its training
    set. Models are fitted concurrently unless `one_at_a_time` is set to get isolated timings.
    No models are fitted if the training set is empty.
    """
    spark = matrix.train.sparkSession
    rebalance_start = time.perf_counter()
    train_set = TrainingSet.of(rebalance(matrix.train))
    rebalance_seconds = time.perf_counter() - rebalance_start
    _log.info(
        "fitting on %d frauds and %d genuine rows",
        train_set.n_frauds,
        train_set.n_genuine,
    )
    fit_settings = (
        train_set.n_partitions,
        train_set.max_rows,
        train_set.n_frauds,
        train_set.n_genuine,
    )

    def fit_and_score(name: str) -> tuple[Model, DataFrame, tuple]:
        fit_start = time.perf_counter()
        model = classifiers[name](train_set)
        fit_end = time.perf_counter()
        _log.info("fitted %s in %.0f s", name, fit_end - fit_start)
        test_scores = _publish_scores(
            model, name, matrix.test, f"{output}/scores/{name}/test"
        )
        timing = (
            name,
            rebalance_seconds + fit_end - fit_start,
            time.perf_counter() - fit_end,
        )
        train_scores = _publish_scores(
            model, name, matrix.train, f"{output}/scores/{name}/train"
        )
        model_dir = f"{output}/{MODELS_FOLDER}/{name}"
        write_parquet(
            create_small_dataframe(spark, [fit_settings], _FIT_SETTINGS_SCHEMA),
            f"{model_dir}/fit_settings",
        )
        save_model(spark, model, model_dir)
        return model, train_scores.unionByName(test_scores), timing

    names = list(classifiers) if train_set.n_rows else []
    if one_at_a_time:
        results = {name: fit_and_score(name) for name in names}
    else:
        results = run_concurrently(
            spark, {name: partial(fit_and_score, name) for name in names}
        )
    empty_scores = create_small_dataframe(spark, [], BACKTEST_SCORES)
    return TrainedModels(
        {name: model for name, (model, _, _) in results.items()},
        reduce(
            DataFrame.unionByName,
            (scores for _, scores, _ in results.values()),
            empty_scores,
        ),
        create_small_dataframe(
            spark, [timing for _, _, timing in results.values()], _TIMINGS_SCHEMA
        ),
    )


def train_for_scoring(
    transactions: DataFrame,
    output: str,
    periods: Periods = DEFAULT_PERIODS,
    classifiers: Mapping[str, Classifier] | None = None,
    rebalance: Rebalance = oversample,
) -> str:
    """Train and publish a run with all scoring artifacts, by default for the production model only.

    Returns the run directory under `output`. Raises `ValueError` if there are no training rows to
    fit a model on or no test rows to derive band thresholds from.
    """
    spark = transactions.sparkSession
    run_dir = start_run(spark, output)
    matrix = build_training_matrix(transactions, run_dir, periods)
    if reason := _get_insufficient_data_reason(matrix, periods):
        raise ValueError(reason)
    trained = train_models(
        matrix, run_dir, classifiers or get_classifiers(PRODUCTION_MODEL), rebalance
    )
    finish_run(
        spark,
        run_dir,
        _publish_scoring_artifacts(transactions, matrix, trained, run_dir, periods),
    )
    return run_dir


def train_and_backtest(
    transactions: DataFrame,
    output: str,
    periods: Periods = DEFAULT_PERIODS,
    classifiers: Mapping[str, Classifier] = CLASSIFIERS,
    rebalance: Rebalance = oversample,
) -> DataFrame:
    """Publish a run like `train_for_scoring`, adding model comparison reports.

    Writes the `leaderboard`, decile reports and `roc_curves` for the test scores, and feature
    importance rankings. Returns the leaderboard. If the train or test set is empty, the reports are
    written but the run is not published, so it never supersedes a run that is usable for scoring.
    """
    spark = transactions.sparkSession
    run_dir = start_run(spark, output)
    matrix = build_training_matrix(transactions, run_dir, periods)
    trained = train_models(matrix, run_dir, classifiers, rebalance)

    test_scores = trained.scores.filter(F.col("split_name") == "test")
    reports = {
        "leaderboard": lambda: leaderboard(trained.scores).join(
            trained.timings, "model_name"
        ),
        "roc_curves": lambda: short_roc_curve(test_scores),
        "tree_importance": lambda: tree_importance(spark, trained.models),
    }
    production_model = trained.models.get(PRODUCTION_MODEL)
    test_df = matrix.test
    if isinstance(production_model, LinearModel):
        reports["coefficient_ranking"] = lambda: rank_coefficients(
            spark, production_model
        )
        reports["shap_summary"] = lambda: LinearExplainer.fit(
            production_model, test_df
        ).summarize(test_df)
    results = run_concurrently(
        spark,
        {
            "reports": lambda: write_reports(spark, reports, run_dir),
            "deciles": lambda: evaluation.publish_decile_reports(test_scores, run_dir),
            "parts": lambda: _publish_scoring_artifacts(
                transactions, matrix, trained, run_dir, periods
            ),
        },
    )
    if reason := _get_insufficient_data_reason(matrix, periods):
        _log.warning("%s is not published: %s", run_dir, reason)
    else:
        finish_run(
            spark,
            run_dir,
            [*results["parts"], *results["reports"], *results["deciles"]],
        )
    return results["reports"]["leaderboard"]


def rolling_backtest(
    transactions: DataFrame,
    output: str,
    start_dates: Sequence[datetime.date],
    periods: Periods = DEFAULT_PERIODS,
    model_name: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Retrain and evaluate a model for each start date to measure its stability over time.

    Each split's tables and `scores` are written to a folder named after its start date. Metrics are
    null for a split whose training set is missing a class or whose test set is empty.
    """
    spark = transactions.sparkSession
    matrices = build_training_matrices(
        transactions,
        {f"{output}/{start}": replace(periods, start=start) for start in start_dates},
    )

    def backtest_split(start: datetime.date) -> tuple[tuple, DataFrame]:
        split_dir = f"{output}/{start}"
        matrix = matrices[split_dir]
        train_counts = count_classes(matrix.train)
        test_counts = count_classes(matrix.test)
        if all(train_counts):
            model = CLASSIFIERS[model_name](TrainingSet.of(oversample(matrix.train)))
            scores = _publish_scores(
                model, model_name, matrix.test, f"{split_dir}/scores"
            )
        else:
            scores = write_parquet(
                create_small_dataframe(spark, [], BACKTEST_SCORES),
                f"{split_dir}/scores",
            )
        sizes = (
            start,
            sum(train_counts),
            train_counts[0],
            sum(test_counts),
            test_counts[0],
        )
        return sizes, scores.withColumn("start_date", F.lit(start))

    results = run_concurrently(
        spark, {start: partial(backtest_split, start) for start in start_dates}
    ).values()
    all_scores = reduce(DataFrame.unionByName, (scores for _, scores in results))
    metrics = leaderboard(all_scores, groups=["start_date"]).drop("n_rows", "n_frauds")
    split_sizes = create_small_dataframe(
        spark, [sizes for sizes, _ in results], _SPLIT_SIZES_SCHEMA
    )
    return write_parquet(
        split_sizes.join(metrics, "start_date", "left"), f"{output}/backtest"
    )


def _get_insufficient_data_reason(
    matrix: TrainingMatrix, periods: Periods
) -> str | None:
    """Return an error message if the train or test set is empty, otherwise None."""
    if matrix.train.isEmpty():
        return f"no labelled rows from {periods.start} to {periods.train_end}"
    if matrix.test.isEmpty():
        return f"no test rows from {periods.test_start} on to take band cuts from"
    return None


def _publish_scores(
    model: Model, model_name: str, df: DataFrame, path: str
) -> DataFrame:
    scores = model.predict(df).withColumn("model_name", F.lit(model_name))
    return write_parquet(scores.select(*BACKTEST_SCORES.names), path)


def _publish_scoring_artifacts(
    transactions: DataFrame,
    matrix: TrainingMatrix,
    trained: TrainedModels,
    run_dir: str,
    periods: Periods,
) -> list[str]:
    """Write lookups and band thresholds to the run and return the folders required for scoring."""
    spark = transactions.sparkSession
    # Fit equal-frequency bands on the test set, which is representative of new data.
    test_scores = trained.scores.filter(F.col("split_name") == "test")
    run_concurrently(
        spark,
        {
            "devices": lambda: lookups.publish_device_snapshot(
                transactions, run_dir, periods
            ),
            "encodings": lambda: lookups.publish_encoding_rows(
                matrix.unencoded_train, run_dir
            ),
            "counts": lambda: lookups.publish_category_counts(
                matrix.unencoded_train, run_dir
            ),
            "cuts": lambda: evaluation.publish_band_cuts(test_scores, run_dir),
        },
    )
    return list_scoring_artifacts(*trained.models)
