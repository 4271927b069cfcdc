"""Fitting, comparing and inspecting models on the labelled transactions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models import explanations
from riskloom.models.classifiers import PRODUCTION_MODEL, fit_all, get_classifiers
from riskloom.models.learning_curve import learning_curve as accuracy_by_size
from riskloom.models.logistic import fit_logistic
from riskloom.models.training_set import TrainingSet
from riskloom.operators.resampling import oversample
from riskloom.operators.time_splits import DEFAULT_PERIODS
from riskloom.plans import training
from riskloom.plans.matrix import TrainingMatrix, build_training_matrix
from riskloom.plans.scoring import Scorer, score_table
from riskloom.runtime import new_scratch_folder
from riskloom.sources.tables import read_table, write_parquet


def _build_matrix(spark: SparkSession, data_dir: str) -> TrainingMatrix:
    transactions = read_table(spark, data_dir, "card_transactions")
    return build_training_matrix(transactions, new_scratch_folder(spark))


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    name: str,
    rebalance: training.Rebalance = oversample,
) -> DataFrame:
    matrix = _build_matrix(spark, data_dir)
    result = training.train_models(
        matrix, new_scratch_folder(spark), get_classifiers(name), rebalance
    )
    return result.scores.select("tx_id", "split_name", "is_fraud", "score")


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test rows with their 31 model inputs."""
    return _build_matrix(spark, data_dir).rows


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the production model (regularised logistic regression) and return train/test scores."""
    return _fit_and_score(spark, data_dir, "logistic_regression")


def shallow_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model (a decision tree of depth two) and return train/test scores."""
    return _fit_and_score(spark, data_dir, "shallow_tree")


def deep_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fully grown decision tree and return train/test scores."""
    return _fit_and_score(spark, data_dir, "deep_tree")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 100 trees and return train/test scores."""
    return _fit_and_score(spark, data_dir, "random_forest")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and return train/test scores."""
    return _fit_and_score(spark, data_dir, "boosted_trees")


def weighted_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-weighted boosted trees with a low learning rate and return train/test scores."""
    return _fit_and_score(spark, data_dir, "weighted_boosted_trees")


def fit_with_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the production model with SMOTE and undersampling, and return train/test scores."""
    return _fit_and_score(
        spark, data_dir, PRODUCTION_MODEL, training.smote_then_undersample
    )


def train_and_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all six models with their lookups, and compare out-of-time performance."""
    transactions = read_table(spark, data_dir, "card_transactions")
    results = training.train_and_backtest(transactions, new_scratch_folder(spark))
    return results.drop("fit_seconds", "scoring_seconds")


def model_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fit time and test-set scoring time in seconds for each of the six models."""
    matrix = _build_matrix(spark, data_dir)
    return training.train_models(
        matrix, new_scratch_folder(spark), one_at_a_time=True
    ).timings


def retrain_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and save the production model, then load it to score new transactions."""
    runs_dir = new_scratch_folder(spark)
    training.train_for_scoring(
        read_table(spark, data_dir, "card_transactions"), runs_dir
    )
    return score_table(
        read_table(spark, data_dir, "new_transactions"),
        Scorer.from_run(spark, runs_dir),
        new_scratch_folder(spark),
        keep=["tx_id", "card_id"],
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the production model on three temporal splits starting five days apart."""
    transactions = read_table(spark, data_dir, "card_transactions")
    start_dates = [DEFAULT_PERIODS.day(offset) for offset in (0, 5, 10)]
    return training.rolling_backtest(
        transactions, new_scratch_folder(spark), start_dates
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated accuracy for all six models at five training set sizes."""
    return accuracy_by_size(_build_matrix(spark, data_dir).train)


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most important features for the baseline tree and each boosted model."""
    classifiers = get_classifiers(
        "shallow_tree", "boosted_trees", "weighted_boosted_trees"
    )
    training_set = TrainingSet.of(oversample(_build_matrix(spark, data_dir).train))
    models = fit_all(
        {name: (classifier, training_set) for name, classifier in classifiers.items()}
    )
    return explanations.tree_importance(spark, models)


def coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the production model and rank its features by signed coefficient.

    The oversampled training rows are written to Parquet before fitting.
    """
    oversampled_df = oversample(_build_matrix(spark, data_dir).train)
    train_df = write_parquet(oversampled_df, f"{new_scratch_folder(spark)}/rebalanced")
    return explanations.rank_coefficients(spark, fit_logistic(TrainingSet.of(train_df)))
