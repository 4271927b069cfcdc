import statistics
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.models.boosting import Booster
from riskloom.models.classifiers import CLASSIFIERS, load_model, get_classifiers
from riskloom.models.learning_curve import learning_curve
from riskloom.models.mllib import MllibClassifier
from riskloom.operators.resampling import oversample
from riskloom.operators.time_splits import Periods, temporal_split
from riskloom.plans import training
from riskloom.plans.features import build_feature_table
from riskloom.plans.matrix import TrainingMatrix, build_training_matrix
from riskloom.plans.scoring import Scorer, score_table
from riskloom.queries import training as queries
from riskloom.runtime import MAX_FIT_ROWS
from riskloom.schemas import CATEGORIES, MODEL_INPUTS
from riskloom.sources.runs import IncompleteRunError, resolve_finished_run
from riskloom.sources.tables import read_table
from tests.support import (
    collect_by_key,
    day,
    generate_dirty_records,
    compute_roc_auc,
    settings,
    smoothed_rate,
    transactions,
)

# Maximum allowed drop in each model's test ROC AUC relative to the rank-by-amount baseline.
OUT_OF_TIME_TOLERANCES = {
    "logistic_regression": 0.01,
    "shallow_tree": 0.07,
    "random_forest": 0.02,
    "boosted_trees": 0.04,
    "weighted_boosted_trees": 0.08,
}


def with_ten_trees(classifier):
    """Reduce an ensemble classifier to ten trees, for tests that do not check model quality."""
    if isinstance(classifier, Booster):
        return replace(classifier, n_trees=10)
    if not isinstance(classifier, MllibClassifier):
        return classifier
    overrides = dict.fromkeys({"numTrees"} & set(classifier.parameters), 10)
    return replace(classifier, parameters={**classifier.parameters, **overrides})


@pytest.fixture(scope="module")
def run(spark, large_data_dir, tmp_path_factory):
    """Train all six full-size models on a table with enough fraud cases to evaluate them."""
    output_dir = str(tmp_path_factory.mktemp("runs"))
    training.train_and_backtest(
        read_table(spark, large_data_dir, "card_transactions"), output_dir
    )
    return resolve_finished_run(spark, output_dir)


@pytest.fixture(scope="module")
def matrix(spark, run):
    train_df, test_df = (
        spark.read.parquet(f"{run}/{name}") for name in ("train", "test")
    )
    return TrainingMatrix(train_df, test_df, train_df)


@pytest.fixture(scope="module")
def messy(spark):
    return transactions(
        spark, generate_dirty_records(900, days=range(-35, 31), fraud_rate=0.1)
    )


@pytest.fixture(scope="module")
def messy_matrix(messy, tmp_path_factory):
    return build_training_matrix(messy, str(tmp_path_factory.mktemp("matrix")))


def test_training_matrix_matches_brute_force(messy, messy_matrix, tmp_path):
    features = collect_by_key(build_feature_table(messy, str(tmp_path)), "tx_id")
    rows = collect_by_key(messy_matrix.rows, "tx_id")
    splits = dict(temporal_split(messy).select("tx_id", "split_name").collect())
    assert {tx_id: row["split_name"] for tx_id, row in rows.items()} == splits
    assert "test" in splits.values()

    train_rows = [
        {**features[n], "fold": rows[n]["fold"]} for n in rows if splits[n] == "train"
    ]
    cv_rows = [row for row in train_rows if row["fold"] is not None]
    for label in (True, False):
        fold_sizes = Counter(
            row["fold"] for row in train_rows if row["is_fraud"] == label
        )
        assert round(fold_sizes.total() / 5) == fold_sizes.pop(None)
        assert (
            len(fold_sizes) == 4
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )

    for tx_id, row in rows.items():
        fit_rows = train_rows if row["split_name"] == "test" else cv_rows
        out_of_fold = [
            other
            for other in fit_rows
            if row["fold"] is None or other["fold"] != row["fold"]
        ]
        prior = statistics.fmean(other["is_fraud"] for other in fit_rows)
        expected = [features[tx_id][name] or 0 for name in MODEL_INPUTS[:21]]
        expected += [
            smoothed_rate(features[tx_id], name, out_of_fold, prior)
            for name in CATEGORIES
        ]
        assert [row[name] for name in MODEL_INPUTS] == pytest.approx(expected)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_saved_model_reproduces_scores_and_metrics(spark, run, matrix, name):
    model = load_model(spark, f"{run}/models/{name}")
    assert model.inputs == MODEL_INPUTS
    fit_settings = spark.read.parquet(f"{run}/models/{name}/fit_settings").first()
    assert fit_settings.n_frauds == 5 * matrix.train.where("is_fraud").count()
    assert fit_settings.fit_partitions > 1
    predictions_pdf = (
        model.predict(matrix.rows).toArrow().to_pandas().sort_values("tx_id")
    )
    saved_pdf = pd.read_parquet(f"{run}/scores/{name}").sort_values("tx_id")
    assert np.array_equal(
        saved_pdf[["tx_id", "score"]], predictions_pdf[["tx_id", "score"]]
    )
    assert predictions_pdf["score"].between(0, 1).all()

    leaderboard = collect_by_key(
        spark.read.parquet(f"{run}/leaderboard"), "model_name", "split_name"
    )
    for split, split_pdf in predictions_pdf.groupby("split_name"):
        metrics = leaderboard[name, split]
        assert (metrics["n_rows"], metrics["n_frauds"]) == (
            len(split_pdf),
            split_pdf["is_fraud"].sum(),
        )
        auc = compute_roc_auc(split_pdf["score"], split_pdf["is_fraud"])
        assert metrics["roc_auc"] == pytest.approx(auc, abs=5e-4)
        assert metrics["fit_seconds"] > 0 and metrics["scoring_seconds"] > 0
    # A fully grown tree overfits the training set; the other models must generalise out of time.
    assert (
        leaderboard[name, "train" if name == "deep_tree" else "test"]["roc_auc"] > 0.7
    )


def test_model_auc_is_within_tolerance_of_amount_baseline(spark, run):
    leaderboard = collect_by_key(
        spark.read.parquet(f"{run}/leaderboard"), "model_name", "split_name"
    )
    train_pdf, test_pdf = (
        pd.read_parquet(f"{run}/{split}") for split in ("train", "test")
    )
    baseline_auc = compute_roc_auc(test_pdf["amount"], test_pdf["is_fraud"])
    for name, tolerance in OUT_OF_TIME_TOLERANCES.items():
        assert leaderboard[name, "test"]["roc_auc"] >= baseline_auc - tolerance, name
    for name in set(CLASSIFIERS) - {"shallow_tree"}:
        assert leaderboard[name, "train"]["roc_auc"] > compute_roc_auc(
            train_pdf["amount"], train_pdf["is_fraud"]
        ), name


@pytest.mark.parametrize("name", ["logistic_regression", "shallow_tree", "deep_tree"])
def test_mean_score_matches_rebalanced_fraud_rate(run, name):
    train_pdf = pd.read_parquet(f"{run}/scores/{name}/train")
    weights = np.where(train_pdf["is_fraud"], 5, 1)
    fraud_rate = np.average(train_pdf["is_fraud"], weights=weights)
    assert np.average(train_pdf["score"], weights=weights) == pytest.approx(
        fraud_rate, abs=0.02
    )


def test_run_writes_feature_importances_and_coefficient_ranking(spark, run):
    importances_pdf = spark.read.parquet(f"{run}/tree_importance").toPandas()
    assert importances_pdf.groupby("model_name").size().tolist() == [8] * 5
    shallow_importances = importances_pdf[
        importances_pdf["model_name"] == "shallow_tree"
    ]["importance"]
    assert (
        shallow_importances.sum() == pytest.approx(1)
        and (shallow_importances > 0).sum() <= 3
    )

    ranking = (
        spark.read.parquet(f"{run}/coefficient_ranking")
        .orderBy("coefficient_rank")
        .collect()
    )
    assert [row.coefficient_rank for row in ranking] == [None, *range(1, 32)]
    assert [row.is_top for row in ranking] == [False] + [True] * 8 + [False] * 23
    assert (np.diff([row.coefficient for row in ranking[1:]]) <= 0).all()


@pytest.mark.parametrize("name", ["logistic_regression", "random_forest"])
def test_scoring_uses_band_thresholds_from_run(spark, data_dir, run, name, tmp_path):
    scorer = Scorer.from_run(spark, run, name)
    test_scores = spark.read.parquet(f"{run}/scores/{name}/test").toPandas()["score"]
    assert scorer.cuts == pytest.approx(
        np.quantile(test_scores, np.arange(9, 0, -1) / 10)
    )

    batch_df = read_table(spark, data_dir, "new_transactions")
    scores = score_table(batch_df, scorer, str(tmp_path)).collect()
    assert len(scores) == batch_df.dropna(subset=["card_id", "tx_date"]).count()
    assert all(
        row.band == 1 + sum(threshold > row.probability for threshold in scorer.cuts)
        for row in scores
    )


def test_scoring_matches_backtest_scores(spark, large_data_dir, run, tmp_path):
    history_df = read_table(spark, large_data_dir, "card_transactions")
    is_first_test_day = F.col("tx_date") == day(24)
    scores_df = score_table(
        history_df.where(is_first_test_day).drop("is_fraud"),
        Scorer.from_run(spark, run),
        str(tmp_path),
        history=history_df.where(F.col("tx_date") < day(24)),
        live_device_risk=True,
    )
    backtest_df = spark.read.parquet(f"{run}/scores/logistic_regression/test").where(
        is_first_test_day
    )
    joined_pdf = (
        backtest_df.join(scores_df, "tx_id", "left")
        .select("score", "probability")
        .toPandas()
    )
    assert len(joined_pdf) > 1000 and np.allclose(
        joined_pdf["probability"], joined_pdf["score"], rtol=1e-9, atol=0
    )


def test_scoring_rejects_run_with_missing_artifact(spark, messy, tmp_path):
    run_dir = training.train_for_scoring(
        messy, str(tmp_path), classifiers=get_classifiers("shallow_tree")
    )
    with pytest.raises(IncompleteRunError, match="models/logistic_regression"):
        Scorer.from_run(spark, str(tmp_path))
    Path(run_dir, "encoding_rows", "_SUCCESS").unlink()
    with pytest.raises(IncompleteRunError, match="encoding_rows"):
        Scorer.from_run(spark, str(tmp_path), "shallow_tree")


def test_run_without_test_rows_has_no_band_thresholds_and_is_not_published(
    spark, messy, tmp_path
):
    df = messy.where(F.col("tx_date") < day(24))
    classifiers = get_classifiers("shallow_tree")
    with pytest.raises(ValueError, match="no test rows"):
        training.train_for_scoring(df, str(tmp_path), classifiers=classifiers)
    leaderboard_df = training.train_and_backtest(
        df, str(tmp_path), classifiers=classifiers
    )
    assert [row.split_name for row in leaderboard_df.collect()] == ["train"]
    with pytest.raises(IncompleteRunError, match="no finished run"):
        Scorer.from_run(spark, str(tmp_path), "shallow_tree")


def test_model_trained_with_smote_generalises_out_of_time(matrix, tmp_path):
    trained = training.train_models(
        matrix,
        str(tmp_path),
        get_classifiers("logistic_regression"),
        training.smote_then_undersample,
    )
    assert trained.scores.count() == matrix.rows.count()
    test_pdf = matrix.test.join(
        trained.scores.select("tx_id", "score"), "tx_id"
    ).toPandas()
    model_auc, baseline_auc = (
        compute_roc_auc(test_pdf[name], test_pdf["is_fraud"])
        for name in ("score", "amount")
    )
    assert model_auc > baseline_auc - 0.02


def test_backtest_reports_every_start_date_including_empty_periods(
    spark, data_dir, tmp_path
):
    history_df = read_table(spark, data_dir, "card_transactions")
    start_dates = [day(0), day(500)]
    result_df = training.rolling_backtest(
        history_df, str(tmp_path), start_dates, model_name="shallow_tree"
    )
    populated, empty = result_df.orderBy("start_date").collect()
    assert empty == (day(500), 0, 0, 0, 0, None, None, None)
    saved_pdf = spark.read.parquet(f"{tmp_path}/{day(0)}/scores").toPandas()
    assert (populated.n_test, populated.n_test_frauds) == (
        len(saved_pdf),
        saved_pdf["is_fraud"].sum(),
    )
    auc = compute_roc_auc(saved_pdf["score"], saved_pdf["is_fraud"])
    assert populated.roc_auc == pytest.approx(auc, abs=5e-4)


def test_learning_curve_shows_deep_tree_overfitting(messy_matrix):
    df = messy_matrix.train
    curve = collect_by_key(
        learning_curve(
            df, get_classifiers("shallow_tree", "deep_tree"), fractions=(0.001, 1.0)
        ),
        "model_name",
        "size_no",
    )
    assert len(curve) == 4
    one_row_fit = curve["deep_tree", 1]
    full_fit = curve["deep_tree", 2]
    assert (
        one_row_fit["n_train"],
        one_row_fit["train_mean"],
        one_row_fit["train_std"],
    ) == (1, 1, 0)
    assert full_fit["n_train"] == pytest.approx(df.count() * 2 / 3, abs=2)
    assert full_fit["train_mean"] > curve["shallow_tree", 2]["train_mean"] > 0.8
    assert full_fit["train_mean"] > full_fit["validation_mean"] > 0.6


def test_learning_curve_row_limit_caps_training_but_not_validation(spark):
    class MemorisingModel:
        """Stub model that predicts correctly only for its training rows and tx_id 0."""

        def __init__(self, training_data):
            self.fitted = [row.tx_id for row in training_data.rows.collect()]

        def predict(self, df):
            is_known = F.col("tx_id").isin(0, *self.fitted)
            return df.withColumn(
                "score", (is_known == F.col("is_fraud")).cast("double")
            )

    input_df = spark.range(600).selectExpr(
        "id AS tx_id", "id % 4 = 0 AS is_fraud", "1d AS amount"
    )
    with settings(spark, {MAX_FIT_ROWS: "120"}):
        curve_df = learning_curve(
            input_df,
            {"memory": MemorisingModel},
            fractions=(0.1, 1.0),
            inputs=["amount"],
        )
        points = curve_df.orderBy("size_no").collect()
    assert [(point.n_train, point.train_mean) for point in points] == [
        (40, 1),
        (120, 1),
    ]
    assert [point.validation_mean for point in points] == pytest.approx([1 / 600] * 2)


def test_learning_curve_covers_all_models(spark, data_dir):
    curve = collect_by_key(
        queries.learning_curve(spark, data_dir), "model_name", "size_no"
    )
    assert curve.keys() == {
        (name, size_no) for name in CLASSIFIERS for size_no in range(1, 6)
    }
    split_df = temporal_split(read_table(spark, data_dir, "card_transactions"))
    labels = (
        split_df.where("split_name = 'train'").select("is_fraud").toPandas()["is_fraud"]
    )
    for (_, size_no), point in curve.items():
        assert point["train_fraction"] == (0.1, 0.325, 0.55, 0.775, 1)[size_no - 1]
        assert (
            abs(point["n_train"] - point["train_fraction"] * len(labels) * 2 / 3) <= 3
        )
        assert (
            0.5 < point["validation_mean"] <= 1 and 0 <= point["validation_std"] < 0.1
        )
    assert (
        curve["logistic_regression", 5]["validation_mean"] >= 1 - labels.mean() - 0.01
    )
    assert curve["deep_tree", 5]["train_mean"] >= curve["shallow_tree", 5]["train_mean"]


def test_production_model_is_within_tolerance_of_baseline_on_three_splits(
    spark, large_data_dir
):
    history_df = read_table(spark, large_data_dir, "card_transactions")
    results = collect_by_key(
        queries.rolling_backtest(spark, large_data_dir), "start_date"
    )
    assert results.keys() == {day(0), day(5), day(10)}
    for start_date, result in results.items():
        test_df = temporal_split(history_df, Periods(start_date)).where(
            "split_name = 'test'"
        )
        test_pdf = test_df.select("amount", "is_fraud").fillna(0).toPandas()
        assert (result["n_test"], result["n_test_frauds"]) == (
            len(test_pdf),
            test_pdf["is_fraud"].sum(),
        )
        assert (
            result["roc_auc"]
            >= compute_roc_auc(test_pdf["amount"], test_pdf["is_fraud"]) - 0.01
        )


@pytest.fixture
def ten_trees_each(monkeypatch):
    for name, classifier in CLASSIFIERS.items():
        monkeypatch.setitem(CLASSIFIERS, name, with_ten_trees(classifier))


def test_reports_fit_and_scoring_time_per_model(spark, small_data_dir, ten_trees_each):
    timings = collect_by_key(queries.model_timings(spark, small_data_dir), "model_name")
    assert timings.keys() == CLASSIFIERS.keys()
    assert all(
        min(row["fit_seconds"], row["scoring_seconds"]) > 0 for row in timings.values()
    )


def test_tree_importance_ranks_top_eight_features_for_three_models(
    spark, data_dir, ten_trees_each
):
    ranked_pdf = (
        queries.tree_importance(spark, data_dir)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert set(ranked_pdf["model_name"]) == {
        "shallow_tree",
        "boosted_trees",
        "weighted_boosted_trees",
    }
    for _, model_pdf in ranked_pdf.groupby("model_name"):
        assert (
            model_pdf["importance_rank"].tolist() == list(range(1, 9))
            and model_pdf["feature"].is_unique
        )
        assert (
            model_pdf["importance"].is_monotonic_decreasing
            and 0 < model_pdf["importance"].sum() < 1 + 1e-9
        )
        assert {"amount", "cashback"} & set(model_pdf["feature"][:3])
