"""Check randomized and approximate queries with no SQL equivalent against brute force in pandas."""

import numpy as np
import pandas as pd
import pytest

from riskloom.queries import encoding, evaluation, exploration, sampling, training
from riskloom.schemas import MEASURES, MODEL_INPUTS, SCORE_GROUPS, SOURCE_CATEGORIES
from tests.support import compute_roc_auc


@pytest.fixture(scope="module")
def result(spark, data_dir):
    return lambda query: query(spark, data_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def history(data_dir):
    return (
        pd.read_parquet(f"{data_dir}/card_transactions.parquet")
        .set_index("tx_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def labelled(history):
    return history.dropna(subset="is_fraud").astype({"is_fraud": bool})


@pytest.fixture(scope="module")
def points(labelled):
    return labelled.loc[labelled["is_fraud"], list(MEASURES)].fillna(0)


@pytest.fixture(scope="module")
def nearest_distances(points):
    pairwise_distances = np.linalg.norm(
        points.to_numpy()[:, None] - points.to_numpy()[None], axis=2
    )
    return pd.DataFrame(
        np.sort(pairwise_distances, axis=1)[:, 1:6], points.index, range(1, 6)
    )


@pytest.fixture(scope="module")
def score_groups(data_dir):
    scores_df = pd.read_parquet(f"{data_dir}/backtest_scores.parquet").dropna(
        subset="score"
    )
    return dict(list(scores_df.groupby(list(SCORE_GROUPS))))


def assert_no_id_bias(sampled_ids, population_ids):
    low_id_fraction = np.mean(np.asarray(sampled_ids) < np.median(population_ids))
    assert low_id_fraction == pytest.approx(0.5, abs=2.5 / len(sampled_ids) ** 0.5)


def assert_rank_within_tolerance(estimate, values, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def compute_smoothed_target_encoding(df, train_df, column, prior):
    counts = train_df.groupby(column)["is_fraud"].agg(["sum", "count"])
    rates = (counts["sum"] + 5 * prior) / (counts["count"] + 5)
    return df[column].map(rates).astype(float).fillna(prior)


def test_stratified_split(result, labelled):
    df = result(sampling.stratified_split)
    assert sorted(df["tx_id"]) == labelled.index.tolist()
    for _, stratum_df in df.groupby("is_fraud"):
        validation_ids = stratum_df.loc[
            stratum_df["split_name"] == "validation", "tx_id"
        ]
        assert len(validation_ids) == round(len(stratum_df) / 5)
        assert_no_id_bias(validation_ids, stratum_df["tx_id"])


def test_stratified_folds(result, labelled):
    df = result(sampling.stratified_folds)
    fold_sizes = pd.crosstab(df["fold"], df["is_fraud"])
    assert fold_sizes.index.tolist() == [0, 1, 2, 3] and fold_sizes.sum().sum() == len(
        labelled
    )
    assert (fold_sizes.max() - fold_sizes.min() <= 1).all()


def test_target_encode_kfold(result, labelled):
    df = labelled.join(
        result(encoding.target_encode_kfold).set_index("tx_id"), rsuffix="_copy"
    )
    for fold in range(4):
        fold_df = df[df["fold"] == fold]
        out_of_fold_df = df[df["fold"] != fold]
        assert len(fold_df) == pytest.approx(len(labelled) / 4, abs=2)
        for column in SOURCE_CATEGORIES:
            expected = compute_smoothed_target_encoding(
                fold_df, out_of_fold_df, column, labelled["is_fraud"].mean()
            )
            assert np.allclose(fold_df[f"enc_{column}"], expected, rtol=1e-9, atol=0)


def test_target_encode_expanding(result, labelled):
    encoded_df = result(encoding.target_encode_expanding).set_index("tx_id")
    df = labelled.join(encoded_df, rsuffix="_copy").sort_values("shuffle_no")
    assert df["shuffle_no"].tolist() == list(range(len(labelled)))
    for column in SOURCE_CATEGORIES:
        labels = df.groupby(column)["is_fraud"]
        rates = (labels.cumsum() - df["is_fraud"]) / labels.cumcount()
        expected = rates.fillna(labelled["is_fraud"].mean())
        assert np.allclose(df[f"enc_{column}"], expected, rtol=1e-9, atol=0)


def test_target_encode_noise(result, labelled):
    df = labelled.join(
        result(encoding.target_encode_noise).set_index("tx_id"), rsuffix="_copy"
    )
    for column in SOURCE_CATEGORIES:
        noise = df[f"enc_{column}"] - compute_smoothed_target_encoding(
            df, df, column, labelled["is_fraud"].mean()
        )
        assert np.allclose(noise[df[column].isna()], 0)
        noise = noise[df[column].notna()]
        assert noise.mean() == pytest.approx(0, abs=0.5 / len(noise) ** 0.5)
        assert noise.std() == pytest.approx(0.1, abs=0.4 / len(noise) ** 0.5)


def test_oversample(result, labelled, points):
    df = result(sampling.oversample)
    genuine_ids, fraud_ids = (
        df.loc[df["is_fraud"] == label, "tx_id"] for label in (False, True)
    )
    assert sorted(genuine_ids) == labelled.index.difference(points.index).tolist()
    assert len(fraud_ids) == 5 * len(points)
    assert 4 < fraud_ids.value_counts().reindex(points.index, fill_value=0).var() < 6
    assert_no_id_bias(fraud_ids, points.index)


def test_undersample(result, labelled, points):
    df = result(sampling.undersample)
    genuine_ids, fraud_ids = (
        df.loc[df["is_fraud"] == label, "tx_id"] for label in (False, True)
    )
    assert sorted(fraud_ids) == points.index.tolist()
    assert genuine_ids.nunique() == len(genuine_ids) == 2 * len(points)
    assert_no_id_bias(genuine_ids, labelled.index.difference(points.index))


@pytest.mark.parametrize(
    ("query", "true_share"),
    [(sampling.fraud_neighbours, 1.0), (sampling.fraud_neighbours_approx, 0.95)],
)
def test_nearest_neighbours(result, points, nearest_distances, query, true_share):
    df = result(query)
    deltas = (
        points.loc[df["tx_id"]].to_numpy() - points.loc[df["neighbour_id"]].to_numpy()
    )
    assert np.allclose(df["neighbour_distance"], np.linalg.norm(deltas, axis=1))
    assert (df["tx_id"] != df["neighbour_id"]).all()
    assert df.groupby("tx_id")["neighbour_id"].nunique().tolist() == [5] * len(points)
    actual_distances = df.pivot(
        index="tx_id", columns="neighbour_rank", values="neighbour_distance"
    )
    assert np.isclose(actual_distances, nearest_distances).mean() >= true_share


@pytest.mark.parametrize("query", [sampling.smote, sampling.smote_then_undersample])
def test_smote(result, labelled, points, nearest_distances, query):
    df = result(query)
    n_genuine = len(labelled) - len(points)
    expected_n_genuine = n_genuine if query is sampling.smote else 2 * (n_genuine // 10)
    assert df["is_fraud"].value_counts().to_dict() == {
        True: n_genuine // 10,
        False: expected_n_genuine,
    }
    synthetic_df = df[df["synthetic_no"] > 0]
    start, end = (
        points.loc[synthetic_df[name]].to_numpy() for name in ("tx_id", "neighbour_id")
    )
    assert np.allclose(
        synthetic_df[list(MEASURES)],
        start + synthetic_df[["mix"]].to_numpy() * (end - start),
    )
    fifth_nearest = nearest_distances.loc[synthetic_df["tx_id"], 5]
    assert (np.linalg.norm(end - start, axis=1) <= fifth_nearest + 1e-6).all()


def test_numeric_quartiles_approx(result, history):
    df = result(exploration.numeric_quartiles_approx)
    assert len(df) == 6
    for row in df.itertuples():
        values = history[row.column_name].dropna()
        assert [row.n_values, row.min_value, row.max_value] == [
            *values.agg(["size", "min", "max"])
        ]
        for estimate, probability in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            assert_rank_within_tolerance(estimate, values, probability)


def test_daily_cards_approx(result, history):
    valid_df = history.dropna(subset=["card_id", "tx_date"])
    fraud_df = valid_df[valid_df["is_fraud"].eq(True)]
    df = result(exploration.daily_cards_approx)
    assert (
        dict(df[["tx_date", "n_tx"]].to_numpy())
        == valid_df["tx_date"].value_counts().to_dict()
    )
    for row in df.itertuples():
        subsets = [
            valid_df[valid_df["tx_date"] == row.tx_date],
            fraud_df[fraud_df["tx_date"] == row.tx_date],
            fraud_df[fraud_df["tx_date"] <= row.tx_date],
        ]
        exact_counts = [subset_df["card_id"].nunique() for subset_df in subsets]
        assert row[3:] == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_band_cuts_approx(result, score_groups):
    df = result(evaluation.band_cuts_approx)
    assert len(df) == 9 * len(score_groups)
    for row in df.itertuples():
        scores = score_groups[row.model_name, row.split_name]["score"]
        assert row.n_scores == len(scores)
        assert_rank_within_tolerance(row.cut, scores, (10 - row.band) / 10)


def test_roc_curve_approx(result, score_groups):
    df = result(evaluation.roc_curve_approx)
    assert len(df) == sum(
        group_df["is_fraud"].nunique() == 2 for group_df in score_groups.values()
    )
    for row in df.itertuples():
        group_df = score_groups[row.model_name, row.split_name]
        exact_auc = compute_roc_auc(group_df["score"], group_df["is_fraud"])
        assert (
            row.roc_auc == pytest.approx(exact_auc, abs=0.002)
            and len(row.thresholds) <= 1000
        )
        for label, rates in ((True, row.tprs), (False, row.fprs)):
            scores = group_df.loc[group_df["is_fraud"] == label, "score"].to_numpy()
            assert np.allclose(rates, (scores >= row.thresholds[:, None]).mean(axis=1))


def test_ks_report(result):
    df = result(evaluation.ks_report).dropna()
    expected_shares = df["n_frauds"] / df.groupby(list(SCORE_GROUPS))[
        "n_frauds"
    ].transform("sum")
    assert np.allclose(
        df["fraud_share"].str.rstrip("%").astype(float),
        100 * expected_shares,
        atol=0.005,
    )


def test_coefficient_ranking(result):
    df = result(training.coefficient_ranking).set_index("feature")
    assert sorted(df.index) == sorted(["intercept", *MODEL_INPUTS])
    features_df = df.drop("intercept")
    assert features_df["coefficient_rank"].equals(
        features_df["coefficient"].rank(ascending=False)
    )
    assert features_df.loc["amount", "coefficient"] > 0


def test_retrain_and_score(result, data_dir):
    new_tx_df = pd.read_parquet(f"{data_dir}/new_transactions.parquet")
    df = result(training.retrain_and_score).sort_values("probability")
    assert sorted(df["tx_id"]) == sorted(
        new_tx_df.dropna(subset=["card_id", "tx_date"])["tx_id"]
    )
    assert df["probability"].between(0, 1).all()
    assert df["band"].is_monotonic_decreasing and df["band"].nunique() == 10
