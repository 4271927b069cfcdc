import statistics
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators.kd_tree import find_k_nearest
from riskloom.operators.neighbours import (
    APPROXIMATE_REACH,
    _Cells,
    find_nearest_neighbours,
)
from riskloom.operators.resampling import oversample, smote, undersample
from riskloom.schemas import MEASURES
from tests.support import collect_by_key, generate_dirty_records, transactions


def make_labelled_transactions(spark, n_frauds, n_genuine):
    labels = [True] * n_frauds + [False] * n_genuine + [None] * 3
    records = generate_dirty_records(len(labels))
    return transactions(
        spark, [{**r, "is_fraud": label} for r, label in zip(records, labels)]
    )


def extract_feature_vectors(rows):
    return {
        row["tx_id"]: np.array([row[name] or 0 for name in MEASURES], float)
        for row in rows
    }


def compute_sorted_distances(points, tx_id):
    other_points = np.array(
        [point for other_id, point in points.items() if other_id != tx_id]
    )
    return np.sort(
        np.linalg.norm(other_points.reshape(-1, len(MEASURES)) - points[tx_id], axis=1)
    )


def collect_validated_neighbour_distances(neighbours_df, points):
    """Validate neighbour IDs, ranks and distances, then return each transaction's distances by rank."""
    neighbours_by_tx = {tx_id: {} for tx_id in points}
    for row in neighbours_df.orderBy("neighbour_rank").collect():
        neighbours = neighbours_by_tx[row.tx_id]
        expected_distance = np.linalg.norm(points[row.tx_id] - points[row.neighbour_id])
        assert row.neighbour_id not in (row.tx_id, *neighbours)
        assert row.neighbour_rank == len(neighbours) + 1
        assert row.neighbour_distance == pytest.approx(expected_distance)
        neighbours[row.neighbour_id] = row.neighbour_distance
    return {
        tx_id: list(neighbours.values())
        for tx_id, neighbours in neighbours_by_tx.items()
    }


@pytest.fixture(scope="module")
def crowded():
    """Return skewed records: a third duplicate one point, plus smaller duplicate groups and an outlier."""
    records = generate_dirty_records(600)
    duplicates = [records[0]] * 300 + [records[1]] * 4 + [records[2]] * 5
    extra_records = [*duplicates, {**records[3], "amount": 1e9}]
    return records + [
        {**record, "tx_id": 10_000 + n} for n, record in enumerate(extra_records)
    ]


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(1, 700), st.integers(1, 6), st.integers(1, 40), st.integers(0, 2**32)
)
def test_kd_tree_search_matches_brute_force(n_points, n_dimensions, grid_size, seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, grid_size, (n_points, n_dimensions)).astype(float)
    queries = rng.integers(-3, grid_size + 3, (50, n_dimensions)).astype(float)
    ids, distances = find_k_nearest(
        queries, points, np.arange(n_points), 4, np.full(50, np.inf)
    )
    pairwise_distances = np.linalg.norm(queries[:, None] - points[None], axis=2)
    assert (
        ids[:, :n_points] == pairwise_distances.argsort(axis=1, kind="stable")[:, :4]
    ).all()
    assert distances[:, :n_points] == pytest.approx(
        np.sort(pairwise_distances, axis=1)[:, :4]
    )


@pytest.mark.parametrize("cell_points", [8, 100])
def test_neighbours_are_exact_across_cells(spark, crowded, cell_points):
    points = extract_feature_vectors(crowded)
    neighbours_df = find_nearest_neighbours(
        transactions(spark, crowded), MEASURES, cell_points=cell_points
    )
    for tx_id, distances in collect_validated_neighbour_distances(
        neighbours_df, points
    ).items():
        assert distances == pytest.approx(compute_sorted_distances(points, tx_id)[:5])


@pytest.mark.parametrize("max_regions", [1, 4])
def test_neighbours_are_exact_when_regions_are_subdivided(spark, crowded, max_regions):
    df = transactions(spark, crowded)
    points = extract_feature_vectors(crowded)
    neighbours_df = find_nearest_neighbours(
        df, MEASURES, cell_points=30, max_regions=max_regions
    )
    for tx_id, distances in collect_validated_neighbour_distances(
        neighbours_df, points
    ).items():
        assert distances == pytest.approx(compute_sorted_distances(points, tx_id)[:5])


def test_cell_size_is_bounded_when_region_limit_is_reached(spark):
    points_df = spark.range(20_000).select(
        "id", F.array(F.sin("id"), F.sqrt("id")).alias("point")
    )
    assigned_df = _Cells.draw(points_df, cell_points=200, max_regions=4).place(
        points_df
    )
    cell_sizes = [row["count"] for row in assigned_df.groupBy("cell").count().collect()]
    assert sum(cell_sizes) == 20_000 and max(cell_sizes) < 3 * 200


def test_approximate_neighbours_have_high_recall_and_are_deterministic(
    spark, crowded, any_size
):
    df = transactions(spark, crowded)
    points = extract_feature_vectors(crowded)
    neighbours_df, rerun_df = (
        find_nearest_neighbours(
            source_df, MEASURES, reach=APPROXIMATE_REACH, cell_points=30
        )
        for source_df in (df, df.repartition(5))
    )
    distances_by_tx = collect_validated_neighbour_distances(neighbours_df, points)
    assert all(len(distances) == 5 for distances in distances_by_tx.values())
    max_distances = {
        tx_id: compute_sorted_distances(points, tx_id)[4] * (1 + 1e-12)
        for tx_id in points
    }
    assert (
        statistics.fmean(
            d <= max_distances[tx_id]
            for tx_id in distances_by_tx
            for d in distances_by_tx[tx_id]
        )
        > 0.95
    )
    assert sorted(neighbours_df.collect()) == sorted(rerun_df.collect())


@pytest.mark.parametrize("n_rows", [0, 1, 4])
def test_all_other_rows_are_neighbours_with_fewer_than_k_rows(spark, n_rows):
    neighbours_df = find_nearest_neighbours(
        transactions(spark, generate_dirty_records(10)[:n_rows]), MEASURES
    )
    assert neighbours_df.count() == n_rows * (n_rows - 1)


def test_oversampling_draws_bootstrap_sample_of_exact_size(spark, any_size):
    df = make_labelled_transactions(spark, 300, 500)
    sampled = collect_by_key(oversample(df), "tx_id", "copy_no")
    assert Counter(row["is_fraud"] for row in sampled.values()) == {
        True: 1500,
        False: 500,
    }
    assert all(
        copy_no == 1 or (tx_id, copy_no - 1) in sampled for tx_id, copy_no in sampled
    )
    copy_counts = Counter(tx_id for tx_id, _ in sampled)
    copies_per_fraud = [
        copy_counts[row.tx_id] for row in df.filter("is_fraud").collect()
    ]
    assert 3.5 < statistics.variance(copies_per_fraud) < 6.5
    assert collect_by_key(oversample(df.repartition(7)), "tx_id", "copy_no") == sampled


@pytest.mark.parametrize(
    ("n_frauds", "n_genuine", "kept"), [(30, 1000, 60), (30, 9, 9), (0, 9, 0)]
)
def test_undersampling_keeps_two_genuine_rows_per_fraud(
    spark, n_frauds, n_genuine, kept
):
    sampled = collect_by_key(
        undersample(make_labelled_transactions(spark, n_frauds, n_genuine)), "tx_id"
    )
    label_counts = Counter(row["is_fraud"] for row in sampled.values())
    assert label_counts == Counter({True: n_frauds, False: kept})


def test_smote_interpolates_between_nearest_fraud_neighbours(spark, any_size):
    df = make_labelled_transactions(spark, 30, 3009)
    points = extract_feature_vectors(df.filter("is_fraud").collect())
    result = collect_by_key(smote(df, MEASURES), "tx_id", "synthetic_no")
    synthetic_rows = [row for row in result.values() if row["synthetic_no"]]
    assert (len(result), len(synthetic_rows)) == (3309, 270)
    for row in synthetic_rows:
        start = points[row["tx_id"]]
        end = points[row["neighbour_id"]]
        assert row["is_fraud"] and (row["tx_id"], row["synthetic_no"] - 1) in result
        assert (
            np.linalg.norm(end - start)
            <= compute_sorted_distances(points, row["tx_id"])[4] + 1e-9
        )
        assert [row[name] for name in MEASURES] == pytest.approx(
            start + row["mix"] * (end - start)
        )
    assert statistics.fmean(row["mix"] for row in synthetic_rows) == pytest.approx(
        0.5, abs=0.08
    )


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ((30, 1000), (100, 200)),
        ((2, 3000), (300, 600)),
        ((1, 90), (1, 2)),
        ((40, 50), (40, 50)),
    ],
)
def test_smote_then_undersampling_gives_exact_class_sizes(spark, before, after):
    resampled_df = smote(
        make_labelled_transactions(spark, *before), MEASURES, undersample_to=0.5
    )
    assert (
        resampled_df.agg(F.count_if("is_fraud"), F.count_if(~F.col("is_fraud"))).first()
        == after
    )


def test_resampling_preserves_custom_label_name_and_type(spark):
    df = make_labelled_transactions(spark, 4, 60).select("tx_id", "amount", "is_fraud")
    renamed_df = df.selectExpr(
        "tx_id", "amount", "int(is_fraud) AS y", "'other' AS is_fraud"
    )
    for resample in (oversample, undersample):
        resampled_df = resample(renamed_df, label="y")
        assert resampled_df.dtypes[:4] == renamed_df.dtypes
        expected = resample(df).select("tx_id", "is_fraud").collect()
        assert sorted(resampled_df.select("tx_id", "y").collect()) == sorted(expected)
    assert smote(renamed_df, ["amount"], label="y").filter("y = 1").count() == 6
