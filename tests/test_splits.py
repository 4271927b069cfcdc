from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.operators.random_splits import shuffle, stratified_folds, stratified_split
from riskloom.operators.time_splits import (
    Periods,
    exclude_known_cards,
    known_fraud_cards,
    temporal_split,
)
from tests.support import collect_column, day, get_physical_plan, transactions


def make_dated_transactions(spark, rows):
    records = [
        {"card_id": card, "tx_date": day(n), "is_fraud": fraud}
        for card, n, fraud in rows
    ]
    return transactions(spark, records)


def collect_ids_by_split(split_df):
    rows = split_df.collect()
    return [
        {row.tx_id for row in rows if row.split_name == name}
        for name in ("train", "test")
    ]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.range(4003).select(
        F.col("id").alias("tx_id"), (F.col("id") % 13 == 0).alias("is_fraud")
    )


def test_temporal_split_excludes_known_fraud_cards_from_test_set(spark, any_size):
    rows = [(1, 0, True), (2, 1, False), (3, 2, True), (4, 3, True), (1, 4, False)]
    rows += [(2, 4, False), (3, 4, False), (3, 5, False), (4, 5, False), (2, 6, False)]
    split_df = temporal_split(
        make_dated_transactions(spark, rows), Periods(day(0), 2, 2, 2)
    )
    assert collect_ids_by_split(split_df) == [{0, 1}, {5, 6, 8}]


def test_temporal_split_offsets_test_period_from_first_labelled_training_day(spark):
    rows = [(9, 0, None), (1, 2, False), (2, -1, True), (3, 3, True), (4, 4, True)]
    rows += [
        (1, 6, False),
        (2, 7, False),
        (3, 7, False),
        (4, 7, False),
        (None, 7, False),
    ]
    split_df = temporal_split(
        make_dated_transactions(spark, rows), Periods(day(0), 3, 2, 1)
    )
    assert collect_ids_by_split(split_df) == [{1}, {6, 7}]


def test_temporal_split_is_empty_without_training_rows(spark):
    assert temporal_split(make_dated_transactions(spark, [(1, 25, False)])).isEmpty()


def test_periods_reject_zero_training_days():
    with pytest.raises(ValueError):
        Periods(train_days=0)


def test_card_is_excluded_six_days_after_first_fraud(spark):
    df = make_dated_transactions(
        spark, [(1, 6, True), (1, 5, None), (1, 0, True), (2, 9, False), (1, 7, False)]
    )
    assert collect_column(exclude_known_cards(df, known_fraud_cards(df)), "tx_id") == [
        1,
        2,
        3,
    ]


def test_stratified_split_holds_out_20_percent_of_each_label(labels, any_size):
    counts = Counter(
        stratified_split(labels).select("is_fraud", "split_name").collect()
    )
    assert counts == {
        (True, "validation"): 62,
        (True, "train"): 246,
        (False, "validation"): 739,
        (False, "train"): 2956,
    }


def test_folds_are_balanced_random_and_independent_of_input_order(labels):
    rows = stratified_folds(labels).orderBy("tx_id").collect()
    for label in (True, False):
        folds = [row.fold for row in rows if row.is_fraud == label]
        fold_sizes = Counter(folds)
        assert set(fold_sizes) == {0, 1, 2, 3}
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        adjacent_match_rate = sum(a == b for a, b in zip(folds, folds[1:])) / (
            len(folds) - 1
        )
        assert adjacent_match_rate == pytest.approx(
            0.25, abs=5 * (3 / 16 / len(folds)) ** 0.5
        )
    reordered_df = stratified_folds(
        labels.repartition(7).sortWithinPartitions(F.desc("tx_id"))
    )
    assert reordered_df.orderBy("tx_id").collect() == rows


@pytest.mark.parametrize("n_rows", [0, 1, 3, 6])
def test_fold_assignment_handles_small_strata(spark, n_rows):
    df = spark.range(n_rows).select(
        F.col("id").alias("tx_id"), F.lit(True).alias("is_fraud")
    )
    fold_sizes = Counter(
        collect_column(stratified_folds(df, held_out_share=0.2), "fold")
    )
    assert fold_sizes.total() == n_rows and fold_sizes[None] == round(n_rows / 5)
    assert (
        max(fold_sizes[f] for f in range(4)) - min(fold_sizes[f] for f in range(4)) <= 1
    )


def test_fold_assignment_avoids_shuffle(labels):
    assert "hashpartitioning" not in get_physical_plan(stratified_folds(labels))


def test_shuffle_is_a_permutation_determined_by_seed(labels):
    order_0, order_1 = (
        collect_column(shuffle(labels, seed=seed), "shuffle_no") for seed in (0, 1)
    )
    assert sorted(order_0) == sorted(order_1) == list(range(4003))
    assert order_0 != order_1
    assert collect_column(shuffle(labels.repartition(5)), "shuffle_no") == order_0
