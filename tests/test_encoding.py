import statistics

import pytest
from pyspark.sql import functions as F

from riskloom.operators.encoding import (
    GaussianNoise,
    TargetEncoder,
    add_ordinal_code,
    encode_out_of_fold,
    build_ordinal_mapping,
)
from riskloom.operators.expanding_encoding import encode_expanding
from riskloom.operators.random_splits import stratified_folds
from riskloom.operators.row_features import filter_labelled
from tests.support import (
    collect_column,
    generate_dirty_records,
    smoothed_rate,
    transactions,
)

# `amount` has high cardinality, so its vocabulary is too large to be inlined.
COLUMNS = ["gender", "tx_hour", "device", "is_prime", "amount"]


@pytest.fixture(scope="module")
def rows(spark):
    return filter_labelled(transactions(spark, generate_dirty_records(600))).select(
        "tx_id", "is_fraud", *COLUMNS
    )


def devices(spark, names):
    return transactions(spark, [{"device": name} for name in names])


def test_ordinal_codes_follow_sort_order_and_skip_nulls(spark, any_size):
    mapping = build_ordinal_mapping(
        devices(spark, ["b", "a", None, "b", "", "B"]), "device"
    )
    encoded = add_ordinal_code(
        devices(spark, ["b", "a", None, "", "new"]), mapping, "device"
    )
    assert collect_column(encoded, "device_code") == [3, 2, None, 0, None]


def test_null_and_unseen_categories_fall_back_to_prior(spark):
    pairs = [
        ("a", True),
        ("a", False),
        ("a", True),
        ("b", False),
        (None, False),
        ("b", None),
    ]
    train_df = transactions(
        spark, [{"device": name, "is_fraud": label} for name, label in pairs]
    )
    encoded = TargetEncoder.fit(train_df, ["device"]).transform(
        devices(spark, ["a", "b", "A", None])
    )
    assert collect_column(encoded, "enc_device") == pytest.approx(
        [0.5, 1 / 3, 0.4, 0.4]
    )


def test_encodings_are_null_for_empty_training_set(spark):
    encoder = TargetEncoder.fit(devices(spark, []), ["device", "tx_hour"])
    assert collect_column(encoder.transform(devices(spark, ["a"])), "enc_device") == [
        None
    ]


def test_out_of_fold_encodings_match_brute_force(rows, any_size):
    encoded = encode_out_of_fold(
        stratified_folds(rows, held_out_share=0.2), COLUMNS
    ).collect()
    train_rows = [row for row in encoded if row.fold is not None]
    prior = statistics.fmean(row.is_fraud for row in train_rows)
    assert len(train_rows) < len(encoded) == rows.count()
    for row in encoded[::3]:
        out_of_fold_rows = [other for other in train_rows if other.fold != row.fold]
        for column in COLUMNS:
            assert row[f"enc_{column}"] == pytest.approx(
                smoothed_rate(row, column, out_of_fold_rows, prior)
            )


def test_expanding_encodings_match_brute_force(rows, any_size):
    encoded = encode_expanding(rows, COLUMNS).orderBy("shuffle_no").collect()
    prior = statistics.fmean(row.is_fraud for row in encoded)
    assert [row.shuffle_no for row in encoded] == list(range(rows.count()))
    assert (
        abs(statistics.correlation(range(len(encoded)), [row.tx_id for row in encoded]))
        < 0.2
    )
    for column in COLUMNS:
        labels_by_category = {}
        for row in encoded:
            preceding_labels = (
                labels_by_category.setdefault(row[column], [])
                if row[column] is not None
                else []
            )
            assert row[f"enc_{column}"] == pytest.approx(
                statistics.fmean(preceding_labels or [prior])
            )
            preceding_labels.append(row.is_fraud)


def test_noise_is_independent_and_skips_null_categories(rows):
    encoder = TargetEncoder.fit(rows, ["gender", "device"])
    baseline, noisy = (
        encoder.transform(rows, noise).orderBy("tx_id").collect()
        for noise in (None, GaussianNoise())
    )
    assert all(
        a.enc_gender == b.enc_gender
        for a, b in zip(baseline, noisy)
        if a.gender is None
    )
    non_null_pairs = [
        (a, b) for a, b in zip(baseline, noisy) if None not in (a.gender, a.device)
    ]
    gender_noise, device_noise = (
        [b[n] - a[n] for a, b in non_null_pairs] for n in ("enc_gender", "enc_device")
    )
    standard_error = len(non_null_pairs) ** -0.5
    assert statistics.fmean(gender_noise) == pytest.approx(0, abs=0.5 * standard_error)
    assert statistics.stdev(gender_noise) == pytest.approx(
        0.1, abs=0.4 * standard_error
    )
    assert abs(statistics.correlation(gender_noise, device_noise)) < 5 * standard_error


def test_expanding_encoding_adds_noise_to_prior_fallback(rows):
    shifted_df = encode_expanding(rows, ["gender"], noise=GaussianNoise(mean=10, std=0))
    assert shifted_df.agg(F.min("enc_gender")).first()[0] >= 10
