import random

import numpy as np
import pytest

from riskloom.operators import card_precision, deciles
from riskloom.operators.leaderboard import leaderboard
from riskloom.operators.ranking_metrics import (
    ranking_metrics,
    roc_curve,
    short_roc_curve,
)
from tests.support import (
    assert_approx_quantile,
    assert_same_rows,
    collect_by_key,
    collect_column,
    day,
    scores,
)


def make_scores_df(spark, pairs, **common_fields):
    return scores(
        spark,
        [{"score": s, "is_fraud": bool(label), **common_fields} for s, label in pairs],
    )


@pytest.fixture(scope="module")
def twenty(spark):
    return make_scores_df(
        spark, [(i / 32, i in (3, 12, 17, 19, 20)) for i in range(1, 21)]
    )


def test_ties_count_as_half_and_null_or_nan_scores_are_ignored(spark, any_size):
    pairs = [
        (0.9, 1),
        (0.8, 0),
        (0.8, 1),
        (0.3, 0),
        (0.1, 0),
        (None, 1),
        (float("nan"), 0),
    ]
    metrics = ranking_metrics(make_scores_df(spark, pairs)).first()
    assert metrics[2:] == pytest.approx((2, 3, 11 / 12, 5 / 6, 2 / 5))
    curve = roc_curve(make_scores_df(spark, pairs)).select(
        "threshold", "true_positives", "false_positives"
    )
    assert sorted(curve.collect()) == [
        (0.1, 2, 3),
        (0.3, 2, 2),
        (0.8, 2, 1),
        (0.9, 1, 0),
    ]


def test_metrics_are_chance_level_for_constant_scores_and_null_for_single_class(spark):
    constant_df = make_scores_df(
        spark, [(0.0, 1), (-0.0, 0), (0.0, 0), (0.0, 0)], model_name="flat"
    )
    scores_df = constant_df.union(
        make_scores_df(spark, [(0.2, 0)], model_name="no frauds")
    )
    metrics_by_model = collect_by_key(leaderboard(scores_df, [2]), "model_name")
    assert list(metrics_by_model["flat"].values())[2:] == [4, 1, 0.5, 0.25, 0.5]
    assert list(metrics_by_model["no frauds"].values())[2:] == [1, 0, None, None, 0]
    ks_stats = deciles.ks_statistic(deciles.decile_counts(scores_df)).collect()
    assert sorted(ks_stats) == [
        ("flat", "test", 0, 10),
        ("no frauds", "test", None, None),
    ]
    assert collect_column(
        short_roc_curve(scores_df), "roc_auc", order="model_name"
    ) == [0.5]


def test_short_roc_curve_has_exact_points_and_approximate_auc(spark):
    rng = np.random.default_rng(0)
    labels = rng.random(30_000) < 0.3
    values = np.where(
        rng.random(30_000) < 0.33, 0.5, rng.normal(0.4 + 0.2 * labels, 0.2)
    )
    scores_df = make_scores_df(spark, zip(values.tolist(), labels))
    curve = short_roc_curve(scores_df).first()
    assert 300 < len(curve.thresholds) <= 1000 and (np.diff(curve.thresholds) < 0).all()
    assert curve.thresholds[-1] == values.min()
    assert curve.tprs == pytest.approx(
        [(values[labels] >= t).mean() for t in curve.thresholds]
    )
    assert curve.fprs == pytest.approx(
        [(values[~labels] >= t).mean() for t in curve.thresholds]
    )
    assert curve.roc_auc == pytest.approx(
        np.trapezoid([0, *curve.tprs], [0, *curve.fprs])
    )
    assert curve.roc_auc == pytest.approx(
        ranking_metrics(scores_df).first().roc_auc, abs=0.001
    )

    cuts = deciles.approximate_band_cuts(scores_df).collect()
    assert sorted((row.band, row.n_scores) for row in cuts) == [
        (n, 30_000) for n in range(1, 10)
    ]
    for row in cuts:
        assert_approx_quantile(row.cut, values, (10 - row.band) / 10)


def test_ks_gain_and_lift_by_decile(twenty, any_size):
    counts_df = deciles.decile_counts(twenty)
    ks_df = deciles.ks_table(counts_df)
    gains_df = deciles.gain_lift_table(counts_df)
    assert collect_column(ks_df, "n_frauds", "decile") == [2, 1, 0, 0, 1, 0, 0, 0, 1, 0]
    assert collect_column(ks_df, "ks", "decile") == pytest.approx(
        [40, 53.3, 40, 26.7, 40, 26.7, 13.3, 0, 13.3, 0]
    )
    assert deciles.ks_statistic(counts_df).first()[2:] == pytest.approx((53.3, 2))
    assert collect_column(gains_df, "gain_percent", "decile") == [
        40,
        60,
        60,
        60,
        80,
        80,
        80,
        80,
        100,
        100,
    ]
    assert collect_column(gains_df, "lift", "decile")[:5] == [4, 3, 2, 1.5, 1.6]
    formatted_row = deciles.format_share_columns(ks_df).filter("decile = 2").first()
    assert (formatted_row.cum_fraud_share, formatted_row.genuine_share) == (
        "60.00%",
        "6.67%",
    )


def test_score_on_boundary_maps_to_lower_scoring_decile(spark):
    scores_df = make_scores_df(
        spark, [(value, 0) for value in [0.1] * 8 + [0.5, 0.5, 0.9]]
    )
    assert collect_column(deciles.add_decile(scores_df), "decile") == [10] * 8 + [
        3,
        3,
        1,
    ]


def test_card_precision_excludes_only_previously_detected_cards(spark):
    daily_entries = [
        [(1, 0.9, False), (1, 0.1, True), (2, 0.8, False), (3, 0.7, True)],
        [(1, 0.9, True), (2, 0.8, False), (3, 0.7, True), (4, 0.6, True)],
        [(3, 0.9, True), (5, 0.5, False)],
    ]
    scores_df = scores(
        spark,
        [
            {
                "tx_date": day(offset),
                "card_id": card_id,
                "score": score,
                "is_fraud": label,
            }
            for offset, entries in enumerate(daily_entries)
            for card_id, score, label in entries
        ],
    )
    result = (
        card_precision.card_precision_at_k(scores_df, 2).orderBy("tx_date").collect()
    )
    assert [row[3:] for row in result] == [
        (2, 1, 0.5, 1 / 3),
        (2, 1, 0.5, 1 / 3),
        (0, 0, 0, 1 / 3),
    ]
    daily_precision_df = card_precision.card_precision_daily(scores_df, 2)
    assert collect_column(daily_precision_df, "card_precision", "tx_date") == [
        0.5,
        0.5,
        0.5,
    ]


def test_detected_cards_over_several_months_match_brute_force(spark, any_size):
    rng = random.Random(3)
    entries = [
        (
            day(offset),
            card_id,
            round(rng.random() / 5 + 1 / card_id, 1),
            rng.random() < 0.6,
        )
        for offset in range(0, 140, 2)
        for card_id in rng.sample(range(1, 200), 90)
    ]
    columns = ("tx_date", "card_id", "score", "is_fraud")
    card_days_df = card_precision.card_days(
        scores(spark, [dict(zip(columns, e)) for e in entries])
    )

    expected = []
    for k in (1, 3):
        detected_cards = {}
        for current_date in sorted({entry[0] for entry in entries}):
            ranked_cards = sorted(
                (-s, c, f)
                for d, c, s, f in entries
                if d == current_date and c not in detected_cards
            )
            detected_cards |= {
                card_id: current_date
                for _, card_id, is_fraud in ranked_cards[:k]
                if is_fraud
            }
        expected += [
            ("m", "test", k, card_id, date) for card_id, date in detected_cards.items()
        ]
    assert_same_rows(
        card_precision.find_detected_cards(card_days_df, [1, 3]).collect(), expected
    )


def test_reports_are_empty_without_valid_scores(spark):
    scores_df = make_scores_df(spark, [(None, 1)])
    reports = [
        leaderboard,
        roc_curve,
        short_roc_curve,
        deciles.decile_counts,
        deciles.band_cuts,
    ]
    assert all(
        report(scores_df).isEmpty()
        for report in [*reports, card_precision.card_precision_at_k]
    )


def test_metrics_support_custom_label_and_score_columns(twenty):
    renamed_df = twenty.selectExpr(
        "* EXCEPT (score, is_fraud)",
        "score AS risk",
        "int(is_fraud) AS y",
        "-score AS score",
    )
    for report in (leaderboard, roc_curve, deciles.decile_counts):
        result = report(renamed_df, label="y", score="risk")
        assert_same_rows(result.collect(), report(twenty).collect())
