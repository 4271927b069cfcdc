import math

import pytest
from pyspark.sql import functions as F

from riskloom.models.linear import LinearModel
from riskloom.operators.deciles import band_outcomes
from riskloom.operators.delayed_risk import add_stored_risk
from riskloom.operators.encoding import TargetEncoder
from riskloom.plans import scoring
from riskloom.plans.scoring import Lookups, Scorer
from riskloom.runtime import create_small_dataframe
from riskloom.schemas import CATEGORIES, DEVICE_LOOKUP, ENCODING_ROWS, MODEL_WEIGHTS
from riskloom.sources.loads import ascending_loads
from riskloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    day,
    generate_dirty_records,
    transactions,
)


@pytest.fixture(scope="module")
def batch(spark):
    return transactions(spark, generate_dirty_records(150, days=range(3))).drop(
        "is_fraud"
    )


@pytest.fixture(scope="module")
def by_amount(spark):
    """Return a scorer with empty lookups whose model uses only `amount` and `is_night`."""
    weights = [("amount", 1, 1.0), ("is_night", 7, 90.0), ("unknown input", 99, 5.0)]
    encoder = TargetEncoder.fit(
        create_small_dataframe(spark, [], ENCODING_ROWS), CATEGORIES
    )
    lookups = Lookups.of(create_small_dataframe(spark, [], DEVICE_LOOKUP), encoder)
    return Scorer(
        LinearModel.from_table(create_small_dataframe(spark, weights, MODEL_WEIGHTS)),
        lookups,
    )


def test_missing_weights_and_features_default_to_zero(spark, by_amount, tmp_path):
    records = [
        {"card_id": 1, "tx_date": day(0), "amount": a} for a in (None, -1e300, 1e300)
    ]
    df = transactions(spark, [*records, {"card_id": 1}, {"tx_date": day(0)}])
    scores_df = scoring.score_table(df, by_amount, str(tmp_path), keep=["tx_id"])
    assert sorted(scores_df.collect()) == [(0, 0.5, 1), (1, 0.0, 10), (2, 1.0, 1)]


def test_scores_are_unaffected_by_other_cards_and_empty_history(
    spark, batch, deployed, tmp_path
):
    expected = (
        scoring.score_table(batch, deployed, str(tmp_path))
        .where("card_id = 1")
        .collect()
    )
    single_card_df = scoring.score_table(
        batch.where("card_id = 1"),
        deployed,
        str(tmp_path),
        history=transactions(spark, []),
    )
    assert expected
    assert_same_rows(single_card_df.collect(), expected)


def test_large_data_code_paths_produce_same_scores(batch, deployed, request, tmp_path):
    expected = scoring.score_table(batch, deployed, str(tmp_path)).collect()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        scoring.score_table(batch, deployed, str(tmp_path)).collect(), expected
    )


def test_shap_contributions_sum_to_deviation_from_mean_log_odds(batch, deployed):
    explainer, features_df = deployed.explainer_for(
        batch.withColumn("interest_rate", F.lit(0.1))
    )
    scores = dict(
        deployed.model.predict(features_df).select("tx_id", "score").collect()
    )
    log_odds = {tx_id: math.log(p / (1 - p)) for tx_id, p in scores.items()}
    mean = sum(log_odds.values()) / len(log_odds)
    totals_df = (
        explainer.explain(features_df, "tx_id").groupBy("tx_id").sum("contribution")
    )
    assert dict(totals_df.collect()) == pytest.approx(
        {tx_id: z - mean for tx_id, z in log_odds.items()}
    )

    summary = collect_by_key(explainer.summarize(features_df), "feature")
    assert sorted(row["importance_rank"] for row in summary.values()) == list(
        range(1, 32)
    )
    assert summary["interest_rate"]["mean_abs_contribution"] == 0


def test_review_queue_lists_riskiest_transaction_per_eligible_card(
    spark, by_amount, tmp_path
):
    rows = [
        (1, 100, 0),
        (1, 300, 0),
        (1, 300, 0),
        (2, 900, 0),
        (3, 220, 23),
        (4, 50, 0),
    ]
    batch_df = transactions(
        spark,
        [
            {"card_id": c, "tx_date": day(6), "amount": a, "tx_hour": h}
            for c, a, h in rows
        ],
    )
    history_df = transactions(
        spark,
        [
            {"card_id": c, "tx_date": day(n), "is_fraud": True}
            for c, n in [(2, 0), (3, 1)]
        ],
    )
    queue_df = scoring.publish_review_queue(
        batch_df, history_df, by_amount, str(tmp_path), capacity=2
    )
    assert sorted(queue_df.collect()) == [
        (day(6), 1, 3, 4, 1.0, 1, "is_night"),
        (day(6), 2, 1, 1, 1.0, 1, "card_count_1d"),
    ]


def test_daily_queues_remain_complete_after_late_arriving_rows(
    spark, data_dir, deployed, tmp_path
):
    df = read_table(spark, data_dir, "new_transactions")
    history_df = transactions(spark, [])
    for batch_df in ascending_loads(df, "tx_id", 2):
        queue_df = scoring.publish_review_queue(
            batch_df, history_df, deployed, str(tmp_path)
        )
    cards_by_day = (
        df.dropna(subset=["card_id", "tx_date"])
        .toPandas()
        .groupby("tx_date")["card_id"]
    )
    daily_queues = queue_df.toPandas().sort_values("queue_rank").groupby("tx_date")
    assert (
        daily_queues["card_id"].nunique().equals(cards_by_day.nunique().clip(upper=100))
    )
    for _, daily_queue in daily_queues:
        assert daily_queue["queue_rank"].tolist() == list(
            range(1, len(daily_queue) + 1)
        )
        assert daily_queue["probability"].is_monotonic_decreasing


def test_rerun_overwrites_daily_queues_and_clears_empty_ones(
    spark, by_amount, tmp_path
):
    def publish_queue(rows, fraud_card_ids=(), **options):
        records = [
            {"tx_id": c, "card_id": c, "tx_date": day(n), "amount": a}
            for c, n, a in rows
        ]
        fraud_records = [
            {"card_id": c, "tx_date": day(0), "is_fraud": True} for c in fraud_card_ids
        ]
        batch_df = transactions(spark, records)
        history_df = transactions(spark, fraud_records)
        queue_df = scoring.publish_review_queue(
            batch_df, history_df, by_amount, str(tmp_path), **options
        )
        return [row.card_id for row in sorted(queue_df.collect())]

    assert publish_queue([(1, 6, 1), (2, 7, 3), (3, 7, 2)]) == [1, 2, 3]
    assert publish_queue([(1, 6, 1), (2, 7, 1), (3, 7, 2)], fraud_card_ids=[1]) == [
        3,
        2,
    ]
    assert publish_queue([(4, 7, 1.5)]) == [3, 4, 2]
    assert publish_queue([(5, 8, 1)], rebuild_days=[day(7)]) == [5]


def test_stored_risk_joins_on_exact_device_match(spark):
    lookup_df = create_small_dataframe(
        spark, [("d", 1, 0.5, 2, 0.25, 4, 0.125)], DEVICE_LOOKUP
    )
    df = transactions(spark, [{"device": device} for device in ("d", "D", None)])
    actual = sorted(add_stored_risk(df.select("tx_id", "device"), lookup_df).collect())
    assert [row[2:] for row in actual] == [
        (1, 0.5, 2, 0.25, 4, 0.125, True),
        (0,) * 7,
        (0,) * 7,
    ]


def test_band_outcomes_count_unlabelled_rows_as_genuine(spark):
    df = spark.sql(
        "VALUES (1, true), (3, true), (3, NULL), (3, false) AS t(band, is_fraud)"
    )
    expected = [(1, 1, 1, 1.0, 0.25, 0.5, 2.0), (3, 3, 1, 1 / 3, 1.0, 1.0, 1.0)]
    assert_same_rows(band_outcomes(df).collect(), expected)


def test_empty_batch_produces_empty_outputs(batch, deployed, tmp_path):
    empty_df = batch.limit(0)
    history_df = empty_df.withColumn("is_fraud", F.lit(True))
    assert scoring.score_table(
        empty_df, deployed, str(tmp_path), history=history_df
    ).isEmpty()
    assert scoring.publish_explanations(empty_df, deployed, str(tmp_path)).isEmpty()
    assert scoring.publish_review_queue(
        empty_df, history_df, deployed, str(tmp_path)
    ).isEmpty()
