import statistics

import pytest
from pyspark.sql import functions as F

from riskloom.operators.arrival_windows import add_arrival_windows, daily_spend
from riskloom.operators.card_windows import add_card_windows, compact_history_before
from riskloom.operators.delayed_risk import add_delayed_risk, build_device_snapshot
from riskloom.schemas import CARD_WINDOWS, DEVICE_WINDOWS
from tests.support import (
    assert_same_rows,
    collect_column,
    day,
    compute_max_partition_fraction,
    generate_dirty_records,
    get_physical_plan,
    transactions,
)

CARD_FEATURES = ["tx_id", "day_gap", *CARD_WINDOWS]


@pytest.fixture(scope="module")
def one_card(spark):
    rows = [
        (0, 10, True),
        (0, 30, False),
        (6, 20, False),
        (7, 40, True),
        (8, 50, False),
    ]
    return transactions(
        spark,
        [
            {
                "card_id": 1,
                "device": "d",
                "tx_date": day(n),
                "amount": amount,
                "is_fraud": fraud,
            }
            for n, amount, fraud in [*rows, (14, 60, False)]
        ],
    )


@pytest.fixture(scope="module")
def records():
    return [
        r
        for r in generate_dirty_records(500)
        if r["card_id"] is not None and r["tx_date"] is not None
    ]


def compute_windows_brute_force(records, is_visible):
    for row in records:
        history = [
            r for r in records if r["card_id"] == row["card_id"] and is_visible(row, r)
        ]
        ages = {r["tx_id"]: (row["tx_date"] - r["tx_date"]).days for r in history}
        features = [
            min(
                (age for tx_id, age in ages.items() if tx_id != row["tx_id"]), default=0
            )
        ]
        for window_days in (1, 7, 28):
            amounts = [r["amount"] for r in history if ages[r["tx_id"]] < window_days]
            amounts = [amount for amount in amounts if amount is not None]
            features += [len(amounts), statistics.fmean(amounts) if amounts else None]
        yield row["tx_id"], *features


def in_date_order(row, other):
    return (other["tx_date"], other["tx_id"]) <= (row["tx_date"], row["tx_id"])


def test_card_windows_end_at_current_row(one_card):
    df = add_card_windows(one_card)
    assert collect_column(df, "day_gap") == [0, 0, 6, 1, 1, 6]
    assert collect_column(df, "card_count_1d") == [1, 2, 1, 1, 1, 1]
    assert collect_column(df, "card_count_7d") == [1, 2, 3, 2, 3, 2]
    assert collect_column(df, "card_mean_28d") == [10, 20, 20, 25, 30, 35]


def test_card_windows_match_brute_force(spark, records, any_size):
    df = add_card_windows(transactions(spark, records).repartition(3))
    expected = compute_windows_brute_force(records, in_date_order)
    assert_same_rows(df.select(*CARD_FEATURES).collect(), expected)


def test_compacted_history_produces_same_windows(spark, records, any_size):
    df = transactions(spark, records)
    recent_df = add_card_windows(
        df.filter(F.col("tx_date") >= day(5)), compact_history_before(df, day(5))
    )
    recent_ids = {record["tx_id"] for record in records if record["tx_date"] >= day(5)}
    expected = [
        row
        for row in compute_windows_brute_force(records, in_date_order)
        if row[0] in recent_ids
    ]
    assert_same_rows(recent_df.select(*CARD_FEATURES).collect(), expected)


def test_arrival_windows_exclude_later_arrivals(spark, records, any_size):
    def is_visible_on_arrival(row, other):
        return other["tx_id"] <= row["tx_id"] and other["tx_date"] <= row["tx_date"]

    df = transactions(spark, records)
    batch_df = add_arrival_windows(
        df.filter("tx_id >= 900"), daily_spend(df.filter("tx_id < 900"))
    )
    expected = [
        row
        for row in compute_windows_brute_force(records, is_visible_on_arrival)
        if row[0] >= 900
    ]
    assert_same_rows(batch_df.select(*CARD_FEATURES).collect(), expected)


def test_unskewed_cards_require_one_shuffle_and_one_sort(one_card):
    plan = get_physical_plan(add_card_windows(one_card))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize(
    "add_windows",
    [add_card_windows, lambda df: add_arrival_windows(df, daily_spend(df.limit(0)))],
    ids=["by date", "on arrival"],
)
def test_single_day_hot_key_is_spread_across_partitions(spark, add_windows):
    df = spark.range(400_000).select(
        F.col("id").alias("tx_id"),
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("card_id"),
        F.lit(day(0)).alias("tx_date"),
        F.lit(2.0).alias("amount"),
    )
    windowed_df = add_windows(df)
    assert compute_max_partition_fraction(windowed_df) < 0.25
    hot_key_df = windowed_df.filter("card_id = 0")
    assert (
        hot_key_df.filter("card_count_7d = tx_id / 2 + 1 and card_mean_7d = 2").count()
        == 200_000
    )


def test_risk_windows_end_one_week_before_current_row(one_card):
    df = add_delayed_risk(one_card)
    assert collect_column(df, "device_count_1d") == [0, 0, 0, 2, 0, 1]
    assert collect_column(df, "device_risk_1d") == [0, 0, 0, 0.5, 0, 1]
    assert collect_column(df, "device_count_7d") == [0, 0, 0, 2, 2, 2]
    assert collect_column(df, "device_count_28d") == [0, 0, 0, 2, 2, 4]


def test_delayed_risk_matches_brute_force_for_any_entity(spark, records, any_size):
    df = add_delayed_risk(
        transactions(spark, records), entity="city", windows=[5], delay_days=2
    )
    expected = []
    for row in records:
        same_city = [
            r for r in records if row["city"] is not None and r["city"] == row["city"]
        ]
        labels = [
            r["is_fraud"]
            for r in same_city
            if 2 <= (row["tx_date"] - r["tx_date"]).days < 7
        ]
        labels = [label for label in labels if label is not None]
        expected.append((row["tx_id"], len(labels), statistics.fmean(labels or [0])))
    assert_same_rows(
        df.select("tx_id", "city_count_5d", "city_risk_5d").collect(), expected
    )


def test_delayed_risk_rejects_zero_delay_to_prevent_label_leakage(one_card):
    with pytest.raises(ValueError, match="own label"):
        add_delayed_risk(one_card, delay_days=0)


def test_snapshot_selects_highest_count_window_over_latest(one_card):
    snapshot_df = build_device_snapshot(one_card, day(0), day(18)).select(
        *DEVICE_WINDOWS
    )
    assert snapshot_df.collect() == [(2, 0.5, 2, 0.5, 4, 0.5)]


def test_snapshot_breaks_count_ties_by_lowest_tx_id(spark):
    days_and_labels = [(0, True), (1, False), (8, False), (7, False)]
    df = transactions(
        spark,
        [
            {"card_id": 1, "device": "d", "tx_date": day(n), "is_fraud": fraud}
            for n, fraud in days_and_labels
        ],
    )
    snapshot = build_device_snapshot(df, day(7), day(8)).first()
    assert (snapshot.device_count_1d, snapshot.device_risk_1d) == (1, 0.0)
