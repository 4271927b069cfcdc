import datetime

import pytest

from riskloom.operators.time_splits import Periods
from riskloom.plans import lookups
from riskloom.plans.features import FeatureStore, build_feature_table
from riskloom.plans.labels import LabelledStore
from riskloom.schemas import DEVICE_LOOKUP, LABEL_REPORTS, NEW_TRANSACTIONS
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    collect_by_key,
    day,
    generate_dirty_records,
    fail_before_write,
    table,
    transactions,
)


def test_late_arriving_loads_match_full_build_after_failure(spark, tmp_path):
    df = transactions(spark, generate_dirty_records(400))
    store = FeatureStore(spark, f"{tmp_path}/store")
    store.add("first", df.filter("tx_id < 1500"))
    second_load_df = df.filter("tx_id >= 1500 and tx_date >= '2020-01-10'")
    with fail_before_write("card_windows"), pytest.raises(SimulatedJobFailure):
        store.add("second", second_load_df)
    for _ in range(2):
        store.add("second", second_load_df)
    store.add("empty", df.limit(0))
    store.add("third", df.filter("tx_id >= 1500 and tx_date < '2020-01-10'"))

    stored_df = store.read()
    expected_df = build_feature_table(df, f"{tmp_path}/whole")
    assert_same_rows(
        stored_df.collect(), expected_df.select(*stored_df.columns).collect()
    )


def test_overlapping_and_corrected_loads_match_full_build(spark, tmp_path):
    records = generate_dirty_records(300)
    changes = {"amount": 5.0, "device": "hot", "is_fraud": True}
    latest = [
        {**r, **changes} if n in range(100, 200, 3) else r
        for n, r in enumerate(records)
    ]
    store = FeatureStore(spark, f"{tmp_path}/store")
    store.add("first", transactions(spark, records[:200]))
    store.cards.compact()
    store.devices.days.compact()
    second_load_df = transactions(spark, latest[100:] + latest[-5:])
    with fail_before_write("card_windows"), pytest.raises(SimulatedJobFailure):
        store.add("second", second_load_df)
    store.add("second", second_load_df)

    stored_df = store.read()
    expected_df = build_feature_table(transactions(spark, latest), f"{tmp_path}/whole")
    assert_same_rows(
        stored_df.collect(), expected_df.select(*stored_df.columns).collect()
    )


def test_late_row_rewrites_only_affected_rows(spark, tmp_path):
    entries = [(1, 0), (1, 5), (1, 40), (1, 41), (2, 5), (1, 3)]
    records = [
        {"card_id": c, "tx_date": day(n), "amount": 1.0, "device": "d"}
        for c, n in entries
    ]
    df = transactions(spark, records)
    store = FeatureStore(spark, str(tmp_path))
    store.add("first", df.filter("tx_id < 5"))
    store.add("late", df.filter("tx_id = 5"))
    written_df = spark.read.parquet(f"{tmp_path}/card_windows/00000002-late")
    assert set(collect_by_key(written_df, "tx_id")) == {1, 5}


def test_device_lookup_refresh_upserts_and_retains_unmatched_devices(spark, tmp_path):
    existing = [
        {**dict.fromkeys(DEVICE_LOOKUP.names, 9), "device": name}
        for name in ("both", "Both")
    ]
    incoming = [
        {"card_id": 1, "tx_date": day(0), "is_fraud": True, "device": name}
        for name in ("both", "new")
    ]
    lookup_table = lookups.device_lookup_table(spark, str(tmp_path))
    for _ in range(2):
        lookups.bootstrap_device_lookup(
            lookup_table, table(spark, existing, DEVICE_LOOKUP)
        )
        lookups.refresh_device_lookup(
            lookup_table, "first", transactions(spark, incoming)
        )
        result_df = lookup_table.read().select(
            "device", "device_count_7d", "merge_action"
        )
        expected = [("Both", 9, "kept"), ("both", 0, "updated"), ("new", 0, "inserted")]
        assert sorted(result_df.collect()) == expected


def test_refreshing_same_period_applies_corrected_labels(spark, tmp_path):
    lookup_table = lookups.device_lookup_table(spark, str(tmp_path))
    for load_id, label in (("early", False), ("corrected", True)):
        incoming = [
            {"card_id": 1, "tx_date": day(n), "is_fraud": label, "device": "d"}
            for n in (0, 7)
        ]
        lookups.refresh_device_lookup(
            lookup_table, load_id, transactions(spark, incoming)
        )
        assert lookup_table.read().select(
            "device_count_7d", "device_risk_7d"
        ).collect() == [(1, label)]


def test_incremental_encoder_counts_match_full_load(spark, tmp_path):
    df = lookups.with_categories(transactions(spark, generate_dirty_records(200)))
    incremental_table, full_table = (
        lookups.encoder_counts_table(spark, f"{tmp_path}/{n}") for n in "ab"
    )
    for condition in ("tx_id < 600", "tx_id >= 600", "tx_id < 600"):
        lookups.add_encoder_counts(incremental_table, condition, df.filter(condition))
    lookups.add_encoder_counts(full_table, "all", df)
    assert_same_rows(
        *(
            lookups.load_stored_encoder(t).table().collect()
            for t in (incremental_table, full_table)
        )
    )


def test_published_day_gaps_account_for_earlier_and_unlabelled_rows(spark, tmp_path):
    entries = [(-90, False), (0, False), (1, None), (3, True), (9, True)]
    records = [
        {"card_id": 1, "tx_date": day(n), "is_fraud": label} for n, label in entries
    ]
    df = transactions(spark, records)
    train_df = lookups.training_categories(df, Periods(day(0), train_days=5))
    published_df = lookups.publish_encoding_rows(train_df, str(tmp_path))
    assert dict(published_df.select("row_id", "day_gap").collect()) == {1: 90, 3: 2}


def test_older_report_does_not_overwrite_newer_report(spark, tmp_path, any_size):
    def make_report(report_id, tx_id, day_of_month, is_fraud):
        reported_at = datetime.datetime(2020, 1, day_of_month, 23, 59)
        return {
            "report_id": report_id,
            "tx_id": tx_id,
            "reported_at": reported_at,
            "is_fraud": is_fraud,
        }

    loads = [
        [
            make_report(5, 1, 9, True),
            make_report(6, 2, 1, True),
            make_report(7, 99, 3, True),
        ]
        * 2,
        [
            make_report(8, 1, 4, False),
            make_report(9, 2, 1, False),
            make_report(10, 1, 20, None),
        ],
    ]
    new_df = table(
        spark, [{"tx_id": n, "tx_date": day(0)} for n in (1, 2, 3)], NEW_TRANSACTIONS
    )
    store = LabelledStore(spark, str(tmp_path))
    store.add_transactions("new", new_df)
    store.transactions.compact()
    for load_no in (0, 1, 0):
        store.merge_reports(str(load_no), table(spark, loads[load_no], LABEL_REPORTS))
    store.add_transactions("sent again", new_df)

    merged_df = store.transactions.read().select(
        "tx_id", "is_fraud", "report_id", "delay_days"
    )
    assert sorted(merged_df.collect()) == [
        (1, True, 5, 7),
        (2, False, 9, -1),
        (3, None, None, None),
    ]
    quarantine_df = store.quarantine.read().select("report_id", "reason")
    assert sorted(quarantine_df.collect()) == [
        (7, "unknown_transaction"),
        (10, "undecided"),
    ]
