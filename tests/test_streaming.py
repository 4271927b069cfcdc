"""Tests for recovery from micro-batch failures and handling of out-of-order data."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.operators.arrival_windows import add_arrival_windows, daily_spend
from riskloom.operators.profiling import daily_stats
from riskloom.operators.row_features import filter_with_card_and_date
from riskloom.plans.scoring import score_files
from riskloom.schemas import LABEL_REPORTS, NEW_TRANSACTIONS, SCORING_FILE
from riskloom.sources.submitted_files import read_lines
from riskloom.streaming.cards import RollingSpend
from riskloom.streaming.files import FileScoring, read_lines_stream
from riskloom.streaming.labels import LabelJoin
from riskloom.streaming.monitoring import DailyStats, DeviceRisk, TopCards
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    day,
    generate_dirty_records,
    scores,
    fail_before_write,
    table,
    transactions,
    write_csv,
)


@pytest.fixture(scope="module")
def rows(spark):
    return transactions(spark, generate_dirty_records(200, days=range(12)))


def test_rolling_spend_recovers_without_double_counting(spark, rows, tmp_path):
    loads = [rows.filter("tx_id < 600"), rows.filter("tx_id >= 600")]
    with fail_before_write("daily_spend"), pytest.raises(StreamingQueryException):
        RollingSpend(spark, str(tmp_path)).backfill(loads)
    for _ in range(2):
        result_df = RollingSpend(spark, str(tmp_path)).backfill(loads)

    expected_df = add_arrival_windows(
        filter_with_card_and_date(rows), daily_spend(rows.limit(0))
    )
    assert_same_rows(
        result_df.collect(), expected_df.select(*result_df.columns).collect()
    )


def test_daily_stats_recover_from_written_but_uncommitted_batch(spark, rows, tmp_path):
    class FailAfterWriteStats(DailyStats):
        def process(self, batch_df, load_id):
            super().process(batch_df, load_id)
            raise SimulatedJobFailure

    loads = [rows.filter("tx_id % 2 = 0"), rows.filter("tx_id % 2 != 0")]
    with pytest.raises(StreamingQueryException):
        FailAfterWriteStats(spark, str(tmp_path)).backfill(loads)
    result_df = DailyStats(spark, str(tmp_path)).backfill(loads)
    assert_same_rows(
        result_df.collect(), daily_stats(rows).drop("day_offset").collect()
    )


def test_batches_read_prior_state_from_partitioned_tables(spark, rows, tmp_path):
    spend = RollingSpend(spark, f"{tmp_path}/spend")
    stats = DailyStats(spark, f"{tmp_path}/stats")
    for condition in ("tx_id < 400", "tx_id BETWEEN 400 AND 1300", "tx_id > 1300"):
        for job, state_table in ((spend, spend.past), (stats, stats.counted)):
            state_table.compact()
            job.process(job.prepare(rows.filter(condition)), condition)

    expected_df = add_arrival_windows(
        filter_with_card_and_date(rows), daily_spend(rows.limit(0))
    )
    assert_same_rows(
        spend.result().collect(), expected_df.select(*spend.columns.names).collect()
    )
    assert_same_rows(
        stats.result().collect(), daily_stats(rows).drop("day_offset").collect()
    )


def test_late_label_updates_device_risk_for_later_days(spark, tmp_path):
    def make_load(*entries):
        defaults = {"card_id": 1, "device": "d"}
        records = [
            {**defaults, "tx_date": day(n), "is_fraud": label} for n, label in entries
        ]
        return transactions(spark, records)

    loads = [
        make_load((6, None), (7, False), (34, None), (35, None)),
        make_load((0, True)),
    ]
    result_df = DeviceRisk(spark, str(tmp_path)).backfill(loads).orderBy("tx_date")
    windows = result_df.select("device_count_28d", "device_risk_28d").collect()
    assert windows == [(0, 0), (0, 0), (1, 1), (2, 0.5), (1, 0)]


def test_evicted_card_reenters_top_k_with_higher_score(spark, tmp_path):
    def make_load(*entries):
        return scores(
            spark, [{"card_id": card, "score": score} for card, score in entries]
        )

    job = TopCards(spark, str(tmp_path), k=2)
    initial_df = job.backfill(
        [make_load((1, 0.3), (2, 0.4)), make_load((3, 0.5), (4, float("nan")))]
    )
    assert [row[3:] for row in sorted(initial_df.collect())] == [
        (1, 3, 0.5),
        (2, 2, 0.4),
    ]
    updated_df = job.backfill([make_load((1, 0.5), (3, 0.1))], name="later")
    assert [row[3:] for row in sorted(updated_df.collect())] == [
        (1, 1, 0.5),
        (2, 3, 0.5),
    ]


def test_label_join_matches_reports_once_regardless_of_arrival_order(spark, tmp_path):
    def make_transactions(*ids):
        return table(
            spark, [{"tx_id": n, "tx_date": day(0)} for n in ids], NEW_TRANSACTIONS
        )

    def make_reports(*entries):
        records = [
            {
                "report_id": n,
                "tx_id": tx_id,
                "reported_at": datetime.datetime(2020, 1, day_of_month, 23),
            }
            for n, tx_id, day_of_month in entries
        ]
        return table(
            spark, [{**record, "is_fraud": True} for record in records], LABEL_REPORTS
        )

    job = LabelJoin(spark, str(tmp_path))
    with fail_before_write("seen_transactions"), pytest.raises(StreamingQueryException):
        job.backfill(
            [make_transactions(1)],
            [make_reports((10, 1, 2), (10, 1, 2), (11, 2, 9), (12, 2, 10))],
        )
    job.reports.compact()
    later_reports = [make_reports(), make_reports((11, 2, 9), (13, 1, 9), (14, 1, 1))]
    result_df = job.backfill(
        [make_transactions(2), make_transactions()], later_reports, name="later"
    )
    matched_df = result_df.select("report_id", "tx_id", "delay_days")
    assert sorted(matched_df.collect()) == [(10, 1, 0), (11, 2, 7), (13, 1, 7)]


def test_streamed_files_are_scored_once_and_match_batch_scoring(
    spark, deployed, tmp_path
):
    input_dir = tmp_path / "inbox"
    job = FileScoring(spark, f"{tmp_path}/stream", deployed)
    write_csv(
        input_dir / "first.csv", generate_dirty_records(40), SCORING_FILE.names, ";"
    )
    with fail_before_write("scores"), pytest.raises(StreamingQueryException):
        job.start(read_lines_stream(spark, str(input_dir))).awaitTermination()
    write_csv(
        input_dir / "second.csv",
        generate_dirty_records(40, seed=1),
        SCORING_FILE.names[::-1],
        ";",
    )
    job.start(read_lines_stream(spark, str(input_dir))).awaitTermination()

    expected_df = score_files(
        read_lines(spark, str(input_dir)), deployed, f"{tmp_path}/batch"
    )
    assert_same_rows(job.result().collect(), expected_df.collect())
    assert job.result().count() + job.quarantine.read().count() == 80


def test_nested_files_are_scored_and_hidden_files_quarantined_once(
    spark, deployed, tmp_path
):
    input_dir = tmp_path / "inbox"
    record = {"card_id": 1, "tx_date": day(0)}
    for name in ("_b.csv", "sub/c.csv"):
        records = [dict.fromkeys(SCORING_FILE.names) | record]
        write_csv(input_dir / name, records, SCORING_FILE.names, ";")
    job = FileScoring(spark, f"{tmp_path}/stream", deployed)
    for _ in range(2):
        assert [row.file_name for row in job.watch(str(input_dir)).collect()] == [
            "sub/c.csv"
        ]
    assert job.quarantine.read().collect() == [("_b.csv", 0, None, "hidden_file")]
