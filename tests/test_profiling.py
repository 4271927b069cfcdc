import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import distributions, profiling
from riskloom.plans.exploration import profile_transactions
from tests.support import (
    assert_approx_quantile,
    assert_same_rows,
    collect_by_key,
    collect_column,
    day,
    generate_dirty_records,
    transactions,
)


def make_amounts_df(spark, amounts):
    return transactions(
        spark, [{"amount": amount, "is_fraud": False} for amount in amounts]
    )


def test_profiling_empty_table_writes_all_reports(spark, tmp_path):
    overview_df = profile_transactions(transactions(spark, []), str(tmp_path))
    assert [(row.n_rows, row.n_filled) for row in overview_df.collect()] == [
        (0, 0)
    ] * 17
    row_counts = {path.name: len(pd.read_parquet(path)) for path in tmp_path.iterdir()}
    assert len(row_counts) == 12
    nonzero_counts = {name: count for name, count in row_counts.items() if count}
    assert nonzero_counts == {
        "overview": 17,
        "numeric_summary": 6,
        "correlation_matrix": 64,
    }


def test_reports_from_shared_aggregates_match_standalone_reports(spark, tmp_path):
    df = transactions(spark, generate_dirty_records(300))
    profile_transactions(df, str(tmp_path))
    standalone_reports = {
        "hourly_volume": profiling.volume_by(df, "tx_hour"),
        "daily_volume": profiling.volume_by(df, "tx_date"),
        "category_by_label": profiling.category_by_label(df),
        "class_balance": profiling.class_balance(df),
        "histogram": distributions.histogram(df),
        "box_stats": distributions.box_stats(df),
        "density_estimate": distributions.density_estimate(df),
    }
    for name, expected_df in standalone_reports.items():
        written_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert written_df.dtypes == expected_df.dtypes
        assert_same_rows(written_df.collect(), expected_df.collect())


def test_count_reports_match_hand_computed_values(spark):
    rows = [
        (1, 0, 9, "fuel", True),
        (2, 0, 9, "fuel", False),
        (1, 24, 9, "Fuel", False),
        (2, 24, None, None, True),
        (None, 3, 23, None, False),
        (3, 20, 23, "fuel", None),
    ]
    columns = ("card_id", "tx_date", "tx_hour", "merchant", "is_fraud")
    records = [
        dict(zip(columns, (card_id, day(n), *rest), strict=True))
        for card_id, n, *rest in rows
    ]
    df = transactions(spark, records).select("tx_id", *columns)

    missing_df = profiling.missing_report(profiling.column_overview(df))
    assert [
        (row[0], row[1], round(row[2]), row[3]) for row in missing_df.collect()
    ] == [
        ("merchant", 2, 33, 1),
        ("card_id", 1, 17, 2),
        ("is_fraud", 1, 17, 3),
        ("tx_hour", 1, 17, 4),
    ]
    assert sorted(profiling.class_balance(df).collect()) == [
        ("all", False, 3, 0.6),
        ("all", True, 2, 0.4),
        ("test", True, 1, 1),
        ("train", False, 1, 0.5),
        ("train", True, 1, 0.5),
    ]
    merchant_counts_df = profiling.category_by_label(df, ["merchant"]).drop(
        "column_name"
    )
    expected = [("Fuel", False, 1), ("fuel", False, 1), ("fuel", True, 1)]
    assert sorted(merchant_counts_df.collect()) == expected
    hourly, daily = (
        sorted(profiling.volume_by(df, c).collect()) for c in ("tx_hour", "tx_date")
    )
    assert hourly == [(9, False, 2), (9, True, 1), (23, False, 1)]
    day_labels = [(0, False), (0, True), (3, False), (24, False), (24, True)]
    assert daily == [(day(n), label, 1) for n, label in day_labels]
    assert [row[1:] for row in sorted(profiling.period_timeline(df).collect())] == [
        ("train", 0, 2, 1, 1),
        ("train", 3, 0, 0, 0),
        ("delay", 20, 1, 0, 0),
        ("test", 24, 2, 1, 1),
    ]
    preview_rows = [row[:3] for row in profiling.preview(df, 2).collect()]
    assert sorted(preview_rows) == [
        ("head", 1, 0),
        ("head", 2, 1),
        ("tail", 1, 2),
        ("tail", 2, 3),
    ]


def test_single_value_has_quartiles_and_null_stddev(spark):
    summary = collect_by_key(
        distributions.numeric_summary(make_amounts_df(spark, [3, None])), "column_name"
    )
    assert list(summary["amount"].values()) == ["amount", 1, 3, None, 3, 3, 3, 3, 3]
    assert list(summary["discount"].values()) == ["discount", 0, *[None] * 7]


def test_histogram_includes_max_value_in_last_bin(spark):
    histogram_df = distributions.histogram(
        make_amounts_df(spark, [0, 2.5, 9.99, 10, None]), bins=4
    )
    assert collect_column(histogram_df, "n_values", order="bin_no") == [1, 1, 0, 2]


def test_constant_column_has_histogram_but_no_density_estimate(spark):
    df = make_amounts_df(spark, [7, 7])
    non_empty_bins = distributions.histogram(df).where("n_values > 0").collect()
    assert [(row.bin_no, row.bin_low, row.density) for row in non_empty_bins] == [
        (50, 7, 100)
    ]
    assert distributions.density_estimate(df).isEmpty()


def test_density_estimate_integrates_to_one(spark):
    density_df = distributions.density_estimate(
        transactions(spark, generate_dirty_records(200))
    )
    x, y = (
        collect_column(density_df, name, order="point_no")
        for name in ("grid_amount", "density")
    )
    assert np.trapezoid(y, x) == pytest.approx(1, abs=0.002)


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    stats = distributions.box_stats(make_amounts_df(spark, [0, 0, 0, 100])).first()
    assert (stats.q25, stats.q75) == (stats.whisker_low, stats.whisker_high) == (0, 25)
    assert stats.n_outliers == 1


def test_correlations_match_pandas_with_nulls_constants_and_large_offset(spark):
    records = [
        {
            **record,
            "interest_rate": 0.1,
            "credit_line": (record["credit_line"] or 0) + 10**12,
        }
        for record in generate_dirty_records(300)
    ]
    expected_matrix = (
        pd.DataFrame(records)[list(distributions.CORRELATION_COLUMNS)]
        .astype(float)
        .corr()
    )
    matrix_df = distributions.correlation_matrix(
        transactions(spark, records).repartition(7)
    )
    for (a, b), row in collect_by_key(matrix_df, "column_a", "column_b").items():
        expected = (
            None
            if "interest_rate" in (a, b)
            else pytest.approx(expected_matrix[a][b], abs=1e-6)
        )
        assert row["correlation"] == expected
        assert row["n_pairs"] == sum(
            None not in (record[a], record[b]) for record in records
        )


def test_correlation_is_unaffected_by_outlier_in_incomplete_pair(spark):
    records = [{"amount": float(n), "cashback": n / 64} for n in range(99)] + [
        {"amount": 1e18}
    ]
    matrix_df = distributions.correlation_matrix(
        transactions(spark, records), ["amount", "cashback"]
    )
    assert [row.correlation for row in matrix_df.collect()] == pytest.approx(
        [1, 1, 1, 1]
    )


def test_day_without_fraud_has_zero_fraud_cards(spark):
    rows = [(0, 1, False), (0, 2, None), (-1, None, True), (-1, 3, True), (-1, 3, True)]
    records = [
        {"tx_date": day(n), "card_id": card_id, "is_fraud": label}
        for n, card_id, label in rows
    ]
    stats_df = profiling.daily_stats(transactions(spark, records))
    assert sorted(stats_df.collect()) == [(day(-1), 2, 3, 1, -1), (day(0), 2, 0, 0, 0)]


def test_approximate_quartiles_are_within_rank_tolerance(spark):
    df = spark.range(200_000).select(
        F.pow(F.col("id") % 50_021, 3).alias("amount"),
        F.lit(None).cast("int").alias("tx_hour"),
    )
    summary = collect_by_key(
        distributions.approximate_quartiles(df, df.columns), "column_name"
    )
    values = (np.arange(200_000) % 50_021) ** 3
    for name, probability in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        assert_approx_quantile(summary["amount"][name], values, probability)
    assert list(summary["tx_hour"].values()) == ["tx_hour", 0, *[None] * 5]


def test_approximate_card_counts_are_accurate_and_ignore_duplicates_and_order(spark):
    df = spark.range(90_000, numPartitions=1).select(
        (F.col("id") % 40_000).alias("card_id"),
        F.date_add(F.lit(day(0)), (F.col("id") / 30_000).cast("int")).alias("tx_date"),
        ((F.col("id") >= 30_000) & (F.col("id") % 4 == 0)).alias("is_fraud"),
    )
    estimates, estimates_with_duplicates = (
        sorted(profiling.approximate_daily_cards(source_df).drop("n_tx").collect())
        for source_df in (df, df.union(df).repartition(5))
    )
    assert estimates == estimates_with_duplicates
    exact_counts = [(30_000, 0, 0), (30_000, 7_500, 7_500), (30_000, 7_500, 10_000)]
    for row, counts in zip(estimates, exact_counts, strict=True):
        assert row[1:] == pytest.approx(counts, rel=0.03)
