"""Check that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import pytest

from riskloom.queries import (
    encoding,
    evaluation,
    exploration,
    features,
    files,
    sampling,
    scoring,
    streams,
    upkeep,
)
from riskloom.sources.loads import mixed_loads
from riskloom.sources.tables import read_table
from riskloom.streaming.labels import LabelJoin
from riskloom.streaming.monitoring import DailyStats, DeviceRisk, TopCards
from tests.support import assert_matches_sql

SQL_EQUIVALENCE_CASES = [
    (files.validate_scoring_files, files.LINE_OUTCOMES_SQL),
    (files.ingest_training_files, files.INGESTED_TRANSACTIONS_SQL),
    (exploration.profile_transactions, exploration.COLUMN_OVERVIEW_SQL),
    (exploration.missing_report, exploration.MISSING_REPORT_SQL),
    (exploration.class_balance, exploration.CLASS_BALANCE_SQL),
    (exploration.numeric_summary, exploration.NUMERIC_SUMMARY_SQL),
    (exploration.histogram, exploration.HISTOGRAM_SQL),
    (exploration.density_estimate, exploration.DENSITY_ESTIMATE_SQL),
    (exploration.box_stats, exploration.BOX_STATS_SQL),
    (exploration.correlation_matrix, exploration.CORRELATION_MATRIX_SQL),
    (exploration.category_by_label, exploration.CATEGORY_BY_LABEL_SQL),
    (exploration.hourly_volume, exploration.HOURLY_VOLUME_SQL),
    (exploration.daily_volume, exploration.DAILY_VOLUME_SQL),
    (exploration.daily_stats, exploration.DAILY_STATS_SQL),
    (exploration.period_timeline, exploration.PERIOD_TIMELINE_SQL),
    (exploration.preview, exploration.PREVIEW_SQL),
    (features.transaction_flags, features.TRANSACTION_FLAGS_SQL),
    (features.days_since_previous, features.DAYS_SINCE_PREVIOUS_SQL),
    (features.rolling_spend, features.ROLLING_SPEND_SQL),
    (features.delayed_risk, features.DELAYED_RISK_SQL),
    (features.ordinal_encode, features.ORDINAL_ENCODE_SQL),
    (features.feature_table, features.FEATURE_TABLE_SQL),
    (features.feature_table_incremental, features.WINDOW_FEATURES_SQL),
    (encoding.target_encode_smoothed, encoding.TARGET_ENCODE_SMOOTHED_SQL),
    (encoding.target_encode_apply, encoding.TARGET_ENCODE_APPLY_SQL),
    (sampling.temporal_split, sampling.TEMPORAL_SPLIT_SQL),
    (sampling.known_fraud_cards, sampling.KNOWN_FRAUD_CARDS_SQL),
    (sampling.exclude_known_cards, sampling.EXCLUDE_KNOWN_CARDS_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.average_precision, evaluation.AVERAGE_PRECISION_SQL),
    (evaluation.daily_top_cards, evaluation.DAILY_TOP_CARDS_SQL),
    (evaluation.card_precision_daily, evaluation.CARD_PRECISION_DAILY_SQL),
    (evaluation.card_precision_at_k, evaluation.CARD_PRECISION_AT_K_SQL),
    (evaluation.card_precision_by_capacity, evaluation.CARD_PRECISION_BY_CAPACITY_SQL),
    (evaluation.model_leaderboard, evaluation.MODEL_LEADERBOARD_SQL),
    (evaluation.performance_report, evaluation.PERFORMANCE_REPORT_SQL),
    (evaluation.quantile_buckets, evaluation.QUANTILE_BUCKETS_SQL),
    (evaluation.ks_table, evaluation.KS_TABLE_SQL),
    (evaluation.ks_statistic, evaluation.KS_STATISTIC_SQL),
    (evaluation.gain_lift_table, evaluation.GAIN_LIFT_TABLE_SQL),
    (evaluation.fit_band_cuts, evaluation.BAND_CUTS_SQL),
    (scoring.attach_device_risk, scoring.STORED_DEVICE_RISK_SQL),
    (scoring.scoring_features, scoring.SCORING_FEATURES_SQL),
    (scoring.score_batch, scoring.SCORE_BATCH_SQL),
    (scoring.score_with_history, scoring.SCORE_WITH_HISTORY_SQL),
    (scoring.score_with_live_risk, scoring.SCORE_WITH_LIVE_RISK_SQL),
    (scoring.score_files, scoring.SCORE_FILES_SQL),
    (scoring.linear_shap, scoring.LINEAR_SHAP_SQL),
    (scoring.shap_summary, scoring.SHAP_SUMMARY_SQL),
    (scoring.review_queue, scoring.REVIEW_QUEUE_SQL),
    (scoring.band_outcomes, scoring.BAND_OUTCOMES_SQL),
    (upkeep.publish_device_snapshot, upkeep.DEVICE_SNAPSHOT_SQL),
    (upkeep.publish_encoding_rows, upkeep.ENCODING_ROWS_SQL),
    (upkeep.refresh_device_lookup, upkeep.REFRESHED_DEVICE_LOOKUP_SQL),
    (upkeep.update_encoder_statistics, upkeep.ENCODER_STATISTICS_SQL),
    (upkeep.merge_late_labels, upkeep.LATEST_VERDICTS_SQL),
    (streams.stream_score_files, scoring.SCORE_FILES_SQL),
    (streams.stream_rolling_spend, streams.SPEND_ON_ARRIVAL_SQL),
    (streams.stream_score_transactions, streams.SCORES_ON_ARRIVAL_SQL),
    (streams.stream_device_risk, streams.DEVICE_RISK_BY_DAY_SQL),
    (streams.stream_daily_stats, streams.DAILY_COUNTS_SQL),
    (streams.stream_top_cards, streams.SUSPICIOUS_CARDS_SQL),
    (streams.stream_label_join, streams.TIMELY_VERDICTS_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    SQL_EQUIVALENCE_CASES,
    ids=[query.__name__ for query, _ in SQL_EQUIVALENCE_CASES],
)
def test_query_matches_sql_on_sample_tables(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    ("job", "tables", "sql"),
    [
        (DeviceRisk, ["card_transactions"], streams.DEVICE_RISK_BY_DAY_SQL),
        (DailyStats, ["card_transactions"], streams.DAILY_COUNTS_SQL),
        (TopCards, ["backtest_scores"], streams.SUSPICIOUS_CARDS_SQL),
        (LabelJoin, ["new_transactions", "label_reports"], streams.TIMELY_VERDICTS_SQL),
    ],
    ids=["device risk", "daily stats", "top cards", "label join"],
)
def test_streaming_job_matches_sql_with_out_of_order_batches(
    spark, data_dir, tmp_path, job, tables, sql
):
    source_dfs = [read_table(spark, data_dir, name) for name in tables]
    batches_per_source = [mixed_loads(df, df.columns[0]) for df in source_dfs]
    assert_matches_sql(
        job(spark, str(tmp_path)).backfill(*batches_per_source), sql, data_dir
    )
