"""Evaluation queries over stored backtest scores, grouped by model and split."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import card_precision, deciles, ranking_metrics
from riskloom.operators.leaderboard import leaderboard
from riskloom.plans import evaluation
from riskloom.runtime import new_scratch_folder
from riskloom.schemas import SCORE_GROUPS
from riskloom.sources.tables import read_table

COMPARED_CAPACITIES = (20, 50, 100, 200)

_SCORED = "(SELECT * FROM backtest_scores WHERE NOT isnan(score))"
_GROUP = "model_name, split_name"


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive rates at each distinct score threshold."""
    return ranking_metrics.roc_curve(read_table(spark, data_dir, "backtest_scores"))


ROC_CURVE_SQL = f"""
SELECT DISTINCT {_GROUP}, score AS threshold,
    count(*) FILTER (is_fraud) OVER at_least AS true_positives,
    count(*) FILTER (NOT is_fraud) OVER at_least AS false_positives,
    true_positives / nullif(count(*) FILTER (is_fraud) OVER everyone, 0) AS tpr,
    false_positives / nullif(count(*) FILTER (NOT is_fraud) OVER everyone, 0) AS fpr
FROM {_SCORED}
WINDOW everyone AS (PARTITION BY {_GROUP}), at_least AS (PARTITION BY {_GROUP} ORDER BY score DESC)
"""


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC curve downsampled to at most 1,000 points for plotting, with its AUC."""
    return ranking_metrics.short_roc_curve(
        read_table(spark, data_dir, "backtest_scores")
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    metrics = ranking_metrics.ranking_metrics(
        read_table(spark, data_dir, "backtest_scores")
    )
    return metrics.select(*SCORE_GROUPS, "n_frauds", "n_genuine", "roc_auc")


ROC_AUC_SQL = f"""
SELECT {_GROUP}, count(*) FILTER (is_fraud) AS n_frauds,
    count(*) FILTER (NOT is_fraud) AS n_genuine,
    (sum(mid_rank) FILTER (is_fraud) - n_frauds * (n_frauds + 1) / 2)
        / nullif(n_frauds * n_genuine, 0) AS roc_auc
FROM (SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank FROM {_SCORED}
      WINDOW up AS (PARTITION BY {_GROUP} ORDER BY score))
GROUP BY {_GROUP}
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision and its random-classifier baseline."""
    metrics = ranking_metrics.ranking_metrics(
        read_table(spark, data_dir, "backtest_scores")
    )
    return metrics.select(*SCORE_GROUPS, "average_precision", "chance_level")


AVERAGE_PRECISION_SQL = f"""
SELECT {_GROUP}, avg(fraud_share) FILTER (is_fraud) AS average_precision,
    avg(is_fraud::INT) AS chance_level
FROM (SELECT *, avg(is_fraud::INT) OVER (PARTITION BY {_GROUP} ORDER BY score DESC) AS fraud_share
      FROM {_SCORED})
GROUP BY {_GROUP}
"""


def daily_top_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring cards per day."""
    return card_precision.daily_top_cards(
        read_table(spark, data_dir, "backtest_scores")
    )


_RANKED_CARDS = f"""(
SELECT {_GROUP}, tx_date,
    row_number() OVER (PARTITION BY {_GROUP}, tx_date ORDER BY max(score) DESC, card_id)::INT
        AS card_rank,
    card_id, max(score) AS max_score, bool_or(is_fraud) AS any_fraud
FROM {_SCORED} GROUP BY {_GROUP}, tx_date, card_id)"""

DAILY_TOP_CARDS_SQL = f"SELECT * FROM {_RANKED_CARDS} WHERE card_rank <= 100"


def card_precision_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card precision@100 for each day independently."""
    return card_precision.card_precision_daily(
        read_table(spark, data_dir, "backtest_scores")
    )


CARD_PRECISION_DAILY_SQL = f"""
SELECT {_GROUP}, tx_date, count(*) AS n_cards, count(*) FILTER (any_fraud) AS n_fraud_cards,
    count(*) FILTER (any_fraud AND card_rank <= 100) AS n_hits, n_hits / 100 AS card_precision
FROM {_RANKED_CARDS} GROUP BY {_GROUP}, tx_date
"""


def _daily_catches_sql(k: int) -> str:
    """Build recursive SQL for each group's daily detections, excluding cards already detected."""
    return f"""
    WITH RECURSIVE days AS (
        SELECT {_GROUP}, tx_date, row_number() OVER (PARTITION BY {_GROUP} ORDER BY tx_date) AS n,
            list({{'id': card_id, 'fraud': any_fraud}} ORDER BY card_rank) AS cards
        FROM {_RANKED_CARDS} GROUP BY {_GROUP}, tx_date),
    walk AS (
        SELECT DISTINCT {_GROUP}, NULL::DATE AS tx_date, 0::BIGINT AS n, []::BIGINT[] AS caught,
            0::BIGINT AS n_fraud_cards, 0::BIGINT AS n_caught
        FROM days
        UNION ALL
        SELECT {_GROUP}, tx_date, n, list_concat(caught, hits),
            len([c FOR c IN remaining IF c.fraud]), len(hits)
        FROM (SELECT *, [c.id FOR c IN remaining[:{k}] IF c.fraud] AS hits
              FROM (SELECT d.*, w.caught,
                        [c FOR c IN d.cards IF NOT list_contains(w.caught, c.id)] AS remaining
                    FROM walk w JOIN days d USING ({_GROUP}) WHERE d.n = w.n + 1)))
    SELECT {_GROUP}, {k} AS k, tx_date, n_fraud_cards, n_caught FROM walk WHERE n > 0"""


def card_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily card precision@100, excluding fraud cards detected on earlier days."""
    return card_precision.card_precision_at_k(
        read_table(spark, data_dir, "backtest_scores")
    )


CARD_PRECISION_AT_K_SQL = f"""
SELECT * EXCLUDE (k), n_caught / k AS card_precision,
    avg(n_caught / k) OVER (PARTITION BY {_GROUP}) AS mean_precision
FROM ({_daily_catches_sql(100)})
"""


def card_precision_by_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare card detections and precision at daily review capacities of 20, 50, 100 and 200."""
    scores = read_table(spark, data_dir, "backtest_scores")
    return card_precision.card_precision_by_capacity(scores, COMPARED_CAPACITIES)


CARD_PRECISION_BY_CAPACITY_SQL = f"""
SELECT {_GROUP}, k, count(*) AS n_days, sum(c.n_caught)::BIGINT AS n_caught,
    any_value(defrauded) AS n_fraud_cards, avg(c.n_caught / k) AS mean_precision
FROM ({" UNION ALL ".join(f"({_daily_catches_sql(k)})" for k in COMPARED_CAPACITIES)}) c
JOIN (SELECT {_GROUP}, count(DISTINCT card_id) FILTER (is_fraud) AS defrauded
      FROM {_SCORED} GROUP BY ALL) USING ({_GROUP})
GROUP BY {_GROUP}, k
"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a leaderboard of ROC AUC, average precision and card precision@100."""
    scores = read_table(spark, data_dir, "backtest_scores")
    return evaluation.publish_leaderboard(scores, new_scratch_folder(spark))


MODEL_LEADERBOARD_SQL = f"""
SELECT {_GROUP}, round_even(roc_auc, 3) AS roc_auc,
    round_even(average_precision, 3) AS average_precision,
    round_even(mean_precision, 3) AS card_precision_100
FROM ({ROC_AUC_SQL}) JOIN ({AVERAGE_PRECISION_SQL}) USING ({_GROUP})
JOIN (SELECT {_GROUP}, avg(n_caught) / 100 AS mean_precision
      FROM ({_daily_catches_sql(100)}) GROUP BY ALL) USING ({_GROUP})
"""


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded leaderboard with card precision at each of `COMPARED_CAPACITIES`."""
    scores = read_table(spark, data_dir, "backtest_scores")
    return leaderboard(scores, COMPARED_CAPACITIES, decimals=None)


_PRECISION_COLUMNS = ", ".join(
    f"max(mean_precision) FILTER (k = {k}) AS card_precision_{k}"
    for k in COMPARED_CAPACITIES
)

PERFORMANCE_REPORT_SQL = f"""
SELECT {_GROUP}, n_frauds + n_genuine AS n_rows, n_frauds, roc_auc, average_precision,
    {_PRECISION_COLUMNS}
FROM ({ROC_AUC_SQL}) JOIN ({AVERAGE_PRECISION_SQL}) USING ({_GROUP})
JOIN ({CARD_PRECISION_BY_CAPACITY_SQL}) USING ({_GROUP}) GROUP BY ALL
"""


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored row a decile within its model and split, where 1 is the highest risk."""
    with_decile = deciles.add_decile(read_table(spark, data_dir, "backtest_scores"))
    return with_decile.select("tx_id", *SCORE_GROUPS, "score", "decile")


_WITH_DECILE = f"""(
SELECT *, (10 - len([j FOR j IN range(1, 10) IF j * (n - 1) // 10 < n_below]))::INT AS decile
FROM (SELECT *, rank() OVER (PARTITION BY {_GROUP} ORDER BY score) - 1 AS n_below,
          count(*) OVER (PARTITION BY {_GROUP}) AS n
      FROM {_SCORED}))"""

QUANTILE_BUCKETS_SQL = f"SELECT tx_id, {_GROUP}, score, decile FROM {_WITH_DECILE}"


def ks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score range, class counts, cumulative shares and KS value per decile."""
    return deciles.ks_table(
        deciles.decile_counts(read_table(spark, data_dir, "backtest_scores"))
    )


KS_TABLE_SQL = f"""
SELECT *, n_frauds / nullif(sum(n_frauds) OVER everyone, 0) AS fraud_share,
    n_genuine / nullif(sum(n_genuine) OVER everyone, 0) AS genuine_share,
    sum(n_frauds) OVER so_far / nullif(sum(n_frauds) OVER everyone, 0) AS cum_fraud_share,
    sum(n_genuine) OVER so_far / nullif(sum(n_genuine) OVER everyone, 0) AS cum_genuine_share,
    round_even((cum_fraud_share - cum_genuine_share)::DECIMAL(18, 14), 3)::DOUBLE * 100 AS ks
FROM (SELECT {_GROUP}, decile, min(score) AS min_score, max(score) AS max_score,
          count(*) FILTER (is_fraud) AS n_frauds, count(*) FILTER (NOT is_fraud) AS n_genuine
      FROM {_WITH_DECILE} GROUP BY ALL)
WINDOW everyone AS (PARTITION BY {_GROUP}), so_far AS (PARTITION BY {_GROUP} ORDER BY decile)
"""


def ks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KS table with share columns formatted as percentage strings for display."""
    return deciles.format_share_columns(ks_table(spark, data_dir))


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum KS value and the decile where it occurs."""
    scores = read_table(spark, data_dir, "backtest_scores")
    return deciles.ks_statistic(deciles.decile_counts(scores))


KS_STATISTIC_SQL = f"""
SELECT {_GROUP}, ks, if(ks IS NULL, NULL, t.decile) AS decile FROM ({KS_TABLE_SQL}) t
QUALIFY row_number() OVER (PARTITION BY {_GROUP} ORDER BY ks DESC, t.decile) = 1
"""


def gain_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gain and lift over random selection for each decile."""
    scores = read_table(spark, data_dir, "backtest_scores")
    return deciles.gain_lift_table(deciles.decile_counts(scores))


GAIN_LIFT_TABLE_SQL = f"""
SELECT {_GROUP}, decile,
    round_even(cum_fraud_share::DECIMAL(18, 14), 4)::DOUBLE * 100 AS gain_percent,
    10 * decile AS base_percent,
    100 * sum(n_frauds + n_genuine) OVER (PARTITION BY {_GROUP} ORDER BY decile)
        / sum(n_frauds + n_genuine) OVER (PARTITION BY {_GROUP}) AS rows_percent,
    gain_percent / base_percent AS lift
FROM ({KS_TABLE_SQL})
"""


def fit_band_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the nine thresholds that define ten equal-frequency risk bands."""
    scores = read_table(spark, data_dir, "backtest_scores")
    return evaluation.publish_band_cuts(scores, new_scratch_folder(spark))


BAND_CUTS_SQL = f"""
SELECT {_GROUP}, unnest(range(1, 10))::INT AS band,
    unnest(quantile_cont(score, [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1])) AS cut
FROM {_SCORED} GROUP BY {_GROUP}
"""


def band_cuts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the nine risk band thresholds in a single pass."""
    return deciles.approximate_band_cuts(read_table(spark, data_dir, "backtest_scores"))
