"""Scoring and explaining new transactions with the deployed linear model."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.scores import DEPLOYED_BAND_CUTS
from riskloom.operators import deciles
from riskloom.operators.delayed_risk import add_stored_risk
from riskloom.operators.verdicts import get_latest_verdicts
from riskloom.plans import scoring
from riskloom.plans.scoring import Lookups, Scorer
from riskloom.queries.encoding import target_encodings_sql
from riskloom.queries.features import (
    DATED_HISTORY_SQL,
    IN_DATE_ORDER_SQL,
    card_windows_sql,
    device_days_sql,
    row_features_sql,
)
from riskloom.queries.files import SCORING_LINES_SQL
from riskloom.queries.upkeep import LATEST_VERDICTS_SQL
from riskloom.runtime import new_scratch_folder
from riskloom.schemas import CATEGORIES, DEVICE_WINDOWS, MODEL_INPUTS
from riskloom.sources.tables import read_table

DATED_BATCH_SQL = (
    "SELECT * FROM new_transactions WHERE card_id IS NOT NULL AND tx_date IS NOT NULL"
)


def model_inputs_sql(
    query: str,
    windows_query: str,
    passthrough_cols: str = "tx_id, card_id, tx_date",
    devices: str = "device_lookup USING (device)",
) -> str:
    """Build SQL for the model inputs of `query`, which `windows_query` can reference as `batch`."""
    input_exprs = ", ".join(f"coalesce({name}, 0) AS {name}" for name in MODEL_INPUTS)
    encodings_query = target_encodings_sql(
        "FROM windowed", "FROM encoding_rows", CATEGORIES
    )
    return f"""
    WITH batch AS ({query}),
    windowed AS (FROM ({row_features_sql("FROM batch")}) JOIN ({windows_query}) USING (tx_id))
    SELECT {passthrough_cols}, {input_exprs}
    FROM windowed JOIN ({encodings_query}) USING (tx_id) LEFT JOIN {devices}"""


def scores_sql(inputs_query: str, passthrough_cols: str) -> str:
    """Build SQL that computes fraud probability and risk band from a query of model inputs."""
    terms = " + ".join(f"{name} * coalesce(w['{name}'], 0)" for name in MODEL_INPUTS)
    band_offset = " + ".join(
        f"({cutoff} > probability)::INT" for cutoff in DEPLOYED_BAND_CUTS
    )
    return f"""
    SELECT {passthrough_cols}, 1 / (1 + exp(-log_odds)) AS probability, 1 + {band_offset} AS band
    FROM (SELECT *, coalesce(w['intercept'], 0) + {terms} AS log_odds
          FROM (SELECT *, (SELECT map(list(feature), list(weight)) FROM model_weights) AS w
                FROM ({inputs_query})))"""


def attach_device_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored device window features to new transactions, flagging devices in the lookup."""
    transactions = read_table(spark, data_dir, "new_transactions").select(
        "tx_id", "device"
    )
    return add_stored_risk(transactions, read_table(spark, data_dir, "device_lookup"))


STORED_DEVICE_RISK_SQL = f"""
SELECT tx_id, t.device, {", ".join(f"coalesce({name}, 0) AS {name}" for name in DEVICE_WINDOWS)},
    d.device IS NOT NULL AS is_known_device
FROM new_transactions t LEFT JOIN device_lookup d ON d.device = t.device
"""


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 31 model inputs for new transactions from the batch and the two lookup tables."""
    transactions = read_table(spark, data_dir, "new_transactions")
    return Lookups.from_tables(spark, data_dir).batch_inputs(transactions)


SCORING_FEATURES_SQL = model_inputs_sql(DATED_BATCH_SQL, card_windows_sql("FROM batch"))


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud probability and risk band for each new transaction."""
    transactions = read_table(spark, data_dir, "new_transactions")
    scorer = Scorer.from_tables(spark, data_dir)
    return scoring.score_table(transactions, scorer, new_scratch_folder(spark))


SCORE_BATCH_SQL = scores_sql(SCORING_FEATURES_SQL, "tx_id, card_id, tx_date")


def score_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new transactions with card windows that include the stored history, as in training."""
    return scoring.score_table(
        read_table(spark, data_dir, "new_transactions"),
        Scorer.from_tables(spark, data_dir),
        new_scratch_folder(spark),
        history=read_table(spark, data_dir, "card_transactions"),
        keep=["tx_id", "card_id", "day_gap", "card_count_28d", "card_mean_28d"],
    )


_BATCH_AND_HISTORY = """
SELECT {'is_new': true, 'id': tx_id} AS tx_id, card_id, tx_date, amount FROM batch
UNION ALL
SELECT {'is_new': false, 'id': tx_id}, card_id, tx_date, amount FROM card_transactions
WHERE tx_date IS NOT NULL
"""
_WINDOWS_WITH_HISTORY = f"""
SELECT w.* REPLACE (w.tx_id.id AS tx_id)
FROM ({card_windows_sql(_BATCH_AND_HISTORY, f"r.tx_id.is_new AND {IN_DATE_ORDER_SQL}")}) w
"""

SCORE_WITH_HISTORY_SQL = scores_sql(
    model_inputs_sql(DATED_BATCH_SQL, _WINDOWS_WITH_HISTORY, "tx_id, card_id, day_gap"),
    "tx_id, card_id, day_gap, card_count_28d, card_mean_28d",
)


def score_with_live_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new transactions with card and device windows computed from history, not a snapshot."""
    return scoring.score_table(
        read_table(spark, data_dir, "new_transactions"),
        Scorer.from_tables(spark, data_dir),
        new_scratch_folder(spark),
        history=read_table(spark, data_dir, "card_transactions"),
        live_device_risk=True,
        keep=["tx_id", "card_id", "device_count_28d", "device_risk_28d"],
    )


_LIVE_DEVICE_DAYS = device_days_sql(
    f"({DATED_HISTORY_SQL}) UNION ALL BY NAME FROM batch"
)

SCORE_WITH_LIVE_RISK_SQL = scores_sql(
    model_inputs_sql(
        DATED_BATCH_SQL,
        _WINDOWS_WITH_HISTORY,
        devices=f"({_LIVE_DEVICE_DAYS}) USING (device, tx_date)",
    ),
    "tx_id, card_id, device_count_28d, device_risk_28d",
)


def score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return card ID, fraud probability and risk band for each valid line of submitted files."""
    lines = read_table(spark, data_dir, "scoring_file_lines")
    return scoring.score_files(
        lines, Scorer.from_tables(spark, data_dir), new_scratch_folder(spark)
    )


SCORE_FILES_SQL = scores_sql(
    model_inputs_sql(
        f"""SELECT row_number() OVER (ORDER BY file_name, line_no) AS tx_id, *
            FROM ({SCORING_LINES_SQL}) WHERE outcome = 'accepted'""",
        card_windows_sql(
            "FROM batch", f"o.file_name = r.file_name AND {IN_DATE_ORDER_SQL}"
        ),
        "file_name, line_no, card_id",
    ),
    "file_name, line_no, card_id",
)


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-odds SHAP values for each new transaction, using the batch mean as baseline."""
    transactions = read_table(spark, data_dir, "new_transactions")
    explainer, inputs = Scorer.from_tables(spark, data_dir).explainer_for(transactions)
    return explainer.explain(inputs, "tx_id")


LINEAR_SHAP_SQL = f"""
SELECT tx_id, feature, feature_value,
    coalesce(weight, 0) * (feature_value - avg(feature_value) OVER (PARTITION BY feature))
        AS contribution
FROM (SELECT tx_id, unnest({list(MODEL_INPUTS)}) AS feature,
          unnest([{", ".join(MODEL_INPUTS)}]) AS feature_value
      FROM ({SCORING_FEATURES_SQL}))
LEFT JOIN model_weights USING (feature)
"""


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute SHAP value over the batch, with each effect's direction."""
    transactions = read_table(spark, data_dir, "new_transactions")
    explainer, inputs = Scorer.from_tables(spark, data_dir).explainer_for(transactions)
    return explainer.summarize(inputs)


SHAP_SUMMARY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY mean_abs_contribution DESC, feature)::INT AS importance_rank
FROM (SELECT feature,
          if(count(DISTINCT feature_value) = 1, 0, avg(abs(contribution))) AS mean_abs_contribution,
          sign(coalesce(any_value(weight), 0))::INT AS direction
      FROM ({LINEAR_SHAP_SQL}) LEFT JOIN model_weights USING (feature) GROUP BY feature)
"""


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 100 highest-risk cards per day, each with its top contributing feature.

    Cards already known to be compromised are excluded.
    """
    return scoring.publish_review_queue(
        read_table(spark, data_dir, "new_transactions"),
        read_table(spark, data_dir, "card_transactions"),
        Scorer.from_tables(spark, data_dir),
        new_scratch_folder(spark),
    )


REVIEW_QUEUE_SQL = f"""
WITH worst AS (
    SELECT * FROM ({scores_sql(SCORING_FEATURES_SQL, "tx_id, card_id, tx_date, log_odds")}) s
    WHERE NOT EXISTS (SELECT 1 FROM card_transactions f
                      WHERE f.card_id = s.card_id AND f.is_fraud AND f.tx_date <= s.tx_date - 6)
    QUALIFY row_number() OVER (PARTITION BY card_id, tx_date ORDER BY log_odds DESC, tx_id) = 1),
reasons AS (
    SELECT tx_id, first(feature ORDER BY contribution DESC, feature) AS main_reason
    FROM ({LINEAR_SHAP_SQL}) GROUP BY tx_id)
SELECT tx_date,
    row_number() OVER (PARTITION BY tx_date ORDER BY log_odds DESC, card_id)::INT AS queue_rank,
    card_id, tx_id, probability, band, main_reason
FROM worst JOIN reasons USING (tx_id) QUALIFY queue_rank <= 100
"""


def band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rate, gain and lift per risk band from the latest reported labels."""
    windowed_df = scoring.build_scoring_windows(
        read_table(spark, data_dir, "new_transactions")
    )
    scores = Scorer.from_tables(spark, data_dir).score(windowed_df, "tx_id")
    latest_labels = get_latest_verdicts(read_table(spark, data_dir, "label_reports"))
    return deciles.band_outcomes(
        scores.join(latest_labels.filter("is_fraud"), "tx_id", "left")
    )


BAND_OUTCOMES_SQL = f"""
SELECT *, n_frauds / n_rows AS fraud_rate,
    sum(n_rows) OVER (ORDER BY band) / sum(n_rows) OVER () AS cum_row_share,
    sum(n_frauds) OVER (ORDER BY band) / nullif(sum(n_frauds) OVER (), 0) AS cum_fraud_share,
    cum_fraud_share / cum_row_share AS lift
FROM (SELECT band, count(*) AS n_rows, count(*) FILTER (is_fraud) AS n_frauds
      FROM ({SCORE_BATCH_SQL}) JOIN ({LATEST_VERDICTS_SQL}) USING (tx_id) GROUP BY band)
"""
