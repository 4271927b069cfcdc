"""Ranking metrics for fraud scores: ROC curves, ROC AUC and average precision.

Every function takes a table with `score`, `is_fraud` and at least one non-null group column, and
evaluates all groups in one query plan. Rows without a valid score are ignored.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import safe_divide
from riskloom.functions.scores import is_scored
from riskloom.operators.column_names import takes_column_names
from riskloom.operators.joins import Lookup
from riskloom.operators.ordering import (
    RANGE_BUCKET_COLUMN,
    add_running_totals,
    bucket_by_range,
)
from riskloom.operators.quantiles import approximate_quantiles
from riskloom.runtime import limit_partitions_to_cores
from riskloom.schemas import SCORE_GROUPS


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a valid numeric score."""
    return scores.filter(is_scored(F.col("score")))


@takes_column_names
def roc_curve(scores: DataFrame, groups: Sequence[str] = SCORE_GROUPS) -> DataFrame:
    """Return true and false positive counts and rates, using each distinct score as a threshold."""
    return _counts_by_threshold(scores, groups).select(
        *groups,
        F.col("score").alias("threshold"),
        F.col("running_frauds").alias("true_positives"),
        F.col("running_genuine").alias("false_positives"),
        safe_divide("running_frauds", "total_frauds").alias("tpr"),
        safe_divide("running_genuine", "total_genuine").alias("fpr"),
    )


@takes_column_names
def ranking_metrics(
    scores: DataFrame, groups: Sequence[str] = SCORE_GROUPS
) -> DataFrame:
    """Compute `n_frauds`, `n_genuine`, `roc_auc`, `average_precision` and `chance_level` per group.

    Both metrics are exact, and null when a required class is absent. Average precision is the mean
    of the precision at each fraud's score threshold; `chance_level` is its random baseline.
    """
    precision = F.col("running_frauds") / (
        F.col("running_frauds") + F.col("running_genuine")
    )
    n_frauds = F.sum("frauds")
    n_genuine = F.sum("genuine")
    return (
        _counts_by_threshold(scores, groups)
        .groupBy(*groups)
        .agg(
            n_frauds.alias("n_frauds"),
            n_genuine.alias("n_genuine"),
            _roc_auc_expr().alias("roc_auc"),
            safe_divide(F.sum(F.col("frauds") * precision), n_frauds).alias(
                "average_precision"
            ),
            safe_divide(n_frauds, n_frauds + n_genuine).alias("chance_level"),
        )
    )


@takes_column_names
def short_roc_curve(
    scores: DataFrame, groups: Sequence[str] = SCORE_GROUPS, max_points: int = 1000
) -> DataFrame:
    """Return up to `max_points` exact ROC curve points, as arrays, for each group with both classes.

    Scores are binned by quantiles of the fraud scores, with a separate bin for each quantile value
    to preserve ties. Every other bin holds at most roughly `2 / max_points` of the frauds, which
    keeps `roc_auc` within about `1 / max_points` of the exact AUC.
    """
    valid_scores = filter_valid_scores(scores).select(*groups, "score", "is_fraud")
    n_edges = (max_points - 1) // 2
    probabilities = [Fraction(i + 1, n_edges + 1) for i in range(n_edges)]
    bin_edges = (
        limit_partitions_to_cores(valid_scores.filter("is_fraud"))
        .groupBy(*groups)
        .agg(approximate_quantiles(F.col("score"), probabilities).alias("edges"))
    )
    binned_df = _count_edges_below(
        Lookup.computed(bin_edges, groups).join(valid_scores, "inner"), n_edges
    )
    is_on_edge = F.get("edges", F.col("edges_below")).eqNullSafe(F.col("score"))

    running_window = Window.partitionBy(*groups).orderBy(F.desc("score"))
    points = F.struct("score", "running_frauds", "running_genuine")
    return (
        binned_df.groupBy(*groups, "edges_below", is_on_edge)
        .agg(F.min("score").alias("score"), *_label_counts())
        .withColumns(
            {
                f"running_{name}": F.sum(name).over(running_window)
                for name in ("frauds", "genuine")
            }
        )
        .groupBy(*groups)
        .agg(
            F.sum("frauds").alias("n_frauds"),
            F.sum("genuine").alias("n_genuine"),
            F.sort_array(F.collect_list(points), asc=False).alias("points"),
            _roc_auc_expr().alias("roc_auc"),
        )
        .filter(F.col("n_genuine") > 0)
        .select(
            *groups,
            "n_frauds",
            "n_genuine",
            F.col("points.score").alias("thresholds"),
            F.transform(
                "points.running_genuine", lambda n: n / F.col("n_genuine")
            ).alias("fprs"),
            F.transform("points.running_frauds", lambda n: n / F.col("n_frauds")).alias(
                "tprs"
            ),
            "roc_auc",
        )
    )


def _label_counts() -> list[Column]:
    return [
        F.count_if("is_fraud").alias("frauds"),
        F.count_if(~F.col("is_fraud")).alias("genuine"),
    ]


def _counts_by_threshold(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count `frauds` and `genuine` per distinct score, with running totals by descending score."""
    labelled_scores = (
        filter_valid_scores(scores)
        .filter(F.col("is_fraud").isNotNull())
        .select(*groups, "score", "is_fraud")
    )
    score_counts = (
        bucket_by_range(labelled_scores, "score")
        .groupBy(*groups, RANGE_BUCKET_COLUMN, "score")
        .agg(*_label_counts())
    )
    return add_running_totals(
        score_counts, groups, "score", ["frauds", "genuine"], descending=True
    )


def _roc_auc_expr() -> Column:
    """Return ROC AUC as the fraction of concordant fraud-genuine pairs, counting ties as half."""
    concordant_pairs = F.sum(
        F.col("genuine") * (F.col("running_frauds") - F.col("frauds") / 2)
    )
    return safe_divide(
        concordant_pairs, F.sum("frauds").cast("double") * F.sum("genuine")
    )


def _count_edges_below(df: DataFrame, n_edges: int) -> DataFrame:
    """Add `edges_below` using a binary search of `edges`, unrolled to allow code generation."""
    df = df.withColumn("edges_below", F.lit(0))
    edges_below = F.col("edges_below")
    for step in (2**power for power in reversed(range(n_edges.bit_length()))):
        is_below = F.get("edges", edges_below + (step - 1)) < F.col("score")
        df = df.withColumn(
            "edges_below", edges_below + F.when(is_below, step).otherwise(0)
        )
    return df
