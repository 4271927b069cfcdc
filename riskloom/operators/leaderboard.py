"""A leaderboard of evaluation metrics for comparing models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.card_precision import DAILY_CAPACITY, card_precision_by_capacity
from riskloom.operators.column_names import takes_column_names
from riskloom.operators.ranking_metrics import ranking_metrics
from riskloom.runtime import run_concurrently
from riskloom.schemas import SCORE_GROUPS


@takes_column_names
def leaderboard(
    scores: DataFrame,
    capacities: Sequence[int] = (DAILY_CAPACITY,),
    groups: Sequence[str] = SCORE_GROUPS,
    decimals: int | None = 3,
) -> DataFrame:
    """Compute evaluation metrics for each group.

    Returns `n_rows`, `n_frauds`, `roc_auc`, `average_precision` and `card_precision_<k>`.
    The metrics are rounded half-even, unless `decimals` is None.
    """
    results = run_concurrently(
        scores.sparkSession,
        {
            "ranking": lambda: ranking_metrics(scores, groups),
            "cards": lambda: card_precision_by_capacity(scores, capacities, groups),
        },
    )
    precision_exprs = {
        f"card_precision_{k}": F.max(F.when(F.col("k") == k, F.col("mean_precision")))
        for k in capacities
    }
    card_precision_df = (
        results["cards"]
        .groupBy(*groups)
        .agg(*(expr.alias(name) for name, expr in precision_exprs.items()))
    )
    metric_cols = ["roc_auc", "average_precision", *precision_exprs]
    return (
        results["ranking"]
        .join(card_precision_df, list(groups), "left")
        .select(
            *groups,
            (F.col("n_frauds") + F.col("n_genuine")).alias("n_rows"),
            "n_frauds",
            *(
                m if decimals is None else F.bround(m, decimals).alias(m)
                for m in metric_cols
            ),
        )
    )
