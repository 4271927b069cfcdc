"""Evaluation jobs that compare models by their scores and derive risk bands."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from riskloom.operators import deciles
from riskloom.operators.card_precision import DAILY_CAPACITY
from riskloom.operators.leaderboard import leaderboard
from riskloom.runtime import materialize
from riskloom.sources.tables import write_parquet, write_reports

BAND_CUTS_FOLDER = "band_cuts"

DECILE_REPORTS = {
    "ks_table": deciles.ks_table,
    "ks_statistic": deciles.ks_statistic,
    "gain_lift_table": deciles.gain_lift_table,
}


def publish_leaderboard(
    scores: DataFrame, output: str, capacities: Sequence[int] = (DAILY_CAPACITY,)
) -> DataFrame:
    """Write `leaderboard`: each model's metrics per split, at the given daily capacities."""
    metrics = leaderboard(scores, capacities).drop("n_rows", "n_frauds")
    return write_parquet(metrics, f"{output}/leaderboard")


def publish_decile_reports(scores: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write all `DECILE_REPORTS`, computing the decile counts only once."""
    counts = materialize(deciles.decile_counts(scores))
    reports = {
        name: partial(report_fn, counts) for name, report_fn in DECILE_REPORTS.items()
    }
    return write_reports(scores.sparkSession, reports, output)


def publish_band_cuts(scores: DataFrame, output: str) -> DataFrame:
    """Write `band_cuts`: nine score thresholds per model for ten equal-frequency risk bands."""
    return write_parquet(deciles.band_cuts(scores), f"{output}/{BAND_CUTS_FOLDER}")
