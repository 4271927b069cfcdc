"""Score deciles (highest risk first) and derived reports: KS, gain, lift and risk band cutoffs."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import count_true, format_percent, safe_divide
from riskloom.operators.column_names import takes_column_names
from riskloom.operators.joins import Lookup
from riskloom.operators.ordering import bucket_by_range, get_values_at_positions
from riskloom.operators.quantiles import (
    approximate_quantiles,
    exact_quantiles,
    quantile_floor_index,
)
from riskloom.operators.ranking_metrics import filter_valid_scores
from riskloom.runtime import limit_partitions_to_cores
from riskloom.schemas import SCORE_GROUPS

_DECILE_EDGES = tuple(Fraction(tenths, 10) for tenths in range(9, 0, -1))
_SHARE_COLUMNS = (
    "fraud_share",
    "genuine_share",
    "cum_fraud_share",
    "cum_genuine_share",
)


@takes_column_names
def add_decile(scores: DataFrame, groups: Sequence[str] = SCORE_GROUPS) -> DataFrame:
    """Add `decile`, from 1 for a group's highest scores to 10 for its lowest.

    Tied scores share a decile, and a score on a boundary falls in the lower-scoring decile. Deciles
    can therefore be uneven or empty when there are many ties.
    """
    valid_scores = filter_valid_scores(scores)
    edges = get_values_at_positions(
        bucket_by_range(valid_scores.select(*groups, "score"), "score"),
        groups,
        "score",
        lambda n: [quantile_floor_index(n, edge) for edge in _DECILE_EDGES],
    )
    n_edges_below = count_true(
        F.col("picked")[i] < F.col("score") for i in range(len(_DECILE_EDGES))
    )
    return (
        Lookup.computed(edges.select(*groups, "picked"), groups)
        .join(valid_scores)
        .select(*valid_scores.columns, (10 - n_edges_below).alias("decile"))
    )


@takes_column_names
def decile_counts(scores: DataFrame, groups: Sequence[str] = SCORE_GROUPS) -> DataFrame:
    """Compute each non-empty decile's score range and label counts, with running and grand totals.

    The KS, gain and lift reports derive from this result without rescanning the scores.
    """
    running_window = Window.partitionBy(*groups).orderBy("decile")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        f"{prefix}_{label}": F.sum(f"n_{label}").over(window_spec)
        for prefix, window_spec in (
            ("running", running_window),
            ("total", total_window),
        )
        for label in ("frauds", "genuine")
    }
    return (
        add_decile(scores.select(*groups, "score", "is_fraud"), groups)
        .groupBy(*groups, "decile")
        .agg(
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.count_if("is_fraud").alias("n_frauds"),
            F.count_if(~F.col("is_fraud")).alias("n_genuine"),
        )
        .withColumns(totals)
    )


def ks_table(counts: DataFrame, groups: Sequence[str] = SCORE_GROUPS) -> DataFrame:
    """Build a Kolmogorov-Smirnov (KS) table from `decile_counts`.

    Each row has the share and cumulative share of each label. `ks` is the difference between the
    cumulative shares in percentage points.
    """
    total_frauds = F.col("total_frauds").cast("double")
    total_genuine = F.col("total_genuine").cast("double")
    # Divide once instead of subtracting two ratios, so that exact halves are rounded correctly.
    ks_numerator = (
        F.col("running_frauds") * total_genuine
        - F.col("running_genuine") * total_frauds
    )
    return counts.select(
        *groups,
        "decile",
        "min_score",
        "max_score",
        "n_frauds",
        "n_genuine",
        safe_divide("n_frauds", total_frauds).alias("fraud_share"),
        safe_divide("n_genuine", total_genuine).alias("genuine_share"),
        safe_divide("running_frauds", total_frauds).alias("cum_fraud_share"),
        safe_divide("running_genuine", total_genuine).alias("cum_genuine_share"),
        (
            F.bround(safe_divide(ks_numerator, total_frauds * total_genuine), 3) * 100
        ).alias("ks"),
    )


def format_share_columns(df: DataFrame) -> DataFrame:
    """Format the share columns of a `ks_table` as percentage strings, such as '12.50%'."""
    return df.withColumns(
        {name: format_percent(F.col(name)) for name in _SHARE_COLUMNS}
    )


def ks_statistic(counts: DataFrame, groups: Sequence[str] = SCORE_GROUPS) -> DataFrame:
    """Return each group's maximum KS value and the first decile to reach it, from `decile_counts`."""
    sort_key = F.when(F.col("ks").isNotNull(), F.struct(-F.col("ks"), "decile"))
    return (
        ks_table(counts, groups)
        .groupBy(*groups)
        .agg(F.max("ks").alias("ks"), F.min_by("decile", sort_key).alias("decile"))
    )


def gain_lift_table(
    counts: DataFrame, groups: Sequence[str] = SCORE_GROUPS
) -> DataFrame:
    """Compute cumulative gain and lift over a random baseline per decile, from `decile_counts`.

    Lift assumes that each decile holds 10% of the rows. `rows_percent` is the actual cumulative
    percentage, which can differ because of ties.
    """
    gain = F.bround(safe_divide("running_frauds", "total_frauds"), 4) * 100
    baseline = F.col("decile") * 10
    running_rows = F.col("running_frauds") + F.col("running_genuine")
    total_rows = F.col("total_frauds") + F.col("total_genuine")
    return counts.select(
        *groups,
        "decile",
        gain.alias("gain_percent"),
        baseline.alias("base_percent"),
        safe_divide(100 * running_rows, total_rows).alias("rows_percent"),
        (gain / baseline).alias("lift"),
    )


@takes_column_names
def band_cuts(scores: DataFrame, groups: Sequence[str] = SCORE_GROUPS) -> DataFrame:
    """Compute each group's score cutoff (`cut`) for `band` 1 to 9, giving ten equal-sized bands."""
    return _to_band_cuts(
        exact_quantiles(filter_valid_scores(scores), groups, "score", _DECILE_EDGES),
        groups,
    )


@takes_column_names
def approximate_band_cuts(
    scores: DataFrame, groups: Sequence[str] = SCORE_GROUPS
) -> DataFrame:
    """Approximate `band_cuts` in a single pass, adding the group size as `n_scores`."""
    quantiles = approximate_quantiles(F.col("score"), _DECILE_EDGES).alias("quantiles")
    valid_scores = limit_partitions_to_cores(filter_valid_scores(scores))
    estimates = valid_scores.groupBy(*groups).agg(
        F.count("*").alias("n_scores"), quantiles
    )
    return _to_band_cuts(estimates, groups, "n_scores")


@takes_column_names
def band_outcomes(df: DataFrame) -> DataFrame:
    """Compute fraud rate, gain and lift per risk band. A null `is_fraud` counts as genuine."""
    running_window = Window.orderBy("band")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cum_row_share, cum_fraud_share = (
        safe_divide(F.sum(name).over(running_window), F.sum(name).over(total_window))
        for name in ("n_rows", "n_frauds")
    )
    return (
        df.groupBy("band")
        .agg(F.count("*").alias("n_rows"), F.count_if("is_fraud").alias("n_frauds"))
        .withColumns(
            {
                "fraud_rate": safe_divide("n_frauds", "n_rows"),
                "cum_row_share": cum_row_share,
                "cum_fraud_share": cum_fraud_share,
            }
        )
        .withColumn("lift", safe_divide("cum_fraud_share", "cum_row_share"))
    )


def _to_band_cuts(
    quantiles: DataFrame, groups: Sequence[str], *extra_cols: str
) -> DataFrame:
    cuts = quantiles.select(
        *groups, *extra_cols, F.posexplode("quantiles").alias("index", "cut")
    )
    return cuts.select(*groups, (F.col("index") + 1).alias("band"), *extra_cols, "cut")
