"""Per-entity transaction volume and fraud rate over rolling windows offset by the label delay.

Fraud labels are only available after a cardholder complains or an investigation closes, so the N-day
window for day d covers days d - delay - N + 1 through d - delay. All rows for an entity and day share
the same values, so the windows run over daily aggregates: one row per device and calendar day,
regardless of transaction volume.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.functions.numbers import safe_divide
from riskloom.functions.transactions import all_not_null
from riskloom.operators.joins import Lookup
from riskloom.schemas import WINDOW_DAYS, risk_window_fields

LABEL_DELAY_DAYS = 7


def risk_lookback(
    windows: Sequence[int] = WINDOW_DAYS, delay_days: int = LABEL_DELAY_DAYS
) -> datetime.timedelta:
    """Return the lookback period of the longest window, including the label delay."""
    return datetime.timedelta(days=delay_days + max(windows) - 1)


def risk_window_spec(
    entity: str = "device",
    window_days: int = max(WINDOW_DAYS),
    delay_days: int = LABEL_DELAY_DAYS,
) -> WindowSpec:
    """Return the spec for one delayed window, ordered by the `day_no` from `add_risk_windows`."""
    if delay_days < 1:
        raise ValueError(
            "delay_days must be at least 1, or a row would see its own label"
        )
    day_window = Window.partitionBy(entity).orderBy("day_no")
    return day_window.rangeBetween(1 - delay_days - window_days, -delay_days)


def aggregate_daily_labels(df: DataFrame, entity: str = "device") -> DataFrame:
    """Compute `n_labelled`, `n_frauds` and `first_tx_id` per entity and day."""
    return (
        df.filter(all_not_null(entity, "tx_date"))
        .groupBy(entity, "tx_date")
        .agg(
            F.count("is_fraud").alias("n_labelled"),
            F.count_if("is_fraud").alias("n_frauds"),
            F.min("tx_id").alias("first_tx_id"),
        )
    )


def add_risk_windows(
    daily_labels: DataFrame,
    entity: str = "device",
    windows: Sequence[int] = WINDOW_DAYS,
    delay_days: int = LABEL_DELAY_DAYS,
) -> DataFrame:
    """Add `day_no`, `<entity>_count_Nd` and `<entity>_risk_Nd` to `aggregate_daily_labels` output.

    Count and risk are both 0 for an empty window.
    """
    features = {}
    for window_days in windows:
        window_spec = risk_window_spec(entity, window_days, delay_days)
        n_labelled = F.sum("n_labelled").over(window_spec)
        n_frauds = F.sum("n_frauds").over(window_spec)
        features[f"{entity}_count_{window_days}d"] = F.coalesce(n_labelled, F.lit(0))
        features[f"{entity}_risk_{window_days}d"] = F.coalesce(
            safe_divide(n_frauds, n_labelled), F.lit(0.0)
        )
    return daily_labels.withColumn("day_no", F.unix_date("tx_date")).withColumns(
        features
    )


def add_delayed_risk(
    df: DataFrame,
    labels_df: DataFrame | None = None,
    *,
    entity: str = "device",
    windows: Sequence[int] = WINDOW_DAYS,
    delay_days: int = LABEL_DELAY_DAYS,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Add the entity's delayed count and risk features to each row, or zeros for a null entity.

    Labels come from `labels_df`, which defaults to `df`. It must contain a row, labelled or not,
    for every entity and day in `df`.

    `attributes` must have at most one row per entity. Its other columns are added in the same join
    to avoid a second shuffle by entity, and are null for unmatched entities.
    """
    feature_cols = risk_window_fields(entity, windows).names
    labels_df = df if labels_df is None else labels_df
    daily_labels = aggregate_daily_labels(labels_df, entity)
    risks = add_risk_windows(daily_labels, entity, windows, delay_days).select(
        entity, "tx_date", *feature_cols
    )
    # Most entities occur too rarely to have any history, so omit all-zero rows from the lookup.
    risks = risks.filter(F.col(f"{entity}_count_{max(windows)}d") > 0)
    if attributes is None:
        lookup = Lookup.computed(risks, [entity, "tx_date"])
        return lookup.join(df, keys_from=labels_df).fillna(0, subset=feature_cols)

    # Collect each entity's daily values into arrays in one row to avoid duplicating its attributes.
    collected = risks.groupBy(entity).agg(
        F.collect_list(F.struct("tx_date", *feature_cols)).alias("_days")
    )
    feature_arrays = (F.col("_days")[name].alias(name) for name in feature_cols)
    time_series = collected.select(
        entity, F.col("_days.tx_date").alias("_dates"), *feature_arrays
    )
    lookup = Lookup.computed(time_series.join(attributes, entity, "full"), [entity])
    return (
        lookup.join(df, keys_from=labels_df)
        .withColumn(
            "_place", F.array_position("_dates", F.col("tx_date")).cast("int") - 1
        )
        .withColumns({name: F.get(name, "_place") for name in feature_cols})
        .drop("_dates", "_place")
        .fillna(0, subset=feature_cols)
    )


def add_stored_risk(df: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Join window features from a stored `build_device_snapshot` result.

    Unmatched devices get zeros, with `is_known_device` set to false.
    """
    windows = [name for name in snapshot.columns if name != "device"]
    lookup = Lookup.stored(
        snapshot.withColumn("is_known_device", F.lit(True)), ["device"]
    )
    return (
        lookup.join(df)
        .fillna(0, subset=windows)
        .fillna(False, subset="is_known_device")
    )


def build_device_snapshot(
    df: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    windows: Sequence[int] = WINDOW_DAYS,
    delay_days: int = LABEL_DELAY_DAYS,
) -> DataFrame:
    """Return the count and risk of each device's peak-volume windows, for scoring without labels.

    The peak is selected separately for each window length, among the days from `start_date` through
    `end_date` on which the device has a labelled row. Ties are broken by the day's lowest `tx_id`.
    """
    in_date_range = F.col("tx_date").between(
        start_date - risk_lookback(windows, delay_days), end_date
    )
    daily_labels = aggregate_daily_labels(
        df.filter(all_not_null("card_id", "is_fraud") & in_date_range)
    )
    agg_exprs = []
    for window_days in windows:
        count_col = f"device_count_{window_days}d"
        risk_col = f"device_risk_{window_days}d"
        agg_exprs.append(F.max(count_col).alias(count_col))
        agg_exprs.append(
            F.min_by(risk_col, F.struct(-F.col(count_col), "first_tx_id")).alias(
                risk_col
            )
        )
    return (
        add_risk_windows(daily_labels, "device", windows, delay_days)
        .filter(F.col("tx_date") >= start_date)
        .groupBy("device")
        .agg(*agg_exprs)
    )
