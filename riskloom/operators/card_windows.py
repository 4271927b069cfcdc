"""Card recency, frequency and spend features as of each transaction.

Dates have no time component, so a card's rows are ordered by date and then by a sequence column. An
N-day window covers the previous N - 1 full days, plus the current day up to and including the row.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import safe_divide
from riskloom.operators.joins import add_salt_counts, find_hot_keys
from riskloom.operators.ordering import RANGE_BUCKET_COLUMN, bucket_by_range
from riskloom.schemas import WINDOW_DAYS


def add_card_windows(
    rows: DataFrame,
    history: DataFrame | None = None,
    *,
    card: Sequence[str] = ("card_id",),
    sequence: str = "tx_id",
    windows: Sequence[int] = WINDOW_DAYS,
) -> DataFrame:
    """Add `day_gap`, plus `card_count_Nd` and `card_mean_Nd` over non-null amounts.

    `day_gap` is the number of days since the card's previous row, or 0 for its first row. The `card`
    columns, `tx_date` and the numeric `sequence` column must be non-null. `history` rows contribute
    to the windows and sort before other rows of the same day, but are not returned.

    Non-skewed cards need one shuffle. A hot card with too many rows for one task is split into slices.
    """
    entries = rows
    if history is not None:
        history_entries = history.select(*card, "tx_date", "amount")
        entries = rows.unionByName(history_entries, allowMissingColumns=True)
    hot_keys = find_hot_keys(entries, card)

    def add_unsliced_totals(df: DataFrame) -> DataFrame:
        # Add derived columns after repartitioning to keep the shuffle small.
        partitioned = df.repartition(*card).withColumns(spend_entry())
        return _add_preceding_totals(partitioned, card, sequence, windows)

    if hot_keys is None:
        totals = add_unsliced_totals(entries)
    else:
        with_salt_counts = add_salt_counts(entries, card, hot_keys)
        non_skewed = with_salt_counts.filter(F.isnull("_pieces")).drop("_pieces")
        skewed = with_salt_counts.filter(F.isnotnull("_pieces")).drop("_pieces")
        totals = add_unsliced_totals(non_skewed).unionByName(
            _add_preceding_totals_sliced(
                skewed.withColumns(spend_entry()), card, sequence, windows
            )
        )

    features = [F.col("_gap").alias("day_gap")]
    for days in windows:
        count = F.col(f"_count_{days}") + F.col("_count")
        features += spend_features(days, count, F.col(f"_sum_{days}") + F.col("_sum"))
    return totals.filter(F.col(sequence).isNotNull()).select(*rows.columns, *features)


def compact_history_before(
    rows: DataFrame,
    start_date: datetime.date | Column,
    windows: Sequence[int] = WINDOW_DAYS,
) -> DataFrame:
    """Return the earlier history needed to compute card windows from `start_date` onward.

    Rows older than the longest window only affect `day_gap`, so they are reduced to the latest date
    per card. Pass `start_date` as a column to vary it by card.
    """
    lookback_start = F.date_sub(F.lit(start_date), max(windows, default=1) - 1)
    tx_date = F.col("tx_date")
    recent_rows = rows.filter((tx_date >= lookback_start) & (tx_date < start_date))
    last_seen = (
        rows.filter(tx_date < lookback_start)
        .groupBy("card_id")
        .agg(F.max(tx_date).alias("tx_date"))
    )
    return recent_rows.select("card_id", "tx_date", "amount").unionByName(
        last_seen, allowMissingColumns=True
    )


def spend_entry() -> dict[str, Column]:
    """Return columns for a transaction's epoch day and its contribution to window counts and sums."""
    return {
        "_day": F.unix_date("tx_date"),
        "_count": F.col("amount").isNotNull().cast("long"),
        "_sum": F.coalesce("amount", F.lit(0.0)),
    }


def spend_features(days: int, count: Column, total: Column) -> list[Column]:
    """Return the count and mean columns for one window. The mean is null if the window is empty."""
    return [
        count.alias(f"card_count_{days}d"),
        safe_divide(total, count).alias(f"card_mean_{days}d"),
    ]


def _add_preceding_totals(
    entries: DataFrame, card: Sequence[str], sequence: str, windows: Sequence[int]
) -> DataFrame:
    """Add `_gap`, plus `_count_N` and `_sum_N` over the preceding entries in each window."""
    if not windows:
        previous_day = F.lag("_day").over(
            Window.partitionBy(*card).orderBy("_day", sequence)
        )
        return entries.withColumn(
            "_gap", F.coalesce(F.col("_day") - previous_day, F.lit(0))
        )

    day_window = Window.partitionBy(*card).orderBy("_day")
    intraday_window = (
        Window.partitionBy(*card, "_day")
        .orderBy(sequence)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intraday_totals = {
        f"{name}_today": F.sum(name).over(intraday_window)
        for name in ("_count", "_sum")
    }

    def sum_over_window(name: str, days: int) -> Column:
        intraday_total = F.coalesce(f"{name}_today", F.lit(0))
        if days == 1:
            return intraday_total
        prior_days_total = F.sum(name).over(day_window.rangeBetween(1 - days, -1))
        return F.coalesce(prior_days_total, F.lit(0)) + intraday_total

    totals = {
        f"{name}_{n}": sum_over_window(name, n)
        for name in ("_count", "_sum")
        for n in windows
    }
    previous_day = F.max("_day").over(
        day_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_first_of_day = F.col("_count_today").isNull()
    totals["_gap"] = F.coalesce(
        F.when(is_first_of_day, F.col("_day") - previous_day), F.lit(0)
    )
    # The input is already partitioned by card, so all windows can share one sort.
    sorted_entries = entries.sortWithinPartitions(*card, "_day", sequence)
    return sorted_entries.withColumns(intraday_totals).withColumns(totals)


def _add_preceding_totals_sliced(
    entries: DataFrame, card: Sequence[str], sequence: str, windows: Sequence[int]
) -> DataFrame:
    """Like `_add_preceding_totals`, without shuffling a whole card or card-day to one partition.

    The windows run over one aggregate row per slice (card, day and `sequence` range bucket). Each row
    gets the totals preceding its slice, and its `_count` and `_sum` become running totals within it.
    """
    bucketed = bucket_by_range(entries, sequence)
    slice_keys = [*card, "_day", RANGE_BUCKET_COLUMN]
    slice_totals = bucketed.groupBy(*slice_keys).agg(
        F.sum("_count").alias("_count"), F.sum("_sum").alias("_sum")
    )
    slice_totals = slice_totals.repartition(*card)
    preceding_totals = _add_preceding_totals(
        slice_totals, card, RANGE_BUCKET_COLUMN, windows
    ).drop("_count", "_sum")
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(sequence)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(name).over(running_window) for name in ("_count", "_sum")
    }
    return (
        bucketed.filter(F.col(sequence).isNotNull())
        .withColumns(
            {**running_totals, "_opens_piece": F.row_number().over(running_window) == 1}
        )
        .join(preceding_totals, slice_keys)
        .withColumn("_gap", F.when(F.col("_opens_piece"), F.col("_gap")).otherwise(0))
        .drop(RANGE_BUCKET_COLUMN, "_opens_piece")
    )
