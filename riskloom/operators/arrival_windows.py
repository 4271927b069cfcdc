"""Point-in-time card window features, computed as of each transaction's arrival.

A row's windows cover the row itself and rows of the same card that arrived earlier and are not dated
after it. Late-arriving rows therefore never change earlier results, as online scoring requires.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.transactions import all_not_null
from riskloom.operators.card_windows import spend_entry, spend_features
from riskloom.operators.joins import Lookup, add_salt_counts, find_hot_keys
from riskloom.operators.ordering import RANGE_BUCKET_COLUMN, bucket_by_range
from riskloom.runtime import get_shuffle_partitions
from riskloom.schemas import BIGINT, DATE, DOUBLE, WINDOW_DAYS, schema

DAILY_SPEND_SCHEMA = schema(
    card_id=BIGINT, tx_date=DATE, n_amounts=BIGINT, total_amount=DOUBLE
)


def daily_spend(df: DataFrame) -> DataFrame:
    """Count and sum amounts per card and day. This is the only state that later batches need."""
    return df.groupBy("card_id", "tx_date").agg(
        F.count("amount").alias("n_amounts"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
    )


def merge_daily_spend(parts: DataFrame) -> DataFrame:
    """Merge `daily_spend` results from several batches into one row per card and day."""
    totals = (F.sum(name).alias(name) for name in ("n_amounts", "total_amount"))
    return parts.groupBy("card_id", "tx_date").agg(*totals)


def add_arrival_windows(
    df: DataFrame, history: DataFrame, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Add `day_gap`, `card_count_Nd` and `card_mean_Nd`, using `tx_id` as the arrival order.

    `history` is the `daily_spend` output for all rows that arrived before `df`.

    Non-skewed cards need one shuffle. A hot card with too many rows for one task is split into
    consecutive slices, each processed as a separate card whose history includes the earlier slices.
    """
    card_lookup = Lookup.computed(df.select("card_id").distinct(), ["card_id"])
    history = card_lookup.join(history, "left_semi").selectExpr(
        "card_id",
        "unix_date(tx_date) AS _day",
        "n_amounts AS _count",
        "total_amount AS _sum",
    )
    batch = df.withColumns({**spend_entry(), "_row": F.struct("*")})
    batch = batch.select(*history.columns, "tx_id", "_row")

    hot_keys = find_hot_keys(df, ["card_id"])
    if hot_keys is None:
        return _add_windows(
            batch.unionByName(history, allowMissingColumns=True), ["card_id"], windows
        )
    # Assign a card's slices to consecutive partitions; hashing so few could put several in one.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = F.pmod(
        F.hash("card_id") + F.col("_piece"), F.lit(n_partitions)
    ).cast("int")
    salted = (
        _split_hot_keys(batch, history, hot_keys)
        .withColumn("_task", partition_id)
        .repartitionById(n_partitions, "_task")
    )
    return _add_windows(salted, ["card_id", "_piece", "_task"], windows)


def _add_windows(
    entries: DataFrame, keys: Sequence[str], windows: Sequence[int]
) -> DataFrame:
    """Return each entry's `_row` with its window features.

    Historical totals have a null `tx_id`, so they sort first. Each entry is exploded to every day
    on which the card has a new row and whose longest window contains the entry. Running totals are
    then computed per target day in arrival order, and only the rows dated on that day are kept.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("tx_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lookahead_window = (
        Window.partitionBy(*keys).orderBy("_day").rangeBetween(0, max(windows) - 1)
    )
    running_window = (
        Window.partitionBy(*keys, "_posted_to")
        .orderBy("tx_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    day_gap = F.expr(
        "if(array_contains(_seen_days, _day), 0,"
        " coalesce(_day - array_max(filter(_seen_days, day -> day < _day)), 0))"
    )
    batch_day = F.when(all_not_null("tx_id"), F.col("_day"))

    def sum_over_window(name: str, days: int) -> Column:
        return F.sum(F.expr(f"if(_posted_to - _day < {days}, {name}, 0)")).over(
            running_window
        )

    totals = {
        f"{name}_{n}": sum_over_window(name, n)
        for name in ("_count", "_sum")
        for n in windows
    }
    features = (
        spend_features(n, F.col(f"_count_{n}"), F.col(f"_sum_{n}")) for n in windows
    )
    return (
        entries.withColumn("_seen_days", F.collect_set("_day").over(preceding_window))
        .withColumn("day_gap", day_gap)
        .withColumn("_reached_days", F.collect_set(batch_day).over(lookahead_window))
        .withColumn("_posted_to", F.explode("_reached_days"))
        .withColumn("_row", F.expr("if(_posted_to = _day, _row, NULL)"))
        .withColumns(totals)
        .filter(all_not_null("_row"))
        .select("_row.*", "day_gap", *itertools.chain(*features))
    )


def _split_hot_keys(
    batch: DataFrame, history: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Assign new entries to slices (`_piece`) and add the daily totals preceding each slice."""
    bucketed = bucket_by_range(batch, "tx_id")
    n_buckets = bucketed.agg(F.max(RANGE_BUCKET_COLUMN)).first()[0] + 1
    slice_id = F.expr(f"coalesce({RANGE_BUCKET_COLUMN} * _pieces div {n_buckets}, 0)")
    batch = (
        add_salt_counts(bucketed, ["card_id"], hot_keys)
        .withColumn("_piece", slice_id)
        .drop(RANGE_BUCKET_COLUMN)
    )
    history = add_salt_counts(history, ["card_id"], hot_keys).withColumn(
        "_piece", F.lit(0)
    )

    # A slice's totals apply from the next slice and are forward-filled until that day's totals change.
    slice_window = Window.partitionBy("card_id", "_day").orderBy("_piece")
    next_change = F.coalesce(F.lead("_piece").over(slice_window), "_pieces")
    running_totals = {
        name: F.sum(name).over(slice_window) for name in ("_count", "_sum")
    }
    forward_filled = (
        batch.withColumn("_piece", F.col("_piece") + 1)
        .unionByName(history, allowMissingColumns=True)
        .filter("_piece < _pieces")
        .groupBy("card_id", "_day", "_piece", "_pieces")
        .agg(F.sum("_count").alias("_count"), F.sum("_sum").alias("_sum"))
        .withColumns({**running_totals, "_last_piece": next_change - 1})
        .withColumn("_piece", F.explode(F.sequence("_piece", "_last_piece")))
    )
    full_history = history.filter(F.isnull("_pieces")).unionByName(
        forward_filled.drop("_last_piece")
    )
    return batch.unionByName(full_history, allowMissingColumns=True)
