"""Transaction profiling: columns, missing values, class balance, categories and daily volume."""

import datetime
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.transactions import all_not_null
from riskloom.operators.encoding import unpivot_categories
from riskloom.operators.row_features import filter_labelled, filter_with_card_and_date
from riskloom.operators.time_splits import DEFAULT_PERIODS, Periods, TemporalSplit
from riskloom.runtime import materialize

PROFILED_CATEGORIES = ("merchant", "city", "card_type", "status", "is_prime")

# A sketch of 2^14 registers takes 8 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute one row of aggregates per column in a single pass, even if the input is empty."""
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(value.alias(name) for name, value in build_aggregates(column).items()),
        )
        for column in columns
    ]
    return df.agg(F.array(*column_stats).alias("reports")).select(F.inline("reports"))


def column_overview(df: DataFrame) -> DataFrame:
    """Return each column's `data_type`, total row count (`n_rows`) and non-null count (`n_filled`)."""
    dtypes = dict(df.dtypes)
    return aggregate_per_column(
        df,
        df.columns,
        lambda column: {
            "data_type": F.lit(dtypes[column]),
            "n_rows": F.count("*"),
            "n_filled": F.count(column),
        },
    )


def missing_report(overview: DataFrame) -> DataFrame:
    """Return the columns in a `column_overview` that have nulls, ranked by descending null count."""
    rank_window = Window.orderBy(F.desc("n_missing"), "column_name")
    return (
        overview.withColumn("n_missing", F.col("n_rows") - F.col("n_filled"))
        .filter(F.col("n_missing") > 0)
        .select(
            "column_name",
            "n_missing",
            (100 * F.col("n_missing") / F.col("n_rows")).alias("missing_percent"),
            F.row_number().over(rank_window).alias("missing_rank"),
        )
    )


def daily_label_counts(transactions: DataFrame) -> DataFrame:
    """Count rows (`n`) per day, label and `card_id`, mapping non-null card IDs to 0 except for frauds.

    This single-pass aggregate is enough to derive daily statistics and split boundaries. Functions
    that need it recompute it unless it is passed as `daily_counts`.
    """
    card_id = F.when(F.col("is_fraud"), F.col("card_id")).when(
        all_not_null("card_id"), 0
    )
    return transactions.groupBy("tx_date", "is_fraud", card_id.alias("card_id")).agg(
        F.count("*").alias("n")
    )


def class_balance(
    transactions: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    daily_counts: DataFrame | None = None,
) -> DataFrame:
    """Return each label's count and share among 'all' labelled rows and in 'train' and 'test'."""
    daily_counts = (
        materialize(daily_label_counts(transactions))
        if daily_counts is None
        else daily_counts
    )
    split = TemporalSplit.of(daily_counts, periods)
    labelled_counts = filter_labelled(daily_counts).withColumn(
        "split_name", F.lit("all")
    )
    # The test split needs each row's actual card ID, so reread those days from the transactions.
    test_df = split.test(split.name_days(transactions)).withColumn("n", F.lit(1))
    split_size = F.sum("n_rows").over(Window.partitionBy("split_name"))
    return (
        labelled_counts.unionByName(split.train(split.name_days(daily_counts)))
        .unionByName(test_df.select(*labelled_counts.columns))
        .groupBy("split_name", "is_fraud")
        .agg(F.sum("n").alias("n_rows"))
        .withColumn("row_share", F.col("n_rows") / split_size)
    )


def category_by_label(
    transactions: DataFrame, columns: Sequence[str] = PROFILED_CATEGORIES
) -> DataFrame:
    """Count rows (`n_rows`) per column, non-null category and label."""
    return (
        unpivot_categories(filter_labelled(transactions), columns, ["is_fraud"])
        .filter(all_not_null("category"))
        .groupBy("column_name", "category", "is_fraud")
        .agg(F.count("*").alias("n_rows"))
    )


def volume_by(transactions: DataFrame, column: str) -> DataFrame:
    """Count rows (`n_tx`) per `column` value and label. IDs are unique, so no distinct is needed."""
    return (
        transactions.filter(all_not_null(column, "is_fraud"))
        .groupBy(column, "is_fraud")
        .agg(F.count("*").alias("n_tx"))
    )


def daily_stats(
    transactions: DataFrame,
    origin: datetime.date = DEFAULT_PERIODS.start,
    daily_counts: DataFrame | None = None,
) -> DataFrame:
    """Count rows with a card, frauds and distinct defrauded cards per day; add days since `origin`."""
    daily_counts = (
        daily_label_counts(transactions) if daily_counts is None else daily_counts
    )
    return (
        daily_counts.filter(all_not_null("tx_date"))
        .groupBy("tx_date")
        .agg(
            F.sum(F.when(all_not_null("card_id"), F.col("n")).otherwise(0)).alias(
                "n_tx"
            ),
            F.sum(F.when(F.col("is_fraud"), F.col("n")).otherwise(0)).alias("n_frauds"),
            F.count_distinct(F.when(F.col("is_fraud"), F.col("card_id"))).alias(
                "n_fraud_cards"
            ),
        )
        .withColumn("day_offset", F.datediff("tx_date", F.lit(origin)))
    )


def period_timeline(
    transactions: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    daily_counts: DataFrame | None = None,
) -> DataFrame:
    """Return `daily_stats` with the period that each day belongs to."""
    return daily_stats(transactions, periods.start, daily_counts).select(
        "tx_date",
        periods.name_of(F.col("tx_date")).alias("period_name"),
        "day_offset",
        "n_tx",
        "n_frauds",
        "n_fraud_cards",
    )


def approximate_daily_cards(transactions: DataFrame) -> DataFrame:
    """Estimate daily distinct counts of active cards, defrauded cards and cards defrauded to date.

    Only HyperLogLog sketches are shuffled, and the running count merges one sketch per day.
    """

    def estimate_cardinality(sketch: Column) -> Column:
        # A merged sketch is estimated from its registers alone, so the result ignores row order.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    fraud_card_id = F.when(F.col("is_fraud"), F.col("card_id"))
    running_window = Window.orderBy("tx_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        filter_with_card_and_date(transactions)
        .groupBy("tx_date")
        .agg(
            F.count("*").alias("n_tx"),
            F.hll_sketch_agg("card_id", _SKETCH_BITS).alias("cards"),
            F.hll_sketch_agg(fraud_card_id, _SKETCH_BITS).alias("fraud_cards"),
        )
        .withColumn(
            "fraud_cards_so_far", F.hll_union_agg("fraud_cards").over(running_window)
        )
        .select(
            "tx_date",
            "n_tx",
            *(
                estimate_cardinality(F.col(name)).alias(f"n_{name}")
                for name in ("cards", "fraud_cards", "fraud_cards_so_far")
            ),
        )
    )


def preview(transactions: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first rows in source order ('head') and the latest rows by non-null date ('tail')."""

    def take_preview_rows(name: str, sorted_df: DataFrame, *order_by: str) -> DataFrame:
        # Collect the IDs first so the filter can be pushed down when reading the other columns.
        ids = [row.tx_id for row in sorted_df.select("tx_id").take(n_rows)]
        preview_df = transactions.filter(F.col("tx_id").isin(ids))
        row_no = F.row_number().over(Window.orderBy(*order_by))
        return preview_df.select(
            F.lit(name).alias("table_end"), row_no.alias("row_no"), "*"
        )

    dated_df = transactions.filter(all_not_null("tx_date"))
    head = take_preview_rows("head", transactions.orderBy("tx_id"), "tx_id")
    tail = take_preview_rows(
        "tail", dated_df.orderBy(F.desc("tx_date"), F.desc("tx_id")), "tx_date", "tx_id"
    )
    return head.unionByName(tail)
