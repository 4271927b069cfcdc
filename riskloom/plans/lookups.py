"""Publish and refresh the lookup tables used in place of labels at scoring time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.card_windows import add_card_windows, compact_history_before
from riskloom.operators.delayed_risk import build_device_snapshot
from riskloom.operators.encoding import (
    CATEGORY_COUNTS_SCHEMA,
    CategoryStatistics,
    TargetEncoder,
    category_counts,
)
from riskloom.operators.row_features import (
    add_row_features,
    filter_labelled,
    filter_with_card_and_date,
)
from riskloom.operators.time_splits import DEFAULT_PERIODS, Periods
from riskloom.schemas import CATEGORIES, DEVICE_LOOKUP, ENCODING_ROWS, STRING, schema
from riskloom.sources.loaded_table import VersionedTable
from riskloom.sources.tables import write_csv, write_parquet

DEVICE_SNAPSHOT_FOLDER = "device_snapshot"
ENCODING_ROWS_FOLDER = "encoding_rows"
CATEGORY_COUNTS_FOLDER = "category_counts"


def publish_device_snapshot(
    transactions: DataFrame, output: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Write each device's highest-volume training windows as gzip CSV, and read them back."""
    snapshot = build_device_snapshot(transactions, periods.start, periods.train_end)
    return write_csv(snapshot, f"{output}/{DEVICE_SNAPSHOT_FOLDER}", "gzip")


def with_categories(
    transactions: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return the labelled rows with all ten categorical features.

    `day_gap` also accounts for a card's unlabelled rows and its transactions in `history`.
    """
    valid_history = None if history is None else filter_with_card_and_date(history)
    df = add_card_windows(
        filter_with_card_and_date(transactions), valid_history, windows=()
    )
    return add_row_features(filter_labelled(df))


def training_categories(
    transactions: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Apply `with_categories` to the training period, using earlier transactions as history."""
    train_df = transactions.filter(
        F.col("tx_date").between(periods.start, periods.train_end)
    )
    history = compact_history_before(
        filter_with_card_and_date(transactions), periods.start, windows=()
    )
    return with_categories(train_df, history)


def publish_encoding_rows(features: DataFrame, output: str) -> DataFrame:
    """Write each row's label and ten categorical features as gzip CSV, and read them back."""
    encoding_rows = features.withColumnRenamed("tx_id", "row_id").select(
        *ENCODING_ROWS.names
    )
    return write_csv(encoding_rows, f"{output}/{ENCODING_ROWS_FOLDER}", "gzip")


def publish_category_counts(features: DataFrame, output: str) -> DataFrame:
    """Write per-category counts so that scoring does not have to rescan the rows."""
    counts = category_counts(features, CATEGORIES)
    return write_parquet(counts, f"{output}/{CATEGORY_COUNTS_FOLDER}")


def device_lookup_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the `device_lookup` table; `merge_action` records each device's last operation."""
    columns = schema(DEVICE_LOOKUP, merge_action=STRING)
    return VersionedTable(spark, f"{output}/device_lookup", columns, ["device"])


def bootstrap_device_lookup(table: VersionedTable, lookup: DataFrame) -> None:
    """Seed the table from an existing lookup, marking its devices as 'kept' until refreshed."""
    table.add("adopted", lookup.withColumn("merge_action", F.lit("kept")))


def refresh_device_lookup(
    table: VersionedTable,
    load_id: str,
    transactions: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
) -> None:
    """Upsert a training period's snapshot, leaving devices absent from it unchanged.

    Idempotent per `load_id`. Use a new ID to refresh the same period after late labels arrive.
    """
    snapshot = build_device_snapshot(transactions, periods.start, periods.train_end)
    existing = table.read().select("device", F.lit("updated").alias("merge_action"))
    merged = snapshot.join(existing, "device", "left").fillna(
        "inserted", subset="merge_action"
    )
    table.add(f"refresh_{load_id}", merged)


def encoder_counts_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the `encoder_counts` table of row and fraud counts per column and category."""
    key = ["column_name", "category"]
    return VersionedTable(
        spark, f"{output}/encoder_counts", CATEGORY_COUNTS_SCHEMA, key
    )


def add_encoder_counts(
    table: VersionedTable, load_id: str, features: DataFrame
) -> None:
    """Idempotently add a load to the stored counts without rescanning earlier rows."""
    if table.has(load_id):
        return
    new_counts = category_counts(features, CATEGORIES).withColumn(
        "is_added", F.lit(True)
    )
    merged = (
        new_counts.unionByName(table.read(), allowMissingColumns=True)
        .groupBy(*table.key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_frauds").alias("n_frauds"),
            F.bool_or("is_added").alias("is_changed"),
        )
    )
    table.add(load_id, merged.filter("is_changed"))


def load_stored_encoder(table: VersionedTable) -> TargetEncoder:
    """Build a target encoder from the accumulated counts."""
    return TargetEncoder(CategoryStatistics.of(table.read()), CATEGORIES)
