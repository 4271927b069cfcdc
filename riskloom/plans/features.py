"""Full and incremental builds of the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.bundles import PLAIN_CATEGORIES, with_dictionary_encoding
from riskloom.operators.card_windows import add_card_windows, compact_history_before
from riskloom.operators.delayed_risk import (
    add_risk_windows,
    aggregate_daily_labels,
    risk_window_spec,
    risk_lookback,
)
from riskloom.operators.encoding import add_ordinal_code, build_ordinal_mapping
from riskloom.operators.joins import Lookup
from riskloom.operators.repeats import broadcast_bucket, deduplicate_by_key
from riskloom.operators.row_features import add_row_features, filter_with_card_and_date
from riskloom.runtime import materialize
from riskloom.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DEVICE_WINDOWS,
    DOUBLE,
    FLAGS,
    INT,
    STRING,
    WINDOW_DAYS,
    card_window_fields,
    risk_window_fields,
    schema,
)
from riskloom.sources.loaded_table import (
    VersionedTable,
    partition_by_bucket,
    partition_by_week,
    get_week_partitions,
)
from riskloom.sources.tables import write_parquet

_DEVICE_DAY = ("device", "tx_date")
_DAY_TOTALS = ("n_labelled", "n_frauds")
_STORED_SOURCES_SCHEMA = schema(
    tx_id=BIGINT,
    card_id=BIGINT,
    tx_date=DATE,
    amount=DOUBLE,
    device=STRING,
    is_fraud=BOOLEAN,
)
_CARD_FEATURES_SCHEMA = schema(schema(day_gap=INT), card_window_fields())

WINDOW_FEATURES = (*_CARD_FEATURES_SCHEMA.names, *DEVICE_WINDOWS)


def publish_codes(df: DataFrame, output: str, column: str = "device") -> DataFrame:
    """Write `<column>_codes`, the mapping from the column's values to dense ordinal codes."""
    return write_parquet(build_ordinal_mapping(df, column), f"{output}/{column}_codes")


def build_feature_table(transactions: DataFrame, output: str) -> DataFrame:
    """Write `features` and `device_codes` for the rows that have a card and a date."""
    df = filter_with_card_and_date(transactions)
    # Add the device code to the daily aggregates so the wide rows need only one join on device.
    device_days = add_ordinal_code(
        add_risk_windows(aggregate_daily_labels(df)),
        publish_codes(df, output),
        "device",
    )
    device_lookup = Lookup.computed(
        device_days.select(*_DEVICE_DAY, "device_code", *DEVICE_WINDOWS), _DEVICE_DAY
    )
    windowed = with_dictionary_encoding(
        df,
        [*PLAIN_CATEGORIES, "is_fraud"],
        lambda encoded: device_lookup.join(add_card_windows(encoded), keys_from=df),
    )
    features = add_row_features(windowed)
    ordered = features.select(
        *df.columns, "weekday", *FLAGS, "device_code", *WINDOW_FEATURES
    )
    return write_parquet(
        ordered.fillna(0, subset=DEVICE_WINDOWS), f"{output}/features", "zstd"
    )


class DeviceRiskStore:
    """Incrementally maintained `device_risk` table of delayed counts and risks per device and day.

    Daily totals are stored too, so later windows can be recomputed when rows arrive late.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        daily_schema = schema(
            device=STRING, tx_date=DATE, n_labelled=BIGINT, n_frauds=BIGINT
        )
        columns = schema(daily_schema, risk_window_fields())
        path = f"{output}/device_risk"
        self.days = VersionedTable(
            spark, path, columns, _DEVICE_DAY, partition_by_week("tx_date")
        )

    def add(
        self, load_id: str, transactions: DataFrame, replaced: DataFrame | None = None
    ) -> None:
        """Idempotently add a load's counts and subtract those of the `replaced` rows.

        Reads only the load's devices, from the start of its lookback window onwards, and writes
        only the days that changed.
        """
        if self.days.has(load_id):
            return
        changes = aggregate_daily_labels(filter_with_card_and_date(transactions))
        if replaced is not None:
            negated = {name: -F.col(name) for name in _DAY_TOTALS}
            changes = changes.union(
                aggregate_daily_labels(replaced).withColumns(negated)
            )
        deltas = materialize(changes.drop("first_tx_id"))
        first_day = deltas.agg(F.min("tx_date")).first()[0]
        if first_day is None:
            return
        # Each device has one row per day, so this join needs no skew handling.
        in_lookback = F.col("tx_date") >= first_day - risk_lookback()
        devices = deltas.select("device").distinct()
        stored = self.days.read(
            lambda df: df.filter(in_lookback).join(devices, "device", "semi"),
            get_week_partitions(first_day - risk_lookback()),
        )
        totals = (
            deltas.withColumn("n_arrived", F.abs("n_labelled"))
            .unionByName(stored.select(*deltas.columns), allowMissingColumns=True)
            .repartition("device")
            .groupBy(*_DEVICE_DAY)
            .agg(*(F.sum(name).alias(name) for name in (*_DAY_TOTALS, "n_arrived")))
        )
        is_changed = F.col("n_arrived").isNotNull() | (
            F.sum("n_arrived").over(risk_window_spec()) > 0
        )
        updated = add_risk_windows(totals).withColumn("is_changed", is_changed)
        self.days.add(load_id, updated.filter("is_changed"))

    def read(self) -> DataFrame:
        """Return the window features for every stored device and day."""
        return self.days.read().select(*_DEVICE_DAY, *DEVICE_WINDOWS)


class FeatureStore:
    """Incremental window features that match a full rebuild, however late rows arrive.

    Card windows are upserted by transaction into `card_windows`. Device windows are stored by day
    and joined at read time; otherwise, one late row for a high-volume device would rewrite weeks
    of its transactions.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        # Card and date are immutable. Including them in the key enables predicate pushdown.
        key = ["tx_id", "card_id", "tx_date"]
        columns = schema(_STORED_SOURCES_SCHEMA, _CARD_FEATURES_SCHEMA)
        path = f"{output}/card_windows"
        self.cards = VersionedTable(
            spark, path, columns, key, partition_by_bucket("card_id"), row_id="tx_id"
        )
        self.devices = DeviceRiskStore(spark, output)

    def add(self, load_id: str, transactions: DataFrame) -> None:
        """Idempotently upsert a load by `tx_id` and recompute the affected windows.

        A resent transaction replaces the stored one; any field except its card and date may
        change. Card windows are recomputed in small hash buckets, each from its earliest date in
        the load. Stored rows are rewritten only if they changed.
        """
        if self.cards.has(load_id):
            return
        incoming = materialize(
            filter_with_card_and_date(transactions).select(
                *_STORED_SOURCES_SCHEMA.names
            )
        )
        batch = deduplicate_by_key(
            incoming, "tx_id", lambda df: materialize(df.dropDuplicates(["tx_id"]))
        )
        # Write devices first so readers find a device-day row for every stored transaction.
        if not self.cards.exists():
            self.devices.add(load_id, batch)
            self.cards.add(load_id, add_card_windows(batch))
            return

        bucket = broadcast_bucket(
            batch.sparkSession, F.col("card_id").cast("long")
        ).alias("bucket")
        first_days = batch.groupBy(bucket).agg(F.min("tx_date").alias("first_day"))
        bucket_lookup = Lookup.computed(first_days, ["bucket"])
        partitions = self.cards.parts_of(batch)
        history = materialize(
            self.cards.read(
                lambda df: bucket_lookup.join(df.select("*", bucket), "inner"),
                partitions,
            )
        )
        # Join on IDs alone first, so stored rows are shuffled only if the resent IDs are too
        # large to broadcast.
        resent_ids = batch.select("tx_id").join(
            history.select("tx_id"), "tx_id", "left_semi"
        )
        resent_lookup = Lookup.computed(
            resent_ids.withColumn("is_replaced", F.lit(True)), ["tx_id"]
        )
        history = resent_lookup.join(history)
        is_replaced = F.col("is_replaced").isNotNull()
        if not resent_lookup.fits_broadcast:
            history = materialize(history)
        self.devices.add(load_id, batch, history.filter(is_replaced))

        stored = history.filter(~is_replaced)
        features = F.struct(*_CARD_FEATURES_SCHEMA.names)
        first_day = F.col("first_day")
        affected = stored.filter(F.col("tx_date") >= first_day).select(
            *batch.columns, features.alias("stored_features")
        )
        windowed = add_card_windows(
            affected.unionByName(batch, allowMissingColumns=True),
            compact_history_before(stored, first_day),
        )
        self.cards.add(
            load_id, windowed.filter(~features.eqNullSafe(F.col("stored_features")))
        )

    def read(self) -> DataFrame:
        """Return every stored transaction with its window features."""
        has_history = F.col(f"device_count_{max(WINDOW_DAYS)}d") > 0
        device_lookup = Lookup.computed(
            self.devices.read().filter(has_history), _DEVICE_DAY
        )
        features = device_lookup.join(self.cards.read()).fillna(
            0, subset=DEVICE_WINDOWS
        )
        return features.select("tx_id", "card_id", "tx_date", *WINDOW_FEATURES)
