"""Production jobs that score unlabelled transactions and queue high-risk cards for review."""

import datetime
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.functions.scores import DEPLOYED_BAND_CUTS, risk_band, sigmoid
from riskloom.models.classifiers import PRODUCTION_MODEL, Model, load_model
from riskloom.models.explanations import LinearExplainer
from riskloom.models.linear import LinearModel
from riskloom.operators.card_precision import DAILY_CAPACITY
from riskloom.operators.card_windows import add_card_windows, compact_history_before
from riskloom.operators.delayed_risk import add_delayed_risk, risk_lookback
from riskloom.operators.encoding import (
    CATEGORY_COUNTS_SCHEMA,
    CategoryStatistics,
    TargetEncoder,
)
from riskloom.operators.joins import Lookup
from riskloom.operators.ordering import top_k
from riskloom.operators.row_features import (
    add_row_features,
    select_model_inputs,
    filter_with_card_and_date,
)
from riskloom.operators.time_splits import exclude_known_cards, known_fraud_cards
from riskloom.plans.evaluation import BAND_CUTS_FOLDER
from riskloom.plans.ingestion import quarantine_bad_lines
from riskloom.plans.lookups import (
    CATEGORY_COUNTS_FOLDER,
    DEVICE_SNAPSHOT_FOLDER,
    ENCODING_ROWS_FOLDER,
    device_lookup_table,
    encoder_counts_table,
    load_stored_encoder,
)
from riskloom.plans.training import MODELS_FOLDER, list_scoring_artifacts
from riskloom.runtime import materialize
from riskloom.sources.runs import resolve_finished_run
from riskloom.sources.submitted_files import SCORING_LAYOUT, FileLayout
from riskloom.sources.tables import (
    read_csv,
    read_days,
    read_parquet,
    read_table,
    write_csv,
    write_days,
    write_parquet,
)

TRANSACTION_KEY = ("tx_id", "card_id", "tx_date")
LINE_KEY = ("file_name", "line_no", "card_id")


@dataclass(frozen=True)
class Lookups:
    """Device risk and target encoding lookups used to build model inputs from windowed rows.

    Device risks and encodings share one table. Device is the only categorical column whose lookup
    grows too large to broadcast, so combining them requires at most one shuffle of the input.
    """

    devices: Lookup
    encoder: TargetEncoder

    @classmethod
    def of(cls, device_lookup: DataFrame, encoder: TargetEncoder) -> "Lookups":
        """Build both lookups once for reuse across batches."""
        device_risks = device_lookup.select(*schemas.DEVICE_LOOKUP.names)
        devices = device_risks.join(encoder.rates("device"), "device", "full")
        other_columns = [column for column in encoder.columns if column != "device"]
        return cls(
            Lookup.computed(devices, ["device"]),
            replace(encoder, columns=other_columns),
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Lookups":
        """Build lookups from the `device_lookup` and `encoding_rows` tables in `data_dir`."""
        encoding_rows = read_table(spark, data_dir, "encoding_rows")
        encoder = TargetEncoder.fit(encoding_rows, schemas.CATEGORIES)
        return cls.of(read_table(spark, data_dir, "device_lookup"), encoder)

    @classmethod
    def from_run(cls, spark: SparkSession, run_dir: str) -> "Lookups":
        """Load a finished run's lookups, using category counts to avoid scanning encoding rows."""
        devices = read_csv(
            spark, f"{run_dir}/{DEVICE_SNAPSHOT_FOLDER}", schemas.DEVICE_LOOKUP
        )
        counts = read_parquet(
            spark, f"{run_dir}/{CATEGORY_COUNTS_FOLDER}", CATEGORY_COUNTS_SCHEMA
        )
        encoder = TargetEncoder(CategoryStatistics.of(counts), schemas.CATEGORIES)
        return cls.of(devices, encoder)

    @classmethod
    def from_published(cls, spark: SparkSession, folder: str) -> "Lookups":
        """Load the gzip CSVs written by `publish_device_snapshot` and `publish_encoding_rows`."""
        devices = read_csv(
            spark, f"{folder}/{DEVICE_SNAPSHOT_FOLDER}", schemas.DEVICE_LOOKUP
        )
        encoding_rows = read_csv(
            spark, f"{folder}/{ENCODING_ROWS_FOLDER}", schemas.ENCODING_ROWS
        )
        return cls.of(devices, TargetEncoder.fit(encoding_rows, schemas.CATEGORIES))

    @classmethod
    def from_maintained(cls, spark: SparkSession, folder: str) -> "Lookups":
        """Load the tables maintained by `refresh_device_lookup` and `add_encoder_counts`."""
        devices = device_lookup_table(spark, folder)
        counts = encoder_counts_table(spark, folder)
        for table in (devices, counts):
            if not table.exists():
                raise FileNotFoundError(f"nothing has been loaded into {table.path}")
        return cls.of(devices.read(), load_stored_encoder(counts))

    def model_inputs(
        self, windowed: DataFrame, *keep: str, source: DataFrame | None = None
    ) -> DataFrame:
        """Return the `keep` columns and model inputs for rows with card window features.

        Missing device window columns come from the lookup and default to 0 for unknown devices.
        If provided, `source` (the rows before windowing) is used to detect hot device keys.
        """
        existing_columns = [
            name for name in schemas.DEVICE_WINDOWS if name in windowed.columns
        ]
        devices = replace(
            self.devices, table=self.devices.table.drop(*existing_columns)
        )
        encoded = self.encoder.transform(
            add_row_features(devices.join(windowed, keys_from=source))
        )
        enc_device = F.coalesce("enc_device", self.encoder.statistics.prior)
        return select_model_inputs(encoded.withColumn("enc_device", enc_device), *keep)

    def batch_inputs(self, transactions: DataFrame) -> DataFrame:
        """Build model inputs for a batch, computing card windows from that batch only."""
        return self.model_inputs(
            build_scoring_windows(transactions), *TRANSACTION_KEY, source=transactions
        )


@dataclass(frozen=True)
class Scorer:
    """A model bundled with its lookups and risk band thresholds."""

    model: Model
    lookups: Lookups
    cuts: Sequence[float] = DEPLOYED_BAND_CUTS

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, lookups: Lookups | None = None
    ) -> "Scorer":
        """Load the deployed `model_weights` from `data_dir`, with fixed band thresholds.

        Lookups are also loaded from `data_dir` unless `lookups` is provided.
        """
        model = LinearModel.from_table(read_table(spark, data_dir, "model_weights"))
        return cls(model, lookups or Lookups.from_tables(spark, data_dir))

    @classmethod
    def from_run(
        cls,
        spark: SparkSession,
        path: str,
        model_name: str = PRODUCTION_MODEL,
        lookups: Lookups | None = None,
    ) -> "Scorer":
        """Load a scorer from the training run at `path`, or the latest finished run under it.

        If provided, `lookups` overrides the run's lookups. Raises `IncompleteRunError` if a
        required artifact is missing.
        """
        run_dir = resolve_finished_run(spark, path, list_scoring_artifacts(model_name))
        model = load_model(spark, f"{run_dir}/{MODELS_FOLDER}/{model_name}")
        all_cuts = read_parquet(
            spark, f"{run_dir}/{BAND_CUTS_FOLDER}", schemas.BAND_CUTS
        )
        cuts = [
            row.cut
            for row in all_cuts.filter(F.col("model_name") == model_name).collect()
        ]
        return cls(
            model,
            lookups or Lookups.from_run(spark, run_dir),
            sorted(cuts, reverse=True),
        )

    def score(
        self, windowed: DataFrame, *keep: str, source: DataFrame | None = None
    ) -> DataFrame:
        """Return the `keep` columns, `probability` and `band` for rows with card windows."""
        passthrough_columns = [
            name for name in keep if name not in schemas.MODEL_INPUTS
        ]
        inputs = self.lookups.model_inputs(
            windowed, *passthrough_columns, source=source
        )
        scored = self.model.predict(inputs, "probability")
        band = risk_band(F.col("probability"), self.cuts)
        return scored.select(*keep, "probability", band.alias("band"))

    def score_lines(self, accepted: DataFrame) -> DataFrame:
        """Score the accepted lines of submitted files, treating each file as a separate batch."""
        windowed = add_card_windows(
            accepted, card=["file_name", "card_id"], sequence="line_no"
        )
        return self.score(windowed, *LINE_KEY, source=accepted)

    def explainer_for(
        self, transactions: DataFrame
    ) -> tuple[LinearExplainer, DataFrame]:
        """Return an explainer using the batch as background data, and the batch's model inputs."""
        if not isinstance(self.model, LinearModel):
            raise TypeError("only a linear model's scores can be explained")
        inputs = materialize(self.lookups.batch_inputs(transactions))
        return LinearExplainer.fit(self.model, inputs), inputs


def build_scoring_windows(
    transactions: DataFrame,
    history: DataFrame | None = None,
    live_device_risk: bool = False,
) -> DataFrame:
    """Filter a batch to scorable rows and add card window features, using `history` if provided.

    With `live_device_risk`, device windows are computed from historical labels as in training,
    instead of being read from the snapshot stored with the model.
    """
    batch = filter_with_card_and_date(transactions)
    if history is None and live_device_risk:
        raise ValueError("live device risk needs a labelled history")
    min_date = None if history is None else batch.agg(F.min("tx_date")).first()[0]
    if min_date is None:
        return add_card_windows(batch)

    history = filter_with_card_and_date(history)
    date = F.col("tx_date")
    batch_cards = Lookup.computed(batch.select("card_id").distinct(), ["card_id"])
    card_history = batch_cards.join(
        history.select("card_id", "tx_date", "amount"), "left_semi"
    )
    windowed = add_card_windows(
        batch,
        materialize(
            compact_history_before(card_history, min_date).union(
                card_history.filter(date >= min_date)
            )
        ),
    )
    if not live_device_risk:
        return windowed
    recent_history = history.filter(date >= min_date - risk_lookback())
    risk_source = recent_history.unionByName(
        batch.drop("is_fraud"), allowMissingColumns=True
    )
    return add_delayed_risk(windowed, risk_source)


def score_table(
    transactions: DataFrame,
    scorer: Scorer,
    output: str,
    *,
    history: DataFrame | None = None,
    live_device_risk: bool = False,
    keep: Sequence[str] = TRANSACTION_KEY,
) -> DataFrame:
    """Write the `keep` columns, probability and band to `scores` as CSV with a header."""
    windowed = build_scoring_windows(transactions, history, live_device_risk)
    return write_csv(
        scorer.score(windowed, *keep, source=transactions), f"{output}/scores"
    )


def score_files(
    lines: DataFrame, scorer: Scorer, output: str, layout: FileLayout = SCORING_LAYOUT
) -> DataFrame:
    """Write `scores` for valid lines as CSV with a header, and invalid lines to `quarantine`."""
    accepted = quarantine_bad_lines(lines, layout, output).accepted
    return write_csv(scorer.score_lines(accepted), f"{output}/scores")


def publish_explanations(
    transactions: DataFrame, scorer: Scorer, output: str
) -> DataFrame:
    """Write per-transaction feature `contributions`, then write and return `shap_summary`."""
    explainer, inputs = scorer.explainer_for(transactions)
    write_parquet(explainer.explain(inputs, "tx_id"), f"{output}/contributions")
    return write_parquet(explainer.summarize(inputs), f"{output}/shap_summary")


def publish_review_queue(
    transactions: DataFrame,
    history: DataFrame,
    scorer: Scorer,
    output: str,
    capacity: int = DAILY_CAPACITY,
    rebuild_days: Collection[datetime.date] = (),
) -> DataFrame:
    """Upsert a batch into the daily partitions of `review_queue` and return the full queue.

    Each partition holds that day's highest-risk cards, each with its highest-scoring transaction
    and top contributing feature. Cards with known fraud in the labelled `history` are excluded.
    Ranking uses log-odds, which still distinguish transactions whose probabilities round to 1.

    A batch replaces existing entries for its own transactions, so a rerun overwrites the partition,
    or clears it if no cards remain. Entries from other batches stay in the ranking, so a few
    late-arriving rows do not overwrite a full day. Partitions in `rebuild_days` are rebuilt from
    this batch only.
    """
    path = f"{output}/review_queue"
    fraud_cards = materialize(known_fraud_cards(history))
    explainer, inputs = scorer.explainer_for(transactions)
    # Negate the log-odds so min(struct) picks the highest-risk row, breaking ties by lowest tx_id.
    scored = inputs.select(*TRANSACTION_KEY, (-scorer.model.log_odds()).alias("safety"))
    top_cards = _rank_riskiest_cards(exclude_known_cards(scored, fraud_cards), capacity)
    entries = (
        Lookup.computed(top_cards.select("tx_id", "queue_rank", "safety"), ["tx_id"])
        .join(inputs, "inner")
        .select(*top_cards.columns, explainer.main_reason().alias("main_reason"))
    )

    stored_queue = read_days(transactions.sparkSession, path, entries.schema)
    days_to_clear = set()
    if not stored_queue.isEmpty():
        days_to_clear = {
            *rebuild_days,
            *(day for (day,) in inputs.select("tx_date").distinct().collect()),
        }
        existing = stored_queue.filter(
            F.col("tx_date").isin(days_to_clear.difference(rebuild_days))
        )
        rescored = Lookup.stored(existing, TRANSACTION_KEY).join(scored, "left_semi")
        retained = exclude_known_cards(
            existing.join(rescored, [*TRANSACTION_KEY], "left_anti"), fraud_cards
        )
        entries = materialize(
            _rank_riskiest_cards(entries.unionByName(retained), capacity, "main_reason")
        )
        days_to_clear -= {
            day for (day,) in entries.select("tx_date").distinct().collect()
        }

    probability = sigmoid(-F.col("safety"))
    queue = entries.repartition("tx_date").withColumns(
        {"probability": probability, "band": risk_band(probability, scorer.cuts)}
    )
    return write_days(queue, path, emptied=days_to_clear).select(
        "tx_date",
        "queue_rank",
        "card_id",
        "tx_id",
        "probability",
        "band",
        "main_reason",
    )


def _rank_riskiest_cards(
    scored: DataFrame, capacity: int, *extra_columns: str
) -> DataFrame:
    """Return the top `capacity` cards per day with `queue_rank`, by each card's lowest `safety`."""
    riskiest_per_card = (
        scored.groupBy("tx_date", "card_id")
        .agg(F.min(F.struct("safety", "tx_id", *extra_columns)).alias("worst"))
        .select("tx_date", "card_id", "worst.*")
    )
    return top_k(
        riskiest_per_card, ["tx_date"], ["safety", "card_id"], capacity, "queue_rank"
    )
