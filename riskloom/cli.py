"""Command-line interface: one subcommand per job, each taking an input and an output folder."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.models.classifiers import CLASSIFIERS, PRODUCTION_MODEL, get_classifiers
from riskloom.models.learning_curve import learning_curve
from riskloom.operators import resampling
from riskloom.operators.card_precision import DAILY_CAPACITY
from riskloom.operators.time_splits import DEFAULT_PERIODS, Periods
from riskloom.plans import (
    evaluation,
    exploration,
    features,
    ingestion,
    lookups,
    scoring,
    training,
)
from riskloom.plans.labels import LabelledStore
from riskloom.plans.matrix import build_training_matrix
from riskloom.runtime import build_session
from riskloom.sources.submitted_files import (
    SCORING_LAYOUT,
    TRAINING_LAYOUT,
    FileLayout,
    read_lines,
)
from riskloom.sources.tables import read_parquet, write_parquet
from riskloom.streaming.base import MAX_BATCH_BYTES, read_parquet_stream
from riskloom.streaming.cards import RollingSpend, TransactionScoring
from riskloom.streaming.files import FileScoring
from riskloom.streaming.labels import LabelJoin
from riskloom.streaming.monitoring import DailyStats, DeviceRisk, TopCards

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

_MONITORS = {
    "rolling-spend": (RollingSpend, schemas.NEW_TRANSACTIONS),
    "device-risk": (DeviceRisk, schemas.CARD_TRANSACTIONS),
    "daily-stats": (DailyStats, schemas.CARD_TRANSACTIONS),
    "top-cards": (TopCards, schemas.BACKTEST_SCORES),
}


def _resolve_layout(layout: FileLayout, args: Arguments) -> FileLayout:
    return (
        replace(layout, headers=schemas.SPANISH_HEADERS)
        if args.spanish_headers
        else layout
    )


def _build_periods(args: Arguments) -> Periods:
    return Periods(args.start, args.train_days, args.delay_days, args.test_days)


def _build_rebalancer(args: Arguments) -> training.Rebalance:
    if args.rebalance == "oversample":
        return partial(resampling.oversample, factor=args.oversampling_factor)
    ratios = {"ratio": args.smote_ratio, "undersample_to": args.undersampling_ratio}
    return partial(training.smote_then_undersample, **ratios)


def _read_labelled(spark: SparkSession, args: Arguments) -> DataFrame:
    if not args.csv:
        return read_parquet(spark, args.input, schemas.CARD_TRANSACTIONS)
    lines = read_lines(spark, args.input)
    layout = _resolve_layout(TRAINING_LAYOUT, args)
    ingested = ingestion.ingest_files(lines, f"{args.output}/ingested", layout)
    return ingested.select(*schemas.CARD_TRANSACTIONS.names)


def _read_unlabelled(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_parquet(spark, args.input, schemas.NEW_TRANSACTIONS)


def _read_history(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return (
        read_parquet(spark, args.history, schemas.CARD_TRANSACTIONS)
        if args.history
        else None
    )


def _load_scorer(spark: SparkSession, args: Arguments) -> scoring.Scorer:
    lookup_overrides = None
    if args.lookups:
        lookup_overrides = scoring.Lookups.from_maintained(spark, args.lookups)
    elif args.published:
        lookup_overrides = scoring.Lookups.from_published(spark, args.published)
    if args.run:
        return scoring.Scorer.from_run(spark, args.run, args.model, lookup_overrides)
    return scoring.Scorer.from_tables(spark, args.deployed, lookup_overrides)


def _read_stream(
    spark: SparkSession, args: Arguments, path: str, columns: StructType
) -> DataFrame:
    return read_parquet_stream(spark, path, columns, args.max_batch_bytes)


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load labelled comma-separated files into a typed table, quarantining invalid lines."""
    lines = read_lines(spark, args.input)
    return ingestion.ingest_files(
        lines, args.output, _resolve_layout(TRAINING_LAYOUT, args)
    )


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate semicolon-separated files line by line, without scoring them."""
    lines = read_lines(spark, args.input)
    outcomes = ingestion.validate_files(
        lines, args.output, _resolve_layout(SCORING_LAYOUT, args)
    )
    return outcomes.groupBy("outcome").count()


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write data profiling reports for labelled transactions."""
    return exploration.profile_transactions(
        _read_labelled(spark, args), args.output, _build_periods(args)
    )


def _features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the feature table from labelled transactions."""
    return features.build_feature_table(_read_labelled(spark, args), args.output)


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit and compare models, and publish them as a run that scoring can load."""
    return training.train_and_backtest(
        _read_labelled(spark, args),
        args.output,
        _build_periods(args),
        get_classifiers(*args.models),
        _build_rebalancer(args),
    )


def _backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain and test one model on successive time splits."""
    periods = _build_periods(args)
    start_dates = [periods.day(i * args.step_days) for i in range(args.splits)]
    transactions = _read_labelled(spark, args)
    return training.rolling_backtest(
        transactions, args.output, start_dates, periods, args.model
    )


def _learning_curve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute learning curves to show whether more training data would help."""
    matrix = build_training_matrix(
        _read_labelled(spark, args), args.output, _build_periods(args)
    )
    curve = learning_curve(matrix.train, get_classifiers(*args.models))
    return write_parquet(curve, f"{args.output}/learning_curve")


def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the leaderboard, decile reports and risk band thresholds for a score table."""
    scores = read_parquet(spark, args.input, schemas.BACKTEST_SCORES)
    evaluation.publish_decile_reports(scores, args.output)
    evaluation.publish_band_cuts(scores, args.output)
    return evaluation.publish_leaderboard(scores, args.output, args.capacity)


def _score_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a semicolon-separated file, or each file in a folder."""
    lines = read_lines(spark, args.input)
    layout = _resolve_layout(SCORING_LAYOUT, args)
    return scoring.score_files(lines, _load_scorer(spark, args), args.output, layout)


def _score_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a table of unlabelled transactions."""
    return scoring.score_table(
        _read_unlabelled(spark, args),
        _load_scorer(spark, args),
        args.output,
        history=_read_history(spark, args),
        live_device_risk=args.live_device_risk,
    )


def _explain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write each feature's contribution to the scores of unlabelled transactions."""
    return scoring.publish_explanations(
        _read_unlabelled(spark, args), _load_scorer(spark, args), args.output
    )


def _build_review_queue(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the daily card review queue for investigators."""
    batch = _read_unlabelled(spark, args)
    history = _read_history(spark, args)
    scorer = _load_scorer(spark, args)
    return scoring.publish_review_queue(
        batch, history, scorer, args.output, args.capacity, args.rebuild_days
    )


def _add_features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the stored window features with a batch of labelled transactions."""
    store = features.FeatureStore(spark, args.output)
    store.add(args.load_id, read_parquet(spark, args.input, schemas.CARD_TRANSACTIONS))
    return store.cards.read()


def _add_counts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the stored category counts with a batch of labelled transactions."""
    table = lookups.encoder_counts_table(spark, args.output)
    categories_df = lookups.with_categories(
        _read_labelled(spark, args), _read_history(spark, args)
    )
    lookups.add_encoder_counts(table, args.load_id, categories_df)
    return table.read()


def _publish_lookups(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a training period's device snapshot and encoding rows as gzip CSV."""
    transactions = _read_labelled(spark, args)
    periods = _build_periods(args)
    lookups.publish_encoding_rows(
        lookups.training_categories(transactions, periods), args.output
    )
    return lookups.publish_device_snapshot(transactions, args.output, periods)


def _refresh_devices(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a training period's device snapshot into the stored lookup."""
    table = lookups.device_lookup_table(spark, args.output)
    if args.adopt:
        lookups.bootstrap_device_lookup(
            table, read_parquet(spark, args.adopt, schemas.DEVICE_LOOKUP)
        )
    lookups.refresh_device_lookup(
        table, args.load_id, _read_labelled(spark, args), _build_periods(args)
    )
    return table.read()


def _merge_labels(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a batch of label reports into the stored transactions."""
    store = LabelledStore(spark, args.output)
    if args.transactions:
        new_transactions = read_parquet(
            spark, args.transactions, schemas.NEW_TRANSACTIONS
        )
        store.add_transactions(args.load_id, new_transactions)
    store.merge_reports(
        args.load_id, read_parquet(spark, args.input, schemas.LABEL_REPORTS)
    )
    return store.transactions.read()


def _export_labelled(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the output of `merge-labels` as a table of labelled transactions to train on."""
    training_df = LabelledStore(spark, args.input).training_rows(args.genuine_before)
    return write_parquet(training_df, f"{args.output}/labelled")


def _watch_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Watch a folder and score each new semicolon-separated file once."""
    job = FileScoring(
        spark,
        args.output,
        _load_scorer(spark, args),
        _resolve_layout(SCORING_LAYOUT, args),
    )
    return job.watch(args.input, args.every)


def _watch_transactions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score transactions streamed from a folder, maintaining per-card state."""
    job = TransactionScoring(spark, args.output, _load_scorer(spark, args))
    return job.run(
        _read_stream(spark, args, args.input, schemas.NEW_TRANSACTIONS),
        every=args.every,
    )


def _watch_labels(spark: SparkSession, args: Arguments) -> DataFrame:
    """Join transactions streamed from one folder with label reports streamed from another."""
    transactions = _read_stream(spark, args, args.input, schemas.NEW_TRANSACTIONS)
    reports = _read_stream(spark, args, args.reports, schemas.LABEL_REPORTS)
    return LabelJoin(spark, args.output).run(transactions, reports, every=args.every)


def _monitor(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update a monitoring table with rows streamed from a folder."""
    job_class, schema = _MONITORS[args.table]
    stream = _read_stream(spark, args, args.input, schema)
    return job_class(spark, args.output).run(stream, every=args.every)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    header_opts = argparse.ArgumentParser(add_help=False)
    header_opts.add_argument(
        "--spanish-headers",
        action="store_true",
        help="CSV columns have their Spanish names",
    )
    labelled_opts = argparse.ArgumentParser(add_help=False, parents=[header_opts])
    labelled_opts.add_argument(
        "--csv", action="store_true", help="the input is CSV, not Parquet"
    )

    period_opts = argparse.ArgumentParser(add_help=False)
    period_opts.add_argument(
        "--start",
        type=datetime.date.fromisoformat,
        default=DEFAULT_PERIODS.start,
        help="first training day",
    )
    for name in ("train", "delay", "test"):
        days = getattr(DEFAULT_PERIODS, f"{name}_days")
        period_opts.add_argument(
            f"--{name}-days", type=int, default=days, help=f"default {days}"
        )

    model_opts = argparse.ArgumentParser(add_help=False)
    model_opts.add_argument("--model", choices=CLASSIFIERS, default=PRODUCTION_MODEL)
    models_opts = argparse.ArgumentParser(add_help=False)
    models_opts.add_argument(
        "--models", nargs="+", choices=CLASSIFIERS, default=list(CLASSIFIERS)
    )

    scorer_opts = argparse.ArgumentParser(add_help=False, parents=[model_opts])
    source_group = scorer_opts.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--run", help="output folder of `train`, or one run inside it"
    )
    source_group.add_argument(
        "--deployed", help="folder with the weight and lookup tables"
    )
    lookup_group = scorer_opts.add_mutually_exclusive_group()
    lookup_group.add_argument(
        "--lookups",
        help="use fresher lookups: output folder of `refresh-devices` and `add-counts`",
    )
    lookup_group.add_argument(
        "--published", help="use gzip CSV lookups: output folder of `publish-lookups`"
    )

    load_opts = argparse.ArgumentParser(add_help=False)
    load_opts.add_argument(
        "--load-id", required=True, help="a load with this id is applied only once"
    )
    trigger_opts = argparse.ArgumentParser(add_help=False)
    trigger_opts.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_opts = argparse.ArgumentParser(add_help=False, parents=[trigger_opts])
    stream_opts.add_argument(
        "--max-batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="input per micro-batch",
    )

    parser = argparse.ArgumentParser(
        prog="riskloom", description="Card-fraud jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.add_argument("input", help="file or folder to read")
        subparser.add_argument("output", help="folder to write to")
        subparser.add_argument(
            "--show", type=int, default=0, metavar="N", help="print N result rows"
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("ingest", _ingest, header_opts)
    add_command("validate", _validate, header_opts)
    add_command("profile", _profile, labelled_opts, period_opts)
    add_command("features", _features, labelled_opts)

    train = add_command("train", _train, labelled_opts, period_opts, models_opts)
    train.add_argument(
        "--rebalance", choices=["oversample", "smote"], default="oversample"
    )
    for option, default, help_text in (
        (
            "--oversampling-factor",
            resampling.OVERSAMPLING_FACTOR,
            "frauds drawn per fraud",
        ),
        (
            "--smote-ratio",
            resampling.SMOTE_RATIO,
            "frauds per genuine row with synthetic ones",
        ),
        (
            "--undersampling-ratio",
            resampling.UNDERSAMPLING_RATIO,
            "the same after dropping rows",
        ),
    ):
        train.add_argument(option, type=type(default), default=default, help=help_text)
    backtest = add_command(
        "backtest", _backtest, labelled_opts, period_opts, model_opts
    )
    backtest.add_argument("--splits", type=int, default=3)
    backtest.add_argument(
        "--step-days", type=int, default=5, help="days between their starts"
    )
    add_command(
        "learning-curve", _learning_curve, labelled_opts, period_opts, models_opts
    )
    evaluate = add_command("evaluate", _evaluate)
    evaluate.add_argument(
        "--capacity",
        type=int,
        nargs="+",
        default=[DAILY_CAPACITY],
        help="cards checked a day",
    )

    add_command("score-files", _score_files, header_opts, scorer_opts)
    score_table = add_command("score-table", _score_table, scorer_opts)
    score_table.add_argument(
        "--history", help="stored transactions for the card windows to see"
    )
    score_table.add_argument(
        "--live-device-risk",
        action="store_true",
        help="take device risk from the history, too",
    )
    add_command("explain", _explain, scorer_opts)
    queue = add_command("queue", _build_review_queue, scorer_opts)
    queue.add_argument("--history", required=True, help="labelled transactions")
    queue.add_argument(
        "--capacity", type=int, default=DAILY_CAPACITY, help="cards checked a day"
    )
    queue.add_argument(
        "--rebuild-days",
        type=datetime.date.fromisoformat,
        nargs="+",
        default=[],
        help="days whose lists are made from this batch alone",
    )

    add_command("publish-lookups", _publish_lookups, labelled_opts, period_opts)
    add_command("add-features", _add_features, load_opts)
    counts = add_command("add-counts", _add_counts, labelled_opts, load_opts)
    counts.add_argument(
        "--history", help="earlier transactions for the day gaps to see"
    )
    refresh = add_command(
        "refresh-devices", _refresh_devices, labelled_opts, period_opts, load_opts
    )
    refresh.add_argument("--adopt", help="an existing device lookup to start from")
    merge = add_command("merge-labels", _merge_labels, load_opts)
    merge.add_argument("--transactions", help="unlabelled transactions to store first")
    add_command("export-labelled", _export_labelled).add_argument(
        "--genuine-before",
        type=datetime.date.fromisoformat,
        help="transactions before this day that have no verdict count as genuine",
    )

    add_command("watch-files", _watch_files, header_opts, scorer_opts, trigger_opts)
    add_command("watch-transactions", _watch_transactions, scorer_opts, stream_opts)
    add_command("watch-labels", _watch_labels, stream_opts).add_argument(
        "--reports", required=True
    )
    add_command("monitor", _monitor, stream_opts).add_argument(
        "--table", required=True, choices=_MONITORS
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if args.show:
        result.show(args.show, truncate=40)
