import pandas as pd
import pytest

from riskloom.cli import main
from riskloom.plans.training import train_for_scoring
from riskloom.schemas import (
    CARD_TRANSACTIONS,
    SCORING_FILE,
    SPANISH_HEADERS,
    TRAINING_FILE,
)
from tests.support import generate_dirty_records, write_csv


def run(*args):
    main([str(arg) for arg in args])


def test_trains_and_scores_csv_files_end_to_end(spark, tmp_path, capsys):
    history_path = tmp_path / "history.csv"
    upload_path = tmp_path / "upload.csv"
    new_records = generate_dirty_records(30, seed=1)
    write_csv(
        history_path,
        generate_dirty_records(600),
        TRAINING_FILE.names,
        ",",
        SPANISH_HEADERS,
    )
    write_csv(upload_path, new_records, SCORING_FILE.names, ";", SPANISH_HEADERS)

    runs_dir = tmp_path / "runs"
    output_dir = tmp_path / "output"
    options = [
        "--csv",
        "--spanish-headers",
        "--start",
        "2019-12-20",
        "--train-days",
        25,
    ]
    run(
        "train",
        history_path,
        runs_dir,
        *options,
        "--models",
        "logistic_regression",
        "--show",
        5,
    )
    assert "card_precision_100" in capsys.readouterr().out
    for _ in range(2):
        run(
            "score-files",
            upload_path,
            output_dir,
            "--spanish-headers",
            "--run",
            runs_dir,
        )

    scores = pd.concat(map(pd.read_csv, output_dir.glob("scores/*.csv"))).sort_values(
        "line_no"
    )
    assert list(scores.columns) == [
        "file_name",
        "line_no",
        "card_id",
        "probability",
        "band",
    ]
    expected_card_ids = [
        r["card_id"] for r in new_records if None not in (r["card_id"], r["tx_date"])
    ]
    assert scores["card_id"].tolist() == expected_card_ids
    assert len(pd.read_parquet(output_dir / "quarantine")) == 30 - len(
        expected_card_ids
    )


def test_evaluate_supports_multiple_capacities(spark, small_data_dir, tmp_path):
    run(
        "evaluate",
        f"{small_data_dir}/backtest_scores.parquet",
        tmp_path,
        "--capacity",
        5,
        10,
    )
    leaderboard = pd.read_parquet(tmp_path / "leaderboard")
    assert list(leaderboard.columns[-2:]) == ["card_precision_5", "card_precision_10"]
    assert len(pd.read_parquet(tmp_path / "band_cuts")) == 9 * len(leaderboard)


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("features {history}", "features"),
        ("add-features {history} --load-id first", "card_windows"),
        ("explain {new} --deployed {data}", "contributions"),
        (
            "queue {new} --deployed {data} --history {history} --capacity 3",
            "review_queue",
        ),
        ("monitor {history}* --table daily-stats", "daily_stats"),
        ("watch-labels {new}* --reports {data}/label_reports*", "pairs"),
    ],
)
def test_command_writes_output_table(spark, small_data_dir, tmp_path, command, written):
    paths = {
        "data": small_data_dir,
        "history": f"{small_data_dir}/card_transactions.parquet",
        "new": f"{small_data_dir}/new_transactions.parquet",
    }
    subcommand, input_path, *options = (arg.format(**paths) for arg in command.split())
    run(subcommand, input_path, tmp_path, *options)
    assert not spark.read.parquet(
        f"{tmp_path}/{written}", recursiveFileLookup=True
    ).isEmpty()


def test_scoring_requires_model(capsys):
    with pytest.raises(SystemExit):
        run("score-files", "in", "out")
    assert "--run" in capsys.readouterr().err


def test_scoring_with_incrementally_updated_lookups(spark, small_data_dir, tmp_path):
    history_path, new_path = (
        f"{small_data_dir}/{prefix}_transactions.parquet" for prefix in ("card", "new")
    )
    lookups_dir = tmp_path / "lookups"
    score_args = [
        "score-table",
        new_path,
        tmp_path,
        "--deployed",
        small_data_dir,
        "--lookups",
        lookups_dir,
    ]
    initial_lookup_path = f"{small_data_dir}/device_lookup.parquet"
    run(
        "refresh-devices",
        history_path,
        lookups_dir,
        "--adopt",
        initial_lookup_path,
        "--load-id",
        "january",
    )
    with pytest.raises(FileNotFoundError, match="encoder_counts"):
        run(*score_args)
    run("add-counts", history_path, lookups_dir, "--load-id", "history")
    run(*score_args)
    scores = pd.concat(map(pd.read_csv, tmp_path.glob("scores/*.csv")))
    assert len(scores) == len(
        pd.read_parquet(new_path).dropna(subset=["card_id", "tx_date"])
    )


def test_published_lookups_reproduce_training_run_scores(
    spark, small_data_dir, tmp_path
):
    history_path, new_path = (
        f"{small_data_dir}/{prefix}_transactions.parquet" for prefix in ("card", "new")
    )
    runs_dir = tmp_path / "runs"
    published_dir = tmp_path / "published"
    train_for_scoring(spark.read.parquet(history_path), str(runs_dir))
    run("publish-lookups", history_path, published_dir)
    results = []
    for options in ([], ["--published", published_dir]):
        run("score-table", new_path, tmp_path, "--run", runs_dir, *options)
        scores = pd.concat(map(pd.read_csv, tmp_path.glob("scores/*.csv")))
        results.append(scores.set_index("tx_id").sort_index())
    pd.testing.assert_frame_equal(*results, rtol=1e-12)


def test_merged_labels_are_exported_as_training_data(spark, small_data_dir, tmp_path):
    new_path = f"{small_data_dir}/new_transactions.parquet"
    store_dir = tmp_path / "store"
    reports_path = f"{small_data_dir}/label_reports.parquet"
    run(
        "merge-labels",
        reports_path,
        store_dir,
        "--transactions",
        new_path,
        "--load-id",
        "march",
    )
    run("export-labelled", store_dir, tmp_path, "--genuine-before", "2020-02-17")
    labelled_df = spark.read.parquet(f"{tmp_path}/labelled")
    assert labelled_df.schema == CARD_TRANSACTIONS and labelled_df.count() == len(
        pd.read_parquet(new_path)
    )
    assert labelled_df.where("is_fraud").count() > 0
    assert (
        str(labelled_df.where("is_fraud IS NULL").agg({"tx_date": "min"}).first()[0])
        == "2020-02-17"
    )
