import gzip
from dataclasses import replace

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.plans.ingestion import ingest_files, validate_files
from riskloom.runtime import materialize, new_scratch_folder, create_small_dataframe
from riskloom.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FILE_LINES,
    SPANISH_HEADERS,
    STRING,
    schema,
)
from riskloom.sources.loaded_table import (
    VersionedTable,
    partition_by_bucket,
    partition_by_week,
    get_week_partitions,
)
from riskloom.sources.loads import ascending_loads, mixed_loads
from riskloom.sources.runs import (
    IncompleteRunError,
    finish_run,
    resolve_finished_run,
    start_run,
)
from riskloom.sources.submitted_files import (
    FileLayout,
    check_lines,
    assign_line_numbers,
    read_lines,
    add_block_positions,
)
from riskloom.sources.tables import write_csv, write_days
from tests.support import day, settings

LAYOUT = FileLayout(
    schema(card_id=BIGINT, tx_date=DATE, amount=DOUBLE, device=STRING), ";"
)
KEY_VALUE_SCHEMA = schema(key=BIGINT, value=STRING)


def make_file_lines_df(spark, **files):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines)
        if text is not None
    ]
    return create_small_dataframe(spark, rows, FILE_LINES)


def read_numbered_lines(spark, path):
    lines_df = assign_line_numbers(
        materialize(add_block_positions(read_lines(spark, path)))
    )
    return lines_df.select(*FILE_LINES.names)


def test_validation_assigns_first_matching_outcome_to_each_line(
    spark, tmp_path, any_size
):
    # Synthetic lines, most of them intentionally malformed.
    cases = {
        '"a;""b";7;x;2020-01-02;1.5': "accepted",
        '"NA";7;;2020-01-02;null': "accepted",
        "d;7;x;2020-01-02": "bad_shape",
        "d;7;x;2020-01-02;oops;more": "bad_shape",
        'd;7;x;2020-01-02;"1.5': "bad_shape",
        "d;;x;2020-02-30;1.5": "bad_value",
        "device;card_id;branch;tx_date;amount": "bad_value",
        "d;N/A;x;2020-01-02;1.5": "no_key",
    }
    lines_df = make_file_lines_df(
        spark,
        good=['device;"card_id";branch;tx_date;amount', *cases, ""],
        lacking=["device;card_id;tx_date;Amount", 'd;7;2020-01-02;"1'],
        headless=[None, "7;2020-01-02;1;d"],
        empty=["card_id;tx_date;amount;device"],
    )
    outcomes = sorted(validate_files(lines_df, str(tmp_path), LAYOUT).collect())
    assert [row.outcome for row in outcomes] == [
        *cases.values(),
        "bad_header",
        "bad_header",
    ]
    assert sorted(spark.read.parquet(f"{tmp_path}/accepted").collect()) == [
        ("good", 1, 7, day(0), 1.5, 'a;"b'),
        ("good", 2, 7, day(0), None, None),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").filter(
        "file_name = 'good'"
    )
    rejected = {text: reason for text, reason in cases.items() if reason != "accepted"}
    assert dict(quarantine_df.select("line_text", "reason").collect()) == rejected


def test_maps_header_aliases_to_columns(spark):
    lines_df = make_file_lines_df(
        spark, f=["monto;fecha;dispositivo;ID_USER", "2;2020-01-02;d;7"]
    )
    accepted_df = check_lines(
        lines_df, replace(LAYOUT, headers=SPANISH_HEADERS)
    ).accepted
    assert accepted_df.collect() == [("f", 1, 7, day(0), 2.0, "d")]


def test_ingestion_assigns_deterministic_ids_by_file_and_line(spark, tmp_path):
    header = "card_id;tx_date;amount;device"
    line = "7;2020-01-02;1;d"
    lines_df = make_file_lines_df(
        spark, b=[header, line], a=[header, line, "cut", line], B=[header, line]
    )
    for source_df in (lines_df, lines_df.repartition(4)):
        ids_df = ingest_files(source_df, str(tmp_path), LAYOUT).select(
            "tx_id", "file_name", "line_no"
        )
        assert sorted(ids_df.collect()) == [
            (0, "B", 1),
            (1, "a", 1),
            (2, "a", 3),
            (3, "b", 1),
        ]


def test_line_numbers_are_preserved_across_file_blocks(spark, tmp_path):
    texts = [f"line {line_no}" if line_no % 50 else "" for line_no in range(1, 3000)]
    (tmp_path / "big 50%+é.csv").write_bytes("\r\n".join(texts).encode("utf-8-sig"))
    (tmp_path / "small.csv.gz").write_bytes(gzip.compress(b"x\ny\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines = sorted(read_numbered_lines(spark, str(tmp_path)).collect())
    expected = [("big 50%+é.csv", line_no, text) for line_no, text in enumerate(texts)]
    assert lines == [*expected, ("small.csv.gz", 0, "x"), ("small.csv.gz", 1, "y")]


def test_same_named_files_in_different_directories_are_distinct(spark, tmp_path):
    for branch in ("north", "south"):
        (tmp_path / branch).mkdir()
        (tmp_path / branch / "upload.csv").write_text(branch)
    lines = read_numbered_lines(spark, f"{tmp_path}/*/upload.csv").collect()
    assert len({row.file_name for row in lines}) == 2
    assert [row.line_no for row in lines] == [0, 0]


def test_every_submitted_file_is_ingested_or_quarantined(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    content = "card_id;tx_date;amount;device\n\n" + "7;2020-01-02;1;d\n" * 400 + "cut"
    for name in (
        "a.csv",
        "_b.csv",
        "sub/deep/c.csv",
        "sub/.d.csv",
        "_old/e.csv",
        "_SUCCESS",
    ):
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        ingested_df = ingest_files(
            read_lines(spark, str(input_dir)), f"{tmp_path}/out", LAYOUT
        )

    expected_lines = [
        (name, n) for name in ("a.csv", "sub/deep/c.csv") for n in range(2, 402)
    ]
    ids = sorted(ingested_df.select("tx_id", "file_name", "line_no").collect())
    assert ids == [(tx_id, *line) for tx_id, line in enumerate(expected_lines)]
    assert sorted(spark.read.parquet(f"{tmp_path}/out/quarantine").collect()) == [
        ("_b.csv", 0, None, "hidden_file"),
        ("_old", 0, None, "hidden_file"),
        ("a.csv", 402, "cut", "bad_shape"),
        ("sub/.d.csv", 0, None, "hidden_file"),
        ("sub/deep/c.csv", 402, "cut", "bad_shape"),
    ]


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.none() | st.text(' ,;"\\\n\r\t#aé端'), min_size=20))
@example(
    [None, "", " ", '""', "NA", "null", "\\N", "a\r\nb", "#", "value", "x" * 50_000]
)
def test_text_round_trips_through_gzip_csv(spark, texts):
    df = create_small_dataframe(
        spark, [(t, n) for n, t in enumerate(texts)], schema(value=STRING, n=BIGINT)
    )
    reloaded_df = write_csv(df, new_scratch_folder(spark), "gzip")
    assert [row.value for row in reloaded_df.orderBy("n").collect()] == texts


def test_overwrite_replaces_only_matching_daily_partitions(spark, tmp_path):
    table_schema = schema(tx_date=DATE, value=STRING)
    write_days(
        create_small_dataframe(spark, [(day(0), "old"), (day(1), "old")], table_schema),
        str(tmp_path),
    )
    result_df = write_days(
        create_small_dataframe(spark, [(day(1), "new")], table_schema), str(tmp_path)
    )
    assert sorted(result_df.collect()) == [(day(0), "old"), (day(1), "new")]


def test_upsert_is_idempotent_across_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert table.read().isEmpty()
    table.add(
        "z/first",
        create_small_dataframe(spark, [(1, "a"), (None, "a")], KEY_VALUE_SCHEMA),
    )
    table.add(
        "second",
        create_small_dataframe(spark, [(None, "b"), (3, "b")], KEY_VALUE_SCHEMA),
    )
    table.compact()
    table.add(
        "z/first", create_small_dataframe(spark, [(1, "again")], KEY_VALUE_SCHEMA)
    )
    table.add("third", create_small_dataframe(spark, [(3, None)], KEY_VALUE_SCHEMA))
    assert sorted(table.read().collect(), key=str) == [(1, "a"), (3, None), (None, "b")]


def test_auto_compaction_limits_directories_scanned(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for load_no in range(200):
        table.add(str(load_no), spark.sql(f"SELECT {load_no} AS key, 'a' AS value"))
    assert sorted(row.key for row in table.read().collect()) == list(range(200))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 4
    assert table.has("0") and table.has("199") and not table.has("200")


def test_read_prunes_partitions_of_compacted_loads(spark, tmp_path):
    table_schema = schema(tx_date=DATE, key=BIGINT)
    df = create_small_dataframe(spark, [(day(n), n) for n in range(21)], table_schema)
    weekly_table = VersionedTable(
        spark,
        f"{tmp_path}/dated",
        table_schema,
        ["tx_date"],
        partition_by_week("tx_date"),
    )
    for load_no in range(8):
        weekly_table.add(str(load_no), df.withColumn("key", F.lit(load_no)))
    week_df = weekly_table.read(parts=get_week_partitions(day(8), day(9)))
    assert sorted(week_df.collect()) == [(day(n), 7) for n in range(7, 14)]

    table_options = {
        "partition": partition_by_bucket("key"),
        "fold": lambda merged_df: merged_df.distinct(),
    }
    bucketed_table = VersionedTable(
        spark, f"{tmp_path}/keys", table_schema, **table_options
    )
    bucketed_table.add("twice", df.union(df))
    bucketed_table.compact()
    bucket_df = bucketed_table.read(parts=bucketed_table.parts_of(df.filter("key = 3")))
    assert len(bucket_df.inputFiles()) == 1 and bucket_df.filter("key = 3").count() == 1


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.add("first", create_small_dataframe(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    failing_col = (
        F.when(F.col("id") == 7, F.raise_error("stop")).otherwise("b").alias("value")
    )
    with pytest.raises(PySparkException):
        table.add(
            "second", spark.range(8).select(F.col("id").alias("key"), failing_col)
        )
    assert table.read().collect() == [(1, "a")] and not table.has("second")
    table.add("second", create_small_dataframe(spark, [(1, "b")], KEY_VALUE_SCHEMA))
    assert sorted(table.read().collect()) == [(1, "a"), (1, "b")]


def test_resolves_only_finished_runs_with_required_artifacts(spark, tmp_path):
    root = str(tmp_path)
    first_run = start_run(spark, root)
    spark.range(1).write.parquet(f"{first_run}/model")
    with pytest.raises(IncompleteRunError, match="no finished run"):
        resolve_finished_run(spark, root)

    finish_run(spark, first_run, ["model"])
    spark.range(1).write.parquet(f"{start_run(spark, root)}/model")
    assert (
        resolve_finished_run(spark, root)
        == resolve_finished_run(spark, first_run)
        == first_run
    )
    with pytest.raises(IncompleteRunError, match="lacks cuts"):
        resolve_finished_run(spark, root, ["cuts"])


@pytest.mark.parametrize("cut", [ascending_loads, mixed_loads])
def test_loads_are_deterministic_and_cover_each_row_once(spark, cut):
    loads, repartitioned_loads = (
        [sorted(row.id for row in load_df.collect()) for load_df in cut(df, "id", 4)]
        for df in (spark.range(1000), spark.range(1000).repartition(3))
    )
    assert len(loads) == 4 and all(loads) and loads == repartitioned_loads
    assert sorted(sum(loads, [])) == list(range(1000))
