"""Ingest external CSV files as numbered lines, then parse and validate each line.

Lines are distributed across tasks regardless of their file, so one huge file is no slower than many
small ones. Only a file's header is shared between tasks.
"""

import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.functions.codegen import without_whole_stage_codegen
from riskloom.functions.csv_text import is_missing, split_fields, parse_value
from riskloom.functions.numbers import array_literal
from riskloom.functions.transactions import all_not_null
from riskloom.operators.joins import Lookup
from riskloom.runtime import materialize, create_small_dataframe
from riskloom.sources.folders import resolve_folder_path, list_hidden_entries


@dataclass(frozen=True)
class FileLayout:
    """A CSV file's separator and required columns, which may appear in any order.

    `headers` maps column names to header names where the two differ.
    """

    columns: StructType
    separator: str
    headers: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or self.separator.isalnum()
            or self.separator == '"'
        ):
            raise ValueError(
                "the separator must be one character, and no letter, digit or quote"
            )


TRAINING_LAYOUT = FileLayout(schemas.TRAINING_FILE, ",")
SCORING_LAYOUT = FileLayout(schemas.SCORING_FILE, ";")

_TEXT_BLOCKS_SCHEMA = schemas.schema(
    file_name=schemas.STRING, block_start=schemas.BIGINT, line_text=schemas.STRING
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines at or under `path`, tagged by file and block, plus one row per hidden file."""
    text_df = spark.read.text(path, recursiveFileLookup=True)
    return tag_text_blocks(text_df, path).union(build_hidden_file_rows(spark, path))


def build_hidden_file_rows(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with null `line_text` for each hidden file or folder that Spark skips."""
    prefix = resolve_folder_path(spark, path).rstrip("/") + "/"
    rows = [
        (entry.removeprefix(prefix), 0, None)
        for entry in list_hidden_entries(spark, path)
    ]
    return create_small_dataframe(spark, rows, _TEXT_BLOCKS_SCHEMA)


def tag_text_blocks(text_df: DataFrame, path: str) -> DataFrame:
    """Tag each line of a text source with its file name, relative to `path`, and block offset."""
    # File paths are URL-encoded, except that plus signs are literal.
    file_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    folder_pattern = re.escape(
        resolve_folder_path(text_df.sparkSession, path).rstrip("/")
    )
    return text_df.select(
        F.regexp_replace(file_path, rf"\A[^/]*(//[^/]*)?{folder_pattern}/", "").alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )


def add_block_positions(lines_df: DataFrame) -> DataFrame:
    """Add `place`, an id that increases in read order within each `tag_text_blocks` block."""
    return lines_df.withColumn("place", F.monotonically_increasing_id())


def assign_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Convert `block_start` and `place` of materialized lines to a zero-based `line_no` per file.

    Only per-block line counts are needed, which avoids sorting the lines.
    """
    block_key = ["file_name", "block_start"]
    cumulative_window = Window.partitionBy("file_name").orderBy("block_start")
    n_preceding_lines = F.sum("n_lines").over(cumulative_window) - F.col("n_lines")
    offsets_df = (
        lines_df.groupBy(*block_key)
        .agg(F.count("*").alias("n_lines"), F.min("place").alias("first_place"))
        .select(*block_key, (n_preceding_lines - F.col("first_place")).alias("shift"))
    )
    return (
        Lookup.computed(offsets_df, block_key)
        .join(lines_df)
        .withColumn("line_no", F.col("place") + F.col("shift"))
        .drop("block_start", "place", "shift")
    )


@dataclass(frozen=True)
class CheckedLines:
    """All non-empty data lines, with their parsed values and validation `outcome`.

    The outcome is the first of these that applies:

    - `hidden_file`: the file or folder name starts with `_` or `.`, so it was not read
    - `bad_header`: the file has no header, or the header is missing a required column
    - `bad_shape`: a quote is unclosed, or the field count differs from the header's
    - `bad_value`: a field cannot be parsed as its column's type
    - `no_key`: `card_id` or `tx_date` is missing
    - `accepted`
    """

    lines: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        return self.lines.select("file_name", "line_no", "outcome")

    @property
    def accepted(self) -> DataFrame:
        return self.lines.filter(F.col("outcome") == "accepted").drop(
            "outcome", "line_text"
        )

    @property
    def rejected(self) -> DataFrame:
        return self.lines.filter(F.col("outcome") != "accepted").select(
            "file_name", "line_no", "line_text", F.col("outcome").alias("reason")
        )


def check_lines(
    lines_df: DataFrame,
    layout: FileLayout,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> CheckedLines:
    """Split, parse and validate each line once, using its file's header.

    `lines_df` either has a `line_no` column (0 for headers) or comes from `tag_text_blocks`. In the
    latter case, line numbers are assigned from the single copy that `materialize_fn` stores.
    """
    is_numbered = "line_no" in lines_df.columns
    if is_numbered:
        position_cols = ["line_no"]
        headers_df = lines_df.filter("line_no = 0")
    else:
        first_line = F.min_by("line_text", "place").alias("line_text")
        first_blocks_df = add_block_positions(lines_df.filter("block_start = 0"))
        headers_df = first_blocks_df.groupBy("file_name").agg(first_line)
        position_cols = ["block_start", "place"]
        lines_df = add_block_positions(lines_df)

    data_cols = layout.columns.names
    raw_values = {
        name: F.get("fields", F.get("positions", index))
        for index, name in enumerate(data_cols)
    }
    parsed_values = {
        c.name: parse_value(raw_values[c.name], c.dataType) for c in layout.columns
    }
    non_string_cols = [c.name for c in layout.columns if c.dataType != schemas.STRING]
    parse_failures = (
        F.isnull(name) & ~is_missing(raw_values[name]) for name in non_string_cols
    )
    outcome = (
        F.when(F.isnull("line_text"), "hidden_file")
        .when(F.isnull("positions"), "bad_header")
        .when(~F.equal_null(F.array_size("fields"), "n_fields"), "bad_shape")
        .when(reduce(operator.or_, parse_failures), "bad_value")
        .when(~all_not_null("card_id", "tx_date"), "no_key")
        .otherwise("accepted")
    )
    rejected_text = F.when(F.col("outcome") != "accepted", F.col("line_text"))
    checked_df = materialize_fn(
        Lookup.computed(_parse_valid_headers(headers_df, layout), ["file_name"])
        .join(lines_df)
        .withColumn("fields", split_fields(F.col("line_text"), layout.separator))
        .withColumns(
            {
                **parsed_values,
                "card_id": without_whole_stage_codegen(parsed_values["card_id"]),
            }
        )
        .withColumn("outcome", outcome)
        .select(
            "file_name",
            *position_cols,
            *data_cols,
            "outcome",
            rejected_text.alias("line_text"),
        )
    )
    numbered_df = checked_df if is_numbered else assign_line_numbers(checked_df)
    reported_df = numbered_df.filter(_is_reported())
    return CheckedLines(
        reported_df.select("file_name", "line_no", *data_cols, "outcome", "line_text")
    )


def _is_reported() -> Column:
    is_data_line = (F.col("line_no") != 0) & ~F.col("line_text").eqNullSafe("")
    return is_data_line | (F.col("outcome") == "hidden_file")


def _parse_valid_headers(headers_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return `n_fields` and the layout's column `positions` for each file with a valid header."""
    required_headers = (layout.headers.get(name, name) for name in layout.columns.names)
    positions = F.transform(
        array_literal(required_headers, schemas.STRING),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    return (
        headers_df.withColumn(
            "names", split_fields(F.col("line_text"), layout.separator)
        )
        .select(
            "file_name",
            F.array_size("names").alias("n_fields"),
            positions.alias("positions"),
        )
        .filter(F.array_min("positions") >= 0)
    )
