"""Validation and ingestion of submitted CSV files, stored in a data directory as numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import ingestion
from riskloom.runtime import new_scratch_folder
from riskloom.sources.submitted_files import SCORING_LAYOUT, TRAINING_LAYOUT, FileLayout
from riskloom.sources.tables import read_table

_TYPE_PATTERNS = {
    "bigint": r"-?\d+",
    "int": r"-?\d+",
    "double": r"-?(\d+\.?\d*|\.\d+)",
    "date": r"\d{4}-\d\d-\d\d",
    "boolean": "(?i)(1|0|true|false)",
    "string": ".*",
}


def checked_lines_sql(table: str, layout: FileLayout) -> str:
    """Build SQL that parses each CSV line into typed values and a validation outcome."""
    sep = layout.separator
    columns = layout.columns.names
    text_exprs = ", ".join(
        f"""list_filter([b.fields[list_position(h.fields, '{name}')]],
            lambda x: x NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL'))[1] AS text_{name}"""
        for name in columns
    )
    cast_exprs = ", ".join(
        f"""if(regexp_full_match(text_{name}, '{_TYPE_PATTERNS[dtype]}'),
            try_cast(text_{name} AS {dtype}), NULL) AS {name}"""
        for name, dtype in ((c.name, c.dataType.simpleString()) for c in layout.columns)
    )
    cast_failed = " OR ".join(
        f"(text_{name} IS NOT NULL AND {name} IS NULL)" for name in columns
    )
    return f"""
    WITH raw AS (
        SELECT *, regexp_extract_all(line_text || '{sep}', '("(?:[^"]|"")*"|[^"{sep}]*){sep}', 1)
            AS quoted
        FROM {table}),
    split AS (
        SELECT *, array_to_string(quoted, '{sep}') = line_text AS is_whole,
            list_transform(quoted, lambda x: if(x[1] = '"', replace(x[2:-2], '""', '"'), x))
                AS fields
        FROM raw),
    texts AS (
        SELECT b.file_name, b.line_no, list_has_all(h.fields, {columns}) AS has_header,
            b.is_whole AND len(b.fields) = len(h.fields) AS has_shape, {text_exprs}
        FROM split b LEFT JOIN split h ON h.file_name = b.file_name AND h.line_no = 0
        WHERE b.line_no <> 0 AND b.line_text <> '')
    SELECT file_name, line_no, {", ".join(columns)},
        CASE WHEN has_header IS NOT TRUE THEN 'bad_header'
             WHEN has_shape IS NOT TRUE THEN 'bad_shape'
             WHEN {cast_failed} THEN 'bad_value'
             WHEN card_id IS NULL OR tx_date IS NULL THEN 'no_key' ELSE 'accepted' END AS outcome
    FROM (SELECT *, {cast_exprs} FROM texts)"""


def validate_scoring_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the scoring files, marking each line as accepted or with a rejection reason."""
    lines = read_table(spark, data_dir, "scoring_file_lines")
    return ingestion.validate_files(lines, new_scratch_folder(spark))


SCORING_LINES_SQL = checked_lines_sql("scoring_file_lines", SCORING_LAYOUT)
LINE_OUTCOMES_SQL = f"SELECT file_name, line_no, outcome FROM ({SCORING_LINES_SQL})"


def ingest_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid lines of the labelled files as typed transactions, numbered in source order."""
    lines = read_table(spark, data_dir, "training_file_lines")
    return ingestion.ingest_files(lines, new_scratch_folder(spark))


INGESTED_TRANSACTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS tx_id, * EXCLUDE (outcome)
FROM ({checked_lines_sql("training_file_lines", TRAINING_LAYOUT)}) WHERE outcome = 'accepted'
"""
