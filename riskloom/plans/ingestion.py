"""CSV ingestion: load valid lines into a typed table and quarantine the rest."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordering import RANGE_BUCKET_COLUMN, add_running_totals
from riskloom.sources.submitted_files import (
    SCORING_LAYOUT,
    TRAINING_LAYOUT,
    CheckedLines,
    FileLayout,
    check_lines,
)
from riskloom.sources.tables import write_parquet

_LINES_PER_BUCKET = 2**20


def quarantine_bad_lines(
    lines: DataFrame, layout: FileLayout, output: str
) -> CheckedLines:
    """Write all lines to `checked_lines`, and rejected lines with their reason to `quarantine`."""
    validated = check_lines(
        lines, layout, partial(write_parquet, path=f"{output}/checked_lines")
    )
    write_parquet(validated.rejected, f"{output}/quarantine")
    return validated


def validate_files(
    lines: DataFrame, output: str, layout: FileLayout = SCORING_LAYOUT
) -> DataFrame:
    """Write `accepted` and `quarantine`, and return each line's validation result."""
    validated = quarantine_bad_lines(lines, layout, output)
    write_parquet(validated.accepted, f"{output}/accepted")
    return validated.outcomes


def ingest_files(
    lines: DataFrame, output: str, layout: FileLayout = TRAINING_LAYOUT
) -> DataFrame:
    """Write `transactions` and `quarantine`, and return the transactions.

    `tx_id` is a zero-based index of the accepted lines, ordered by file name and line number, so
    IDs are deterministic across reruns.
    """
    accepted = quarantine_bad_lines(lines, layout, output).accepted
    range_bucket = F.struct("file_name", F.floor(F.col("line_no") / _LINES_PER_BUCKET))
    bucketed = accepted.withColumns(
        {RANGE_BUCKET_COLUMN: range_bucket, "lines": F.lit(1)}
    )
    with_totals = add_running_totals(bucketed, [], "line_no", ["lines"])
    with_ids = with_totals.select(
        (F.col("running_lines") - 1).alias("tx_id"), *accepted.columns
    )
    return write_parquet(with_ids, f"{output}/transactions")
