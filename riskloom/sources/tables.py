"""Parquet tables and CSV outputs with headers, always read with an explicit schema."""

import datetime
import uuid
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.runtime import run_concurrently, create_small_dataframe
from riskloom.sources.folders import exists

# Schemas of the tables in a data folder, each stored as NAME.parquet.
TABLES = {
    "card_transactions": schemas.CARD_TRANSACTIONS,
    "new_transactions": schemas.NEW_TRANSACTIONS,
    "label_reports": schemas.LABEL_REPORTS,
    "training_file_lines": schemas.FILE_LINES,
    "scoring_file_lines": schemas.FILE_LINES,
    "device_lookup": schemas.DEVICE_LOOKUP,
    "encoding_rows": schemas.ENCODING_ROWS,
    "model_weights": schemas.MODEL_WEIGHTS,
    "backtest_scores": schemas.BACKTEST_SCORES,
}

# Quotes are escaped by doubling and whitespace is preserved. Nulls are written as empty fields, and
# empty strings as "".
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the `TABLES` from a data folder."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", TABLES[table_name])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder with the given schema."""
    return spark.read.schema(schema).parquet(path)


def write_parquet(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the table at `path` and read it back to avoid recomputation."""
    rows.write.parquet(path, mode="overwrite", compression=compression)
    return read_parquet(rows.sparkSession, path, rows.schema)


def write_reports(
    spark: SparkSession,
    report_builders: Mapping[str, Callable[[], DataFrame]],
    output_dir: str,
) -> dict[str, DataFrame]:
    """Build independent reports concurrently and write each to a subfolder named after it."""

    def write_report(name: str) -> DataFrame:
        return write_parquet(report_builders[name](), f"{output_dir}/{name}")

    return run_concurrently(
        spark, {name: partial(write_report, name) for name in report_builders}
    )


def read_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_days`; empty if nothing has been written yet."""
    if not exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return read_parquet(spark, path, schema).select(*schema.names)


def write_days(
    rows: DataFrame, path: str, emptied: Collection[datetime.date] = ()
) -> DataFrame:
    """Overwrite the partitions in `rows`, truncate the `emptied` dates, and return the full table."""
    spark = rows.sparkSession
    writer = rows.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        "tx_date"
    )
    writer.parquet(path, mode="overwrite")
    for day in emptied:
        if exists(spark, partition_path := f"{path}/tx_date={day}"):
            write_parquet(rows.drop("tx_date").limit(0), partition_path)
    return read_days(spark, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output, failing on any header or value that does not match the schema."""
    # Use a null marker that never occurs in the data, so only unquoted empty fields become null.
    return spark.read.csv(
        path,
        schema,
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_DIALECT,
    )


def write_csv(rows: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Overwrite `path` with CSV files that include a header row, and read them back."""
    rows.write.csv(path, mode="overwrite", compression=compression, **_CSV_DIALECT)
    return read_csv(rows.sparkSession, path, rows.schema)
