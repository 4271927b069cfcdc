"""Test helpers for building small DataFrames and comparing results."""

import contextlib
import csv
import datetime
import io
import math
import random
from unittest import mock

import duckdb
import numpy as np
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from riskloom.runtime import materialize, create_small_dataframe
from riskloom.schemas import BACKTEST_SCORES, CARD_TRANSACTIONS
from riskloom.sources.loaded_table import VersionedTable
from riskloom.sources.tables import TABLES

START_DATE = datetime.date(2020, 1, 2)

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def day(offset):
    return START_DATE + datetime.timedelta(days=offset)


def table(spark, records, schema):
    """Create a DataFrame from dicts, filling missing columns with null."""
    rows = [[record.get(name) for name in schema.names] for record in records]
    return create_small_dataframe(spark, rows, schema)


def transactions(spark, records):
    """Create labelled transactions from dicts. `tx_id` defaults to the record's index."""
    records_with_ids = [
        {"tx_id": index, **record} for index, record in enumerate(records)
    ]
    return table(spark, records_with_ids, CARD_TRANSACTIONS)


def scores(spark, records):
    """Create backtest scores from dicts, defaulting to one model, one date and unique cards."""
    defaults = {"model_name": "m", "split_name": "test", "tx_date": START_DATE}
    full_records = [
        {"tx_id": n, "card_id": n, **defaults, **record}
        for n, record in enumerate(records)
    ]
    return table(spark, full_records, BACKTEST_SCORES)


def generate_dirty_records(n_rows, seed=0, days=range(-40, 35), fraud_rate=0.15):
    """Generate unsorted synthetic transactions with nulls, duplicates and card and device skew."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    devices = ["hot", "hot", "Hot", " hot", 'a,"b";c', "端末"]
    records = []
    for index in range(n_rows):
        amount = rng.choice(
            [0.0, -12.5, *(round(rng.uniform(1, 900), 2) for _ in range(10))]
        )
        record = {
            "card_id": 1 if rng.random() < 0.34 else rng.randrange(2, 2 + n_rows // 5),
            "tx_date": day(rng.choice(days)),
            "tx_hour": rng.randrange(-1, 25),
            "amount": amount,
            "gender": rng.choice(["F", "M", "f", ""]),
            "device": rng.choice([*devices, f"d{index % 9}"]),
            "merchant": rng.choice([None, "fuel", "Nulo", "café, bar"]),
            "city": rng.choice([None, "Alba", "Alba "]),
            "card_type": rng.choice(["physical", "virtual"]),
            "credit_line": 500 * rng.randrange(10, 30),
            "interest_rate": rng.choice([24.0, 30.5, 61.0]),
            "status": rng.choice(["accepted", "pending", "declined"]),
            "is_prime": rng.random() < 0.3,
            "discount": rng.choice([0.0, 0.0, round(amount / 8, 2)]),
            "cashback": round(amount / 64, 2),
            "is_fraud": rng.random() < fraud_rate * (1.7 if amount > 450 else 0.5),
        }
        record = {name: maybe_null(value) for name, value in record.items()}
        if records and rng.random() < 0.05:
            record = rng.choice(records)
        records.append({**record, "tx_id": 7 * index - 50})
    return records


def write_csv(path, records, columns, separator, headers=None):
    """Write dicts to a CSV file with a header row."""
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, delimiter=separator)
        writer.writerow((headers or {}).get(name, name) for name in columns)
        writer.writerows([record[name] for name in columns] for record in records)


@contextlib.contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def fail_before_write(table_name):
    """Return a context manager that fails a job just before it writes a load to the given table."""
    original_add = VersionedTable.add

    def add_or_fail(table, load_id, df):
        if table.path.endswith(f"/{table_name}"):
            raise SimulatedJobFailure
        original_add(table, load_id, df)

    return mock.patch.object(VersionedTable, "add", add_or_fail)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def compute_max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            materialize(df).groupBy(F.spark_partition_id()).count().collect()
        )
    return max(row["count"] for row in partition_sizes) / sum(
        row["count"] for row in partition_sizes
    )


def smoothed_rate(row, column, train_rows, prior):
    """Compute the smoothed target encoding of a row's category from a list of training rows."""
    labels = [
        r["is_fraud"]
        for r in train_rows
        if row[column] is not None and r[column] == row[column]
    ]
    return (sum(labels) + 5 * prior) / (len(labels) + 5)


def compute_roc_auc(scores, labels):
    """Return the fraction of fraud-genuine pairs where fraud scores higher. Ties count as half."""
    scores, labels = np.asarray(scores), np.asarray(labels, bool)
    genuine_scores = np.sort(scores[~labels])
    rank_bounds = [
        np.searchsorted(genuine_scores, scores[labels], side)
        for side in ("left", "right")
    ]
    return float(np.mean(rank_bounds) / len(genuine_scores))


def collect_by_key(df, *key):
    """Collect rows as dicts indexed by the key columns, asserting that the key is unique."""
    rows = [row.asDict() for row in df.collect()]
    rows_by_key = {
        tuple(row[name] for name in key) if key[1:] else row[key[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def collect_column(df, column, order="tx_id"):
    """Collect a column's values, sorted by the `order` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order])]


def is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows match within floating-point tolerance, ignoring order."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_approx_quantile(estimate, values, probability):
    """Assert that the quantile estimate has a relative rank error of at most 0.001."""
    assert (values < estimate).mean() <= probability + 0.001
    assert (values <= estimate).mean() >= probability - 0.001


def assert_matches_sql(df, sql, data_dir):
    """Assert that the columns, types and rows match a DuckDB query over `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        relation = connection.sql(sql)
        types = [str(data_type).lower() for data_type in relation.types]
        assert df.dtypes == [
            (name, _DUCKDB_TO_SPARK_TYPES.get(data_type, data_type))
            for name, data_type in zip(relation.columns, types, strict=True)
        ]
        assert_same_rows(df.collect(), relation.fetchall())


@contextlib.contextmanager
def computed_plans():
    """Capture the physical plan of every DataFrame that is checkpointed or written as Parquet."""
    plans = []
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan())

    def checkpoint_spy(df):
        record_plan(df.select("*"))
        return original_checkpoint(df)

    def parquet_spy(writer, *args, **options):
        record_plan(writer._df)
        return original_parquet(writer, *args, **options)

    with (
        mock.patch.object(DataFrame, "checkpoint", checkpoint_spy),
        mock.patch.object(DataFrameWriter, "parquet", parquet_spy),
    ):
        yield plans


def get_shuffled_columns(plans):
    """Return the set of column names for each shuffle in plans captured by `computed_plans`."""
    shuffles, stack = [], list(plans)
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        children = node.children()
        stack += [children.apply(n) for n in range(children.size())]
    return shuffles
