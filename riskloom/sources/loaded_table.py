"""A versioned Parquet table with incremental, exactly-once loads."""

import datetime
import itertools
import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.repeats import deduplicate_by_key
from riskloom.runtime import create_small_dataframe
from riskloom.schemas import INT, schema
from riskloom.sources.folders import exists, list_folder, read_text, write_text

# Compaction is triggered once this many folders hold the same number of loads.
_FOLDERS_PER_COMPACTION = 8
_KEY_BUCKETS = 64

_log = logging.getLogger(__name__)


def partition_by_week(date_col: Column | str) -> Column:
    """Return a weekly partition expression for a non-null date column."""
    return F.floor(F.unix_date(date_col) / 7)


def get_week_partitions(
    start_date: datetime.date, end_date: datetime.date = datetime.date.max
) -> range:
    """Return the `partition_by_week` partitions that cover an inclusive date range."""
    start_week, end_week = (
        (day - datetime.date(1970, 1, 1)).days // 7 for day in (start_date, end_date)
    )
    return range(start_week, end_week + 1)


def partition_by_bucket(key_col: str) -> Column:
    """Return a hash-bucket partition expression for an integer key column."""
    return F.pmod(F.xxhash64(F.col(key_col).cast("long")), F.lit(_KEY_BUCKETS))


class _Folder(NamedTuple):
    name: str
    n_loads: int
    parts: list[int] | None = None


class _Version(NamedTuple):
    number: int
    load_id: str | None
    folders: list[_Folder]


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A single-writer table with one folder per load and a commit log in `_versions`.

    Each version lists the current folders. Loads are atomic and idempotent: a load is visible only
    once committed, and an already committed load id is skipped. With a `key`, loads are upserts:
    each holds only new and changed rows, and reads return the latest row per key (merge-on-read).
    Without one, loads are appended.

    Compaction is tiered: eight loads are merged into one folder, eight of those into another, and
    so on. After n loads, a read opens about log n folders and each row has been rewritten about
    log n times. Compacted folders are partitioned by `partition`, an integer expression derived
    from the key, and their rows pass through `fold`, which may aggregate them. Files are never
    deleted.

    If updates are rare, set `row_id` to the most selective key column. Reads then shuffle that
    column, and the other columns mostly just for rows with multiple versions.
    """

    spark: SparkSession
    path: str
    columns: StructType
    key: Sequence[str] = ()
    partition: Column | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None
    row_id: str | None = None

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return exists(self.spark, self._version_path(1))

    def has(self, load_id: str) -> bool:
        """Return whether the given load has been committed."""
        return (
            exists(self.spark, self._mark_path(load_id))
            or self._latest().load_id == load_id
        )

    def add(self, load_id: str, df: DataFrame) -> None:
        """Write a load unless already committed. For a keyed table, `df` needs one row per key."""
        if self.has(load_id):
            _log.info("%s already has the load %s", self.path, load_id)
            return
        latest = self._latest()
        version_no = latest.number + 1
        folder_name = self._free_name(version_no, quote(load_id, safe=""))
        self._as_stored(df, version_no).write.parquet(f"{self.path}/{folder_name}")
        folders = [*latest.folders, _Folder(folder_name, 1)]
        while (
            sum(f.n_loads == folders[-1].n_loads for f in folders)
            >= _FOLDERS_PER_COMPACTION
        ):
            folders[-_FOLDERS_PER_COMPACTION:] = [
                self._merge(folders[-_FOLDERS_PER_COMPACTION:], version_no)
            ]
        self._publish(_Version(version_no, load_id, folders), latest)
        _log.info("added the load %s to %s", load_id, self.path)

    def compact(self) -> None:
        """Compact all folders into one immediately, e.g. to partition a large backfill."""
        latest = self._latest()
        if latest.folders:
            compacted = self._merge(latest.folders, latest.number + 1)
            self._publish(_Version(latest.number + 1, None, [compacted]), latest)

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        parts: Container[int] | None = None,
    ) -> DataFrame:
        """Return the current snapshot of the table, which later loads do not affect.

        `key_filter` filters or joins on key columns before deduplication, so only the requested
        keys are shuffled. If all matching rows are in known partitions, pass those as `parts` to
        prune the rest.
        """
        return self._read(self._latest().folders, key_filter, parts)

    def parts_of(self, df: DataFrame) -> set[int] | None:
        """Return the partition values of `df`, or None if no folder is partitioned yet."""
        if all(folder.parts is None for folder in self._latest().folders):
            return None
        return {part for (part,) in df.select(self.partition).distinct().collect()}

    def _read(
        self,
        folders: Sequence[_Folder],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        parts: Container[int] | None = None,
    ) -> DataFrame:
        paths = [
            f"{self.path}/{folder.name}" for folder in folders if folder.parts is None
        ]
        paths += [
            f"{self.path}/{folder.name}/part={part}"
            for folder in folders
            for part in folder.parts or ()
            if parts is None or part in parts
        ]
        storage_schema = schema(self.columns, _load_no=INT)
        if paths:
            df = self.spark.read.schema(storage_schema).parquet(*paths)
        else:
            df = create_small_dataframe(self.spark, [], storage_schema)
        if key_filter:
            df = key_filter(df)
        if self.key and len(folders) > 1:
            keep_latest = self._latest_rows
            df = (
                deduplicate_by_key(df, self.row_id, keep_latest)
                if self.row_id
                else keep_latest(df)
            )
        return df.drop("_load_no")

    def _latest_rows(self, df: DataFrame) -> DataFrame:
        latest_first_window = Window.partitionBy(*self.key).orderBy(F.desc("_load_no"))
        ranked_df = df.withColumn("_age", F.row_number().over(latest_first_window))
        return ranked_df.filter("_age = 1").drop("_age")

    def _merge(self, folders: Sequence[_Folder], version_no: int) -> _Folder:
        n_loads = sum(folder.n_loads for folder in folders)
        folder_name = self._free_name(version_no, f"+{n_loads}-loads")
        df = self._read(folders)
        df = self._as_stored(self.fold(df) if self.fold else df, version_no)
        if self.partition is None:
            df.hint("rebalance").write.parquet(f"{self.path}/{folder_name}")
            return _Folder(folder_name, n_loads)
        df = df.withColumn("part", self.partition).hint("rebalance", "part")
        df.sortWithinPartitions("part", *self.key).write.parquet(
            f"{self.path}/{folder_name}", partitionBy="part"
        )
        entries = (
            entry.partition("=")
            for entry in list_folder(self.spark, f"{self.path}/{folder_name}")
        )
        return _Folder(
            folder_name,
            n_loads,
            [int(part) for column, _, part in entries if column == "part"],
        )

    def _as_stored(self, df: DataFrame, version_no: int) -> DataFrame:
        cast_exprs = (
            f"CAST(`{c.name}` AS {c.dataType.simpleString()})" for c in self.columns
        )
        return df.selectExpr(*cast_exprs, f"{version_no} AS _load_no")

    def _free_name(self, version_no: int, label: str) -> str:
        """Return an unused folder name, so a retry never overwrites an interrupted write."""
        base_name = f"{version_no:08d}-{label}"
        candidates = itertools.chain(
            [base_name], (f"{base_name}+{attempt}" for attempt in itertools.count(2))
        )
        return next(
            name for name in candidates if not exists(self.spark, f"{self.path}/{name}")
        )

    def _publish(self, version: _Version, previous: _Version) -> None:
        """Commit a version. It records its own load id; earlier loads each get a marker file."""
        marker_path = (
            None if previous.load_id is None else self._mark_path(previous.load_id)
        )
        if marker_path and not exists(self.spark, marker_path):
            write_text(self.spark, marker_path, "")
        write_text(self.spark, self._version_path(version.number), json.dumps(version))

    def _latest(self) -> _Version:
        """Binary search for the latest version. Numbers are contiguous, so no listing is needed."""

        def is_unused(version_no: int) -> bool:
            return not exists(self.spark, self._version_path(version_no))

        upper_bound = next(filter(is_unused, (2**power for power in itertools.count())))
        if not (latest_no := bisect_left(range(1, upper_bound), True, key=is_unused)):
            return _Version(0, None, [])
        version_no, load_id, folders = json.loads(
            read_text(self.spark, self._version_path(latest_no))
        )
        return _Version(version_no, load_id, [_Folder(*folder) for folder in folders])

    def _version_path(self, version_no: int) -> str:
        return f"{self.path}/_versions/{version_no:08d}.json"

    def _mark_path(self, load_id: str) -> str:
        return f"{self.path}/_versions/load-{quote(load_id, safe='')}"
