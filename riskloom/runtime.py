"""Spark session setup, library settings, and the shared folder for intermediate results."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_BROADCAST_BYTES = "spark.riskloom.maxBroadcastBytes"
HOT_KEY_ROWS = "spark.riskloom.hotKeyRows"
CONCURRENT_JOBS = "spark.riskloom.concurrentJobs"
MAX_FIT_ROWS = "spark.riskloom.maxFitRows"
FIT_PARTITIONS = "spark.riskloom.fitPartitions"

_DEFAULT_SETTINGS = {
    MAX_BROADCAST_BYTES: 64 * 1024 * 1024,
    HOT_KEY_ROWS: 50_000,
    CONCURRENT_JOBS: 16,
    MAX_FIT_ROWS: 5_000_000,
    FIT_PARTITIONS: 4,
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column takes longer than planning a wide query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "riskloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a SparkSession for the CLI and tests. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        # Without spark-submit, all tasks would share 1 GB, too little for the forest model.
        builder = builder.config("spark.driver.memory", "8g")
    return builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULT_SETTINGS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, preferring the AQE initial partition count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_range_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for splitting a large group: several per task, to reduce skew."""
    return 4 * get_shuffle_partitions(spark)


def limit_partitions_to_cores(rows: DataFrame) -> DataFrame:
    """Coalesce to about one partition per core, leaving few per-partition sketches to merge."""
    spark = rows.sparkSession
    return rows.coalesce(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, shared by all executors."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, for jobs with no explicit output folder."""
    return f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder so they are computed once and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. model weights) via Arrow, so it needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark jobs concurrently, so straggler tasks do not leave cores idle."""
    pool = ThreadPoolExecutor(get_setting(spark, CONCURRENT_JOBS))
    try:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job))
            for key, job in jobs.items()
        }
        return {key: future.result() for key, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
