"""Common support for streaming jobs: exactly-once micro-batches and backfills from stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.sources.folders import exists, is_write_complete
from riskloom.sources.loaded_table import VersionedTable
from riskloom.sources.tables import TABLES, write_parquet

# Cap the micro-batch size when processing a backlog, so a restart loses little progress.
MAX_BATCH_BYTES = 256 * 1024**3


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in one output folder.

    After an interruption, Spark replays the last micro-batch with the same rows and batch id. Each
    table commits a batch as one load identified by that id, so no rows are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with `every` as its trigger interval, such as '1 minute'.

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.process(batch_df, f"batch_{batch_id}")
            )
            .trigger(**trigger)
            .start()
        )

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return its `result`."""
        self.start(*streams, every=every).awaitTermination()
        return self.result()

    def backfill(
        self, *loads_per_stream: Sequence[DataFrame], name: str = "backfill"
    ) -> DataFrame:
        """Replay stored rows in the given order, one load per micro-batch, and return the `result`.

        Loads are staged under `inbox` in the output folder, and the query restarts for each. Repeat
        the same call to resume an interrupted backfill; different data needs a different `name`.
        """
        staging_dirs = [
            f"{self.output}/inbox/{i}" for i in range(len(loads_per_stream))
        ]
        batches = list(zip(*loads_per_stream, strict=True))
        # Resume at the last staged batch: starting earlier could expose a partial write to the job.
        n_started = sum(
            exists(self.spark, f"{staging_dirs[0]}/{name}-{i}")
            for i in range(len(batches))
        )
        for batch_no in range(max(n_started - 1, 0), len(batches)):
            streams = []
            for staging_dir, load_df in zip(
                staging_dirs, batches[batch_no], strict=True
            ):
                load_path = f"{staging_dir}/{name}-{batch_no}"
                if not is_write_complete(self.spark, load_path):
                    write_parquet(load_df, load_path)
                streams.append(
                    read_parquet_stream(
                        self.spark, f"{staging_dir}/*", load_df.schema, None
                    )
                )
            self.start(*streams).awaitTermination()
        return self.result()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, load_id: str) -> None:
        """Write a micro-batch to the job's tables. Must be idempotent: batches can be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def table(
        self, name: str, columns: StructType, key: Sequence[str] = (), **table_options
    ) -> VersionedTable:
        """Return a table in the output folder, with options such as `partition` and `fold`."""
        return VersionedTable(
            self.spark, f"{self.output}/{name}", columns, key, **table_options
        )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    columns: StructType,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder.

    Each micro-batch reads the oldest new files up to `max_batch_bytes`, or all if that is None.
    """
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return spark.readStream.schema(columns).options(**options).parquet(path)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream one of the `TABLES` from a data folder, with no ordering guarantee."""
    # Use a glob pattern so the path can match either a single file or a folder.
    return read_parquet_stream(spark, f"{data_dir}/{{{name}.parquet}}", TABLES[name])
