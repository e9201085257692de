"""File source and sinks shared by the streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gatelag.sources import storage
from gatelag.sources.tables import upsert

# A backlog is split into micro-batches to limit reprocessing after a failure. Batch size scales
# with the core count, with a minimum for applications that are still waiting for executors.
BATCH_BYTES_PER_CORE = 1 << 30
_MIN_CORES = 64


def read_stream(
    spark: SparkSession,
    location: str,
    schema: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream existing and newly arriving files from `location` with an explicit schema."""
    storage.require_exists(spark, location, "source of the stream")
    if storage.is_file(spark, location):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    # By default, Spark ignores incoming files that are over a week older than the newest file.
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).load(location)
    cores = max(_MIN_CORES, spark.sparkContext.defaultParallelism)
    return reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE).load(
        location
    )


@dataclass(frozen=True)
class Sink:
    """Output and checkpoint locations of a streaming query.

    With a trigger `interval` such as `5 minutes`, the query keeps running. Without one, it
    processes the available data and stops, which suits scheduled jobs.
    """

    target: str
    checkpoint: str
    interval: str | None = None

    @property
    def staging(self) -> str:
        """Staging directory for intermediate data, overwritten by each micro-batch."""
        return storage.join(self.checkpoint, "staging")

    def pinned(self, name: str) -> str:
        """Return the path of an artifact that must stay the same across restarts."""
        return storage.join(self.checkpoint, "pinned", name)

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append to a Parquet table. Its commit log hides files from uncommitted micro-batches."""
        return self._writer(df, "append").format("parquet").start(self.target)

    def upsert(
        self, agg_df: DataFrame, keys: Sequence[str], partition: str
    ) -> StreamingQuery:
        """Upsert the changed groups of a streaming aggregation into a Parquet table."""

        def upsert_batch(changes_df: DataFrame, _batch_id: int) -> None:
            upsert(changes_df, self.target, keys, partition, self.staging)

        return self.each_batch(agg_df, "update", upsert_batch)

    def each_batch(
        self, df: DataFrame, mode: str, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch to `write_batch`, which must be idempotent to handle replays."""
        return self._writer(df, mode).foreachBatch(write_batch).start()

    def _writer(self, df: DataFrame, mode: str) -> DataStreamWriter:
        checkpoint_dir = storage.join(self.checkpoint, "progress")
        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", checkpoint_dir
        )
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)
