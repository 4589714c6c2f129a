"""Streaming file sources and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.session import session_settings
from orderloom.sources.files import HadoopFolder
from orderloom.sources.upserts import UpsertTable
from orderloom.sources.versioned import VersionedTable

# Approximate micro-batch size limits when processing a backlog.
BYTES_PER_BATCH = 256 * 2**30
FILES_PER_BATCH = 10_000

# Spark ignores files older than maxFileAge relative to the newest file. The default is one week.
_UNLIMITED_FILE_AGE = "36500d"

# For jobs whose keyed state does not fit in memory.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    # The file source requires a directory or a glob. Using a glob also supports single-file paths.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.option("maxFileAge", _UNLIMITED_FILE_AGE).parquet(
        f"{parent}{separator}{{{name}}}"
    )


def stream_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each existing and newly arriving file in ``folder`` without opening it."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.load(folder, "binaryFile", schema).select("path")


class StreamJob(ABC):
    """A streaming query whose checkpoint and output tables share one folder.

    After a failure, Spark replays the last micro-batch with the same rows and batch ID. Each table
    commits the batch ID together with the data, and jobs skip tables that already have it. These
    idempotent writes give exactly-once semantics no matter where the job stopped. A batch is
    complete once it is committed to ``last_table``, the table that the job writes last.

    There are no watermarks, so late data is never dropped.
    """

    last_table: VersionedTable | UpsertTable
    output_mode = "append"

    # Default Spark configuration for the job. Values already set on the session take precedence.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Columns not selected here are not read."""
        return stream_df

    @abstractmethod
    def commit_batch(self, batch_df: DataFrame, batch: int) -> None:
        """Apply a new or partially committed micro-batch to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the latest committed result, which is empty before the first batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        checkpoint = HadoopFolder(self.spark, f"{self.folder}/checkpoint")
        if self.last_table.has_batch(0) and not checkpoint.exists():
            # Batch IDs would restart at 0, so new batches would be mistaken for replays.
            raise FileNotFoundError(
                f"{self.folder} has results but has lost its checkpoint"
            )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint.path)
            .foreachBatch(self._on_batch)
        )
        defaults = {
            k: v
            for k, v in self.settings.items()
            if self.spark.conf.get(k, None) is None
        }
        # The query copies the session configuration at startup.
        with session_settings(self.spark, defaults):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch: int) -> None:
        if self.last_table.has_batch(batch):
            # A replayed batch must still be evaluated for Spark's state store to advance.
            batch_df.write.format("noop").mode("append").save()
        elif batch and not self.last_table.has_batch(batch - 1):
            raise RuntimeError(f"{self.folder} was restored to before its checkpoint")
        else:
            self.commit_batch(batch_df, batch)

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet()
