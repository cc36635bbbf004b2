"""Helpers for streaming from a landing directory and starting checkpointed, restartable queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from plyworks import schemas
from plyworks.sources import files

# Late data must not be dropped, so state is never evicted and has to be stored off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default Spark ignores files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query started in the block keeps its own copy."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class Pace:
    """Batch size, trigger and state partitioning options for a streaming query.

    With an `interval`, such as "1 minute", the query keeps running on a processing-time trigger.
    Without one it processes the available files and stops, which suits scheduled jobs. Spark fixes
    `state_partitions` when a query first starts; it defaults to the session's shuffle partitions.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def reader(self, spark: SparkSession, input_dir: str) -> DataStreamReader:
        """Return a stream reader that accepts files of any age. Raise if any input file is hidden."""
        files.check_no_hidden_input(spark, input_dir)
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self.files_per_batch is None:
            return reader
        return reader.option("maxFilesPerTrigger", self.files_per_batch)

    def watch(self, spark: SparkSession, input_dir: str, table: str) -> DataFrame:
        """Stream Parquet files from a directory using the table's declared schema."""
        return (
            self.reader(spark, input_dir)
            .schema(schemas.SCHEMAS_BY_TABLE[table])
            .parquet(input_dir)
        )

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, out_dir: str
    ) -> StreamingQuery:
        """Start a query, storing its checkpoint alongside its output so the two stay consistent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = files.join(out_dir, "_checkpoint")
        settings = {
            n: spark.conf.get(n, None) or value
            for n, value in _STATE_STORE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _temporary_settings(spark, settings):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
