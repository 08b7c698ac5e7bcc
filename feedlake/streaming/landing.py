"""Read a landing directory as a stream and process all available files."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feedlake.session import session_settings
from feedlake.sources.versioned import VersionedTable

# State grows with the feed, so use RocksDB instead of the default store, which lives on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default Spark ignores files over a week older than the newest one it has seen. This effectively disables that.
_MAX_FILE_AGE = "1000000d"
_QUERY_START_LOCK = Lock()

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class LandingZone:
    """A landing directory and its ingestion options. Files may land at any depth and must be fully written.

    Each micro-batch reads up to `files_per_batch` files of any age. It uses the session's shuffle partition count,
    which is fixed on the first run for stateful queries. If `poll_seconds` is set, the job keeps polling for new files
    instead of stopping once it has caught up.
    """

    path: str
    files_per_batch: int = 1000
    poll_seconds: int | None = None

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
            recursiveFileLookup=True,
        )

    def parquet(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream new Parquet files, reading only the columns in `schema`."""
        return self._reader(spark).schema(schema).parquet(self.path)

    def whole_texts(self, spark: SparkSession) -> DataFrame:
        """Stream new text files as one row per file."""
        return self._reader(spark).text(self.path, wholetext=True)

    def catch_up(
        self,
        stream: DataFrame,
        table: VersionedTable,
        write_batch: BatchWriter,
        mode: str = "append",
    ) -> None:
        """Process files landed since the last call into `table`, calling `write_batch` for each micro-batch.

        The checkpoint is stored in the table directory to keep the two in sync. After a failure Spark replays the
        last batch with the same batch ID, so `write_batch` must be idempotent. If nothing has ever landed, it is
        called with one empty batch to create the table.
        """
        spark = stream.sparkSession
        settings = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_STORE_DEFAULTS.items()
        }
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{table.path}/_stream"
        )
        # A query copies the session settings on startup, so queries that share a session must start one at a time.
        with _QUERY_START_LOCK, session_settings(spark, settings):
            query = writer.foreachBatch(write_batch).trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not table.exists:
            write_batch(spark.createDataFrame([], stream.schema), -1)
