"""Base classes for streaming jobs: checkpointing, query startup and result storage."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.session import is_local
from tallymill.sources.stored_table import Properties, StoredTable

# Table property that holds the ID of the last committed batch.
LAST_BATCH_KEY = "last_batch"

# These jobs accept arbitrarily late data, so their state is unbounded and must be kept off-heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that writes its results and checkpoint to ``out_dir`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark = spark
        self.out_dir = out_dir

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``1 minute``). If omitted, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.out_dir}/progress"
        )
        with _apply_state_store_config(stream_df.sparkSession):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(stream_df).awaitTermination()
        return self.current()


class TableJob(StreamJob):
    """A job that writes its result to the stored table at ``out_dir/table``."""

    def __init__(
        self, spark: SparkSession, out_dir: str, schema: str, key: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, out_dir)
        self.table = StoredTable(spark, f"{out_dir}/table").create(schema, key)

    def current(self) -> DataFrame:
        return self.table.read()


class MicroBatchJob(TableJob):
    """A stateless job that commits each micro-batch to a stored table exactly once."""

    @abstractmethod
    def commit(
        self, batch_df: DataFrame, batch_id: int, properties: Properties
    ) -> None:
        """Write the batch's result and ``properties`` to the table in a single commit."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def commit_once(batch_df: DataFrame, batch_id: int) -> None:
            if self.table.properties().get(LAST_BATCH_KEY) != batch_id:
                self.commit(batch_df, batch_id, {LAST_BATCH_KEY: batch_id})

        return stream_df.writeStream.foreachBatch(commit_once)


class AggregateJob(TableJob):
    """Maintains a stored table from a streaming aggregation, which pre-aggregates hot keys before the shuffle."""

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Return the streaming aggregation to maintain."""

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the full values of the updated groups, so that replaying a batch is idempotent."""
        self.table.upsert(updates_df)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )


@contextmanager
def _apply_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults without overriding user settings. A query copies the session config at startup."""
    defaults = dict(STATE_STORE_CONFIG)
    if is_local(spark):
        # Each shuffle partition opens its own state store, and the default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
