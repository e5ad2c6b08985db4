"""Shared streaming utilities: a source reader and a base class for checkpointed ``foreachBatch`` jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from uncapped.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from uncapped.sources.lake import Lake
from uncapped.sources.scratch import materialize, scratch_scope
from uncapped.sources.tables import SCHEMAS

# Late data is never dropped, so state never expires. Keep it on disk in RocksDB unless the session overrides this.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_source_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the source table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


class StreamJob(ABC):
    """Base class for streaming queries that write to batch tables in a lake.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch ID. Tables that have already
    committed that ID skip it, so no rows are lost or duplicated.
    """

    name: str

    def __init__(self, lake: Lake):
        self.lake = lake

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one materialized micro-batch of ``plan``'s output to the job's tables."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.plan(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
        )
        writer = writer.option(
            "checkpointLocation", self.lake.path("checkpoints", self.name)
        )
        spark = stream_df.sparkSession
        with _temporary_conf_defaults(
            spark,
            {
                **STATE_STORE_SETTINGS,
                SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
            },
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that the stateful plan runs exactly once, even when writing to multiple tables.
        with scratch_scope():
            self.process(materialize(batch_df, self.lake.spark), batch_id)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, so that a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
