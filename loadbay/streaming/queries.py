"""Helpers for running streaming queries with checkpoints stored alongside their output."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadbay.operators.scratch import scratch_scope

STATE_PARTITIONS_SETTING = "spark.loadbay.statePartitions"

# State never expires without watermarks, so store it on disk instead of the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_query_start_lock = Lock()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store and partition settings, preferring session values over defaults.

    The state partition count is fixed once a query first starts. Unless `STATE_PARTITIONS_SETTING`
    overrides it, the shuffle partition count is used. Local mode caps that default at one
    partition per core, since each partition adds commit overhead.
    """
    conf, sc = spark.conf, spark.sparkContext
    settings = {
        name: conf.get(name, None) or value for name, value in _STATE_SETTINGS.items()
    }
    if state_partitions := conf.get(STATE_PARTITIONS_SETTING, None):
        settings[_SHUFFLE_PARTITIONS_SETTING] = state_partitions
    elif sc.master.partition("[")[0] == "local":
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(
            min(int(conf.get(_SHUFFLE_PARTITIONS_SETTING)), sc.defaultParallelism)
        )
    return settings


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply streaming settings for a query to copy at startup, then restore the session config."""
    with _query_start_lock:
        settings = _stream_settings(spark)
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@dataclass(frozen=True)
class StreamFolder:
    """The output and checkpoint location of a streaming job, and its trigger interval.

    Without an `interval` such as "1 minute", a query processes all available data and then stops.
    """

    path: str
    interval: str | None = None

    @property
    def progress(self) -> str:
        """The root checkpoint directory for the job's queries."""
        return f"{self.path}/progress"

    def _writer(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.progress}/{name}"
        return stream_df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint_dir
        )

    def append(self, stream_df: DataFrame, name: str) -> StreamingQuery:
        """Append the stream's rows to the Parquet table `name`, exactly once."""
        with _stream_defaults(stream_df.sparkSession):
            return self._writer(stream_df, name).start(
                f"{self.path}/{name}", "parquet", "append"
            )

    def apply(
        self, stream_df: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to `handler`, which must be idempotent."""

        def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
            with scratch_scope(df.sparkSession):
                handler(df, micro_batch_id)

        writer = (
            self._writer(stream_df, name)
            .outputMode("update")
            .foreachBatch(process_micro_batch)
        )
        with _stream_defaults(stream_df.sparkSession):
            return writer.start()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
