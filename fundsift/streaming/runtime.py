"""Helpers for configuring and starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fundsift.functions.times import as_instant, to_whole_seconds
from fundsift.operators.sizing import limit_task_size
from fundsift.session import is_local
from fundsift.sources.scratch import scratch_scope
from fundsift.sources.warehouse import KeyedTable, Warehouse

# State grows with the number of accounts, so it is kept on disk and not on the executors' heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Every state partition has its own buffer, and an executor may hold dozens of them.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A query copies the session config at start."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and 200 stores would overload a single machine.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    every: str | None,
    row_count: int = 0,
) -> StreamingQuery:
    """Start or resume the query whose checkpoint is called ``name``.

    Tasks are sized for an estimated ``row_count``. The first start fixes the state partition count.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = warehouse.path(f"_checkpoints/{name}")
    with _use_state_store_defaults(warehouse.spark), limit_task_size(
        warehouse.spark, row_count
    ):
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )


def with_event_time(
    stream: DataFrame,
    source_column: str,
    event_time_column: str,
    max_delay: timedelta | None,
) -> DataFrame:
    """Add an event-time column from ``source_column``, with a watermark if ``max_delay`` is set."""
    timestamped = stream.withColumn(event_time_column, as_instant(source_column))
    return (
        timestamped.withWatermark(
            event_time_column, f"{to_whole_seconds(max_delay)} seconds"
        )
        if max_delay
        else timestamped
    )


def build_foreach_batch_writer(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that calls ``batch_handler``, which must be idempotent.

    The stream is unbounded, so scratch tables are dropped after each micro-batch.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    return stream.writeStream.outputMode(output_mode).foreachBatch(
        process_batch_with_cleanup
    )


def build_upsert_writer(aggregates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts the updated rows of a streaming aggregation into ``table``.

    The rows hold totals rather than increments, so replaying a micro-batch is idempotent.
    """
    return build_foreach_batch_writer(
        aggregates, lambda updates, _: table.upsert(updates), "update"
    )
