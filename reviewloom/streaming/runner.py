"""Run a streaming query that commits each micro-batch as exactly one store version."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewloom.sources.scratch import new_scratch_path, scratch_scope
from reviewloom.sources.store import Draft, Store

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger for ``interval`` (e.g. "1 minute"), or availableNow if unset."""
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def publish_batches(
    stream_df: DataFrame,
    location: str,
    stream_name: str,
    apply_batch: Callable[[Draft, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` to write a new store version per micro-batch.

    Each version records its batch ID. If Spark replays an already committed batch after a restart,
    the batch is skipped, so ``apply_batch`` need not be idempotent. A full reload of the store
    discards the streamed data, so the stream then restarts from a new checkpoint.
    """
    spark = stream_df.sparkSession
    batch_id_key = f"{stream_name}_batch"
    loaded_version = Store(spark, location).properties.get("loaded_version", 0)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Always consume the batch, since that commits the streaming state. Reading the staged
            # copy in the caller's session restores adaptive execution, which streaming disables.
            staging_path = new_scratch_path(spark, "batch")
            batch_df.write.parquet(staging_path)
            store = Store(spark, location)
            if batch_id > store.properties.get(batch_id_key, -1):
                with store.next_version(**{batch_id_key: batch_id}) as draft:
                    apply_batch(
                        draft, spark.read.schema(batch_df.schema).parquet(staging_path)
                    )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
    writer = writer.option(
        "checkpointLocation", f"{location}/streams/{stream_name}-{loaded_version}"
    )
    with _use_rocksdb_state_store(spark):
        return with_trigger(writer, interval).start()


def await_final_version(query: StreamingQuery, store: Store) -> Store:
    """Wait for the query to terminate and return the latest version of the store."""
    query.awaitTermination()
    return Store(store.spark, store.location)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable the RocksDB state store, unless a provider is already configured.

    Duplicates must be detected however late they arrive, so the unbounded state outgrows the heap.
    """
    if spark.conf.get(_STATE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_PROVIDER_KEY)
