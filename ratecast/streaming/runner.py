"""Helpers for running streaming queries in checkpointed micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ratecast.lake import Lake
from ratecast.session import scoped_setting
from ratecast.sources.messages import decode_messages

# A handler receives a micro-batch and a tag (an idempotency key) that is stable across retries of that batch.
BatchHandler = Callable[[DataFrame, str], None]

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_stream(
    lake: Lake, name: str, stream_df: DataFrame, handler: BatchHandler, continuous: bool
) -> None:
    """Call `handler` on each micro-batch of `stream_df` until caught up or, if `continuous`, until stopped.

    A batch is committed only after `handler` returns. If it fails, the exception propagates to the caller and
    the next run replays the same batch.
    """
    spark = lake.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = writer.option(
        "checkpointLocation", lake.path(f"streams/{name}/checkpoint")
    )
    writer = (
        writer.trigger(processingTime="5 seconds")
        if continuous
        else writer.trigger(availableNow=True)
    )
    # State can grow unbounded, so default to disk-backed RocksDB unless the session configures its own state store.
    with scoped_setting(
        spark,
        _STATE_STORE_PROVIDER_CONF,
        spark.conf.get(_STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER),
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_deduplicated_stream(
    lake: Lake, name: str, messages: DataFrame, handler: BatchHandler, continuous: bool
) -> None:
    """Like `run_stream`, but deduplicate and decode decision messages, so each reaches `handler` in one batch only.

    No watermark is set because a redelivery can arrive arbitrarily late. The state store holds only the ids.
    """
    staging_path = lake.path(f"streams/{name}/batch")

    def stage_and_process_batch(batch_df: DataFrame, tag: str) -> None:
        # Materialize the batch so the stateful deduplication runs once, however often `handler` reads it. Read it
        # back in the main session: the stream's session disables adaptive query execution, and with it skew handling.
        batch_df.write.mode("overwrite").parquet(staging_path)
        handler(lake.spark.read.schema(batch_df.schema).parquet(staging_path), tag)

    deduplicated_df = decode_messages(
        messages.dropDuplicates(["economy_id", "message_id"])
    )
    run_stream(lake, name, deduplicated_df, stage_and_process_batch, continuous)
