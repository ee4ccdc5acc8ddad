"""Helpers for starting streaming queries and deduplicating messages.

Late messages are never dropped. By default, deduplication has no time limit either, so state grows with the number
of messages. State is kept on disk in RocksDB unless the Spark session configures another state store provider.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from funnelcast.plans.actions import borrowed_settings

# If the source has a maximum redelivery delay, such as "3 days", set it here to bound the deduplication state.
REDELIVERY_SETTING = "spark.funnelcast.redeliveryWindow"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE_DEFAULTS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointing under ``output``.

    Trigger a micro-batch every ``interval``, such as ``"30 seconds"``. Without one, process the available data and stop.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # The query copies the session config on start, so the original values can be restored immediately.
    with borrowed_settings(spark, STATE_STORE_DEFAULTS):
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    updates_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``. A batch ID may be replayed after a failure."""
    return start(
        updates_df.sparkSession,
        updates_df.writeStream.outputMode("update").foreachBatch(write_batch),
        output,
        interval,
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``."""
    redelivery_window = messages.sparkSession.conf.get(REDELIVERY_SETTING, None)
    if not redelivery_window:
        return messages.dropDuplicates(["message_id"])
    # The watermark uses processing time, so it never drops a message as late. It only evicts old IDs from state.
    watermarked_df = messages.selectExpr(
        "*", "current_timestamp() AS _seen_at"
    ).withWatermark("_seen_at", redelivery_window)
    return watermarked_df.dropDuplicatesWithinWatermark(["message_id"]).drop("_seen_at")
