"""Start checkpointed streaming queries that can resume after a restart."""

import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# A query copies the session config on startup, so it must not start during another query's temporary override.
_QUERY_START_LOCK = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that checkpoints its offsets and state to ``<output>/progress``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs indefinitely; otherwise it stops after
    processing all available data. Unless the session configures a state store provider, RocksDB is used so
    that state can exceed executor memory.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{output}/progress").trigger(
        **trigger
    )
    with _QUERY_START_LOCK:
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
            return writer.start()
        spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
