"""SparkSession configuration, strategy thresholds and concurrent job execution."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from enum import Enum
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression dominates planning time for wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class StrategyThreshold(Enum):
    """A size threshold at which an operator switches execution strategy. It does not affect results."""

    BROADCAST_BYTES = ("spark.crashcast.broadcastBytes", 64 << 20)
    ROWS_PER_TASK = ("spark.crashcast.rowsPerTask", 250_000)

    def __init__(self, key: str, default: int):
        self.key = key
        self.default = default

    def of(self, spark: SparkSession) -> int:
        """Return the threshold configured in the session, or its default."""
        return int(spark.conf.get(self.key, str(self.default)))


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("crashcast")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in separate threads so their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
