"""Maintain each station's latest window of readings as input for its next forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashcast.operators.sequences import WEATHER_STEPS, readings_to_tails, merge_tails
from crashcast.sources.store import StoredTable
from crashcast.sources.tables import stream_table
from crashcast.streaming.runner import start
from crashcast.workspace import resolve_output_dir

__all__ = ["stream_latest_weather_window"]


def get_station_tails_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of each station's latest readings. Late readings are merged in event-time order."""
    return StoredTable(spark, f"{output}/tails", merge=merge_tails)


def start_station_tails(
    readings: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest readings for each station present in a micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_station_tails_table(batch_df.sparkSession, output).append(
            batch_df, batch_id
        )

    return start(
        readings.sparkSession,
        readings_to_tails(readings).writeStream.foreachBatch(upsert_batch),
        output,
        trigger_interval,
    )


def stream_latest_weather_window(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Process incoming readings and return the latest complete window for each station."""
    readings = stream_table(spark, tables, "weather_readings")
    output = resolve_output_dir(spark, output, "weather-stream")
    start_station_tails(readings, output).awaitTermination()
    latest_readings = get_station_tails_table(spark, output).read(
        readings_to_tails(readings).schema
    )
    return latest_readings.filter(f"size(tail) = {WEATHER_STEPS}").selectExpr(
        "station_id",
        "element_at(tail, 1).weather_timestamp AS first_time",
        "element_at(tail, -1).weather_timestamp AS last_time",
        "tail.measures AS history",
    )
