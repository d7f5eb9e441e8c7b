"""Sliding windows and one-step autoregressive forecasts for weather and accident count time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, lit

from crashcast.models.linear import fit_linear
from crashcast.operators.sequences import (
    TREND_WEEKS,
    WEATHER_STEPS,
    build_reading_windows,
    build_weekly_windows,
)
from crashcast.sources.tables import read_table
from crashcast.workspace import materialize

__all__ = [
    "weather_windows",
    "forecast_temperature",
    "accident_trend_windows",
    "forecast_weekly_accidents",
]


def _is_holdout_window_sql(series_length: str, history_length: int) -> str:
    """Build a SQL predicate for whether ``position`` is in the last 20 percent (rounded up) of its series' windows."""
    return (
        f"position >= {series_length} - ({series_length} - {history_length} + 4) DIV 5"
    )


def weather_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Build sliding windows of 24 readings per station, each with the next temperature as its target."""
    windows = build_reading_windows(read_table(spark, tables, "weather_readings"))
    return windows.select(
        "reading_id", "station_id", "weather_timestamp", "history", "target"
    )


def forecast_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each station's next temperature from its last 24 readings, holding out its latest windows for testing."""
    windows = materialize(
        build_reading_windows(read_table(spark, tables, "weather_readings")).selectExpr(
            "reading_id",
            "station_id",
            f"IF({_is_holdout_window_sql('group_size', WEATHER_STEPS)}, 'test', 'train') AS split",
            "target",
            "element_at(history, -1)[0] AS last_value",
            "flatten(history) AS inputs",
        )
    )
    forecast = fit_linear(windows.filter("split = 'train'"), "inputs", "target")
    return windows.withColumn("predicted", forecast).drop("inputs")


def accident_trend_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Count accidents per state and week, with the previous 12 weekly counts as lag features."""
    windows = build_weekly_windows(read_table(spark, tables, "accidents")).filter(
        "position < n_weeks"
    )
    return windows.select("state", "week_start", "n_accidents", "history")


def forecast_weekly_accidents(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each state's accident count one week ahead, holding out the latest weeks for testing."""
    split = expr(f"""
        CASE WHEN position = n_weeks THEN 'future'
             WHEN {_is_holdout_window_sql("n_weeks", TREND_WEEKS)} THEN 'test'
             ELSE 'train' END""")
    windows = materialize(
        build_weekly_windows(read_table(spark, tables, "accidents")).withColumn(
            "split", split
        )
    )
    forecast = greatest(
        fit_linear(windows.filter("split = 'train'"), "history", "n_accidents"),
        lit(0.0),
    )
    return windows.select(
        "state", "week_start", "split", "n_accidents", forecast.alias("predicted")
    )
