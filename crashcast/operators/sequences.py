"""Fixed-length sliding windows over time series, used as inputs to forecasting models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from crashcast.functions.sql import finite_or_null
from crashcast.operators.deduplication import deduplicate_by_key
from crashcast.operators.ranking import top_n_per_group, with_position
from crashcast.session import StrategyThreshold
from crashcast.workspace import materialize

WEATHER_MEASURES = ("temperature", "humidity", "wind_speed")
WEATHER_STEPS = 24
TREND_WEEKS = 12

_READING_ORDER = ("weather_timestamp", "reading_id")


def with_history(
    indexed_df: DataFrame, series_col: str, value_col: str, length: int
) -> DataFrame:
    """Add the previous ``length`` values in each series as ``history``, dropping rows without a full history.

    ``position`` must be 0-based and contiguous. Long series are split into chunks that are processed by
    different tasks; each chunk also receives the last ``length`` rows of the previous chunk.
    """
    # Each value is repeated in ``length`` windows, so reduce the rows per task by that factor.
    chunk_size = max(
        StrategyThreshold.ROWS_PER_TASK.of(indexed_df.sparkSession) // length, length
    )
    chunk_ids = expr(
        f"explode(sequence(position DIV {chunk_size}, (position + {length}) DIV {chunk_size}))"
    )
    lookback_window = (
        Window.partitionBy(series_col, "_chunk")
        .orderBy("position")
        .rowsBetween(-length, -1)
    )
    return (
        indexed_df.withColumn("_chunk", chunk_ids)
        .withColumn("history", collect_list(value_col).over(lookback_window))
        .filter(f"_chunk = position DIV {chunk_size} AND position >= {length}")
        .drop("_chunk")
    )


def filter_complete_readings(readings_df: DataFrame) -> DataFrame:
    """Keep readings with a timestamp and finite measurements, and pack those into the ``measures`` array."""
    is_complete = " AND ".join(
        f"{finite_or_null(name)} IS NOT NULL" for name in WEATHER_MEASURES
    )
    return readings_df.filter(
        f"weather_timestamp IS NOT NULL AND {is_complete}"
    ).select("station_id", *_READING_ORDER, array(*WEATHER_MEASURES).alias("measures"))


def build_reading_windows(
    readings_df: DataFrame, length: int = WEATHER_STEPS
) -> DataFrame:
    """Build per-station windows with the previous readings as ``history`` and the current temperature as ``target``.

    ``position`` and ``group_size`` are relative to the station's complete readings.
    """
    deduplicated_df = filter_complete_readings(
        deduplicate_by_key(readings_df, "reading_id")
    )
    indexed_df = with_position(deduplicated_df, ["station_id"], _READING_ORDER)
    return with_history(indexed_df, "station_id", "measures", length).withColumn(
        "target", col("measures")[0]
    )


def readings_to_tails(readings_df: DataFrame) -> DataFrame:
    """Wrap each complete reading in a single-element ``tail`` array for ``merge_tails``."""
    tail = array(struct(*_READING_ORDER, "measures"))
    return filter_complete_readings(readings_df).select(
        "station_id", tail.alias("tail")
    )


def merge_tails(tails: DataFrame, length: int = WEATHER_STEPS) -> DataFrame:
    """Merge each station's ``tail`` arrays, keeping the latest ``length`` distinct readings, oldest first."""
    readings_df = tails.select("station_id", inline("tail")).distinct()
    latest_df = top_n_per_group(
        readings_df, ["station_id"], [desc(name) for name in _READING_ORDER], length
    )
    tail = sort_array(collect_list(struct(*_READING_ORDER, "measures")))
    return latest_df.groupBy("station_id").agg(tail.alias("tail"))


def build_weekly_windows(
    accidents_df: DataFrame, length: int = TREND_WEEKS
) -> DataFrame:
    """Compute ``n_accidents`` per state and week, with the previous weeks' counts as ``history``.

    All states share one calendar of ``n_weeks`` weeks, indexed by ``position``. The week after the
    calendar ends is included with a null count, unless it would be a state's only window.
    """
    monday = expr("unix_date(date(start_time)) - weekday(start_time)")
    valid_df = accidents_df.filter("state IS NOT NULL AND start_time IS NOT NULL")
    counts_df = materialize(valid_df.groupBy("state", monday.alias("monday")).count())
    first_monday, last_monday = (
        day or 0 for day in counts_df.agg(F.min("monday"), F.max("monday")).first()
    )
    n_weeks = (last_monday - first_monday) // 7 + 1

    states_df = counts_df.select("state").distinct().filter(lit(n_weeks > length))
    series_df = (
        states_df.selectExpr("state", f"explode(sequence(0, {n_weeks})) AS position")
        .withColumn("monday", first_monday + 7 * col("position"))
        .join(counts_df, ["state", "monday"], "left")
        .selectExpr(
            "state",
            "position",
            f"{n_weeks} AS n_weeks",
            "date_from_unix_date(monday) AS week_start",
            f"IF(position < {n_weeks}, zeroifnull(count), NULL) AS n_accidents",
        )
    )
    return with_history(series_df, "state", "n_accidents", length)
