"""DuckDB reference queries for the sliding windows used by the forecasting jobs."""

from crashcast.plans.shared_sql import COMPLETE_READINGS

WEATHER_WINDOWS = f"""
    SELECT reading_id, station_id, weather_timestamp,
           list([temperature, humidity, wind_speed]) OVER (
               PARTITION BY station_id ORDER BY weather_timestamp, reading_id
               ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS history,
           temperature AS target
    FROM ({COMPLETE_READINGS}) QUALIFY len(history) = 24"""

WEEKLY_ACCIDENT_WINDOWS = """
    WITH used AS (
        SELECT id, state, date_trunc('week', start_time)::DATE AS week_start
        FROM accidents WHERE state IS NOT NULL AND start_time IS NOT NULL),
    calendar AS (
        SELECT state, unnest(generate_series(earliest, latest, INTERVAL 7 DAY))::DATE AS week_start
        FROM (SELECT DISTINCT state, min(week_start) OVER () AS earliest, max(week_start) OVER () AS latest FROM used))
    SELECT *, list(n_accidents) OVER (
                  PARTITION BY state ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS history
    FROM (
        SELECT state, week_start, count(id) AS n_accidents
        FROM calendar LEFT JOIN used USING (state, week_start) GROUP BY ALL)
    QUALIFY len(history) = 12"""
