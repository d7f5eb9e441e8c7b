"""DuckDB reference SQL for the weather stream's output after all readings are processed."""

from crashcast.plans.shared_sql import COMPLETE_READINGS

LATEST_WEATHER_WINDOWS = f"""
    SELECT station_id, min(weather_timestamp) AS first_time, max(weather_timestamp) AS last_time,
           list([temperature, humidity, wind_speed] ORDER BY age DESC) AS history
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY weather_timestamp DESC, reading_id DESC) AS age
        FROM ({COMPLETE_READINGS}))
    WHERE age <= 24 GROUP BY station_id HAVING count(*) = 24"""
