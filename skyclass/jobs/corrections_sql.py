"""DuckDB reference query for the latest row per station and day."""

CURRENT_STATION_DAYS = """
SELECT station_id, obs_date, origin, source_id, location_id, precip, temp_max, temp_min, wind, weather
FROM (
    SELECT *, 'feed' AS origin, reading_id AS source_id FROM incoming_readings
    UNION ALL BY NAME
    SELECT *, 'history' AS origin, obs_id AS source_id FROM observations
)
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, obs_date ORDER BY origin = 'feed' DESC, received_at DESC, source_id DESC
) = 1
"""
