"""DuckDB reference queries for the feature engineering jobs."""

from skyclass.jobs.weather_sql import (
    BUCKET,
    CLEANED,
    HAS_FEATURES,
    MAST_MEASUREMENTS,
    PREPARED,
    READINGS,
    ROUNDED_FEATURES,
    render_each,
    labels,
    scaled,
)

PREPARED_ROWS = f"""
WITH {PREPARED},{labels()}
SELECT obs_id, {ROUNDED_FEATURES}, weather, label FROM scaled JOIN labels USING (weather)
"""

SCALED_READINGS = f"""
WITH {CLEANED},{labels()},{READINGS},{scaled(source="readings")}
SELECT reading_id, {ROUNDED_FEATURES}, label FROM scaled LEFT JOIN labels USING (weather) WHERE {HAS_FEATURES}
"""

_MIN_MAX = """
    CASE WHEN {} IS NULL THEN NULL
         WHEN min({}) OVER () = max({}) OVER () THEN 0.5
         ELSE round_even(({} - min({}) OVER ()) / (max({}) OVER () - min({}) OVER ()), 10) END AS {}_s"""

MIN_MAX_SCALED = f"""
SELECT mast_row_id, {render_each(_MIN_MAX, MAST_MEASUREMENTS)}, weather
FROM (
    SELECT * REPLACE ({render_each("CASE WHEN isfinite({}::DOUBLE) THEN {}::DOUBLE END AS {}", MAST_MEASUREMENTS)})
    FROM mast_days
)
"""

_STANDARD = """
    CASE WHEN min({}) OVER () = max({}) OVER () THEN 0 ELSE round_even({} / stddev_samp({}) OVER (), 10) END AS {}_s"""

STANDARD_SCALED = (
    f"WITH {CLEANED} SELECT obs_id, {render_each(_STANDARD)}, weather FROM survivors"
)

CLASS_INDICES = f"""
WITH {labels("observations")}
SELECT obs_id, weather, label FROM observations JOIN labels USING (weather)
"""

FEATURE_ARRAYS = f"""
SELECT mast_row_id, [month(obs_date)::DOUBLE, {render_each("{}::DOUBLE", MAST_MEASUREMENTS)}] AS features, weather
FROM mast_days WHERE obs_date IS NOT NULL AND {render_each("NOT isnan({})", MAST_MEASUREMENTS, " AND ")}
"""

_HOURS = ", ".join(
    f"CASE WHEN n_values <> 24 THEN NULL WHEN isfinite(hourly_temp[{hour + 1}]) "
    f"THEN round_even(hourly_temp[{hour + 1}], 10) ELSE hourly_temp[{hour + 1}] END AS t{hour:02d}"
    for hour in range(24)
)

HOURLY_COLUMNS = f"SELECT profile_id, len(hourly_temp)::INT AS n_values, {_HOURS} FROM hourly_profiles"

SCALED_PROFILES = """
WITH hours AS (
    SELECT profile_id, weather, generate_subscripts(hourly_temp, 1) AS hour, unnest(hourly_temp) AS x
    FROM hourly_profiles
    WHERE len(hourly_temp) = 24 AND len(list_filter(hourly_temp, lambda x: isfinite(x))) = 24
),
ranges AS (SELECT hour, min(x) AS low, max(x) AS high FROM hours GROUP BY hour)
SELECT profile_id,
       list(CASE WHEN low = high THEN 0.5 ELSE round_even((x - low) / (high - low), 10) END ORDER BY hour) AS scaled,
       weather
FROM hours JOIN ranges USING (hour) GROUP BY profile_id, weather
"""

SPLIT_ASSIGNMENTS = f"""
SELECT obs_id, weather, CASE WHEN {BUCKET} < 8000 THEN 'train' ELSE 'test' END AS side FROM observations
"""
