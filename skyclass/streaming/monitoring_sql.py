"""DuckDB SQL for the expected output of the monitoring streams once all input has been processed."""

from skyclass.jobs.forecasts_sql import VERIFIED
from skyclass.jobs.weather_sql import (
    CLEANED,
    MEASUREMENTS,
    READINGS,
    bounds,
    render_each,
    scores,
)

_COLUMNS = ("obs_date", *MEASUREMENTS, "weather")
_HAS_MISSING_VALUE = (
    render_each("{} IS NULL", _COLUMNS, " OR ")
    + " OR "
    + render_each("isnan({})", MEASUREMENTS, " OR ")
)

DAILY_NULLS = f"""
WITH {READINGS}
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, count(*) AS n_readings,
       {render_each("count(*) - count({}) AS {}_nulls", _COLUMNS)},
       count_if({_HAS_MISSING_VALUE})::BIGINT AS n_incomplete
FROM readings GROUP BY received_day
"""

DAILY_SCORES = f"""
WITH {VERIFIED},
dated AS (SELECT *, make_timestamp(epoch_us(issued_at))::DATE AS issued_day FROM verified WHERE issued_at IS NOT NULL),
{scores("dated", "observed", "provider, issued_day")}
SELECT provider, issued_day, n, accuracy, f1 FROM scores
"""

OUTLIER_ALERTS = f"""
WITH {CLEANED},{bounds()},{READINGS},
measured AS (
    {render_each("SELECT reading_id, '{}' AS feature, {}::DOUBLE AS reading FROM readings", separator=" UNION ALL ")}
)
SELECT reading_id, feature, reading, CASE WHEN reading < lo THEN lo ELSE hi END AS bound
FROM measured JOIN bounds USING (feature) WHERE stddev > 0 AND NOT isnan(reading) AND (reading < lo OR reading > hi)
"""

CURRENT_CLASS_COUNTS = """
SELECT location_id, weather, count(*) AS n_days
FROM (
    FROM incoming_readings WHERE obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY received_at DESC, reading_id DESC) = 1
)
GROUP BY location_id, weather
"""
