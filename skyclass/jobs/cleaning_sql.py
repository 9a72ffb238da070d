"""DuckDB reference queries for the cleaning jobs."""

from skyclass.jobs.weather_sql import (
    CLEANED,
    FEATURES,
    MAST_MEASUREMENTS,
    MEASUREMENTS,
    MONTH,
    bounds,
    complete,
    render_each,
    sigma_filter_ctes,
)

DISTINCT_MONTHLY_ROWS = f"""
SELECT min(obs_id) AS obs_id, {MONTH}, {render_each("{} + 0 AS {}", MEASUREMENTS)}, weather, count(*) AS copies
FROM observations GROUP BY ALL
"""

COMPLETE_MAST_DAYS = f"""
FROM mast_days WHERE COLUMNS(*) IS NOT NULL AND {render_each("NOT isnan({})", MAST_MEASUREMENTS, " AND ")}
"""

ROWS_IN_RANGE = "SELECT * EXCLUDE (location_id, station_id) FROM observations WHERE temp_max BETWEEN -10 AND 35"

CLASS_DISTRIBUTION = f"""
WITH {CLEANED}
SELECT weather, count(*) AS n_before, count_if(obs_id IN (SELECT obs_id FROM survivors))::BIGINT AS n_after,
       (n_before - n_after) / n_before AS removed_share
FROM complete GROUP BY weather
"""

SIGMA_BOUNDS = f"WITH {CLEANED},{bounds()} FROM bounds"

OUTLIER_ROWS = f"WITH {CLEANED},{bounds()}" + "UNION ALL".join(f"""
SELECT obs_id, weather, feature, {feature}::DOUBLE AS reading, CASE WHEN {feature} < lo THEN lo ELSE hi END AS bound
FROM (FROM step_{step_number - 1} ANTI JOIN step_{step_number} USING (obs_id)) JOIN bounds ON step = {step_number}
""" for step_number, feature in enumerate(FEATURES, 1))

_MAST_FEATURES = ("month", *MAST_MEASUREMENTS)

WIDE_TABLE_INLIERS = f"""
WITH doubles AS (SELECT * REPLACE ({render_each("{}::DOUBLE AS {}", MAST_MEASUREMENTS)}) FROM mast_days),
{complete("doubles", "mast_row_id", _MAST_FEATURES)},{sigma_filter_ctes(features=_MAST_FEATURES)}
SELECT mast_row_id, month, weather FROM survivors
"""

INLIERS_PER_CLASS = (
    f"WITH {complete()},{sigma_filter_ctes(by='weather')} FROM survivors"
)

RETAINED_BY_SIGMA = f"""
WITH {complete()},
runs AS (SELECT *, unnest([2, 2.5, 3, 3.5, 4]::DOUBLE[]) AS n_sigma FROM complete),
{sigma_filter_ctes("runs", by="n_sigma", n_sigma="n_sigma")}
SELECT n_sigma, runs.weather, count(*) AS n_before, count(survivors.obs_id) AS n_kept
FROM runs LEFT JOIN survivors USING (n_sigma, obs_id) GROUP BY ALL
"""

# The `visits` CTE holds the input rows of each step. Recursion stops after three consecutive steps with no removals.
REMOVALS_UNTIL_STABLE = f"""
WITH RECURSIVE {complete()},
visits AS (
    SELECT obs_id, [temp_max, temp_min, wind] AS xs, 0 AS step, 0 AS idle FROM complete
    UNION ALL
    SELECT obs_id, xs, step + 1, CASE WHEN all_stay THEN idle + 1 ELSE 0 END
    FROM (
        SELECT *, bool_and(stays) OVER () AS all_stay
        FROM (
            SELECT *, min(x) OVER () = max(x) OVER () OR abs(x - avg(x) OVER ()) <= 3 * stddev_samp(x) OVER () AS stays
            FROM (SELECT *, xs[step % 3 + 1] AS x FROM visits WHERE idle < 3)
        )
    )
    WHERE stays
),
exits AS (SELECT obs_id, CASE WHEN max(idle) < 3 THEN max(step) END AS step FROM visits GROUP BY obs_id)
SELECT obs_id, weather, (step // 3 + 1)::INT AS removed_in, ['temp_max', 'temp_min', 'wind'][step % 3 + 1] AS removed_by
FROM complete JOIN exits USING (obs_id)
"""

_MEDIAN = "quantile_disc(CASE WHEN isfinite({}) THEN {} END, 0.5) OVER"
_IMPUTED_VALUE = f"""coalesce(
        CASE WHEN isfinite({{}}) THEN {{}} END,
        CASE WHEN placed THEN {_MEDIAN} (PARTITION BY location_id, obs_date) END,
        CASE WHEN placed THEN {_MEDIAN} (PARTITION BY location_id, month(obs_date)) END,
        {_MEDIAN} ()
    ) AS mended_{{}}"""
_IMPUTED_COLUMN_NAME = (
    "CASE WHEN isfinite({}) IS NOT TRUE AND mended_{} IS NOT NULL THEN '{}' END"
)

IMPUTED_HISTORY = f"""
SELECT obs_id, location_id, station_id, obs_date, {render_each("mended_{} AS {}", MEASUREMENTS)}, weather, filled
FROM (
    SELECT *, list_filter([{render_each(_IMPUTED_COLUMN_NAME, MEASUREMENTS)}], lambda name: name IS NOT NULL) AS filled
    FROM (
        SELECT *, {render_each(_IMPUTED_VALUE, MEASUREMENTS)}
        FROM (SELECT *, location_id IS NOT NULL AND obs_date IS NOT NULL AS placed FROM observations)
    )
)
"""
