"""DuckDB reference queries for the profiling jobs."""

from skyclass.jobs.weather_sql import (
    CLEANED,
    FEATURES,
    MAST_MEASUREMENTS,
    MEASUREMENTS,
    MONTH,
    complete,
    render_each,
    sigma_filter_ctes,
)

FIRST_ROWS = "FROM observations ORDER BY obs_id LIMIT 40"

NULL_COUNTS = f"""
SELECT count(*) AS n_rows, {render_each("count(*) - count({}) AS {}_nulls", (*FEATURES, "weather"))}
FROM (SELECT DISTINCT {MONTH}, {render_each("{}", MEASUREMENTS)}, weather FROM observations)
"""

COLUMN_STATISTICS = render_each(
    """
SELECT '{}' AS column_name, count(*) - count(value) AS n_null, count(value) - count(x) AS n_non_finite,
       count(x) AS n_values, favg(x) AS mean, stddev_samp(x - smallest) AS stddev,
       min(x) AS min_value, max(x) AS max_value
FROM (
    SELECT {}::DOUBLE AS value, CASE WHEN isfinite(value) THEN value END AS x, min(x) OVER () AS smallest
    FROM mast_days
)
""",
    MAST_MEASUREMENTS,
    "UNION ALL",
)

MONTHLY_CLASS_PROFILE = f"""
WITH {CLEANED}
SELECT month, weather, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
       {render_each("avg({}) AS {}_mean", MEASUREMENTS)}
FROM survivors GROUP BY month, weather
"""

CLEANING_FUNNEL = f"""
WITH {CLEANED},
first_copies AS (
    SELECT min(obs_id) AS obs_id FROM observations GROUP BY month(obs_date), {render_each("{}", MEASUREMENTS)}, weather
)
SELECT location_id, location_name, count(*) AS n_raw,
       count_if(obs_id IN (SELECT obs_id FROM first_copies))::BIGINT AS n_distinct,
       count_if(obs_id IN (SELECT obs_id FROM complete))::BIGINT AS n_complete,
       count_if(obs_id IN (SELECT obs_id FROM survivors))::BIGINT AS n_kept
FROM observations LEFT JOIN locations USING (location_id) GROUP BY location_id, location_name
"""

_DRIFT_COLUMNS = f"location_id, {MONTH}, {render_each('{}', MEASUREMENTS)}"

MEASUREMENT_DRIFT = f"""
WITH sides AS (
    SELECT 0 AS is_new, {_DRIFT_COLUMNS} FROM observations
    UNION ALL SELECT 1, {_DRIFT_COLUMNS} FROM (SELECT DISTINCT * FROM incoming_readings)
),
shares AS (
    SELECT *, sum(1 - is_new) OVER up_to / nullif(sum(1 - is_new) OVER whole, 0) AS of_history,
           sum(is_new) OVER up_to / nullif(sum(is_new) OVER whole, 0) AS of_new
    FROM sides UNPIVOT (x FOR measurement IN ({render_each("{}", MEASUREMENTS)}))
    WHERE month IS NOT NULL AND isfinite(x)
    WINDOW whole AS (PARTITION BY location_id, month, measurement),
           up_to AS (PARTITION BY location_id, month, measurement ORDER BY x)
)
SELECT location_id, month, measurement, sum(1 - is_new)::BIGINT AS n_history, sum(is_new)::BIGINT AS n_new,
       min(x) FILTER (of_history >= 0.5) AS median_history, min(x) FILTER (of_new >= 0.5) AS median_new,
       max(abs(of_history - of_new)) AS distance
FROM shares GROUP BY ALL HAVING n_new > 0
"""

_MAST_FEATURES = ("month", *MAST_MEASUREMENTS)

FEATURE_CORRELATIONS = f"""
WITH doubles AS (SELECT * REPLACE ({render_each("{}::DOUBLE AS {}", MAST_MEASUREMENTS)}) FROM mast_days),
{complete("doubles", "mast_row_id", _MAST_FEATURES)},{sigma_filter_ctes(features=_MAST_FEATURES)},
features AS (SELECT unnest({list(_MAST_FEATURES)}) AS feature, unnest(range({len(_MAST_FEATURES)})) AS position),
cells AS (
    SELECT mast_row_id, unnest({list(_MAST_FEATURES)}) AS feature, unnest([{render_each("{}", _MAST_FEATURES)}]) AS x
    FROM survivors
),
ranked AS (
    SELECT mast_row_id, feature, x - min(x) OVER (PARTITION BY feature) AS shifted,
           rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS place
    FROM cells
),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           corr(a.shifted, b.shifted) AS pearson, corr(a.place, b.place) AS spearman
    FROM ranked a JOIN ranked b USING (mast_row_id) GROUP BY ALL HAVING max(a.shifted) > 0 AND max(b.shifted) > 0
)
SELECT feature_a, feature_b, (SELECT count(*) FROM survivors) AS n_rows, pearson, spearman
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM features a JOIN features b ON a.position < b.position)
LEFT JOIN measured USING (feature_a, feature_b)
"""
