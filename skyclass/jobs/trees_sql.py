"""DuckDB reference query for the best split per feature, computed from class counts at every candidate threshold."""

from skyclass.jobs.weather_sql import CLEANED, render_each

_VALUE_COUNTS = "SELECT '{}' AS feature, {}::DOUBLE AS x, weather, count(*) AS n FROM survivors GROUP BY ALL"

BEST_SPLITS = f"""
WITH {CLEANED},
counts AS ({render_each(_VALUE_COUNTS, separator=" UNION ALL ")}),
grid AS (
    SELECT feature, x, weather, sum(coalesce(n, 0)) OVER (PARTITION BY feature, weather ORDER BY x) AS on_left,
           size - on_left AS on_right, size
    FROM (SELECT DISTINCT feature, x FROM counts)
    JOIN (SELECT feature, weather, sum(n) AS size FROM counts GROUP BY ALL) USING (feature)
    LEFT JOIN counts USING (feature, x, weather)
),
candidates AS (
    SELECT feature, (x + lead(x) OVER (PARTITION BY feature ORDER BY x)) / 2 AS threshold,
           sum(on_left)::BIGINT AS n_left, sum(on_right)::BIGINT AS n_right,
           (1 - sum(size * size) / sum(size) ** 2)
           - n_left / sum(size) * (1 - sum(on_left * on_left) / n_left ** 2)
           - n_right / sum(size) * (1 - sum(on_right * on_right) / n_right ** 2) AS gain
    FROM grid GROUP BY feature, x
)
SELECT feature, threshold, gain, n_left, n_right FROM candidates WHERE n_right > 0
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY round(gain, 14) DESC, threshold) = 1
"""
