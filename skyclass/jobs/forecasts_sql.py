"""DuckDB reference queries for the forecast evaluation jobs."""

from skyclass.jobs.weather_sql import scores

VERIFIED = "\nverified AS (SELECT DISTINCT * FROM forecast_log WHERE predicted IS NOT NULL AND observed IS NOT NULL)"

PROVIDER_SCORES = f"""
WITH {VERIFIED},{scores("verified", "observed", "provider")}
SELECT provider, n, correct AS n_correct, accuracy, f1 FROM scores
"""

CONFUSION_MATRICES = f"""
WITH {VERIFIED},
classes AS (SELECT provider, observed AS class FROM verified UNION SELECT provider, predicted FROM verified),
grid AS (SELECT provider, a.class AS observed, b.class AS predicted FROM classes a JOIN classes b USING (provider))
SELECT provider, observed, predicted, count(forecast_id) AS n
FROM grid LEFT JOIN verified USING (provider, observed, predicted) GROUP BY ALL
"""

CLASS_SCORES = f"""
WITH {VERIFIED},{scores("verified", "observed", "provider")}
SELECT provider, class AS weather, support, n_predicted, n_correct,
       coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
       coalesce(n_correct / nullif(support, 0), 0) AS class_recall, class_f1 AS f1
FROM class_scores
"""

SCORES_BY_CLIMATE_AND_MONTH = f"""
WITH {VERIFIED},
placed AS (
    SELECT *, month(make_timestamp(epoch_us(issued_at)))::INT AS month
    FROM verified LEFT JOIN locations USING (location_id)
),{scores("placed", "observed", "provider, climate, month")}
SELECT provider, climate, month, n, accuracy, baseline, f1 FROM scores
"""

PROVIDER_PAIRS = f"""
WITH {VERIFIED},
latest AS (
    SELECT *, predicted = observed AS is_right FROM verified
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY provider, case_id)
)
SELECT a.provider AS provider_a, b.provider AS provider_b, count(*) AS n_cases,
       count_if(a.is_right AND b.is_right)::BIGINT AS both_right,
       count_if(a.is_right AND NOT b.is_right)::BIGINT AS only_a,
       count_if(NOT a.is_right AND b.is_right)::BIGINT AS only_b,
       count_if(NOT a.is_right AND NOT b.is_right)::BIGINT AS neither,
       count_if(a.predicted = b.predicted)::BIGINT AS n_agree
FROM latest a JOIN latest b ON a.case_id = b.case_id AND a.provider < b.provider GROUP BY ALL
"""
