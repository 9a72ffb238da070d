"""DuckDB reference queries for the tuning jobs whose results are exactly reproducible."""

from skyclass.jobs.weather_sql import (
    BUCKET,
    bayes_model_cte,
    bayes_predictions_cte,
    complete,
    scaled,
    sigma_filter_ctes,
)

_RUN_KEY = "n_sigma, fold"

ACCURACY_BY_SIGMA = f"""
WITH {complete()},
runs AS (SELECT width::DOUBLE AS n_sigma, range::INT AS fold FROM unnest([2, 3, 5]) AS widths(width), range(3)),
folded AS (SELECT *, {BUCKET} * 3 // 10000 AS own_fold FROM complete),
tested AS (FROM folded JOIN runs ON own_fold = fold),
{sigma_filter_ctes("folded JOIN runs ON own_fold <> fold", by=_RUN_KEY, n_sigma="n_sigma")},
{scaled("train", by=_RUN_KEY)},{scaled(source="tested", by=_RUN_KEY, clip=True)},
{bayes_model_cte("train", _RUN_KEY)},{bayes_predictions_cte("scaled", "obs_id, n_sigma", _RUN_KEY)},
accuracies AS (SELECT {_RUN_KEY}, avg((predicted = weather)::INT) AS accuracy FROM predictions GROUP BY ALL),
widths AS (
    SELECT n_sigma, CASE WHEN count(accuracy) = 3 THEN avg(accuracy) END AS cv_accuracy,
           CASE WHEN count(accuracy) = 3 THEN stddev_pop(accuracy) END AS cv_deviation
    FROM runs LEFT JOIN accuracies USING ({_RUN_KEY}) GROUP BY n_sigma
)
SELECT *, cv_accuracy IS NOT NULL
          AND row_number() OVER (ORDER BY round(cv_accuracy, 12) DESC, n_sigma DESC) = 1 AS is_best
FROM widths
"""
