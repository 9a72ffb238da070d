"""DuckDB reference query for the exactly reproducible parts of the next-day job: examples and naive Bayes predictions."""

from skyclass.jobs.weather_sql import (
    HAS_FEATURES,
    bayes_model_cte,
    bayes_predictions_cte,
    scaled,
    sigma_filter_ctes,
)

BAYES_FORECASTS = f"""
WITH days AS (
    FROM observations WHERE obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date ORDER BY obs_id DESC) = 1
),
pairs AS (
    SELECT today.* EXCLUDE (weather), month(today.obs_date) AS month, today.weather AS previous_weather,
           tomorrow.obs_date AS forecast_date, tomorrow.weather
    FROM days AS today
    JOIN days AS tomorrow ON today.station_id = tomorrow.station_id AND tomorrow.obs_date = today.obs_date + 1
),
cases AS (FROM pairs WHERE weather IS NOT NULL AND {HAS_FEATURES}),
later AS (FROM cases WHERE forecast_date >= DATE '2022-01-01'),
{sigma_filter_ctes("cases WHERE forecast_date < DATE '2022-01-01'")},
{scaled("train")},{scaled(source="later", clip=True)},{bayes_model_cte("train")},{bayes_predictions_cte("scaled")}
SELECT station_id, forecast_date, weather, previous_weather, predicted AS bayes_class FROM predictions
"""
