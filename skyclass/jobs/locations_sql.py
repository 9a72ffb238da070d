"""DuckDB reference queries for the per-location jobs."""

from skyclass.jobs.weather_sql import (
    BUCKET,
    ROUNDED_FEATURES,
    bayes_model_cte,
    bayes_predictions_cte,
    complete,
    labels,
    scaled,
    sigma_filter_ctes,
)

_GROUP_KEY = "location_id"
_PREPARED = f"{complete(f'observations WHERE {_GROUP_KEY} IS NOT NULL', by=_GROUP_KEY)},{sigma_filter_ctes(by=_GROUP_KEY)},{scaled(by=_GROUP_KEY)}"

PREPARED_ROWS = f"""
WITH {_PREPARED},{labels(by=_GROUP_KEY)}
SELECT obs_id, location_id, {ROUNDED_FEATURES}, weather, label FROM scaled JOIN labels USING (location_id, weather)
"""

BAYES_PREDICTIONS = f"""
WITH {_PREPARED},
{bayes_model_cte(f"scaled WHERE {BUCKET} < 8000", _GROUP_KEY)},{bayes_predictions_cte(f"(FROM scaled WHERE {BUCKET} >= 8000)", by=_GROUP_KEY)}
SELECT obs_id, location_id, weather, predicted FROM predictions
"""
