"""DuckDB SQL for the expected output of the naive Bayes streams once all input has been processed."""

from skyclass.jobs.weather_sql import (
    HAS_FEATURES,
    MODEL_PARAMETERS,
    PREPARED,
    READINGS,
    bayes_model_cte,
    bayes_predictions_cte,
    scaled,
)

_USABLE_READINGS_CTES = f"""{PREPARED},{READINGS},
usable AS (FROM readings WHERE {HAS_FEATURES}),{scaled("scaled_readings", "usable", clip=True)}"""

READING_PREDICTIONS = f"""
WITH {_USABLE_READINGS_CTES},{bayes_model_cte("scaled")},{bayes_predictions_cte("scaled_readings", "reading_id")}
SELECT reading_id, predicted, probability FROM readings LEFT JOIN predictions USING (reading_id)
"""

UPDATED_PARAMETERS = f"""
WITH {_USABLE_READINGS_CTES},
learned AS (FROM scaled UNION ALL BY NAME FROM scaled_readings WHERE weather IS NOT NULL),
{bayes_model_cte("learned")}{MODEL_PARAMETERS}
"""
