"""DuckDB reference queries for the naive Bayes jobs."""

from skyclass.jobs.weather_sql import (
    BUCKET,
    MODEL_PARAMETERS,
    PREPARED,
    bayes_model_cte,
    bayes_predictions_cte,
    complete,
    render_each,
    scaled,
    scores,
    sigma_filter_ctes,
)

_TRAIN = f"(FROM scaled WHERE {BUCKET} < 8000)"
_TEST = f"(FROM scaled WHERE {BUCKET} >= 8000)"

PARAMETERS = f"WITH {PREPARED},{bayes_model_cte(_TRAIN)}{MODEL_PARAMETERS}"

PREDICTIONS = f"""
WITH {PREPARED},{bayes_model_cte(_TRAIN)},{bayes_predictions_cte(_TEST)}
SELECT obs_id, weather, predicted, probability FROM predictions
"""

PREDICTIONS_WITHOUT_LEAKAGE = f"""
WITH {complete()},{sigma_filter_ctes(f"complete WHERE {BUCKET} < 8000")},
{scaled("train")},{scaled(source="complete", clip=True)},{bayes_model_cte("train")},{bayes_predictions_cte(_TEST)}
SELECT obs_id, weather, predicted FROM predictions
"""

FOLD_SCORES = f"""
WITH {PREPARED},
folds AS (SELECT range::INT AS fold FROM range(5)),
tested AS (SELECT *, ({BUCKET} // 2000)::INT AS fold FROM scaled),
trained AS (SELECT folds.fold, tested.* EXCLUDE (fold) FROM folds JOIN tested ON folds.fold <> tested.fold),
{bayes_model_cte("trained", "fold")},{bayes_predictions_cte("tested", by="fold")},{scores("predictions", "weather", "fold")}
SELECT fold, coalesce(n_trained, 0) AS n_train, coalesce(n, 0) AS n_test,
       CASE WHEN n_train > 0 THEN accuracy END AS accuracy, CASE WHEN n_train > 0 THEN f1 END AS f1
FROM folds LEFT JOIN scores USING (fold)
LEFT JOIN (SELECT fold, count(*) AS n_trained FROM trained GROUP BY fold) USING (fold)
"""

RANKING_SCORES = f"""
WITH {PREPARED},{bayes_model_cte(_TRAIN)},
claims AS (
    SELECT obs_id, class, is_member, odds / list_sum(list_sort(list(odds) OVER (PARTITION BY obs_id))) AS p
    FROM (
        SELECT obs_id, model.weather AS class, test.weather = class AS is_member,
               exp(log_prior + {render_each("{}_s * weight_{}", separator=" + ")}) AS odds
        FROM {_TEST} AS test, model
    )
),
members AS (
    SELECT class, avg((own.p > other.p)::INT + (own.p = other.p)::INT / 2) FILTER (NOT other.is_member) AS beaten,
           avg(other.is_member::INT) FILTER (other.p >= own.p) AS share
    FROM claims own JOIN claims other USING (class) WHERE own.is_member GROUP BY class, own.obs_id
)
SELECT weather, count(class) AS support, avg(beaten) AS roc_auc,
       CASE WHEN roc_auc IS NOT NULL THEN avg(share) END AS average_precision
FROM model LEFT JOIN members ON class = weather GROUP BY weather
"""
