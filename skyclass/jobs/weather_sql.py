"""DuckDB SQL fragments that provide a reference implementation of cleaning, scaling, naive Bayes and scoring.

Each function returns common table expressions (CTEs). They share no code with the Spark operators, and favour
clarity over scalability.
"""

from __future__ import annotations

from collections.abc import Sequence

MEASUREMENTS = ("precip", "temp_max", "temp_min", "wind")
FEATURES = ("month", *MEASUREMENTS)
MAST_MEASUREMENTS = (
    *MEASUREMENTS,
    "gust",
    "wind_dir",
    "humidity",
    "dew_point",
    "pressure",
    "cloud_oktas",
    "sunshine_min",
    "radiation",
    "visibility_m",
    "snow_depth",
    "gauge_height",
    "clock_hz",
)

MONTH = "month(obs_date)::INT AS month"
BUCKET = "('0x' || md5('1010:' || obs_id)[:8])::BIGINT % 10000"


def render_each(
    template: str, names: Sequence[str] = FEATURES, separator: str = ", "
) -> str:
    """Substitute each name for ``{}`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("{}", name) for name in names)


def _over_clause(by: str) -> str:
    return f"OVER (PARTITION BY {by})" if by else "OVER ()"


def complete(
    source: str = "observations",
    key: str = "obs_id",
    features: Sequence[str] = FEATURES,
    by: str = "",
) -> str:
    """Build the ``complete`` CTE: deduplicated rows with a non-null class and finite features."""
    return f"""
complete AS MATERIALIZED (
    SELECT min({key}) AS {key}, {render_each("{}", features)}, weather{by and ", " + by}
    FROM (SELECT *, {MONTH} FROM {source})
    WHERE weather IS NOT NULL AND {render_each("isfinite({})", features, " AND ")}
    GROUP BY ALL
)"""


def sigma_filter_ctes(
    source: str = "complete",
    features: Sequence[str] = FEATURES,
    by: str = "",
    n_sigma: str = "3",
) -> str:
    """Build the outlier filter CTEs: ``step_0`` (input), one ``step_<n>`` per feature, and ``survivors`` (output)."""
    over = _over_clause(by)
    ctes = [f"\nstep_0 AS (FROM {source})"]
    for step, feature in enumerate(features, 1):
        ctes.append(f"""
step_{step} AS MATERIALIZED (
    FROM step_{step - 1}
    QUALIFY min({feature}) {over} = max({feature}) {over}
         OR abs({feature} - avg({feature}) {over}) <= {n_sigma} * stddev_samp({feature}) {over}
)""")
    return ",".join([*ctes, f"\nsurvivors AS (FROM step_{len(features)})"])


def bounds() -> str:
    """Build the ``bounds`` CTE: statistics for each step of ``sigma_filter_ctes``."""
    step_queries = (f"""
    SELECT {step} AS step, '{feature}' AS feature, count(*) AS n_in,
           CASE WHEN min({feature}) = max({feature}) THEN min({feature}) ELSE avg({feature}) END AS mean,
           CASE WHEN min({feature}) = max({feature}) AND count(*) > 1 THEN 0 ELSE stddev_samp({feature}) END AS stddev,
           mean - 3 * stddev AS lo, mean + 3 * stddev AS hi, (SELECT count(*) FROM step_{step}) AS n_out
    FROM step_{step - 1}""" for step, feature in enumerate(FEATURES, 1))
    return f"\nbounds AS ({' UNION ALL'.join(step_queries)}\n)"


def scaled(
    name: str = "scaled", source: str = "survivors", by: str = "", clip: bool = False
) -> str:
    """Build the CTE ``name``: the source plus each ``<feature>_s``, min-max scaled using the ranges in ``survivors``."""
    scale_expr = "({} - low_{}) / (high_{} - low_{})"
    scale_expr = f"least(greatest({scale_expr}, 0), 1)" if clip else scale_expr
    ranges = f"SELECT {by and by + ', '}{render_each('min({})::DOUBLE AS low_{}, max({})::DOUBLE AS high_{}')} FROM survivors"
    return f"""
{name} AS (
    SELECT {source}.*, {render_each(f"CASE WHEN low_{{}} = high_{{}} THEN 0.5 ELSE {scale_expr} END AS {{}}_s")}
    FROM {source} JOIN ({ranges} GROUP BY ALL) {f"USING ({by})" if by else "ON true"}
)"""


def labels(source: str = "survivors", by: str = "") -> str:
    """Build the ``labels`` CTE: classes indexed by descending frequency."""
    partition_clause = by and f"PARTITION BY {by}"
    return f"""
labels AS (
    SELECT {by and by + ", "}weather, (row_number() OVER ({partition_clause} ORDER BY n DESC, weather) - 1)::DOUBLE AS label
    FROM (SELECT {by and by + ", "}weather, count(*) AS n FROM {source} WHERE weather IS NOT NULL GROUP BY ALL)
)"""


def bayes_model_cte(train_table: str, by: str = "") -> str:
    """Build the ``model`` CTE: ``n_rows``, ``log_prior`` and each ``weight_<feature>`` per class."""
    feature_total = render_each("sum({}_s)", separator=" + ")
    return f"""
model AS (
    SELECT *, ln((n_rows + 1) / (sum(n_rows) {_over_clause(by)} + count(*) {_over_clause(by)})) AS log_prior
    FROM (
        SELECT {by and by + ", "}weather, count(*) AS n_rows,
               {render_each(f"ln((sum({{}}_s) + 1) / ({feature_total} + {len(FEATURES)})) AS weight_{{}}")}
        FROM {train_table} GROUP BY ALL
    )
)"""


def bayes_predictions_cte(test_table: str, key: str = "obs_id", by: str = "") -> str:
    """Build the ``predictions`` CTE: test rows with ``predicted`` and ``probability`` computed from ``model``."""
    return f"""
predictions AS (
    SELECT * EXCLUDE (score), exp(score) / sum(exp(score)) OVER (PARTITION BY {key}) AS probability
    FROM (
        SELECT test.*, model.weather AS predicted, log_prior + {render_each("{}_s * weight_{}", separator=" + ")} AS score
        FROM {test_table} AS test LEFT JOIN model {f"USING ({by})" if by else "ON true"}
    )
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY score DESC, predicted) = 1
)"""


def scores(source: str, label_col: str, by: str) -> str:
    """Build the evaluation metric CTEs: ``class_scores`` per group and class, and ``scores`` per group."""
    return f"""
class_scores AS (
    SELECT {by}, class, count_if({label_col} = class)::BIGINT AS support,
           count_if(predicted IS NOT DISTINCT FROM class)::BIGINT AS n_predicted,
           count_if({label_col} = class AND predicted IS NOT DISTINCT FROM class)::BIGINT AS n_correct,
           2 * n_correct / (support + n_predicted) AS class_f1
    FROM (SELECT *, unnest(list_distinct([{label_col}, predicted])) AS class FROM {source})
    GROUP BY {by}, class
),
scores AS (
    SELECT {by}, sum(support)::BIGINT AS n, sum(n_correct)::BIGINT AS correct, correct / n AS accuracy,
           max(support) / n AS baseline, sum(support * class_f1) / n AS f1
    FROM class_scores GROUP BY {by}
)"""


CLEANED = f"{complete()},{sigma_filter_ctes()}"
PREPARED = f"{CLEANED},{scaled()}"
READINGS = f"\nreadings AS (SELECT DISTINCT *, {MONTH} FROM incoming_readings)"
HAS_FEATURES = render_each("isfinite({})", separator=" AND ")
ROUNDED_FEATURES = render_each("round_even({}_s, 10) AS {}_s")

MODEL_PARAMETERS = render_each(
    "\nSELECT weather, '{}' AS feature, n_rows, log_prior, weight_{} AS log_weight FROM model",
    separator=" UNION ALL",
)
