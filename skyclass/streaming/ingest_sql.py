"""DuckDB SQL for the expected output of the ingest streams once all input has been processed."""

from skyclass.jobs.uploads_sql import TYPED_LINES
from skyclass.jobs.weather_sql import (
    HAS_FEATURES,
    MEASUREMENTS,
    MONTH,
    READINGS,
    render_each,
)

ACCEPTED_LINES = f"""
WITH {TYPED_LINES}
SELECT line_id, {render_each("{}")}, weather FROM (SELECT *, {MONTH} FROM typed) WHERE weather IS NOT NULL AND {HAS_FEATURES}
"""

CLEAN_READINGS = f"""
WITH {READINGS}
SELECT DISTINCT month, {render_each("{} + 0 AS {}", MEASUREMENTS)}, weather
FROM readings WHERE weather IS NOT NULL AND {HAS_FEATURES}
"""
