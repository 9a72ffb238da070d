"""Job that upserts new and corrected readings into the observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyclass.jobs.weather import CLASS, DATE, LOCATION, MEASUREMENTS
from skyclass.operators.upsert import CurrentTable
from skyclass.sources.tables import read_table
from skyclass.sources.versions import Versions
from skyclass.sources.workspace import Output

STATION_DAY_KEY = (DATE, "station_id")

# Historical rows have a null `received_at`, so feed readings always take precedence.
VERSION_ORDER_COLUMNS = ("received_at", "source_id")


def _to_station_day_versions(
    rows: DataFrame, origin: str, id_column: str, received_at: str
) -> DataFrame:
    lineage_exprs = (
        f"'{origin}' AS origin",
        f"{id_column} AS source_id",
        f"{received_at} AS received_at",
    )
    return rows.selectExpr(
        "station_id", DATE, *lineage_exprs, LOCATION, *MEASUREMENTS, CLASS
    )


def merge_corrected_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep one row per station and day: the latest feed reading, falling back to the last loaded observation.

    The first run loads the history. Every run with the same ``output_dir``, including the first, upserts
    the feed, which may be full, partial or replayed. Rows with a null date are quarantined. Once enough
    changes accumulate, they are compacted into the affected year partitions.
    """
    feed_df = _to_station_day_versions(
        read_table(spark, data_dir, "incoming_readings"),
        "feed",
        "reading_id",
        "received_at",
    )
    versions = Versions(
        spark,
        Output.open(spark, output_dir, "merge_corrected_readings").path("station_days"),
    )
    table = CurrentTable(
        versions, feed_df.schema, STATION_DAY_KEY, VERSION_ORDER_COLUMNS, DATE
    )
    if versions.latest() is None:
        observations_df = read_table(spark, data_dir, "observations")
        table.upsert(
            _to_station_day_versions(
                observations_df, "history", "obs_id", "timestamp(NULL)"
            )
        )
    table.upsert(feed_df)
    return table.read().drop("received_at")
