"""Streaming jobs that ingest and clean rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyclass.functions.numbers import normalize_negative_zero
from skyclass.jobs.uploads import SCHEMA
from skyclass.jobs.weather import MEASUREMENTS, UNKEYED_LAYOUT, replace_date_with_month
from skyclass.operators.cleaning import is_complete, replace_columns
from skyclass.operators.csv_lines import parse_lines
from skyclass.streaming.runner import Pace, StreamJob, first_copies


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Parse CSV lines into typed monthly rows, validating each line independently.

    Malformed or incomplete lines go to the ``status=quarantined`` partition of the same table, with their
    raw text, file name and line number. A single commit therefore covers accepted and quarantined rows.
    """
    job = StreamJob.open(spark, output_dir, "stream_csv_ingest", pace)
    parsed_df = replace_date_with_month(
        parse_lines(job.read(data_dir, "csv_lines"), SCHEMA)
    )
    is_valid = f"n_fields = {len(SCHEMA)} AND {is_complete(UNKEYED_LAYOUT)}"
    lines_df = parsed_df.selectExpr(
        "line_id",
        "file_name",
        "line_no",
        *UNKEYED_LAYOUT.content,
        f"if({is_valid}, NULL, raw_line) AS raw_line",
        f"if({is_valid}, 'accepted', 'quarantined') AS status",
    )
    output_df = job.append(lines_df, "lines", partition_by=["status"])
    return output_df.filter("status = 'accepted'").select(
        "line_id", *UNKEYED_LAYOUT.content
    )


def stream_clean_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate complete, labelled monthly rows and append them to a table."""
    job = StreamJob.open(spark, output_dir, "stream_clean_readings", pace)
    complete_df = (
        replace_date_with_month(job.read(data_dir, "incoming_readings"))
        .filter(is_complete(UNKEYED_LAYOUT))
        .select(*UNKEYED_LAYOUT.content)
    )
    normalized_df = replace_columns(
        complete_df, {name: normalize_negative_zero(name) for name in MEASUREMENTS}
    )
    return job.append(first_copies(normalized_df), "clean")
