"""Tests that streaming results do not depend on micro-batch boundaries or restarts."""

import random
import time
from datetime import date

import pytest
from skyclass.sources.tables import read_table
from skyclass.streaming import ingest, monitoring
from tests import odd_tables
from tests.support import (
    accuracy,
    assert_matches_sql,
    assert_rows_match,
    read_output,
    collect_tuples,
)
from tests.test_jobs_match_sql import STREAM_SQL

STREAM_SOURCES = "incoming_readings", "forecast_log", "csv_lines"


class StreamFeeder:
    """Writes the edge-case streaming sources to a data folder, split into three files per source."""

    def __init__(self, folder):
        self.folder = folder
        self.tables = odd_tables.build()
        self.data_dir = odd_tables.write(
            folder, {"observations": self.tables["observations"]}
        )

    def deliver(self, *parts):
        for part in parts:
            for table_name in STREAM_SOURCES:
                self.deliver_rows(table_name, part, self.tables[table_name][part::3])

    def deliver_rows(self, table_name, part, rows):
        """Write the rows to a hidden file, then rename it so that a running stream never reads a partial file."""
        temp_path = self.folder / f"{table_name}.parquet" / f".{part}.parquet"
        odd_tables.write_parquet_file(temp_path, table_name, rows)
        temp_path.rename(temp_path.with_name(f"{part}.parquet"))


@pytest.fixture
def arrivals(tmp_path):
    return StreamFeeder(tmp_path / "data")


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_outlier_bounds_are_not_refitted_when_history_changes(
    spark, odd_dir, arrivals, tmp_path
):
    job = monitoring.stream_outlier_alerts
    arrivals.deliver(0)
    job(spark, arrivals.data_dir, tmp_path / "out")
    odd_tables.write(arrivals.folder, {"observations": []})
    arrivals.deliver(1, 2)
    assert_matches_sql(
        job(spark, arrivals.data_dir, tmp_path / "out"), odd_dir, STREAM_SQL[job]
    )


def test_every_line_is_accepted_or_quarantined_with_source_position(
    spark, odd_dir, tmp_path
):
    accepted_df = ingest.stream_csv_ingest(spark, odd_dir, tmp_path)
    lines_df = read_table(spark, odd_dir, "csv_lines")
    quarantined_df = (
        read_output(spark, tmp_path, "lines")
        .filter("status = 'quarantined'")
        .select(*lines_df.columns)
    )
    assert_rows_match(
        quarantined_df, collect_tuples(lines_df.join(accepted_df, "line_id", "anti"))
    )
