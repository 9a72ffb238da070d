"""Shared fixtures: a local Spark session and the input datasets for job tests."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from skyclass.sources import files, workspace
from tests import odd_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone far from UTC to catch dates or months mistakenly derived in the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(workspace.SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables large enough to train models on."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Tables of a few hundred rows each, covering edge cases and data quality issues."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def one_row_dir(tmp_path_factory):
    def has_no_missing_values(row):
        return all(value is not None and value == value for value in row)

    tables = {
        name: [next(filter(has_no_missing_values, rows))]
        for name, rows in odd_tables.build().items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("one_row"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), {name: [] for name in odd_tables.SCHEMAS}
    )


@pytest.fixture(params=["small", "large"])
def table_size(request, monkeypatch):
    """Run a test twice: with the default size threshold, and with every table treated as too large to broadcast."""
    if request.param == "large":
        monkeypatch.setattr(workspace, "SMALL_TABLE_BYTES", 0)


@pytest.fixture
def stop_after(monkeypatch):
    """Return a context manager that crashes a job after N commits, leaving the next version written but uncommitted."""
    original_write_json = files.write_json

    @contextmanager
    def fail_after(commits):
        remaining_commits = iter(range(commits))

        def write_or_fail(spark, path, content):
            if "/_committed/" in path and next(remaining_commits, None) is None:
                raise InterruptedError("stopped by the test")
            original_write_json(spark, path, content)

        expect_failure = pytest.raises(
            (InterruptedError, StreamingQueryException), match="stopped by the test"
        )
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(files, "write_json", write_or_fail)
            yield

    return fail_after
