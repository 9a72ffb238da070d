"""Manage intermediate tables and job outputs in the cluster's shared folder.

A table read by multiple passes is *materialized*: written once as Parquet under ``spark.checkpoint.dir``.
Unlike caching, this truncates the lineage, survives executor loss, uses no executor memory, allows
column pruning in each pass, and provides a file size that can be checked before broadcasting.
"""

from __future__ import annotations

import logging
import tempfile
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial, wraps
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyclass.parallel import run_concurrently
from skyclass.sources import files
from skyclass.sources.tables import read_parquet_folders, write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SMALL_TABLE_BYTES = 8 * 2**20

_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}

log = logging.getLogger(__name__)
_app_scratch_folders: dict[str, files.TemporaryFolder] = {}
_scratch_lock = threading.Lock()
_scoped_scratch_folder: ContextVar[files.TemporaryFolder | None] = ContextVar(
    "block_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="skyclass-"))
        folder = spark_context.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing ``temporary_stages``, or else the application, exits."""
    if folder := _scoped_scratch_folder.get():
        return f"{folder.path}/{uuid4().hex}"
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _app_scratch_folders:
            path = f"{get_shared_folder(spark)}/skyclass-scratch-{uuid4().hex}"
            _app_scratch_folders[app_id] = files.TemporaryFolder(spark, path)
        return f"{_app_scratch_folders[app_id].path}/{uuid4().hex}"


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit, so a long-lived session does not fill the shared folder.

    Results must be written out or collected inside the block.
    """
    folder = files.TemporaryFolder(spark, new_scratch_path(spark))
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        folder.remove()


def releases_stages(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run inside ``temporary_stages``. The job must return one of its persisted output tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with temporary_stages(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch path and return a DataFrame that reads from it."""
    return write_table(rows, new_scratch_path(rows.sparkSession))


def materialize_in_chunks(rows: DataFrame, max_rows: int) -> DataFrame:
    """Materialize ``rows`` without a shuffle so that no task reads more than ``max_rows`` rows.

    Spark packs small files into one task, and only session-level settings can prevent that. The table is
    therefore read back through a copy of the session.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession)
    rows.write.option("maxRecordsPerFile", max_rows).parquet(path)
    reader_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **_TASK_PER_FILE_SETTINGS,
    }.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    # Sort by name so that equal-sized files are assigned to the same tasks on every run.
    part_files = sorted(
        map(unquote, spark.read.schema(rows.schema).parquet(path).inputFiles())
    )
    return read_parquet_folders(reader_session, part_files, rows.schema)


def is_small(table: DataFrame) -> bool:
    """Return whether a materialized table's files are small enough to broadcast or to sort in a single task."""
    uris = table.inputFiles()
    return bool(uris) and files.fits_size_limit(
        table.sparkSession, uris, SMALL_TABLE_BYTES
    )


@dataclass(frozen=True)
class Output:
    """The output folder for a job's tables, reports and models."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None, job: str) -> Output:
        """Use ``folder`` if given, otherwise a new folder named after the job under the shared folder."""
        folder = str(
            folder or f"{get_shared_folder(spark)}/skyclass/{job}-{uuid4().hex}"
        ).rstrip("/")
        log.info("%s writes to %s", job, folder)
        return cls(spark, folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads from it."""
        return write_table(rows, self.path(name), partition_by)

    def tables(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple tables concurrently and return DataFrames that read from them."""
        writes = {name: partial(self.table, name, df) for name, df in tables.items()}
        return run_concurrently(self.spark, writes)
