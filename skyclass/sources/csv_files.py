"""Read CSV files as typed rows or as numbered raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from skyclass.sources.workspace import materialize


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read well-formed CSV files that share the same header. Empty fields are read as null.

    If ``schema`` is omitted it is inferred, which costs an extra scan. A mismatched header raises an
    error, so columns are never silently misaligned by position. ``options`` are passed to Spark's CSV
    reader, e.g. ``nullValue="NA"``.
    """
    reader = spark.read.options(header=True, enforceSchema=False, escape='"').options(
        **options
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read possibly malformed text files as rows of ``line_id, file_name, line_no, raw_line``.

    Large files are read in parallel blocks. Each line number is the line's position in its block plus the
    line count of the file's preceding blocks, so no file has to pass through a single task.
    """
    lines_df = materialize(_scan_blocks(spark, path))
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    block_offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(F.max("line_id").alias("last_id"), count("*").alias("n"))
        .select(
            "file_name",
            "block",
            (F.sum("n").over(cumulative_window) - col("last_id")).alias("shift"),
        )
    )
    return lines_df.join(materialize(block_offsets_df), ["file_name", "block"]).select(
        "line_id",
        "file_name",
        (col("line_id") + col("shift")).alias("line_no"),
        "raw_line",
    )


def scan_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``file_name, raw_line``. Omitting line numbers avoids materialization."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name", "value AS raw_line"
    )


def find_files_with_header(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Return a materialized table with the ``file_name`` of each file whose first line equals ``header``."""
    header_line_id = when(col("raw_line") == header, col("line_id"))
    first_blocks = _scan_blocks(spark, path).filter("block = 0").groupBy("file_name")
    return materialize(
        first_blocks.agg((F.min(header_line_id) == F.min("line_id")).alias("fits"))
        .filter("fits")
        .drop("fits")
    )


def _scan_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their block offsets. One task reads each block sequentially, so its IDs follow line order."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("raw_line"),
    )
