"""Read and write Parquet tables, and create small DataFrames from local data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyclass.functions.sql import quoted


def table_path(data_dir: str, name: str) -> str:
    """Return the path ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read multiple Parquet folders into one DataFrame, which is empty if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_table(spark, [], schema)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fails if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    persisted_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        persisted_df.selectExpr(*map(quoted, rows.columns))
        if partition_by
        else persisted_df
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
