"""Test helpers for building small DataFrames and comparing results."""

import math
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame

from skyclass.sources.tables import create_local_table
from tests.odd_tables import SCHEMAS


def table(spark, schema, rows):
    return create_local_table(spark, rows, schema)


def make_single_column_df(spark, values, schema="x double"):
    return create_local_table(spark, [(value,) for value in values], schema)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(values.to_pylist() for values in df.toArrow().columns)))


def run_jobs_concurrently(spark, jobs, data_dir) -> dict[object, Future]:
    """Run jobs concurrently, since a single job leaves most cores idle. Each future holds its job's result or exception."""
    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(job, spark, data_dir) for job in jobs}


def run_and_count_jobs(spark, action) -> tuple[object, int]:
    """Run an action and return its result and the number of Spark jobs it triggered."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def run_sql(data_dir, sql) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        result = connection.execute(sql)
        return [description[0] for description in result.description], result.fetchall()


def _is_close(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        # Different implementations of rounding to ten decimal places may differ by one in the last digit.
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1.1e-10)
    return actual == expected and type(actual) is type(expected)


def assert_rows_match(actual: DataFrame, expected) -> None:
    """Assert that rows match, ignoring order. Floats use a tolerance; everything else must match in value and type."""
    float_indices = [
        i
        for i, (_, data_type) in enumerate(actual.dtypes)
        if data_type in ("double", "float")
    ]
    exact_indices = [
        i
        for i, (_, data_type) in enumerate(actual.dtypes)
        if i not in float_indices and "array" not in data_type
    ]

    def sort_key(row):
        float_keys = [
            (
                row[i] is None,
                row[i] != row[i],
                row[i] if row[i] and row[i] == row[i] else 0,
            )
            for i in float_indices
        ]
        return [repr(row[i]) for i in exact_indices], float_keys

    actual_rows, expected = sorted(collect_tuples(actual), key=sort_key), sorted(
        expected, key=sort_key
    )
    assert len(actual_rows) == len(expected)
    assert [pair for pair in zip(actual_rows, expected) if not _is_close(*pair)][
        :3
    ] == []


def assert_matches_sql(actual: DataFrame, data_dir, sql) -> None:
    expected_columns, expected = run_sql(data_dir, sql)
    assert actual.columns == expected_columns
    assert_rows_match(actual, expected)


def read_output(spark, output_dir, name) -> DataFrame:
    return spark.read.parquet(str(Path(output_dir) / name))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def accuracy(pairs) -> float:
    """Return the fraction of (actual, predicted) pairs that match."""
    return sum(actual == predicted for actual, predicted in pairs) / len(pairs)


def majority_class_share(labels) -> float:
    return max(Counter(labels).values()) / len(labels)


def gini(labels) -> float:
    return 1 - sum((n / len(labels)) ** 2 for n in Counter(labels).values())
