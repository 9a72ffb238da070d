"""Jobs that process uploaded CSV files.

``source`` is either a CSV path (a file, directory or glob) or a data directory whose ``csv_lines`` table
holds the raw lines of previously ingested files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from skyclass.jobs.weather import (
    CLASS,
    DATE,
    MEASUREMENTS,
    UNKEYED_LAYOUT,
    replace_date_with_month,
)
from skyclass.layout import ArrayFeatureLayout
from skyclass.operators import csv_lines
from skyclass.operators.classifiers import CLASSIFIER_KINDS
from skyclass.operators.joins import lookup
from skyclass.plans.data_sets import DataSets
from skyclass.plans.experiment import classify_and_report
from skyclass.plans.preparation import clean, prepare_holdout
from skyclass.sources import files
from skyclass.sources.csv_files import (
    find_files_with_header,
    read_csv_lines,
    scan_csv_lines,
)
from skyclass.sources.tables import read_table, table_path
from skyclass.sources.workspace import Output, releases_stages, materialize

HEADER = "date,precip,temp_max,temp_min,wind,weather"
SCHEMA = StructType(
    [
        StructField(DATE, DateType()),
        *(StructField(name, DoubleType()) for name in MEASUREMENTS),
        StructField(CLASS, StringType()),
    ]
)


def _has_csv_lines_table(spark: SparkSession, source: str) -> bool:
    return files.exists(spark, table_path(source, "csv_lines"))


def _read_lines(spark: SparkSession, source: str) -> DataFrame:
    return (
        read_table(spark, source, "csv_lines")
        if _has_csv_lines_table(spark, source)
        else read_csv_lines(spark, str(source))
    )


def _read_typed_rows(spark: SparkSession, source: str) -> DataFrame:
    """Read typed rows from files with the expected header. Files on disk are parsed during the scan, without a copy."""
    if _has_csv_lines_table(spark, source):
        parsed = csv_lines.read_typed(
            read_table(spark, source, "csv_lines"), HEADER, SCHEMA
        )
    else:
        accepted_files = find_files_with_header(spark, str(source), HEADER)
        parsed = csv_lines.read_accepted_files(
            scan_csv_lines(spark, str(source)), accepted_files, HEADER, SCHEMA
        )
    return parsed.rows.select(*SCHEMA.names)


def csv_layout_check(spark: SparkSession, source: str) -> DataFrame:
    """Check whether each file has a date column, the class as its last column and numeric values in all others."""
    return csv_lines.check_layout(_read_lines(spark, source), date="date", target=CLASS)


def csv_infer_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer each file's schema, taking column names from the header and types from all of the values."""
    return csv_lines.infer_types(_read_lines(spark, source))


@releases_stages
def csv_read_typed(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the files that have the expected header and write them as a typed table.

    Values that cannot be cast become null and are counted in ``n_bad``. Lines with the wrong number of
    fields are quarantined, and files with a different header are reported as rejected.
    """
    lines_df = _read_lines(spark, source)
    parsed = csv_lines.read_typed(lines_df, HEADER, SCHEMA)
    tables = {
        "typed": parsed.rows.select("line_id", "file_name", *SCHEMA.names, "n_bad"),
        "quarantine": parsed.ragged,
        "reports/refused_files": csv_lines.find_rejected_files(lines_df, HEADER),
    }
    return Output.open(spark, output_dir, "csv_read_typed").tables(tables)["typed"]


@releases_stages
def csv_to_clean_table(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write the files as one table with month in place of date, dropping duplicates, incomplete rows and outliers."""
    cleaned = clean(
        replace_date_with_month(_read_typed_rows(spark, source)), UNKEYED_LAYOUT
    )
    output = Output.open(spark, output_dir, "csv_to_clean_table")
    return output.tables({"clean": cleaned.rows, **cleaned.reports()})["clean"]


@releases_stages
def classify_csv_end_to_end(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files, then train and evaluate the three classifiers.

    Writes stage previews, cleaning reports and evaluation metrics. Returns each model's confusion matrix,
    with the prepared row count and the model's accuracy and weighted F1 joined to every cell.
    """
    output = Output.open(spark, output_dir, "classify_csv_end_to_end")
    typed_df = _read_typed_rows(spark, source)
    reports = classify_and_report(
        prepare_holdout(replace_date_with_month(typed_df), UNKEYED_LAYOUT),
        output,
        typed_df,
    )
    metrics_df = reports["reports/scores"].select(
        "model", expr("n_train + n_test AS n_prepared"), "accuracy", "f1"
    )
    return reports["reports/confusion_matrices"].join(metrics_df, "model")


@releases_stages
def classify_csv_inferred_schema(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate classifiers on CSV files that have no predefined schema or row key.

    Files that share a header form one dataset, whose ID is listed in ``reports/data_sets``. Parsing, cleaning and
    training run on all datasets together, regardless of their column counts. Writes the inferred types, the
    rejected files, and the cleaning and evaluation reports per ``data_set``.
    """
    output = Output.open(spark, output_dir, "classify_csv_inferred_schema")
    lines_df = _read_lines(spark, source)
    column_types_df = output.table(
        "reports/column_types", csv_lines.infer_types(lines_df)
    )
    validated_files_df = materialize(
        csv_lines.validate_files(lines_df, column_types_df, "date", CLASS)
    )
    accepted_files_df = validated_files_df.filter("refusal IS NULL").drop("refusal")
    data_sets_df = output.table(
        "reports/data_sets", csv_lines.assign_data_set_ids(accepted_files_df)
    )
    data_set_files_df = materialize(
        lookup(accepted_files_df, data_sets_df.select("header", "data_set"), ["header"])
    )

    labelled_df = csv_lines.parse_labelled_rows(
        lines_df, data_set_files_df, "date", CLASS
    )
    reports = DataSets.clean(
        labelled_df, ArrayFeatureLayout(("features",), CLASS), ["data_set"]
    ).reports()
    columns_df = data_sets_df.selectExpr(
        "data_set", "posexplode(names) AS (position, column_name)"
    )
    for report_name, join_type in (
        ("reports/null_counts", "left"),
        ("reports/sigma_bounds", "inner"),
    ):
        reports[report_name] = columns_df.join(
            reports[report_name], ["data_set", "position"], join_type
        ).fillna(0)
    reports["reports/refused_files"] = validated_files_df.filter(
        "refusal IS NOT NULL"
    ).select("file_name", "refusal")
    metrics_df = output.tables(reports)["reports/scores"]

    data_set_models_df = data_sets_df.withColumn(
        "model", explode(lit(list(CLASSIFIER_KINDS)))
    )
    row_count_exprs = (
        "coalesce(n_train + n_test, 0) AS n_prepared",
        "coalesce(n_test, 0) AS n_test",
    )
    summary_df = data_set_models_df.join(metrics_df, ["data_set", "model"], "left")
    return summary_df.selectExpr(
        "header", "model", "n_files", *row_count_exprs, "accuracy", "f1"
    )
