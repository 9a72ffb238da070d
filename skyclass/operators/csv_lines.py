"""Parse and validate CSV files given as a DataFrame of ``file_name, line_no, raw_line``.

Lines are processed without repartitioning by file. Only one header row per file is joined to them, so a
very large file is still distributed across tasks like any other data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    bool_or,
    col,
    concat,
    count,
    element_at,
    expr,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from skyclass.functions.csv_text import (
    is_number,
    parse_date,
    parse_double,
    parse_field,
    parse_integer,
    split_fields,
)
from skyclass.functions.sql import quoted
from skyclass.operators.joins import lookup
from skyclass.operators.running import add_running_totals
from skyclass.sources.workspace import materialize

# Candidate types for schema inference, narrowest first. Columns that match none fall back to string.
_SUPPORTED_TYPES = ("int", "bigint", "double", "date")


def _with_fields(lines_df: DataFrame) -> DataFrame:
    # Wrap the split in a generator so it runs once per line; otherwise every pushed-down filter would re-evaluate it.
    return lines_df.selectExpr(
        "*", f"explode(array({split_fields('raw_line')})) AS fields"
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line's fields by position into the typed columns of ``schema`` and add ``n_fields``.

    Empty and malformed fields become null, and ``n_bad`` counts the malformed ones.
    Supports streaming DataFrames.
    """
    raw_fields = [f"get(fields, {i})" for i in range(len(schema))]
    values_sql = ", ".join(
        f"{parse_field(raw, f.dataType)} AS {quoted(f.name)}"
        for raw, f in zip(raw_fields, schema)
    )
    n_bad_sql = " + ".join(
        f"if({raw} <> '' AND {quoted(f.name)} IS NULL, 1, 0)"
        for raw, f in zip(raw_fields, schema)
    )
    typed_df = _with_fields(lines_df).selectExpr(
        "*", f"inline(array(struct({values_sql})))"
    )
    return typed_df.selectExpr(
        "*", "size(fields) AS n_fields", f"{n_bad_sql} AS n_bad"
    ).drop("fields")


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Materialize each file's lowest-numbered line as ``header_no``, the ``header`` text and its field ``names``."""
    first_line = F.min(
        struct(col("line_no").alias("header_no"), col("raw_line").alias("header"))
    )
    headers_df = (
        lines_df.groupBy("file_name")
        .agg(first_line.alias("first"))
        .select("file_name", "first.*")
    )
    return materialize(headers_df.withColumn("names", expr(split_fields("header"))))


@dataclass(frozen=True)
class TypedLines:
    """Parsed CSV lines. ``rows`` holds the typed rows and ``ragged`` the lines with the wrong number of fields."""

    rows: DataFrame
    ragged: DataFrame


def read_typed(lines_df: DataFrame, header: str, schema: StructType) -> TypedLines:
    """Parse the files whose line 1 is exactly ``header``, skipping that line and any repeated headers."""
    headers_df = lines_df.filter((col("raw_line") == header) & (col("line_no") == 1))
    return read_accepted_files(
        lines_df, materialize(headers_df.select("file_name").distinct()), header, schema
    )


def read_accepted_files(
    lines_df: DataFrame, accepted_df: DataFrame, header: str, schema: StructType
) -> TypedLines:
    """Parse the files listed in the materialized ``accepted_df``, skipping ``header``. Line numbers are not required."""
    parsed_df = parse_lines(
        lookup(
            lines_df.filter(col("raw_line") != header),
            accepted_df,
            ["file_name"],
            "semi",
        ),
        schema,
    )
    has_expected_width = col("n_fields") == len(schema)
    return TypedLines(
        parsed_df.filter(has_expected_width).drop("n_fields"),
        parsed_df.filter(~has_expected_width).select(*lines_df.columns, "n_fields"),
    )


def find_rejected_files(lines_df: DataFrame, header: str) -> DataFrame:
    """Return the files that ``read_typed`` rejects, with their ``first_line`` (null if missing) and ``n_lines``."""
    first_line = when(col("line_no") == 1, col("raw_line"))
    line_counts_df = lines_df.groupBy("file_name", first_line.alias("first_line")).agg(
        count("*").alias("n_lines")
    )
    file_stats_df = line_counts_df.groupBy("file_name").agg(
        bool_or(col("first_line").eqNullSafe(header)).alias("accepted"),
        F.max("first_line").alias("first_line"),
        F.sum("n_lines").alias("n_lines"),
    )
    return file_stats_df.filter("NOT accepted").drop("accepted")


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in each file and count its non-empty values as ``n_values``.

    Line 1 is the header. Repeated headers and lines with a different number of fields are ignored.
    """
    headers_df = extract_file_headers(lines_df.filter("line_no = 1 AND raw_line <> ''"))
    widths_df = headers_df.selectExpr("file_name", "header", "size(names) AS width")
    values_df = (
        _with_fields(
            lookup(lines_df, widths_df, ["file_name"]).filter(
                "line_no > 1 AND raw_line <> header"
            )
        )
        .filter("size(fields) = width")
        .selectExpr("file_name", "posexplode(fields) AS (position, value)")
        .filter("value <> ''")
    )
    # Bit i is set if the value parses as _SUPPORTED_TYPES[i]. An int is also a valid bigint, and both are valid doubles.
    is_int, is_bigint = (
        f"{parse_integer('value', name)} IS NOT NULL" for name in ("int", "bigint")
    )
    numeric_mask = f"CASE WHEN {is_int} THEN {0b0111} WHEN {is_bigint} THEN {0b0110} ELSE {0b0100} END"
    date_mask = f"if({parse_date('value')} IS NOT NULL, {0b1000}, 0)"
    type_mask = f"if({is_number('value')}, {numeric_mask}, {date_mask})"
    stats_df = values_df.groupBy("file_name", "position").agg(
        count("*").alias("n"), expr(f"bit_and({type_mask}) AS fits")
    )
    type_cases = " ".join(
        f"WHEN getbit(fits, {bit}) = 1 THEN '{name}'"
        for bit, name in enumerate(_SUPPORTED_TYPES)
    )
    return (
        headers_df.selectExpr(
            "file_name", "posexplode(names) AS (position, column_name)"
        )
        .join(stats_df, ["file_name", "position"], "left")
        .selectExpr(
            "file_name",
            "position + 1 AS col_no",
            "column_name",
            "coalesce(n, 0) AS n_values",
            f"CASE {type_cases} ELSE 'string' END AS inferred_type",
        )
    )


def check_layout(lines_df: DataFrame, date: str, target: str) -> DataFrame:
    """Check that each file has the ``date`` column, ``target`` as its last column and numeric values elsewhere.

    Empty lines and repeated headers do not count as data. Ragged lines do not make a file unusable.
    """
    layouts_df = extract_file_headers(lines_df).select(
        "file_name",
        "header",
        size("names").alias("n_columns"),
        array_contains("names", date).alias("has_date"),
        (element_at("names", -1) == target).alias("class_last"),
        transform("names", lambda name: ~name.isin(date, target)).alias("numeric"),
    )
    is_data = "raw_line <> '' AND raw_line <> header"
    has_text = f"size(filter(fields, (value, i) -> numeric[i] AND value <> '' AND NOT {is_number('value')})) > 0"
    return (
        _with_fields(lookup(lines_df, layouts_df, ["file_name"]))
        .groupBy("file_name", "n_columns", "has_date", "class_last")
        .agg(
            expr(f"count_if({is_data}) AS n_data"),
            expr(f"count_if({is_data} AND size(fields) <> n_columns) AS n_ragged"),
            expr(
                f"count_if(CASE WHEN {is_data} AND size(fields) = n_columns THEN {has_text} END) AS n_non_numeric"
            ),
        )
        .withColumn("usable", expr("has_date AND class_last AND n_non_numeric = 0"))
    )


def validate_files(
    lines_df: DataFrame, types_df: DataFrame, date: str, target: str
) -> DataFrame:
    """Return each file's ``header``, field ``names`` and rejection reason in ``refusal`` (null if the file is valid).

    A valid labelled table has exactly one ``date`` column and ``target`` as its last column. All other columns must be
    empty or numeric according to ``types_df``. A file without line 1 is rejected as having no header.
    """
    is_text = (col("n_values") > 0) & ~col("inferred_type").isin(
        "int", "bigint", "double"
    )
    first_text_col_no = F.min(
        when(is_text & (col("column_name") != date), col("col_no"))
    )
    first_text_df = types_df.groupBy("file_name").agg(
        first_text_col_no.alias("first_text")
    )
    text_col_name = element_at("names", col("first_text"))
    rejection_reason = (
        when(col("header_no") != 1, "no header")
        .when(
            size(F.filter("names", lambda name: name == date)) != 1,
            f"not exactly one column {date}",
        )
        .when(element_at("names", -1) != target, f"the last column is not {target}")
        .when(
            col("first_text") < size("names"),
            concat(text_col_name, lit(" is not numeric")),
        )
    )
    joined_df = extract_file_headers(lines_df).join(first_text_df, "file_name", "left")
    return joined_df.select(
        "file_name", "header", "names", rejection_reason.alias("refusal")
    )


def assign_data_set_ids(files_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``header``, with its ``names``, ``n_files`` and a zero-based ``data_set`` ID."""
    headers_df = materialize(
        files_df.groupBy("header", "names").agg(count("*").alias("n_files"))
    )
    numbered_df = add_running_totals(headers_df, [], ["header"], {"data_set": lit(1)})
    return numbered_df.selectExpr(
        "data_set - 1 AS data_set", "header", "n_files", "names"
    )


def parse_labelled_rows(
    lines_df: DataFrame, files_df: DataFrame, date: str, target: str
) -> DataFrame:
    """Parse labelled tables with different schemas in one pass into ``data_set``, a ``features`` array and ``target``.

    ``files_df`` is a materialized DataFrame of ``file_name``, ``data_set``, ``header`` and ``names``. The features are
    all fields except the last, with the date replaced by its month. Unparseable features become null. Header lines
    and lines with the wrong number of fields are dropped.
    """
    layout_cols = size("names").alias("width"), (
        array_position("names", date) - 1
    ).alias("date_at")
    joined_df = lookup(
        lines_df.select("file_name", "raw_line"),
        files_df.select("*", *layout_cols).drop("names"),
        ["file_name"],
    )
    feature_sql = (
        f"if(i = date_at, double(month({parse_date('text')})), {parse_double('text')})"
    )
    features_sql = f"transform(slice(fields, 1, width - 1), (text, i) -> {feature_sql}) AS features"
    fields_df = _with_fields(joined_df.filter("raw_line <> header")).filter(
        "size(fields) = width"
    )
    return fields_df.selectExpr(
        "data_set", features_sql, f"nullif(fields[width - 1], '') AS {quoted(target)}"
    )
