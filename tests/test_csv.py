"""Tests for reading and parsing CSV. The malformed lines are synthetic."""

import csv
import io
from datetime import date
from math import nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from skyclass.functions.csv_text import split_fields
from skyclass.jobs import uploads
from skyclass.operators.csv_lines import parse_lines
from skyclass.sources import workspace
from skyclass.sources.csv_files import find_files_with_header, read_csv, read_csv_lines
from tests import odd_tables
from tests.support import (
    assert_rows_match,
    make_single_column_df,
    run_sql,
    read_output,
    table,
    collect_tuples,
)

RECORDS = st.lists(
    st.lists(st.text('ab ,"\\č', max_size=5), min_size=1, max_size=5),
    min_size=20,
    max_size=50,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(records=RECORDS, quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_split_fields_round_trips_stdlib_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = make_single_column_df(
        spark, buffer.getvalue().splitlines(), "line string"
    )
    assert [
        fields
        for (fields,) in collect_tuples(lines_df.selectExpr(split_fields("line")))
    ] == records


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("double", {" 1.5 ": 1.5, "+2.": 2.0, ".5": 0.5, "-4E-1": -0.4, "NaN": nan}),
        (
            "double",
            dict.fromkeys(
                [
                    "NA",
                    "T",
                    "1f",
                    "0x1",
                    "inf",
                    "Infinity",
                    "nan",
                    "1e999",
                    "1 0",
                    ".",
                    " ",
                ]
            ),
        ),
        ("date", {"2020-02-29": date(2020, 2, 29)}),
        (
            "date",
            dict.fromkeys(
                [
                    "2021-02-29",
                    "2020-1-7",
                    "07/01/2020",
                    "2020",
                    " 2020-01-07",
                    "2020-01-07T00",
                ]
            ),
        ),
        ("int", {"-7": -7, " +8 ": 8, "2147483648": None, "1.0": None}),
    ],
)
def test_fields_are_parsed_strictly(spark, data_type, values):
    parsed_df = parse_lines(
        make_single_column_df(spark, values, "raw_line string"),
        StructType.fromDDL(f"x {data_type}"),
    )
    assert_rows_match(
        parsed_df,
        [(text, value, 1, int(value is None)) for text, value in values.items()],
    )


def test_read_csv_infers_schema_for_well_formed_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'date,x,n,weather\n2020-01-05,0.5,1,"say ""sun"", twice"\n2020-02-01,,2,\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("date", "date"),
        ("x", "double"),
        ("n", "int"),
        ("weather", "string"),
    ]
    assert collect_tuples(df) == [
        (date(2020, 1, 5), 0.5, 1, 'say "sun", twice'),
        (date(2020, 2, 1), None, 2, None),
    ]


def test_read_csv_rejects_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,2\n")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="header does not conform"
    ):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {i}" if i % 7 else "" for i in range(2000)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    lines_df = read_csv_lines(session, str(tmp_path))
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_rows_match(
        lines_df.selectExpr(
            "substring_index(file_name, '/', -1)", "line_no", "raw_line"
        ),
        expected,
    )
    assert lines_df.select("line_id").distinct().count() == len(expected)


def test_header_is_matched_only_on_first_line(spark, tmp_path):
    files = {
        "good.csv": "a,b\n" + "1,2\n" * 900,
        "late.csv": "1,2\n" + "a,b\n" * 900,
        "blank.csv": "\na,b\n",
    }
    for name, text in {
        **files,
        "bare.csv": "a,b",
        "windows.csv": "a,b\r\n1,2\r\n",
        "empty.csv": "",
    }.items():
        (tmp_path / name).write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    matched_files_df = find_files_with_header(session, str(tmp_path), "a,b").selectExpr(
        "substring_index(file_name, '/', -1)"
    )
    assert_rows_match(
        matched_files_df, [("good.csv",), ("bare.csv",), ("windows.csv",)]
    )


def test_cleaning_csv_files_does_not_materialize_raw_lines(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text(f"{odd_tables.HEADER}\n2020-01-01,1,2,3,4,sun\n")
    written_columns = []
    original_write_table = workspace.write_table

    def write_table_spy(df, *args):
        written_columns.extend(df.columns)
        return original_write_table(df, *args)

    monkeypatch.setattr(workspace, "write_table", write_table_spy)
    assert_rows_match(
        uploads.csv_to_clean_table(spark, str(tmp_path)),
        [(1, 1.0, 2.0, 3.0, 4.0, "sun")],
    )
    assert "weather" in written_columns and "raw_line" not in written_columns


def test_csv_files_and_landing_table_produce_same_clean_table(spark, odd_dir, tmp_path):
    files_sql = "SELECT file_name, list(raw_line ORDER BY line_no) FROM csv_lines GROUP BY 1 HAVING min(line_no) = 1"
    for name, lines in run_sql(odd_dir, files_sql)[1]:
        (tmp_path / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    assert_rows_match(
        uploads.csv_to_clean_table(spark, str(tmp_path)),
        collect_tuples(uploads.csv_to_clean_table(spark, odd_dir)),
    )


def test_every_non_header_line_is_parsed_quarantined_or_in_rejected_file(
    spark, tmp_path
):
    files = {
        "good.csv": [
            odd_tables.HEADER,
            "2020-01-01,1,T,3,4,sun",
            "too,short",
            odd_tables.HEADER,
            "",
        ],
        "other.csv": ["day,weather", "2020-01-01,sun"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    data_dir = odd_tables.write(
        tmp_path / "data", {"csv_lines": [(i, *row) for i, row in enumerate(rows)]}
    )
    output_dir = tmp_path / "out"
    uploads.csv_read_typed(spark, data_dir, output_dir)
    typed_df, quarantine_df, rejected_files_df = (
        read_output(spark, output_dir, name)
        for name in ("typed", "quarantine", "reports/refused_files")
    )
    assert_rows_match(
        typed_df, [(1, "good.csv", date(2020, 1, 1), 1.0, None, 3.0, 4.0, "sun", 1)]
    )
    assert_rows_match(
        quarantine_df, [(2, "good.csv", 3, "too,short", 2), (4, "good.csv", 5, "", 1)]
    )
    assert_rows_match(rejected_files_df, [("other.csv", "day,weather", 2)])


def test_parse_lines_rejects_unsupported_data_type(spark):
    with pytest.raises(ValueError, match="not boolean"):
        parse_lines(
            table(spark, "raw_line string", []), StructType.fromDDL("x boolean")
        )
