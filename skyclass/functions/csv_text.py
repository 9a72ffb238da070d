"""SQL expressions for splitting CSV lines and strictly parsing their fields.

Spark's casts are lenient: they accept ``1f`` or ``inf`` as a number and ``2020`` as a date, so fields
are validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql.types import DataType

from skyclass.functions.numbers import finite_or_null

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: str) -> str:
    """Split a CSV line into fields. Quoted fields may contain commas and have their enclosing quotes stripped."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), r'({_QUOTED_FIELD}|[^,]*+),', 1)"
    )
    is_quoted = rf"field RLIKE r'\A{_QUOTED_FIELD}\z'"
    unescaped = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    unquoted_fields = (
        f"transform({raw_fields}, field -> if({is_quoted}, {unescaped}, field))"
    )
    return f"""if(contains({line}, '"'), {unquoted_fields}, split({line}, ','))"""


def is_number(field: str) -> str:
    """Check whether the field is ``NaN`` or a decimal number with optional sign, exponent and surrounding spaces."""
    return f"({field} RLIKE r'{_DECIMAL}' OR {field} = 'NaN')"


def parse_double(field: str) -> str:
    finite_value = (
        f"CASE WHEN {field} RLIKE r'{_DECIMAL}' THEN {finite_or_null(field)} END"
    )
    return f"if({field} = 'NaN', double('nan'), {finite_value})"


def parse_integer(field: str, type_name: str) -> str:
    return f"CASE WHEN {field} RLIKE r'{_INTEGER}' THEN try_cast({field} AS {type_name}) END"


def parse_date(field: str) -> str:
    return f"CASE WHEN {field} RLIKE r'{_ISO_DATE}' THEN try_cast({field} AS date) END"


def parse_field(field: str, data_type: DataType) -> str:
    """Parse the field as ``data_type``. Empty or invalid values become null."""
    match data_type.simpleString():
        case "string":
            return f"nullif({field}, '')"
        case "date":
            return parse_date(field)
        case "double":
            return parse_double(field)
        case "int" | "bigint" as type_name:
            return parse_integer(field, type_name)
        case unsupported_type:
            raise ValueError(
                f"CSV fields can be string, date, double, int or bigint, not {unsupported_type}"
            )
