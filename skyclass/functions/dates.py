"""Date and month expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql.types import DataType, StringType, TimestampType

MICROS_PER_DAY = 86_400_000_000


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"


def extract_month(value: str, data_type: DataType) -> str:
    """Extract the month (1-12) from a date, timestamp or string. Unparseable strings yield null."""
    if isinstance(data_type, TimestampType):
        return f"month({to_utc_date(value)})"
    if isinstance(data_type, StringType):
        return f"month(try_cast({value} AS date))"
    return f"month({value})"
