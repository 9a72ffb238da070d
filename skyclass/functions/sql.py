"""SQL helpers for quoting identifiers, building literals and combining predicates."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without loss of precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build an array from a single literal. ``F.lit`` creates one expression per element, which is slow at scale."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND, or return ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"
