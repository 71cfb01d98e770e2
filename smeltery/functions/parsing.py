"""Strict CSV field parsing. Spark's casts are more lenient, accepting e.g. tabs or ``2024-1``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from smeltery.functions.quoting import identifier, literal

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Expected format of each data type in the source feeds.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + "(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}


def parse_field(column: str, data_type: str) -> Column:
    """Parse a string field as ``data_type``, returning null if empty, malformed or out of range.

    Strings are not trimmed. Other types may be padded with spaces.
    """
    field = identifier(column)
    if data_type == "string":
        return expr(f"nullif({field}, '')")
    pattern = literal(rf"\A *{_TYPE_PATTERNS[data_type]} *\z")
    return expr(
        f"CASE WHEN {field} RLIKE {pattern} THEN try_cast({field} AS {data_type}) END"
    )
