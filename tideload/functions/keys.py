"""Key validation, and string formatting for keys and values of any type.

Types are given by name, as in ``DataFrame.dtypes``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideload.functions.times import format_timestamp_micros, format_timestamp_seconds

NUMBER, TEXT, DATE = "NUMBER", "TEXT", "DATE"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def get_key_kind(data_type: str) -> str:
    """Classify a key type as NUMBER, TEXT or DATE. Reject other types, notably floating point."""
    if data_type in INTEGER_TYPES or data_type.startswith("decimal"):
        return NUMBER
    if data_type == "string":
        return TEXT
    if data_type in ("date", "timestamp_ntz"):
        return DATE
    raise TypeError(f"a {data_type} column cannot serve as a key")


def is_valid_key(key: Column, data_type: str) -> Column:
    """Return whether a key is neither null nor an empty string."""
    return key.isNotNull() & (key != "") if data_type == "string" else key.isNotNull()


def format_key(key: Column, data_type: str) -> Column:
    """Format a key for shared staging: plain decimal, unchanged text or second-precision timestamp."""
    if get_key_kind(data_type) == DATE:
        return format_timestamp_seconds(key.cast("timestamp_ntz"))
    formatted = format_value(key, data_type)
    if data_type.startswith("decimal") and not data_type.endswith(",0)"):
        return F.regexp_replace(formatted, r"\.?0*$", "")
    return formatted


def format_value(value: Column, data_type: str) -> Column:
    """Format a value losslessly for reports, preserving decimal scale and timestamp microseconds."""
    if data_type == "timestamp_ntz":
        return format_timestamp_micros(value)
    # Unlike cast outside ANSI mode, try_cast never formats a decimal in scientific notation.
    return value.try_cast("string")
