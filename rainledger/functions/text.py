"""Strict string parsing. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate the format before casting. Spark's casts also accept 'NaN', '1d', hexadecimal and control
# characters as padding, and every failed cast incurs the cost of an exception.
_DECIMAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]{1,2})? *\z"
)
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def parse_double(column: Column | str) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces."""
    return F.regexp_substr(column, F.lit(_DECIMAL_PATTERN)).try_cast("double")


def parse_integer(column: Column | str, sql_type: str) -> Column:
    """Parse an integer string as ``sql_type``, ignoring surrounding spaces. Overflow gives null."""
    return F.regexp_substr(column, F.lit(_INTEGER_PATTERN)).try_cast(sql_type)


def isin_ignore_case(column: str, *values: str) -> Column:
    """Check whether the column matches one of the ASCII ``values``, ignoring ASCII case only.

    The length check excludes characters such as the Kelvin sign, whose lowercase form is ASCII.
    """
    is_ascii = F.octet_length(column) == F.length(column)
    return F.lower(column).isin([value.lower() for value in values]) & is_ascii
