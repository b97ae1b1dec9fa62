"""Date arithmetic that is independent of the session time zone and parser settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_year(column: str) -> Column:
    """Return the year of a ``yyyyMMdd`` integer, or null if it is not a valid eight-digit date."""
    year = f"({column} DIV 10000)"
    month = f"({column} DIV 100 % 100)"
    day = f"({column} % 100)"
    return F.expr(f"""
        CASE WHEN {year} BETWEEN 1000 AND 9999 AND {day} BETWEEN 1 AND CASE
            WHEN {month} IN (1, 3, 5, 7, 8, 10, 12) THEN 31
            WHEN {month} IN (4, 6, 9, 11) THEN 30
            WHEN {month} = 2
                THEN IF({year} % 4 = 0 AND {year} % 100 != 0 OR {year} % 400 = 0, 29, 28)
        END THEN CAST({year} AS int) END
        """)


def milliseconds_between(start: str, end: str) -> Column:
    """Return the whole milliseconds elapsed between the ``start`` and ``end`` timestamp columns."""
    return F.expr(f"({end} - {start}) DIV INTERVAL 1 MILLISECOND")
