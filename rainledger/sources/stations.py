"""Reader for the fixed-width station file."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.functions.columns import expand_once
from rainledger.functions.text import parse_double
from rainledger.tables import STATION_LINES


class StationLayout(NamedTuple):
    """The 1-based start position and width of each field.

    The longitude is one character narrower than its column in the file. The published tables are
    keyed by these substrings, so widening it would split every station's history across two keys.
    """

    station_id: tuple[int, int] = (1, 11)
    latitude: tuple[int, int] = (13, 8)
    longitude: tuple[int, int] = (22, 8)
    elevation: tuple[int, int] = (32, 6)


DEFAULT_LAYOUT = StationLayout()


def read_stations(
    spark: SparkSession, path: str, layout: StationLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Read stations from a text file or a ``.parquet`` table of its lines, one row per line."""
    is_parquet = path.rstrip("/").endswith(".parquet")
    reader = spark.read.schema(STATION_LINES.schema).format(
        "parquet" if is_parquet else "text"
    )
    return parse_stations(reader.load(path), layout)


def parse_stations(
    lines_df: DataFrame, layout: StationLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the untrimmed id and coordinates from ``line_text``.

    Short lines yield truncated fields.
    """
    field_spans = layout._asdict().items()
    return lines_df.select(
        *(F.substring("line_text", *span).alias(name) for name, span in field_spans)
    )


def with_coordinates(stations_df: DataFrame) -> DataFrame:
    """Add ``lat``, ``lon`` and ``ele``: the coordinates parsed as doubles, or null if invalid."""
    source_columns = {"lat": "latitude", "lon": "longitude", "ele": "elevation"}
    coordinates = F.struct(
        *(parse_double(column).alias(name) for name, column in source_columns.items())
    )
    return stations_df.select("*", expand_once(coordinates))
