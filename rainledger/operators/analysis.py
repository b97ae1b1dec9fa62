"""Precipitation analyses by location and time, computed from the yearly rollups.

The rollups weight all readings equally. The analyses take unweighted means of the rollup means, so
that frequently reporting stations or countries do not dominate. Units are never converted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.text import parse_double
from rainledger.operators.rollups import COORDINATES, COUNTRY_KEY

# Analysis defaults: elevation band width in metres, countries to compare and comparison start year.
BAND_WIDTH = 200
COMPARED_COUNTRIES = ("CA", "TZ")
COMPARED_SINCE = 1990

# Minimum year and reading count for a station-year to be considered well covered.
MIN_YEAR = 1950
MIN_READINGS = 150


def well_covered(min_year: int = MIN_YEAR, min_count: int = MIN_READINGS) -> Column:
    """Return a predicate for station-years that are recent and complete enough for models and trends."""
    return (F.col("obs_year") >= min_year) & (F.col("total_count") >= min_count)


def with_elevation_band(df: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """Add ``band_from`` and ``band_to``, in metres; both are null if the elevation cannot be parsed.

    Elevations are truncated toward zero, so the band starting at 0 also includes elevations less
    than ``width`` metres below sea level.
    """
    if width < 1:
        raise ValueError("the band width must be at least one metre")
    elevation_m = parse_double("elevation").try_cast("int")
    return df.withColumn("band_from", elevation_m - elevation_m % width).withColumn(
        "band_to", F.try_add("band_from", F.lit(width))
    )


def elevation_profile(station_years: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """Return mean precipitation per elevation band (labelled like ``200-400``), sorted by elevation."""
    by_band = with_elevation_band(station_years, width).groupBy("band_from", "band_to")
    profile = by_band.agg(
        F.concat("band_from", F.lit("-"), "band_to").alias("band"),
        F.count("*").alias("station_years"),
        F.avg("avg_prcp").alias("avg_prcp"),
    )
    return _to_sorted_series(profile, "band_from")


def yearly_trend(country_years: DataFrame) -> DataFrame:
    """Return yearly mean precipitation across countries with a non-null mean, sorted by year."""
    yearly_means = country_years.groupBy("obs_year").agg(
        F.count("avg_prcp").alias("countries"), F.avg("avg_prcp").alias("avg_prcp")
    )
    return _to_sorted_series(yearly_means, "obs_year")


def country_series(
    country_years: DataFrame,
    countries: Sequence[str] = COMPARED_COUNTRIES,
    start_year: int = COMPARED_SINCE,
) -> DataFrame:
    """Return yearly totals for ``countries`` from ``start_year`` onward, sorted by country and year."""
    predicate = F.col("country").isin(list(countries)) & (
        F.col("obs_year") >= start_year
    )
    filtered = country_years.filter(predicate).select(
        *COUNTRY_KEY, "total_sum", "total_count", "avg_prcp"
    )
    return _to_sorted_series(filtered, *COUNTRY_KEY)


def band_coverage(station_years: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """Count stations, station-years and readings per country and elevation band."""
    by_band = with_elevation_band(station_years, width).groupBy("country", "band_from")
    return by_band.agg(
        F.count_distinct("station_id").alias("stations"),
        F.count("*").alias("station_years"),
        F.count_if(well_covered()).alias("well_covered"),
        F.sum("total_count").alias("readings"),
    )


def station_trends(station_years: DataFrame) -> DataFrame:
    """Compute the least-squares slope of mean precipitation against year for each station location.

    Only well-covered years are included. The slope is null if there is only one such year.
    """
    valid_years = station_years.filter(well_covered() & F.isnotnull("avg_prcp"))
    return valid_years.groupBy("country", "station_id", *COORDINATES).agg(
        F.count("*").alias("year_count"),
        F.min("obs_year").alias("first_year"),
        F.max("obs_year").alias("last_year"),
        F.avg("avg_prcp").alias("mean_prcp"),
        F.regr_slope("avg_prcp", "obs_year").alias("slope"),
    )


def _to_sorted_series(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Sort chart data, nulls first, and add a 1-based row number as ``sort_no``.

    The unpartitioned window runs in a single task, but the input has only one row per band or year,
    regardless of the number of readings.
    """
    return df.withColumn(
        "sort_no", F.row_number().over(Window.orderBy(*sort_columns))
    ).sort("sort_no")
