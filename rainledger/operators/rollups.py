"""Yearly sums, counts and means.

A *partial* (partial aggregate) holds the sum and count of a subset of a key's readings. Partials
can be merged in any order, so totals do not depend on batch boundaries or arrival order. Every
aggregation here uses a map-side combine, so a high-volume station does not skew the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.hashing import key_hash
from rainledger.operators.observations import STATION_YEAR
from rainledger.operators.skew import skew_join

COORDINATES = ("latitude", "longitude", "elevation")
STATION_KEY = (*STATION_YEAR, *COORDINATES)
COUNTRY_KEY = ("country", "obs_year")


def aggregate_station_year_partials(readings: DataFrame) -> DataFrame:
    """Sum and count the non-null values per country, station and year."""
    return _aggregate_partials(readings, STATION_YEAR)


def aggregate_country_year_partials(readings: DataFrame) -> DataFrame:
    """Sum and count the non-null values per country and year, including unlisted stations."""
    return _aggregate_partials(readings, COUNTRY_KEY)


def combine_partials(
    partials: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partials into one row per key, also computing any ``extra_aggs``."""
    return partials.groupBy(*key_cols).agg(
        F.sum("prcp_sum").alias("prcp_sum"),
        F.sum("prcp_count").alias("prcp_count"),
        *extra_aggs,
    )


def count_station_locations(stations: DataFrame) -> DataFrame:
    """Count rows per station id and coordinates as ``copies``; a no-op if that column exists.

    A streaming job can store the result once and pass it in place of the stations table.
    """
    if "copies" in stations.columns:
        return stations
    return stations.groupBy("station_id", *COORDINATES).agg(
        F.count("*").alias("copies")
    )


def enrich_with_stations(partials: DataFrame, stations: DataFrame) -> DataFrame:
    """Join station partials to their coordinates, dropping unmatched stations.

    A reading counts once per matching station row. Duplicate station rows are collapsed to a count
    that scales the aggregates, which avoids join fan-out.
    """
    return skew_join(
        partials, count_station_locations(stations), ["station_id"]
    ).selectExpr(
        *STATION_KEY,
        "prcp_sum * copies AS prcp_sum",
        "prcp_count * copies AS prcp_count",
    )


def finalize_totals(partials: DataFrame) -> DataFrame:
    """Convert partials with one row per key into totals. The mean weights all readings equally."""
    totals = partials.withColumnsRenamed(
        {"prcp_sum": "total_sum", "prcp_count": "total_count"}
    )
    return totals.withColumn("avg_prcp", F.try_divide("total_sum", "total_count"))


def compute_station_year_totals(partials: DataFrame) -> DataFrame:
    """Merge enriched partials per station, year and location."""
    return finalize_totals(combine_partials(partials, STATION_KEY))


def compute_country_year_totals(partials: DataFrame) -> DataFrame:
    """Merge partials per country and year. Do not pass enriched partials: they omit unlisted stations."""
    return finalize_totals(combine_partials(partials, COUNTRY_KEY))


def compute_variable_year_totals(readings: DataFrame) -> DataFrame:
    """Compute totals per observed variable, country and year, with the mean as ``avg_value``."""
    partials = _aggregate_partials(readings, ("obs_variable", *COUNTRY_KEY))
    return finalize_totals(partials).withColumnRenamed("avg_prcp", "avg_value")


def upsert_totals(
    totals: DataFrame, partials: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert new partials into existing totals, using null-safe key matching.

    ``change_kind`` is ``insert`` for a new key, ``update`` for a key in both inputs, else ``none``.
    """
    existing = totals.selectExpr(
        *key_cols,
        "total_sum AS prcp_sum",
        "total_count AS prcp_count",
        "false AS is_new",
    )
    updates = partials.selectExpr(*key_cols, "prcp_sum", "prcp_count", "true AS is_new")
    change_kind = F.expr(
        "CASE WHEN every(is_new) THEN 'insert' WHEN any(is_new) THEN 'update' ELSE 'none' END"
    )
    return finalize_totals(
        combine_partials(
            updates.union(existing), key_cols, change_kind.alias("change_kind")
        )
    )


def upsert_station_totals(
    totals: DataFrame, partials: DataFrame, stations: DataFrame
) -> DataFrame:
    """Enrich partials with coordinates and apply :func:`upsert_totals` to the large station table.

    Only the station-years present in ``partials`` are re-aggregated. If those keys are small enough
    to broadcast, the unchanged rows pass through without a shuffle. ``partials`` is read
    more than once, so it should be materialized.
    """
    affected_keys = partials.select(key_hash(STATION_YEAR).alias("touched"))
    is_affected = key_hash(STATION_YEAR) == F.col("touched")
    updates = enrich_with_stations(partials, stations)
    merged = upsert_totals(
        totals.join(affected_keys, is_affected, "left_semi"), updates, STATION_KEY
    )
    unchanged = totals.join(affected_keys, is_affected, "left_anti").withColumn(
        "change_kind", F.lit("none")
    )
    return merged.union(unchanged.select(*merged.columns))


def union_rollup_levels(
    station_totals: DataFrame, country_totals: DataFrame
) -> DataFrame:
    """Union station and country totals, labelled by a leading ``rollup_level`` column."""
    return station_totals.selectExpr("'station' AS rollup_level", "*").unionByName(
        country_totals.selectExpr("'country' AS rollup_level", "*"),
        allowMissingColumns=True,
    )


def reconcile_rollups(
    station_partials: DataFrame, country_partials: DataFrame
) -> DataFrame:
    """Compute country totals minus station totals for each country and year.

    Unlisted stations cause positive differences, duplicate station rows cause negative ones, and a
    batch written to only one table can cause either. A missing side counts as 0.
    """
    measures = ("country_sum", "country_count", "station_sum", "station_count")
    country_measures = country_partials.selectExpr(
        *COUNTRY_KEY, "prcp_sum AS country_sum", "prcp_count AS country_count"
    )
    station_measures = station_partials.selectExpr(
        *COUNTRY_KEY, "prcp_sum AS station_sum", "prcp_count AS station_count"
    )
    return (
        country_measures.unionByName(station_measures, allowMissingColumns=True)
        .groupBy(*COUNTRY_KEY)
        .agg(*(F.expr(f"nvl(sum({measure}), 0) AS {measure}") for measure in measures))
        .selectExpr(
            "*",
            "country_sum - station_sum AS sum_gap",
            "country_count - station_count AS count_gap",
            "country_sum = station_sum AND country_count = station_count AS agrees",
        )
    )


def compute_batch_control_totals(station_batches: DataFrame) -> DataFrame:
    """Compute per-batch control totals to detect lost, truncated or altered data in a table copy."""
    text_length = F.length(F.concat("station_id", "country", *COORDINATES))
    return station_batches.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("obs_year")).alias("null_years"),
        F.sum("prcp_sum").alias("total_sum"),
        F.sum("prcp_count").alias("total_count"),
        F.sum(text_length).alias("text_length"),
    )


def _aggregate_partials(readings: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return readings.groupBy(*key_cols).agg(
        F.sum("obs_value").alias("prcp_sum"), F.count("obs_value").alias("prcp_count")
    )
