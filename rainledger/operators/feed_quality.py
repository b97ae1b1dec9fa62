"""Data quality checks for observations and station records that the rollups drop or double-count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators.observations import PRECIPITATION, with_year
from rainledger.sources.stations import DEFAULT_LAYOUT, with_coordinates

_ID_LENGTH = DEFAULT_LAYOUT.station_id[1]

# Conditions that make a line of the station file invalid.
STATION_RULES = {
    "bad_id": f"length(station_id) < {_ID_LENGTH} OR contains(station_id, ' ')",
    "bad_latitude": "lat IS NULL OR abs(lat) > 90",
    "bad_longitude": "lon IS NULL OR abs(lon) > 180",
    "bad_elevation": "ele IS NULL",
}

_MESSAGE_REJECTION_REASON = f"""
    CASE WHEN obs_variable IS NULL THEN 'no_variable'
         WHEN obs_variable != '{PRECIPITATION}' THEN 'other_variable'
         WHEN q_flag IS NOT NULL THEN 'flagged'
         WHEN obs_value IS NULL THEN 'no_value'
         WHEN obs_year IS NULL THEN 'bad_date'
         WHEN station_id IS NULL THEN 'no_station'
    END
"""


def count_messages_by_status(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Count each topic's messages by the first reason that excludes them from a station's mean.

    Messages with no rejection reason are ``usable``. They are aggregated by station before joining
    the station file, so the join processes one row per topic and station.
    """
    message_counts = (
        with_year(observations)
        .withColumn("fault", F.expr(_MESSAGE_REJECTION_REASON))
        .groupBy(
            "topic",
            "fault",
            F.expr("IF(fault IS NULL, station_id, NULL) AS station_id"),
        )
        .agg(F.count("*").alias("messages"))
    )
    known_stations = _distinct_station_ids(stations).withColumn(
        "if_listed", F.lit("usable")
    )
    verdict = F.coalesce("fault", "if_listed", F.lit("unlisted_station"))
    return (
        message_counts.join(known_stations, "station_id", "left")
        .groupBy("topic", verdict.alias("verdict"))
        .agg(F.sum("messages").alias("messages"))
    )


def summarize_unmatched_stations(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarize readings for each station id that is null or missing from the station file."""
    station_stats = readings.groupBy("station_id").agg(
        F.count("*").alias("readings"),
        F.count("obs_value").alias("total_count"),
        F.sum("obs_value").alias("total_sum"),
        F.min("obs_year").alias("first_year"),
        F.max("obs_year").alias("last_year"),
    )
    return station_stats.join(
        _distinct_station_ids(stations), "station_id", "left_anti"
    )


def find_duplicate_station_days(readings: DataFrame) -> DataFrame:
    """Find station-days with multiple readings; more than one distinct value indicates a conflict."""
    return (
        readings.filter("station_id IS NOT NULL AND obs_year IS NOT NULL")
        .groupBy("station_id", "obs_date")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("obs_value").alias("distinct_values"),
            F.min("obs_value").alias("min_value"),
            F.max("obs_value").alias("max_value"),
        )
        .filter("readings > 1")
    )


def count_station_violations(stations: DataFrame) -> DataFrame:
    """Count invalid lines per station id and rule. ``repeated_id`` counts all lines of a duplicate id."""
    count_exprs = {"repeated_id": "IF(count(*) > 1, count(*), 0)"}
    count_exprs.update(
        {rule: f"count_if({condition})" for rule, condition in STATION_RULES.items()}
    )
    return (
        with_coordinates(stations)
        .groupBy("station_id")
        .agg(
            *(
                F.expr(f"{count_expr} AS {rule}")
                for rule, count_expr in count_exprs.items()
            )
        )
        .unpivot("station_id", list(count_exprs), "rule_name", "line_count")
        .filter("line_count > 0")
    )


def _distinct_station_ids(stations: DataFrame) -> DataFrame:
    return stations.select("station_id").distinct()
