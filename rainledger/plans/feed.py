"""Queries on the raw feed: the messages and the station file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.jobs.weather import archive_readings, sketch_stations
from rainledger.operators import feed_quality, sketches
from rainledger.operators.observations import (
    OBSERVATION_COLUMNS,
    READING_COLUMNS,
    STATION_YEAR,
    get_clean_readings,
    decode_observations,
)
from rainledger.sources.exports import Exports
from rainledger.sources.stations import with_coordinates
from rainledger.tables import MESSAGES, READINGS, STATION_SKETCHES


def station_file_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the station file into an id and coordinates, in text and numeric form."""
    return with_coordinates(Exports(spark, data_dir).stations())


def station_file_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station file violations. Duplicate ids inflate totals; invalid coordinates distort models."""
    return feed_quality.count_station_violations(Exports(spark, data_dir).stations())


def observation_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into its eight typed fields, which are all null for a malformed payload."""
    observations = decode_observations(Exports(spark, data_dir).read(MESSAGES))
    return observations.select(
        "topic", "partition_id", "msg_offset", *OBSERVATION_COLUMNS
    )


def precip_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precipitation readings that passed quality control, with their year and country."""
    return get_clean_readings(Exports(spark, data_dir).read(MESSAGES)).select(
        *READINGS.columns
    )


def precip_clustered_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive readings clustered by station-year and return the row count, sum and file count of each."""
    reader = Exports(spark, data_dir)
    store = reader.new_store()
    archive_readings(store, reader.read(MESSAGES))
    archived_readings = store.read(READINGS).withColumn(
        "file", F.col("_metadata.file_path")
    )
    return archived_readings.groupBy(*STATION_YEAR).agg(
        F.count("*").alias("readings"),
        F.sum("obs_value").alias("total_sum"),
        F.count_distinct("file").alias("file_count"),
    )


def observation_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's messages by status: usable, or the first quality check they failed."""
    reader = Exports(spark, data_dir)
    observations = decode_observations(reader.read(MESSAGES), READING_COLUMNS)
    return feed_quality.count_messages_by_status(observations, reader.stations())


def unlisted_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stations missing from the station file, whose readings are excluded from station totals."""
    stations = Exports(spark, data_dir).stations()
    return feed_quality.summarize_unmatched_stations(
        precip_clean_readings(spark, data_dir), stations
    )


def repeated_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days with more than one precipitation reading, which inflate the rollups."""
    return feed_quality.find_duplicate_station_days(
        precip_clean_readings(spark, data_dir)
    )


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reporting stations per country-year from stored mergeable sketches."""
    reader = Exports(spark, data_dir)
    store = reader.new_store()
    sketch_stations(store, reader.read(MESSAGES))
    return sketches.estimate_distinct_stations(store.read(STATION_SKETCHES))


def approx_precip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wet-day p50, p90 and p99 per country-year to show the distribution beyond the mean."""
    return sketches.compute_wet_day_quantiles(precip_clean_readings(spark, data_dir))
