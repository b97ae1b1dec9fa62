"""Parse raw messages into clean readings. All functions support batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.columns import expand_once
from rainledger.functions.dates import parse_year
from rainledger.functions.hashing import key_hash
from rainledger.operators.skew import broadcast_if_small, skew_join

PRECIPITATION = "PRCP"
STATION_YEAR = ("country", "station_id", "obs_year")

# JSON payload fields as (field name, SQL type, output column).
PAYLOAD_FIELDS = (
    ("StationId", "string", "station_id"),
    ("Date", "int", "obs_date"),
    ("Variable", "string", "obs_variable"),
    ("Value", "int", "obs_value"),
    ("M_Flag", "string", "m_flag"),
    ("Q_Flag", "string", "q_flag"),
    ("S_Flag", "string", "s_flag"),
    ("ObsTime", "string", "obs_time"),
)
PAYLOAD_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type, _ in PAYLOAD_FIELDS)
OBSERVATION_COLUMNS = tuple(column for _, _, column in PAYLOAD_FIELDS)
READING_COLUMNS = ("station_id", "obs_date", "obs_variable", "obs_value", "q_flag")


def decode_observations(
    messages: DataFrame, columns: Collection[str] = OBSERVATION_COLUMNS
) -> DataFrame:
    """Replace ``payload`` with the parsed ``columns`` (all eight by default), keeping every message.

    A type mismatch nulls only the affected field. A payload that is not a JSON object yields all nulls.
    """
    parsed = F.from_json(F.col("payload").cast("string"), PAYLOAD_SCHEMA)
    field_to_column = {
        name: column for name, _, column in PAYLOAD_FIELDS if column in columns
    }
    # Keep the original field names so that Catalyst parses the JSON once and prunes unused fields.
    fields = F.struct(*(parsed[name].alias(name) for name in field_to_column))
    return messages.select(
        "*", expand_once(fields).alias(*field_to_column.values())
    ).drop("payload")


def filter_observations(
    observations: DataFrame, variable: str | None = PRECIPITATION
) -> DataFrame:
    """Keep observations of ``variable`` (any variable if None) that passed quality control.

    Any non-null quality flag, including an empty string, indicates a failed check.
    """
    variable_col = F.col("obs_variable")
    matches_variable = (
        variable_col.isNotNull() if variable is None else variable_col == variable
    )
    return observations.filter(matches_variable & F.isnull("q_flag"))


def with_year(observations: DataFrame) -> DataFrame:
    """Add ``obs_year``, which is null for invalid dates."""
    return observations.withColumn("obs_year", parse_year("obs_date"))


def with_country(observations: DataFrame) -> DataFrame:
    """Add ``country`` from the first two characters of the station id, regardless of topic."""
    return observations.withColumn("country", F.substring("station_id", 1, 2))


def get_clean_readings(
    messages: DataFrame,
    variable: str | None = PRECIPITATION,
    columns: Collection[str] = READING_COLUMNS,
) -> DataFrame:
    """Return the unflagged observations of a variable, with year and country. Duplicates are kept."""
    if variable is not None:
        # Prefilter because parsing is the dominant cost. JSON can only encode the variable literally
        # or with an escape sequence, so payloads containing neither can be skipped.
        payload_text = F.col("payload").cast("string")
        messages = messages.filter(
            payload_text.contains(variable) | payload_text.contains("\\")
        )
    observations = decode_observations(messages, {*READING_COLUMNS, *columns})
    return with_country(with_year(filter_observations(observations, variable)))


def cluster_observations(
    readings: DataFrame,
    keys: Sequence[str] = STATION_YEAR,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Repartition and sort by ``keys`` so that each group is written to a single file.

    Use this only for storage layout. Rollups are cheaper without it because they aggregate before
    shuffling. Groups are streamed through their task rather than held in memory, but a skewed group
    causes a straggler task. With ``max_group_rows``, larger groups are salted into buckets of about
    that size, at the cost of a second pass over the readings to detect them.
    """
    if max_group_rows is None:
        return readings.repartition(*keys).sortWithinPartitions(*keys)
    hashed = readings.withColumn("_group", key_hash(keys))
    skewed_groups = (
        hashed.groupBy("_group").count().filter(F.col("count") > max_group_rows)
    )
    salt = F.pmod(
        F.xxhash64(*readings.columns), F.ceil(F.col("count") / max_group_rows)
    )
    with_counts = skew_join(
        hashed, broadcast_if_small(skewed_groups), ["_group"], "left"
    )
    return (
        with_counts.repartition(*keys, salt)
        .select(*readings.columns)
        .sortWithinPartitions(*keys)
    )
