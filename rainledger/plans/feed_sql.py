"""DuckDB SQL equivalents of :mod:`rainledger.plans.feed`, using views named after the tables."""


def number(column: str) -> str:
    """Return a SQL expression that parses a coordinate string as a DOUBLE, or NULL if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})? *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST({column} AS DOUBLE) END"


def _integer_field(name: str) -> str:
    is_integer = f"json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(doc ->> '$.{name}' AS INTEGER) END"


STATION_FILE_PARSE = f"""
SELECT *, {number("latitude")} AS lat, {number("longitude")} AS lon, {number("elevation")} AS ele
FROM (
    SELECT line_text[1:11] AS station_id, line_text[13:20] AS latitude,
           line_text[22:29] AS longitude, line_text[32:37] AS elevation
    FROM station_lines
)
"""

STATION_FILE_VIOLATIONS = f"""
SELECT station_id, rule_name, count(*) AS line_count
FROM (
    SELECT station_id, unnest([
        CASE WHEN lines > 1 THEN 'repeated_id' END,
        CASE WHEN length(station_id) < 11 OR station_id LIKE '% %' THEN 'bad_id' END,
        CASE WHEN (lat BETWEEN -90 AND 90) IS NOT TRUE THEN 'bad_latitude' END,
        CASE WHEN (lon BETWEEN -180 AND 180) IS NOT TRUE THEN 'bad_longitude' END,
        CASE WHEN ele IS NULL THEN 'bad_elevation' END
    ]) AS rule_name
    FROM (SELECT *, count(*) OVER (PARTITION BY station_id) AS lines FROM ({STATION_FILE_PARSE}))
)
WHERE rule_name IS NOT NULL
GROUP BY ALL
"""

OBSERVATION_DECODE = f"""
SELECT topic, partition_id, msg_offset,
       doc ->> '$.StationId' AS station_id, {_integer_field("Date")} AS obs_date,
       doc ->> '$.Variable' AS obs_variable, {_integer_field("Value")} AS obs_value,
       doc ->> '$.M_Flag' AS m_flag, doc ->> '$.Q_Flag' AS q_flag,
       doc ->> '$.S_Flag' AS s_flag, doc ->> '$.ObsTime' AS obs_time
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM observation_messages)
"""

DATED_OBSERVATIONS = f"""
SELECT *, station_id[1:2] AS country,
       CASE WHEN obs_date BETWEEN 10000000 AND 99999999
            THEN year(try_strptime(obs_date::VARCHAR, '%Y%m%d'))::INTEGER END AS obs_year
FROM ({OBSERVATION_DECODE})
"""

PRECIP_CLEAN_READINGS = f"""
SELECT topic, partition_id, msg_offset, station_id, country, obs_date, obs_year, obs_value
FROM ({DATED_OBSERVATIONS})
WHERE obs_variable = 'PRCP' AND q_flag IS NULL
"""

PRECIP_CLUSTERED_STORE = f"""
SELECT country, station_id, obs_year, count(*) AS readings, sum(obs_value)::BIGINT AS total_sum,
       1::BIGINT AS file_count
FROM ({PRECIP_CLEAN_READINGS})
GROUP BY country, station_id, obs_year
"""

OBSERVATION_FEED_QUALITY = f"""
SELECT topic, verdict, count(*) AS messages
FROM (
    SELECT topic, CASE
        WHEN obs_variable IS NULL THEN 'no_variable'
        WHEN obs_variable <> 'PRCP' THEN 'other_variable'
        WHEN q_flag IS NOT NULL THEN 'flagged'
        WHEN obs_value IS NULL THEN 'no_value'
        WHEN obs_year IS NULL THEN 'bad_date'
        WHEN station_id IS NULL THEN 'no_station'
        WHEN station_id NOT IN (SELECT line_text[1:11] FROM station_lines) THEN 'unlisted_station'
        ELSE 'usable'
    END AS verdict
    FROM ({DATED_OBSERVATIONS})
)
GROUP BY ALL
"""

UNLISTED_STATION_READINGS = f"""
SELECT station_id, count(*) AS readings, count(obs_value) AS total_count,
       sum(obs_value)::BIGINT AS total_sum, min(obs_year) AS first_year, max(obs_year) AS last_year
FROM ({PRECIP_CLEAN_READINGS}) ANTI JOIN ({STATION_FILE_PARSE}) USING (station_id)
GROUP BY station_id
"""

REPEATED_STATION_DAYS = f"""
SELECT station_id, obs_date, count(*) AS readings, count(DISTINCT obs_value) AS distinct_values,
       min(obs_value) AS min_value, max(obs_value) AS max_value
FROM ({PRECIP_CLEAN_READINGS})
WHERE station_id IS NOT NULL AND obs_year IS NOT NULL
GROUP BY station_id, obs_date
HAVING count(*) > 1
"""
