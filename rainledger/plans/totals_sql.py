"""DuckDB SQL that reproduces the results of :mod:`rainledger.plans.totals`."""

from rainledger.plans.feed_sql import (
    DATED_OBSERVATIONS,
    PRECIP_CLEAN_READINGS,
    STATION_FILE_PARSE,
    number,
)

STATION_KEY = "country, station_id, obs_year, latitude, longitude, elevation"

_BAND_FROM = f"TRY_CAST(200 * trunc({number('elevation')} / 200) AS INTEGER)"


def _measures_sql(
    sum_expr: str = "sum(obs_value)", count_expr: str = "count(obs_value)"
) -> str:
    return (
        f"{sum_expr}::BIGINT AS total_sum, {count_expr}::BIGINT AS total_count, "
        f"{sum_expr} / nullif({count_expr}, 0) AS avg_prcp"
    )


def build_station_totals_sql(readings_sql: str) -> str:
    """Build SQL that aggregates ``readings_sql`` into station-year totals."""
    return f"""
    SELECT {STATION_KEY}, {_measures_sql()}
    FROM ({readings_sql}) JOIN ({STATION_FILE_PARSE}) USING (station_id)
    GROUP BY {STATION_KEY}
    """


def build_country_totals_sql(readings_sql: str) -> str:
    """Build SQL that aggregates ``readings_sql`` into country-year totals."""
    return f"SELECT country, obs_year, {_measures_sql()} FROM ({readings_sql}) GROUP BY country, obs_year"


def build_rollup_union_sql(station_totals_sql: str, country_totals_sql: str) -> str:
    """Build SQL that unions the station and country totals."""
    return f"""
    SELECT 'station' AS rollup_level, * FROM ({station_totals_sql})
    UNION ALL BY NAME
    SELECT 'country' AS rollup_level, * FROM ({country_totals_sql})
    """


def _sort_no_sql(order_by: str) -> str:
    return f"(row_number() OVER (ORDER BY {order_by} NULLS FIRST))::INTEGER AS sort_no"


def _build_elevation_profile_sql(station_totals_sql: str) -> str:
    return f"""
    SELECT {_sort_no_sql("band_from")}, band_from, band_from + 200 AS band_to,
           band_from || '-' || (band_from + 200) AS band,
           count(*) AS station_years, avg(avg_prcp) AS avg_prcp
    FROM (SELECT *, {_BAND_FROM} AS band_from FROM ({station_totals_sql}))
    GROUP BY band_from
    """


def _build_yearly_trend_sql(country_totals_sql: str) -> str:
    return f"""
    SELECT obs_year, count(avg_prcp) AS countries, avg(avg_prcp) AS avg_prcp, {_sort_no_sql("obs_year")}
    FROM ({country_totals_sql})
    GROUP BY obs_year
    """


def _build_country_series_sql(country_totals_sql: str) -> str:
    return f"""
    SELECT *, {_sort_no_sql("country, obs_year")}
    FROM ({country_totals_sql})
    WHERE country IN ('CA', 'TZ') AND obs_year >= 1990
    """


STATION_YEAR_TOTALS = build_station_totals_sql(PRECIP_CLEAN_READINGS)
COUNTRY_YEAR_TOTALS = build_country_totals_sql(PRECIP_CLEAN_READINGS)
ELEVATION_PROFILE = _build_elevation_profile_sql(STATION_YEAR_TOTALS)
YEARLY_PRECIP_TREND = _build_yearly_trend_sql(COUNTRY_YEAR_TOTALS)
COUNTRY_PRECIP_SERIES = _build_country_series_sql(COUNTRY_YEAR_TOTALS)

VARIABLE_YEAR_TOTALS = f"""
SELECT obs_variable, country, obs_year, sum(obs_value)::BIGINT AS total_sum,
       count(obs_value) AS total_count, avg(obs_value) AS avg_value
FROM ({DATED_OBSERVATIONS})
WHERE obs_variable IS NOT NULL AND q_flag IS NULL
GROUP BY obs_variable, country, obs_year
"""

MERGED_STATION_YEARS = f"""
SELECT {STATION_KEY}, {_measures_sql("sum(prcp_sum)", "sum(prcp_count)")}
FROM station_year_batches
GROUP BY {STATION_KEY}
"""

MERGED_COUNTRY_YEARS = f"""
SELECT country, obs_year, {_measures_sql("sum(prcp_sum)", "sum(prcp_count)")}
FROM country_year_batches
GROUP BY country, obs_year
"""

PRECIP_PUBLISH_TOTALS = build_rollup_union_sql(
    MERGED_STATION_YEARS, MERGED_COUNTRY_YEARS
)

PRECIP_LATE_DATA_UPSERT = f"""
SELECT rollup_level, {STATION_KEY}, {_measures_sql("sum(total_sum)", "sum(total_count)")},
       CASE WHEN count(*) = 2 THEN 'update' ELSE any_value(if_alone) END AS change_kind
FROM (
    SELECT *, 'none' AS if_alone FROM ({PRECIP_PUBLISH_TOTALS})
    UNION ALL
    SELECT *, 'insert' FROM ({build_rollup_union_sql(STATION_YEAR_TOTALS, COUNTRY_YEAR_TOTALS)})
)
GROUP BY rollup_level, {STATION_KEY}
"""

PRECIP_ANALYSIS_REPORT = f"""
SELECT analysis, sort_no, band, country, obs_year, avg_prcp
FROM (
    SELECT 'elevation' AS analysis, * FROM ({_build_elevation_profile_sql(MERGED_STATION_YEARS)})
    UNION ALL BY NAME
    SELECT 'year' AS analysis, * FROM ({_build_yearly_trend_sql(MERGED_COUNTRY_YEARS)})
    UNION ALL BY NAME
    SELECT 'country' AS analysis, * FROM ({_build_country_series_sql(MERGED_COUNTRY_YEARS)})
)
"""

ELEVATION_BAND_COVERAGE = f"""
SELECT country, {_BAND_FROM} AS band_from, count(DISTINCT station_id) AS stations,
       count(*) AS station_years,
       count(*) FILTER (obs_year >= 1950 AND total_count >= 150) AS well_covered,
       sum(total_count)::BIGINT AS readings
FROM ({MERGED_STATION_YEARS})
GROUP BY ALL
"""

STATION_PRECIP_TRENDS = f"""
SELECT country, station_id, latitude, longitude, elevation, count(*) AS year_count,
       min(obs_year) AS first_year, max(obs_year) AS last_year, avg(avg_prcp) AS mean_prcp,
       CASE WHEN count(*) > 1 THEN regr_slope(avg_prcp, obs_year) END AS slope
FROM ({MERGED_STATION_YEARS})
WHERE obs_year >= 1950 AND total_count >= 150 AND avg_prcp IS NOT NULL
GROUP BY ALL
"""

ROLLUP_RECONCILIATION = f"""
SELECT *, country_sum - station_sum AS sum_gap, country_count - station_count AS count_gap,
       sum_gap = 0 AND count_gap = 0 AS agrees
FROM (
    SELECT coalesce(c.country, s.country) AS country, coalesce(c.obs_year, s.obs_year) AS obs_year,
           coalesce(c.total_sum, 0) AS country_sum, coalesce(c.total_count, 0) AS country_count,
           coalesce(s.total_sum, 0) AS station_sum, coalesce(s.total_count, 0) AS station_count
    FROM ({MERGED_COUNTRY_YEARS}) c
    FULL JOIN (
        SELECT country, obs_year, {_measures_sql("sum(prcp_sum)", "sum(prcp_count)")}
        FROM station_year_batches
        GROUP BY country, obs_year
    ) s ON c.country IS NOT DISTINCT FROM s.country AND c.obs_year IS NOT DISTINCT FROM s.obs_year
)
"""
