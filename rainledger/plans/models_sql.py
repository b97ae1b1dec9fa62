"""DuckDB SQL equivalents of the :mod:`rainledger.plans.models` queries that do not fit a model."""

from rainledger.plans.feed_sql import number
from rainledger.plans.totals_sql import MERGED_STATION_YEARS, STATION_KEY


def _uniform_hash_sql(salt: str) -> str:
    digest = f"md5(concat_ws('|', '{salt}', station_id, obs_year))"
    return f"('0x' || {digest}[1:8])::BIGINT / 4294967296"


PRECIP_TRAINING_ROWS = f"""
SELECT {STATION_KEY}, {number("latitude")} AS lat, {number("longitude")} AS lon,
       {number("elevation")} AS ele, obs_year::DOUBLE AS yea, avg_prcp AS label
FROM ({MERGED_STATION_YEARS})
WHERE obs_year >= 1950 AND total_count >= 150 AND lat + lon + ele + label IS NOT NULL
"""

PRECIP_TRAIN_TEST_SPLIT = f"""
SELECT {STATION_KEY}, CASE WHEN {_uniform_hash_sql("side-0")} < 0.7 THEN 'train' ELSE 'test' END AS side,
       CASE WHEN side = 'train' THEN floor(10 * {_uniform_hash_sql("fold-0")})::INTEGER END AS fold
FROM ({PRECIP_TRAINING_ROWS})
"""

PRECIP_FEATURE_VECTORS = f"""
SELECT {STATION_KEY}, [lat, lon, ele, yea] AS features, label, side, fold
FROM ({PRECIP_TRAINING_ROWS}) JOIN ({PRECIP_TRAIN_TEST_SPLIT}) USING ({STATION_KEY})
"""
