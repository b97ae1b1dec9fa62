"""Approximate aggregates per country and year, computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators.rollups import COUNTRY_KEY

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def station_sketches(readings: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of station ids and an exact reading count per country-year."""
    # The ids are hashed first because a sketch would ignore the empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("station_id"), SKETCH_PRECISION)
    return (
        readings.filter("station_id IS NOT NULL")
        .groupBy(*COUNTRY_KEY)
        .agg(F.count("*").alias("readings"), sketch.alias("sketch"))
    )


def estimate_distinct_stations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations per country-year by merging sketches from any number of loads."""
    return sketches.groupBy(*COUNTRY_KEY).agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("stations"),
    )


def compute_wet_day_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate quantiles of positive readings per country-year. Each is an observed value."""
    estimates = F.percentile_approx(
        "obs_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (estimates[i].alias(name) for i, name in enumerate(QUANTILES))
    grouped_readings = readings.filter("obs_value > 0").groupBy(*COUNTRY_KEY)
    return grouped_readings.agg(F.count("*").alias("wet_readings"), *quantile_cols)
