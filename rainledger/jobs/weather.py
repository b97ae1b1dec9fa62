"""Jobs that publish, update and analyse the yearly precipitation tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators import analysis, rollups
from rainledger.operators.frames import union_by_name
from rainledger.operators.observations import get_clean_readings, cluster_observations
from rainledger.operators.sketches import station_sketches
from rainledger.scratch import materialize
from rainledger.sources.store import TableStore, Transaction, atomic
from rainledger.tables import (
    COUNTRY_BATCHES,
    COUNTRY_TOTALS,
    FEED_COUNTRY_BATCHES,
    FEED_STATION_BATCHES,
    READINGS,
    STATION_BATCHES,
    STATION_SKETCHES,
    STATION_TOTALS,
)

# Streaming batch IDs start at 0, so -1 identifies rows written by an upsert.
LATE_BATCH_ID = -1


class Analyses(NamedTuple):
    """The three series produced by the analysis job, each sorted and numbered by ``sort_no``."""

    elevation: DataFrame
    year: DataFrame
    country: DataFrame

    def stacked(self) -> DataFrame:
        """Union the series, with an ``analysis`` column identifying each one."""
        labelled_dfs = (
            df.withColumn("analysis", F.lit(name))
            for name, df in self._asdict().items()
        )
        return union_by_name(labelled_dfs).select(
            "analysis", "sort_no", "band", "country", "obs_year", "avg_prcp"
        )


@atomic
def publish_station_totals(tx: Transaction) -> None:
    """Aggregate the stored station batches and overwrite the station-year totals table."""
    batches = tx.read(STATION_BATCHES).union(
        tx.read(FEED_STATION_BATCHES, missing_ok=True)
    )
    totals = rollups.compute_station_year_totals(batches)
    tx.overwrite(STATION_TOTALS, totals.withColumn("change_kind", F.lit("insert")))


@atomic
def publish_totals(tx: Transaction) -> None:
    """Aggregate the stored station and country batches and overwrite both totals tables."""
    publish_station_totals(tx)
    batches = tx.read(COUNTRY_BATCHES).union(
        tx.read(FEED_COUNTRY_BATCHES, missing_ok=True)
    )
    totals = rollups.compute_country_year_totals(batches)
    tx.overwrite(COUNTRY_TOTALS, totals.withColumn("change_kind", F.lit("insert")))


@atomic
def upsert_readings(tx: Transaction, messages: DataFrame, stations: DataFrame) -> None:
    """Upsert new and late-arriving messages into both totals tables.

    The load is also appended to the batch tables so that republishing does not lose it. Readings
    are never deduplicated, so pass a ``run_id`` to make redelivery idempotent.
    """
    partials = materialize(
        rollups.aggregate_station_year_partials(get_clean_readings(messages))
    )
    station_totals = tx.read(STATION_TOTALS)
    country_totals = tx.read(COUNTRY_TOTALS)
    tx.overwrite(
        STATION_TOTALS,
        rollups.upsert_station_totals(station_totals, partials, stations),
    )
    tx.overwrite(
        COUNTRY_TOTALS,
        rollups.upsert_totals(country_totals, partials, rollups.COUNTRY_KEY),
    )
    for table, batch_df in build_batch_rows(partials, stations, LATE_BATCH_ID).items():
        tx.append(table, batch_df)


def build_batch_rows(
    partials: DataFrame, stations: DataFrame, batch_id: int
) -> dict[Table, DataFrame]:
    """Build the station and country batch table rows from one batch's station-year partials."""
    dfs_by_table = {
        STATION_BATCHES: rollups.enrich_with_stations(partials, stations),
        COUNTRY_BATCHES: rollups.combine_partials(partials, rollups.COUNTRY_KEY),
    }
    return {
        table: df.withColumn("batch_id", F.lit(batch_id))
        for table, df in dfs_by_table.items()
    }


def read_published_totals(store: TableStore) -> DataFrame:
    """Read both totals tables from one snapshot and union them, labelled by ``rollup_level``."""
    snapshot = store.view()
    return rollups.union_rollup_levels(
        snapshot.read(STATION_TOTALS), snapshot.read(COUNTRY_TOTALS)
    )


def analyse_totals(
    store: TableStore,
    band_width: int = analysis.BAND_WIDTH,
    countries: Sequence[str] = analysis.COMPARED_COUNTRIES,
    since: int = analysis.COMPARED_SINCE,
) -> Analyses:
    """Compute precipitation by elevation band, by year, and by year for the given countries."""
    snapshot = store.view()
    country_totals = snapshot.read(COUNTRY_TOTALS)
    return Analyses(
        elevation=analysis.elevation_profile(snapshot.read(STATION_TOTALS), band_width),
        year=analysis.yearly_trend(country_totals),
        country=analysis.country_series(country_totals, countries, since),
    )


@atomic
def archive_readings(
    tx: Transaction, messages: DataFrame, max_group_rows: int | None = None
) -> None:
    """Overwrite the clean readings table, keeping each station-year in a single file.

    If ``max_group_rows`` is set, station-years that exceed it may span multiple files.
    """
    readings = READINGS.conform(get_clean_readings(messages))
    tx.overwrite(
        READINGS, cluster_observations(readings, max_group_rows=max_group_rows)
    )


@atomic
def sketch_stations(tx: Transaction, messages: DataFrame) -> None:
    """Append sketches of this load's reporting stations to the sketch table."""
    tx.append(STATION_SKETCHES, station_sketches(get_clean_readings(messages)))


@atomic
def export_batches(tx: Transaction, station_batches: DataFrame) -> None:
    """Write station batches as ingestion would: overwrite with the first, then append the rest."""
    (first_batch_id,) = station_batches.agg(F.min("batch_id")).first()
    is_first_batch = F.col("batch_id") == first_batch_id
    tx.overwrite(STATION_BATCHES, station_batches.filter(is_first_batch))
    tx.append(STATION_BATCHES, station_batches.filter(~is_first_batch))
