"""Streaming jobs that incrementally update a totals table after every batch.

The stored table holds the running totals. Each batch is reduced to partial aggregates and upserted
into it, so late data is never dropped and the totals survive the loss of the whole cluster. A new
checkpoint resets the table. These jobs read all topics unless ``topics`` is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.operators import rollups
from rainledger.operators.features import with_numeric_features
from rainledger.operators.observations import (
    OBSERVATION_COLUMNS,
    STATION_YEAR,
    get_clean_readings,
    with_country,
    with_year,
)
from rainledger.operators.regression import LinearModel, predict
from rainledger.scratch import materialize, scratch_scope
from rainledger.sources.messages import (
    MessageSource,
    TriggerPolicy,
    read_observation_stream,
)
from rainledger.sources.store import TableStore, Transaction
from rainledger.streaming.batches import commit_batches
from rainledger.tables import (
    DEDUPLICATED_COUNTRY_TOTALS,
    LIVE_COUNTRY_TOTALS,
    SCORED_STATION_YEARS,
    Table,
)

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would cost an extra state store lookup per key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def keep_country_totals(
    source: MessageSource,
    store: TableStore,
    checkpoint: str,
    topics: Sequence[str] | None = None,
) -> None:
    """Upsert every batch of messages into the live country-year table."""
    readings_df = get_clean_readings(
        read_observation_stream(store.spark, source, topics)
    )
    _maintain_totals(readings_df, LIVE_COUNTRY_TOTALS, store, checkpoint, source.pace)


def keep_deduplicated_totals(
    source: MessageSource,
    store: TableStore,
    checkpoint: str,
    topics: Sequence[str] | None = None,
    state_partitions: int | None = None,
) -> None:
    """Maintain country-year totals over readings deduplicated on all eight fields.

    A duplicate may arrive at any time, so there is no watermark and state is never evicted. State
    is hash-partitioned on all eight fields and stored on disk, not on the heap. The partition count
    is ``state_partitions``, which defaults to the session's shuffle partitions, and is fixed for
    the lifetime of the checkpoint.
    """
    spark = _create_stateful_session(store.spark, state_partitions)
    messages_df = read_observation_stream(spark, source, topics)
    observations_df = deduplicate_observations(
        get_clean_readings(messages_df, columns=OBSERVATION_COLUMNS)
    )
    _maintain_totals(
        observations_df, DEDUPLICATED_COUNTRY_TOTALS, store, checkpoint, source.pace
    )


def deduplicate_observations(readings_df: DataFrame) -> DataFrame:
    """Emit each distinct observation of a stream once, in the batch where it first appears.

    On a stream, ``dropDuplicates`` would send all duplicates of a reading to one task, whereas an
    aggregation combines them before the shuffle. In a streaming query, ``current_timestamp`` is
    the batch timestamp, which stays the same if the batch is replayed.
    """
    timestamped_df = readings_df.withColumn("batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*OBSERVATION_COLUMNS).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return with_country(with_year(flagged_df.filter("is_new")))


def maintain_station_scores(
    source: MessageSource,
    stations_df: DataFrame,
    model: LinearModel,
    store: TableStore,
    checkpoint: str,
    topics: Sequence[str] | None = None,
) -> None:
    """Maintain each station-year's observed mean alongside a pre-trained model's prediction."""

    def upsert_batch(tx: Transaction, batch_df: DataFrame) -> None:
        partials_df = materialize(rollups.aggregate_station_year_partials(batch_df))
        existing_df = tx.read(SCORED_STATION_YEARS, missing_ok=True)
        totals_df = rollups.upsert_station_totals(
            existing_df, partials_df, locations_df
        )
        tx.overwrite(
            SCORED_STATION_YEARS, predict(model, with_numeric_features(totals_df))
        )

    readings_df = get_clean_readings(
        read_observation_stream(store.spark, source, topics)
    )
    values_df = readings_df.select(*STATION_YEAR, "obs_value")
    with scratch_scope(store.spark):
        locations_df = materialize(rollups.count_station_locations(stations_df))
        commit_batches(
            values_df,
            upsert_batch,
            store,
            checkpoint,
            source.pace,
            [SCORED_STATION_YEARS],
        )


def _maintain_totals(
    readings_df: DataFrame,
    table: Table,
    store: TableStore,
    checkpoint: str,
    trigger_policy: TriggerPolicy,
) -> None:
    def upsert_batch(tx: Transaction, batch_df: DataFrame) -> None:
        existing_df = tx.read(table, missing_ok=True)
        partials_df = rollups.aggregate_country_year_partials(batch_df)
        tx.overwrite(
            table, rollups.upsert_totals(existing_df, partials_df, rollups.COUNTRY_KEY)
        )

    values_df = readings_df.select(*rollups.COUNTRY_KEY, "obs_value")
    commit_batches(
        values_df, upsert_batch, store, checkpoint, trigger_policy, replaces=[table]
    )


def _create_stateful_session(
    spark: SparkSession, num_partitions: int | None
) -> SparkSession:
    """Return a copy of the session that uses the RocksDB state store, unless another is set."""
    session = spark.newSession()
    settings = {**_ROCKSDB_STATE_SETTINGS, **spark.conf.getAll}
    if num_partitions:
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
