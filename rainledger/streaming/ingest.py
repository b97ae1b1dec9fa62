"""Ingest observation messages and publish yearly precipitation totals.

The stream is stateless. Each batch appends partial sums and counts, which are merged on publish,
so a late reading just adds another partial aggregate and late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.jobs.weather import build_batch_rows, publish_totals
from rainledger.operators import rollups
from rainledger.operators.observations import STATION_YEAR, get_clean_readings
from rainledger.scratch import materialize, new_scratch_path, scratch_scope
from rainledger.sources.messages import (
    DEFAULT_TOPICS,
    MAX_BATCH_MESSAGES,
    MessageSource,
    TriggerPolicy,
    read_observation_stream,
)
from rainledger.sources.stations import read_stations
from rainledger.sources.store import TableStore, Transaction
from rainledger.streaming.batches import MicroBatch, run_stream, handle_batches
from rainledger.streaming.replay import replay_earliest
from rainledger.tables import BATCH_TABLES, MESSAGES, Table

# Default ``max_batches`` for a run that must terminate even if its source is unbounded.
BOUNDED_RUN_BATCHES = 100


def ingest_and_publish(
    source: MessageSource,
    station_file: str,
    store: TableStore,
    checkpoint: str,
    topics: Sequence[str] | None = DEFAULT_TOPICS,
    max_batches: int | None = None,
    on_idle: Callable[[], object] = lambda: None,
    tables: Sequence[Table] = BATCH_TABLES,
) -> None:
    """Ingest until the stream ends or ``max_batches`` are read, then publish the totals.

    If the source has an ``until`` stop event, this runs as a long-running service: it stays active
    while the feed is idle, publishes whenever it has caught up, and then calls ``on_idle``.

    A later run resumes if it uses the same checkpoint, and starts over if it uses a new one.
    """
    published_version = None

    def publish_if_changed() -> None:
        nonlocal published_version
        if store.snapshot().version != published_version:
            store.commit(_publish)
            published_version = store.snapshot().version

    def on_caught_up() -> None:
        publish_if_changed()
        on_idle()

    messages_df = read_observation_stream(store.spark, source, topics)
    stations_df = read_stations(store.spark, station_file)
    stream_rollups(
        messages_df,
        stations_df,
        store,
        checkpoint,
        source.pace,
        max_batches,
        on_caught_up,
        tables,
    )
    # Skip the final publish after a stop request, which may fall between a batch's two writes.
    if not (source.until and source.until.is_set()):
        publish_if_changed()


def ingest_earliest(
    messages_df: DataFrame,
    station_file: str,
    store: TableStore,
    topics: Sequence[str] | None = DEFAULT_TOPICS,
    max_batches: int = BOUNDED_RUN_BATCHES,
    batch_size: int = MAX_BATCH_MESSAGES,
) -> None:
    """Run a bounded ingest of stored messages, reading them as a new broker consumer would.

    Reads up to ``max_batches`` full batches, starting from the earliest offsets. Only messages in
    ``topics`` count towards that limit. The run overwrites the store's batches and totals.
    """
    subscribed_df = (
        messages_df
        if topics is None
        else messages_df.filter(F.col("topic").isin(list(topics)))
    )
    order_by = ("msg_offset", "topic", "partition_id")
    with scratch_scope(store.spark):
        source = replay_earliest(subscribed_df, order_by, max_batches, batch_size)
        checkpoint = new_scratch_path(store.spark, "checkpoint")
        ingest_and_publish(source, station_file, store, checkpoint, topics, max_batches)


def stream_rollups(
    messages_df: DataFrame,
    stations_df: DataFrame,
    store: TableStore,
    checkpoint: str,
    trigger_policy: TriggerPolicy = TriggerPolicy(),
    max_batches: int | None = None,
    on_idle: Callable[[], object] = lambda: None,
    tables: Sequence[Table] = BATCH_TABLES,
) -> None:
    """Write each batch's sums and counts to the station-year and country-year batch ``tables``.

    The first batch of a checkpoint overwrites the tables and later ones append. The store tracks
    the last committed batch per table, so a run stopped between the two writes retries only the
    second.
    """

    def write_batch(batch: MicroBatch) -> bool:
        with scratch_scope(store.spark):
            partials_df = materialize(
                rollups.aggregate_station_year_partials(batch.rows)
            )
            outputs = zip(
                tables,
                build_batch_rows(partials_df, locations_df, batch.number).values(),
            )
            committed = [
                _write_batch_idempotently(store, table, df, batch)
                for table, df in outputs
            ]
        return any(committed)

    readings_df = get_clean_readings(messages_df).select(*STATION_YEAR, "obs_value")
    with scratch_scope(store.spark):
        locations_df = materialize(rollups.count_station_locations(stations_df))
        handle_batches(
            readings_df, write_batch, checkpoint, trigger_policy, max_batches, on_idle
        )


def land_messages(
    spark: SparkSession,
    source: MessageSource,
    path: str,
    checkpoint: str,
    topics: Sequence[str] | None = DEFAULT_TOPICS,
) -> DataFrame:
    """Append the raw messages to the Parquet table at ``path``, and return that table.

    Spark's file sink makes this exactly-once. The table can be the source of any other stream.
    """
    messages_df = read_observation_stream(spark, source, topics)
    writer = messages_df.writeStream.format("parquet").option("path", path)
    run_stream(writer, checkpoint, source.pace)
    return spark.read.schema(MESSAGES.schema).parquet(path)


def _write_batch_idempotently(
    store: TableStore, table: Table, df: DataFrame, batch: MicroBatch
) -> bool:
    write = Transaction.overwrite if batch.number == 0 else Transaction.append
    run_id = f"{batch.stream_id}/{table.name}"
    return store.commit(lambda tx: write(tx, table, df), run_id, batch.number)


def _publish(tx: Transaction) -> None:
    """Publish the totals, first creating the batch tables if an empty source never wrote them."""
    tx.create_missing(*BATCH_TABLES)
    publish_totals(tx)
