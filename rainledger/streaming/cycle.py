"""The end-to-end weather pipeline as one job: ingest, publish, analyse and train models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rainledger.jobs.learning import build_full_report
from rainledger.sources.messages import DEFAULT_TOPICS, MessageSource
from rainledger.sources.store import TableStore
from rainledger.streaming.ingest import ingest_and_publish
from rainledger.tables import FEED_BATCH_TABLES


def run_weather_cycle(
    source: MessageSource,
    station_file: str,
    store: TableStore,
    checkpoint: str,
    topics: Sequence[str] | None = DEFAULT_TOPICS,
) -> DataFrame:
    """Ingest the feed alongside the store's historical data, publish totals and report on them.

    Feed batches are stored separately from historical batches. Reusing a checkpoint adds only new
    messages and a new checkpoint replaces the feed batches, so reruns never double-count.
    """
    ingest_and_publish(
        source, station_file, store, checkpoint, topics, tables=FEED_BATCH_TABLES
    )
    return build_full_report(store)
