"""Helpers for running streaming queries with exactly-once micro-batch processing."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rainledger.sources.messages import TriggerPolicy
from rainledger.sources.store import TableStore, Transaction
from rainledger.tables import Table

# Default interval at which a long-running stream polls for input.
LONG_RUNNING_TRIGGER_INTERVAL = "1 second"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, it may be replayed with the same stream id and batch number.

    ``stream_id`` is stored in the checkpoint. A new checkpoint restarts batch numbers at 0 but has
    a different id, so its batches are not mistaken for replays.
    """

    rows: DataFrame
    stream_id: str
    number: int


def run_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_policy: TriggerPolicy = TriggerPolicy(),
    on_start: Callable[[StreamingQuery], object] = lambda query: None,
    on_idle: Callable[[], object] = lambda: None,
) -> None:
    """Run a streaming query according to ``trigger_policy``, then stop it.

    A long-running stream calls ``on_idle`` whenever a poll finds no new input.
    """
    interval = trigger_policy.interval or (
        trigger_policy.until and LONG_RUNNING_TRIGGER_INTERVAL
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        on_start(query)
        if trigger_policy.until:
            _await_stop_event(query, trigger_policy.until, on_idle)
        elif interval:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def handle_batches(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], bool],
    checkpoint: str,
    trigger_policy: TriggerPolicy = TriggerPolicy(),
    max_batches: int | None = None,
    on_idle: Callable[[], object] = lambda: None,
) -> None:
    """Call ``handler`` on each batch until the stream ends or ``max_batches`` new batches have run.

    ``handler`` returns True for a new batch and False for a replay. An exception in it stops the
    stream and is re-raised unchanged. ``on_idle`` works as in :func:`run_stream`, and never runs
    during a batch.
    """
    if max_batches is not None and max_batches < 1:
        raise ValueError("a run reads at least one batch")
    query_future: Future[StreamingQuery] = Future()
    num_new_batches = 0
    handler_error = None
    batch_lock = threading.Lock()

    def notify_idle() -> None:
        with batch_lock:
            if handler_error is None:
                on_idle()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal num_new_batches, handler_error
        query = query_future.result()
        with batch_lock:
            try:
                num_new_batches += bool(
                    handler(MicroBatch(batch_df, query.id, batch_id))
                )
            except Exception as error:
                handler_error = error
                raise
        if num_new_batches == max_batches:
            _stop_query_async(query)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    try:
        run_stream(
            writer, checkpoint, trigger_policy, query_future.set_result, notify_idle
        )
    except StreamingQueryException:
        if handler_error is None:
            raise
    # Stopping a stream cancels the in-flight batch, which is replayed on the next run.
    if handler_error is not None and not (
        trigger_policy.until and trigger_policy.until.is_set()
    ):
        raise handler_error


def commit_batches(
    stream_df: DataFrame,
    apply_changes: Callable[[Transaction, DataFrame], object],
    store: TableStore,
    checkpoint: str,
    trigger_policy: TriggerPolicy = TriggerPolicy(),
    replaces: Sequence[Table] = (),
) -> None:
    """Run ``apply_changes`` in one transaction per batch. A replayed batch is not applied again.

    A new checkpoint reads its source from the start, so its first batch truncates the tables in
    ``replaces`` before applying its changes.
    """

    def commit_batch(batch: MicroBatch) -> bool:
        def apply_batch(tx: Transaction) -> None:
            for table in replaces if batch.number == 0 else ():
                tx.overwrite(table, table.empty(tx.spark))
            apply_changes(tx, batch.rows)

        is_new = store.commit(apply_batch, batch.stream_id, batch.number)
        if not is_new:
            # Force evaluation: a stateful stream only saves its state when its rows are consumed.
            batch.rows.write.format("noop").mode("append").save()
        return is_new

    handle_batches(stream_df, commit_batch, checkpoint, trigger_policy)


def _await_stop_event(
    query: StreamingQuery, stop_event: threading.Event, on_idle: Callable[[], object]
) -> None:
    """Block until the query terminates, stopping it when ``stop_event`` is set.

    The source may never go idle, so a separate thread watches the event.
    """

    def watch_stop_event() -> None:
        while query.isActive:
            if stop_event.wait(0.1):
                query.stop()

    threading.Thread(target=watch_stop_event, daemon=True).start()
    while query.isActive:
        query.processAllAvailable()
        if query.isActive and not stop_event.is_set():
            on_idle()
    query.awaitTermination()


def _stop_query_async(query: StreamingQuery) -> None:
    """Stop the query before the next batch starts.

    ``stop`` blocks on the current batch, so it runs in a separate thread.
    """
    threading.Thread(target=query.stop).start()
    while query.isActive:
        time.sleep(0.01)
