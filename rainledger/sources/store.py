"""Table stores in which several writes become visible together, and only once.

Jobs write new rows to the side, where no reader looks, and then publish them in one small step.
A job that stops before that step has changed nothing and can simply be started again. The same
step records the job's run id, so starting a finished run again changes nothing either.
"""

from __future__ import annotations

import functools
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import closing
from contextvars import copy_context
from dataclasses import dataclass, field
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rainledger.scratch import scratch_scope
from rainledger.tables import Table

MAX_CONCURRENT_WRITES = 4

_log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """The store has no table of that name."""


class ConcurrentWriteError(RuntimeError):
    """Another job published first. Nothing of this job is visible; run it again."""


@dataclass(frozen=True)
class Snapshot:
    """One published state: where each table's rows are, and the last step of recent runs."""

    version: int = 0
    parts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    runs: Mapping[str, int] = field(default_factory=dict)


class TableStore(ABC):
    """A set of named tables. Subclasses say where rows are kept and how they are published."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def snapshot(self) -> Snapshot:
        """The latest published state."""

    @abstractmethod
    def scan(self, table: Table, parts: Sequence[str]) -> DataFrame:
        """The rows in one or more parts of a table."""

    @abstractmethod
    def stage(self, table: Table, rows: DataFrame) -> str:
        """Write rows to a new part that no reader sees yet, and return its name."""

    @abstractmethod
    def publish(self, previous: Snapshot, current: Snapshot) -> None:
        """Make ``current`` the visible state, unless another has already followed ``previous``."""

    def release(self, part: str) -> None:
        """Called for each staged part once its change has ended, published or not."""

    def last_step(self, snapshot: Snapshot, run_id: str) -> int:
        """The last published step of a run, however long ago; -1 if there is none."""
        return snapshot.runs.get(run_id, -1)

    def view(self) -> View:
        """The tables as they are published now."""
        return View(self, self.snapshot())

    def read(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Scan a single published table."""
        return self.view().read(table, missing_ok)

    def write(
        self, table: Table, rows: DataFrame, mode: Literal["overwrite", "append"]
    ) -> None:
        """Replace or extend a single table."""
        if mode not in ("overwrite", "append"):
            raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
        write = Transaction.overwrite if mode == "overwrite" else Transaction.append
        self.commit(lambda tx: write(tx, table, rows))

    def commit(
        self,
        change: Callable[[Transaction], object],
        run_id: str | None = None,
        step: int = 0,
    ) -> bool:
        """Run ``change`` and publish all of its writes together.

        Returns False, without running it, if ``step`` of ``run_id`` was published before. The
        steps of a run, such as the batches of a stream, must come in ascending order.
        """
        previous = self.snapshot()
        if run_id is not None and self.last_step(previous, run_id) >= step:
            return False
        runs = previous.runs if run_id is None else {**previous.runs, run_id: step}
        with scratch_scope(self.spark), closing(Transaction(self, previous)) as tx:
            change(tx)
            self.publish(previous, Snapshot(previous.version + 1, tx.finish(), runs))
        _log.info("Published version %d of the store", previous.version + 1)
        return True


class View:
    """The tables of one snapshot.

    In a folder store they stay as they were, whatever is published later. A database is read as
    it is when the scan runs.
    """

    def __init__(self, store: TableStore, snapshot: Snapshot):
        self.spark = store.spark
        self.snapshot = snapshot
        self._store = store
        self._parts = dict(snapshot.parts)

    def read(self, table: Table, missing_ok: bool = False) -> DataFrame:
        """Scan a table with its declared schema. With ``missing_ok``, an absent one is empty."""
        if table.name in self._parts:
            return self._store.scan(table, self._ready_parts(table.name))
        if missing_ok:
            return table.empty(self.spark)
        raise MissingTableError(f"the store has no table {table.name}")

    def last_part(self, table: Table) -> str:
        """The name of the table's latest write."""
        if table.name not in self._parts:
            raise MissingTableError(f"the store has no table {table.name}")
        return self._ready_parts(table.name)[-1]

    def read_last_part(self, table: Table) -> DataFrame:
        return self._store.scan(table, [self.last_part(table)])

    def _ready_parts(self, name: str) -> list[str]:
        return list(self._parts[name])


class Transaction(View):
    """A view that can be written to, and that sees its own unpublished writes.

    Writes run in the background, so independent ones share the cluster. Reading a table waits for
    the writes to it, and an error in any write fails the whole change.
    """

    def __init__(self, store: TableStore, snapshot: Snapshot):
        super().__init__(store, snapshot)
        self._writers = ThreadPoolExecutor(MAX_CONCURRENT_WRITES)
        self._writes: list[Future[str]] = []

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        self._parts[table.name] = [self._start_write(table, rows)]

    def append(self, table: Table, rows: DataFrame) -> None:
        self._parts[table.name] = [
            *self._parts.get(table.name, ()),
            self._start_write(table, rows),
        ]

    def create_missing(self, *tables: Table) -> None:
        for table in tables:
            if table.name not in self._parts:
                self.overwrite(table, table.empty(self.spark))

    def finish(self) -> dict[str, list[str]]:
        """Wait for all writes and return the parts of every table."""
        return {name: self._ready_parts(name) for name in self._parts}

    def close(self) -> None:
        self._writers.shutdown()
        for write in self._writes:
            if write.exception() is None:
                self._store.release(write.result())

    def _start_write(self, table: Table, rows: DataFrame) -> Future[str]:
        # The thread takes over the caller's job group, scheduler pool and scratch scope.
        stage = inheritable_thread_target(self.spark)(self._store.stage)
        write = self._writers.submit(
            copy_context().run, stage, table, table.conform(rows)
        )
        self._writes.append(write)
        return write

    def _ready_parts(self, name: str) -> list[str]:
        return [
            part.result() if isinstance(part, Future) else part
            for part in self._parts[name]
        ]


def atomic(job: Callable[..., None]) -> Callable[..., bool]:
    """Turn ``job(tx, ...)`` into ``job(store, ..., run_id=None)``, which publishes its writes.

    Given an open transaction instead of a store, the job joins it. That is how several jobs are
    chained into one change. The result is False if this job had already published that run;
    different jobs may use the same ids.
    """

    @functools.wraps(job)
    def run(
        store: TableStore | Transaction, *args, run_id: str | None = None, **kwargs
    ) -> bool:
        if isinstance(store, Transaction):
            job(store, *args, **kwargs)
            return True
        own_id = None if run_id is None else f"{job.__name__}/{run_id}"
        return store.commit(lambda tx: job(tx, *args, **kwargs), own_id)

    return run
