"""Recovery drills: inject a failure between two writes, then restart the job from persisted state.

They verify, on a deployment's actual storage, that a crash causes no data loss or duplication.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame

from rainledger.sources.folder_store import FolderStore
from rainledger.tables import Table


class InjectedFailure(RuntimeError):
    """Raised to simulate a crash during a recovery drill."""


class FaultInjectingStore(FolderStore):
    """A store at ``store.root`` where writes to ``table`` fail after ``writes_allowed`` writes."""

    def __init__(self, store: FolderStore, table: Table, writes_allowed: int = 0):
        super().__init__(store.spark, store.root)
        self._table = table
        self._writes_left = writes_allowed

    def stage(self, table: Table, df: DataFrame) -> str:
        if table.name == self._table.name:
            if not self._writes_left:
                raise InjectedFailure(f"stopped before writing {table.name}")
            self._writes_left -= 1
        return super().stage(table, df)


def fail_and_restart(
    job: Callable[[FolderStore], object],
    store: FolderStore,
    table: Table,
    writes_allowed: int = 0,
) -> bool:
    """Run ``job`` with a failure injected before a write to ``table``, then rerun it to completion.

    The two runs share only the store directory. Returns whether the failure was triggered, and
    warns if it was not, because recovery was then never exercised.
    """
    failure_injected = False
    try:
        job(FaultInjectingStore(store, table, writes_allowed))
    except InjectedFailure:
        failure_injected = True
    else:
        warnings.warn(
            f"the job ended before the drill could stop it at {table.name}",
            stacklevel=2,
        )
    job(FolderStore(store.spark, store.root))
    return failure_injected
