"""Helpers for appending to the log table without a full scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.operators.audit import get_last_row_ids
from rainledger.scratch import materialize
from rainledger.sources.store import Transaction
from rainledger.tables import LOG, LOG_ENDS


def get_log_end_ids(tx: Transaction) -> DataFrame:
    """Return each site's high-water mark: its maximum ``row_id`` in the log.

    The stored marks record the log part they were computed for. If another writer has changed the
    log since, as other database clients may at any time, they are stale and the log is scanned.
    """
    stored_df = tx.read(LOG_ENDS, missing_ok=True).filter(
        F.col("log_part") == tx.last_part(LOG)
    )
    return (
        materialize(get_last_row_ids(tx.read(LOG)))
        if stored_df.isEmpty()
        else stored_df.drop("log_part")
    )


def append_log(
    tx: Transaction,
    end_ids: DataFrame,
    entries: DataFrame,
    tail_filter: Column | None = None,
) -> None:
    """Append ``entries`` whose row IDs continue from ``end_ids``, and update the high-water marks.

    ``tail_filter`` limits which entries are read back. It must match each site's last entry.
    """
    tx.append(LOG, entries)
    appended_df = tx.read_last_part(LOG)
    if tail_filter is not None:
        appended_df = appended_df.filter(tail_filter)
    new_end_ids = get_last_row_ids(end_ids.union(appended_df.select(*end_ids.columns)))
    tx.overwrite(LOG_ENDS, new_end_ids.withColumn("log_part", F.lit(tx.last_part(LOG))))
