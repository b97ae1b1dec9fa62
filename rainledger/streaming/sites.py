"""Streaming jobs that keep a site store up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.jobs.orders import settle_order_files
from rainledger.jobs.stock import maintain_stock
from rainledger.operators.inventory import DELETE, RESTOCK, get_latest_requests
from rainledger.operators.orders import PRODUCT_KEY
from rainledger.scratch import materialize, scratch_scope
from rainledger.sources.messages import FolderSource
from rainledger.sources.order_files import (
    is_parquet_path,
    list_order_files,
    read_order_file_contents,
)
from rainledger.sources.store import TableStore, Transaction
from rainledger.streaming.batches import LONG_RUNNING_TRIGGER_INTERVAL, commit_batches
from rainledger.tables import (
    INVENTORY,
    ORDER_FILES,
    ORDER_OUTCOMES,
    SEEN_REQUESTS,
    STOCK_REQUESTS,
)


def settle_arriving_orders(
    source: FolderSource, store: TableStore, checkpoint: str
) -> None:
    """Settle each batch of order files against the stock, ledger and ids from earlier batches.

    Orders are processed by file name within a batch, and in arrival order across batches. Spark's
    file stream would miss some CSV files, so a CSV directory is polled and anti-joined with the
    stored outcomes instead: a file is new if it has no outcome, and ``checkpoint`` is unused.
    """
    if is_parquet_path(source.path):
        files = source.stream(store.spark, ORDER_FILES).select(*ORDER_FILES.columns)
        commit_batches(files, _settle_files, store, checkpoint, source.pace)
        return
    (poll_interval,) = store.spark.sql(
        f"SELECT INTERVAL '{source.interval or LONG_RUNNING_TRIGGER_INTERVAL}'"
    ).first()
    while not (source.until and source.until.is_set()):
        if _settle_new_files(source, store):
            continue
        if source.until is None:
            return
        source.until.wait(poll_interval.total_seconds())


def keep_stock_consistent(
    source: FolderSource, store: TableStore, checkpoint: str
) -> None:
    """Apply each batch of stock requests atomically to the inventory, the ledger and the log."""
    requests = source.stream(store.spark, STOCK_REQUESTS)
    commit_batches(requests, maintain_stock, store, checkpoint, source.pace)


def apply_stock_requests(
    source: FolderSource, store: TableStore, checkpoint: str
) -> None:
    """Merge a stream of restock and delete requests into the inventory.

    For each product, the highest request id wins regardless of arrival order. Request ids are
    persisted, so a late restock cannot recreate a deleted product, and a duplicate cannot undo
    the orders settled since. Use this for a store without a ledger and a log; otherwise see
    :func:`keep_stock_consistent`.
    """
    requests = source.stream(store.spark, STOCK_REQUESTS)
    commit_batches(requests, _merge_requests, store, checkpoint, source.pace)


def get_latest_seen_requests(seen_df: DataFrame) -> DataFrame:
    """Return the highest stored request id for each product, including deleted products."""
    return seen_df.groupBy(*PRODUCT_KEY).agg(F.max("request_id").alias("request_id"))


def _settle_files(store: TableStore | Transaction, files: DataFrame) -> None:
    settle_order_files(store, files, new_ids_only=True)


def _settle_new_files(source: FolderSource, store: TableStore) -> bool:
    """Settle one batch of the oldest unprocessed files, and return whether any were found."""
    with scratch_scope(store.spark):
        outcomes_df = store.read(ORDER_OUTCOMES, missing_ok=True)
        new_files_df = list_order_files(store.spark, source.path).join(
            outcomes_df, "file_name", "left_anti"
        )
        if source.max_files:
            new_files_df = new_files_df.sort("modified", "file_name").limit(
                source.max_files
            )
        batch_df = materialize(new_files_df)
        if batch_df.isEmpty():
            return False
        _settle_files(store, read_order_file_contents(batch_df, source.path))
        return True


def _merge_requests(tx: Transaction, requests: DataFrame) -> None:
    latest_df = materialize(get_latest_requests(requests, RESTOCK, DELETE))
    seen_df = tx.read(SEEN_REQUESTS, missing_ok=True).join(
        latest_df, list(PRODUCT_KEY), "left_semi"
    )
    applied_df = get_latest_seen_requests(seen_df).withColumnRenamed(
        "request_id", "decided_by"
    )
    newer_df = latest_df.join(applied_df, list(PRODUCT_KEY), "left").filter(
        "nvl(request_id > decided_by, true)"
    )
    restocks_df = newer_df.filter(F.col("request_kind") == RESTOCK)
    upserts_df = restocks_df.selectExpr(*PRODUCT_KEY, "target_stock AS inventory")
    unchanged_df = tx.read(INVENTORY).join(newer_df, list(PRODUCT_KEY), "left_anti")
    tx.overwrite(INVENTORY, unchanged_df.unionByName(upserts_df))
    tx.append(SEEN_REQUESTS, latest_df)
