"""Jobs that apply orders to a site store.

A site store holds the category catalog, the inventory, the ledger and the log. Each job commits
its changes to them atomically, so readers never see an order applied at only some of its sites.
Pass a ``run_id`` to make a job idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.jobs.site_log import append_log, get_log_end_ids
from rainledger.operators import audit, recovery
from rainledger.operators.inventory import apply_orders, get_closing_inventory
from rainledger.operators.orders import (
    PRODUCT_KEY,
    filter_by_transaction_ids,
    route_orders,
    with_transaction_id,
)
from rainledger.operators.settlement import order_outcomes, validate_and_settle
from rainledger.operators.skew import slice_by_range, skew_join_with_duplicates
from rainledger.scratch import materialize
from rainledger.sources.order_files import (
    extract_headers,
    order_lines,
    parse_order_files,
)
from rainledger.sources.store import (
    ConcurrentWriteError,
    Snapshot,
    TableStore,
    Transaction,
    atomic,
)
from rainledger.tables import (
    CATEGORY_SITES,
    DECIDED_LINES,
    DECIDED_ORDERS,
    INVENTORY,
    LEDGER,
    ORDER_LINES,
    ORDER_OUTCOMES,
    UNREADABLE_FILES,
    UNRECOVERABLE_LINES,
)

ABORTED = "aborted"


@atomic
def import_order_files(tx: Transaction, files: DataFrame) -> None:
    """Append the parsed order lines to the backlog and record any unreadable files."""
    parsed_df = materialize(parse_order_files(files))
    tx.append(ORDER_LINES, order_lines(parsed_df))
    tx.append(UNREADABLE_FILES, extract_headers(parsed_df).filter("NOT readable"))


def settle_backlog(
    store: TableStore, lines: DataFrame, run_id: str | None = None
) -> bool:
    """Settle a backlog of order lines and record each order's outcome.

    Computing decisions is the expensive step for a large backlog, so they are persisted before
    being applied. A retry with the same ``run_id`` reuses them, unless the store has changed in
    the meantime. Returns False if the run had already completed.
    """
    run_id = f"settle_backlog/{run_id or uuid.uuid4().hex}"
    decisions_run_id = f"{run_id}/decisions"

    def decisions_are_current(snapshot: Snapshot) -> bool:
        return snapshot.runs.get(decisions_run_id) == snapshot.version

    def write_decisions(tx: Transaction) -> None:
        decide_backlog(
            tx, lines, tx.read(CATEGORY_SITES), tx.read(INVENTORY), tx.read(LEDGER)
        )

    def apply_decisions(tx: Transaction) -> None:
        if not decisions_are_current(tx.snapshot):
            raise ConcurrentWriteError(
                "the store changed after the orders were decided"
            )
        record_outcomes(tx, tx.read(DECIDED_ORDERS))
        deduct_stock(tx, tx.read(DECIDED_LINES), "file_name")

    snapshot = store.snapshot()
    if store.last_step(snapshot, run_id) < 0 and not decisions_are_current(snapshot):
        store.commit(write_decisions, decisions_run_id, step=snapshot.version + 1)
    return store.commit(apply_decisions, run_id)


def decide_backlog(
    tx: Transaction,
    lines: DataFrame,
    catalog: DataFrame,
    inventory: DataFrame,
    ledger: DataFrame,
) -> None:
    """Persist each order's outcome and the accepted lines without applying them."""
    orders_df, settlement = validate_and_settle(
        route_orders(lines, catalog), inventory, ledger
    )
    tx.overwrite(DECIDED_ORDERS, order_outcomes(orders_df, settlement))
    tx.overwrite(DECIDED_LINES, settlement.accepted_lines())


@atomic
def settle_order_files(
    tx: Transaction, files: DataFrame, new_ids_only: bool = False
) -> None:
    """Settle the files from ``read_order_files`` and record each file's outcome.

    An order that failed in an earlier run may be resubmitted, unless ``new_ids_only`` is set.
    """
    parsed_df = materialize(parse_order_files(files))
    routed_df = route_orders(order_lines(parsed_df), tx.read(CATEGORY_SITES))
    headers_df = with_transaction_id(extract_headers(parsed_df))
    ledger = filter_by_transaction_ids(tx.read(LEDGER), headers_df)
    used_ids = None
    if new_ids_only:
        previous_ids = tx.read(ORDER_OUTCOMES, missing_ok=True).select("transaction_id")
        used_ids = filter_by_transaction_ids(previous_ids, headers_df)
    orders_df, settlement = validate_and_settle(
        routed_df, tx.read(INVENTORY), ledger, headers_df, used_ids
    )
    record_outcomes(tx, order_outcomes(orders_df, settlement))
    deduct_stock(tx, materialize(settlement.accepted_lines()), "file_name")


@atomic
def recover_orders(tx: Transaction, interrupted: DataFrame) -> None:
    """Replay interrupted order lines missing from the ledger and record the unrecoverable ones.

    Orders that were rolled back are excluded.
    """
    pending_df = materialize(_get_pending_lines(tx, interrupted))
    tx.overwrite(UNRECOVERABLE_LINES, recovery.unrecoverable_lines(pending_df))
    deduct_stock(tx, recovery.replay_orders(pending_df), "transaction_id")


@atomic
def roll_back_orders(tx: Transaction, interrupted: DataFrame) -> None:
    """Abort unrecoverable interrupted orders and roll them back at every site.

    Their ledger rows are deleted, and their units are returned to stock if the product still
    exists. They are marked as failed with the reason ``aborted``. Other interrupted orders are left
    for :func:`recover_orders`.
    """
    unrecoverable_df = recovery.unrecoverable_lines(_get_pending_lines(tx, interrupted))
    aborted_ids = materialize(unrecoverable_df.select("transaction_id").distinct())
    if aborted_ids.isEmpty():
        return
    inventory = tx.read(INVENTORY)
    ledger = tx.read(LEDGER)
    id_col = "transaction_id"
    rollback_df = slice_by_range(
        recovery.get_rollback_lines(ledger, aborted_ids, inventory),
        *PRODUCT_KEY,
        id_col,
    )
    tx.overwrite(INVENTORY, get_closing_inventory(apply_orders(inventory, rollback_df)))
    tx.overwrite(
        LEDGER, skew_join_with_duplicates(ledger, aborted_ids, [id_col], "left_anti")
    )
    failure = {"file_name": None, "outcome": "failed", "reason": ABORTED, "units": 0}
    record_outcomes(
        tx, aborted_ids.withColumns({name: F.lit(v) for name, v in failure.items()})
    )
    for is_known, steps in ((True, audit.UNDO_STEPS), (False, audit.UNDO_STEPS[1:])):
        end_ids = get_log_end_ids(tx)
        lines = rollback_df.filter(F.col("product_known") == is_known)
        append_log(
            tx, end_ids, audit.build_order_log_rows(end_ids, lines, id_col, steps)
        )


def record_outcomes(tx: Transaction, outcomes: DataFrame) -> None:
    tx.append(
        ORDER_OUTCOMES,
        outcomes.withColumn("store_version", F.lit(tx.snapshot.version + 1)),
    )


def deduct_stock(
    tx: Transaction, lines: DataFrame, sort_col: str, tail_filter: Column | None = None
) -> None:
    """Apply order lines to the inventory, ledger and log.

    ``lines`` must be sliced by product and ``sort_col``. See :func:`append_log` for ``tail_filter``.
    """
    tx.overwrite(
        INVENTORY, get_closing_inventory(apply_orders(tx.read(INVENTORY), lines))
    )
    tx.append(LEDGER, lines)
    end_ids = get_log_end_ids(tx)
    append_log(
        tx, end_ids, audit.build_order_log_rows(end_ids, lines, sort_col), tail_filter
    )


def _get_pending_lines(tx: Transaction, interrupted: DataFrame) -> DataFrame:
    aborted_df = tx.read(ORDER_OUTCOMES, missing_ok=True).filter(
        F.col("reason") == ABORTED
    )
    open_df = interrupted.join(aborted_df, "transaction_id", "left_anti")
    annotated_df = recovery.annotate_interrupted_lines(
        open_df, tx.read(CATEGORY_SITES), tx.read(LEDGER)
    )
    return recovery.get_pending_lines(annotated_df, tx.read(INVENTORY))
