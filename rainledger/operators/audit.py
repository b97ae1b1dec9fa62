"""Build audit log entries and reconcile the other tables against the log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.columns import expand_once
from rainledger.functions.dates import milliseconds_between
from rainledger.functions.text import isin_ignore_case
from rainledger.operators.orders import LEDGER_KEY, PRODUCT_KEY
from rainledger.operators.skew import (
    broadcast_if_small,
    with_running_totals,
    skew_join,
    slice_by_range,
    with_previous_value,
)

# Allowed values for a log entry's relation and action.
INVENTORY_RELATION = "ProductsInventory"
LEDGER_RELATION = "ProductsOrdered"
LOCK_RELATION = "Locks"
RELATIONS = (INVENTORY_RELATION, LEDGER_RELATION, LOCK_RELATION)
ACTIONS = ("read", "insert", "update", "delete")

# An order has a 20-second time limit, of which 1/15 is reserved for cleanup.
ORDER_TIMEOUT_MS = 20_000 * 14 // 15

_ROW_ID_EXPR = "nvl(last_id, 0) + entries_before + step_no AS row_id"
_LOGGED_LEVEL_PATTERN = r"inventory=(-?[0-9]{1,18})(?![0-9])"


class AuditStep(NamedTuple):
    """Template for one log entry. ``action`` and ``record`` are SQL expressions over a change's columns."""

    relation: str
    action: str
    record: str


_OLD_LEVEL_EXPR = (
    "concat('product ', product_id, ' had ', nvl(string(stock_before), 'no stock'))"
)
_NEW_LEVEL_EXPR = "concat('product ', product_id, ' has inventory=', nvl(string(stock_after), 'null'))"
_READ_STEP = AuditStep(INVENTORY_RELATION, "'read'", _OLD_LEVEL_EXPR)
ORDER_STEPS = (
    _READ_STEP,
    AuditStep(INVENTORY_RELATION, "'update'", _NEW_LEVEL_EXPR),
    AuditStep(
        LEDGER_RELATION,
        "'insert'",
        "concat('took ', amount, ' of product ', product_id)",
    ),
)
RESTOCK_STEPS = (
    _READ_STEP,
    AuditStep(INVENTORY_RELATION, "change_kind", _NEW_LEVEL_EXPR),
)
UNDO_STEPS = (
    AuditStep(INVENTORY_RELATION, "'update'", _NEW_LEVEL_EXPR),
    AuditStep(
        LEDGER_RELATION,
        "'delete'",
        "concat('gave back ', -amount, ' of product ', product_id)",
    ),
)


def with_stock_changes(lines: DataFrame, sequence_col: str) -> DataFrame:
    """Add the stock before and after each applied order line, as required by ``ORDER_STEPS``.

    ``lines`` must include the product's opening ``stock`` and be sliced by product and ``sequence_col``.
    """
    return with_running_totals(
        lines, PRODUCT_KEY, [sequence_col], ["amount"]
    ).selectExpr(
        *lines.columns,
        "stock - amount_before AS stock_before",
        "stock - amount_before - amount AS stock_after",
    )


def sequence_lines(
    lines: DataFrame, sequence_col: str, steps: Sequence[AuditStep] = ORDER_STEPS
) -> DataFrame:
    """Add the :func:`with_stock_changes` columns and the per-site ``entries_before`` offset, if missing.

    Neither depends on the log, so a job that writes to several stores can compute them once and reuse them.
    """
    if "entries_before" in lines.columns:
        return lines
    return with_stock_changes(
        _with_entry_offsets(lines, ["product_id", sequence_col], steps), sequence_col
    )


def select_restock_changes(restocked: DataFrame) -> DataFrame:
    """Select the products affected by a restock, with columns renamed for ``RESTOCK_STEPS``."""
    renames = {"opening_stock": "stock_before", "closing_stock": "stock_after"}
    return restocked.filter("change_kind != 'none'").withColumnsRenamed(renames)


def build_audit_log(
    changes: DataFrame, steps: Sequence[AuditStep], run_time: datetime | None = None
) -> DataFrame:
    """Build one log entry per change and step, with the change's columns and a 1-based ``step_no``."""
    entry_structs = ", ".join(
        f"struct({step_no} AS step_no, '{step.relation}' AS relation_name, "
        f"{step.action} AS log_action, {step.record} AS log_record)"
        for step_no, step in enumerate(steps, 1)
    )
    logged_at = (
        f"TIMESTAMP_NTZ '{(run_time or datetime.now()).isoformat()}' AS logged_at"
    )
    return changes.selectExpr("*", f"inline(array({entry_structs}))", logged_at)


def get_last_row_ids(log: DataFrame) -> DataFrame:
    """Return the maximum ``row_id`` per site. The result can replace the log when assigning row ids."""
    return log.groupBy("site").agg(F.max("row_id").alias("row_id"))


def build_order_log_rows(
    log: DataFrame,
    lines: DataFrame,
    sequence_col: str,
    steps: Sequence[AuditStep] = ORDER_STEPS,
) -> DataFrame:
    """Build the rows to append to ``log`` for applied order lines.

    ``lines`` must be valid input for :func:`with_stock_changes`, or the output of
    :func:`sequence_lines` with the same ``steps``.
    """
    with_offsets = _prepare_row_ids(log, sequence_lines(lines, sequence_col, steps))
    return build_audit_log(with_offsets, steps).selectExpr("*", _ROW_ID_EXPR)


def build_restock_log_rows(log: DataFrame, restocked: DataFrame) -> DataFrame:
    """Build the rows to append to ``log`` for the result of a restock."""
    changes = slice_by_range(select_restock_changes(restocked), *PRODUCT_KEY)
    with_offsets = _prepare_row_ids(
        log, _with_entry_offsets(changes, ["product_id"], RESTOCK_STEPS)
    )
    return build_audit_log(with_offsets, RESTOCK_STEPS).selectExpr("*", _ROW_ID_EXPR)


def ledger_log_mismatches(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Return the order lines that do not have both a ledger row and exactly one logged insert."""
    inserts = (
        log.filter(is_ledger_insert())
        .dropna(subset=LEDGER_KEY)
        .select(*LEDGER_KEY, "row_id")
    )
    combined = ledger.select(*LEDGER_KEY, "amount").unionByName(
        inserts, allowMissingColumns=True
    )
    problem_expr = """
        CASE WHEN NOT in_ledger THEN 'not_in_ledger'
             WHEN log_entries = 0 THEN 'not_logged'
             WHEN log_entries > 1 THEN 'logged_again'
        END AS problem
    """
    return (
        combined.groupBy(*LEDGER_KEY)
        .agg(
            F.expr("any(row_id IS NULL)").alias("in_ledger"),
            F.count_distinct("row_id").alias("log_entries"),
            F.max("amount").alias("amount"),
        )
        .selectExpr(*LEDGER_KEY, problem_expr, "log_entries", "amount")
        .dropna(subset="problem")
    )


def stock_drift(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Compare each product's stock with the level in its latest logged write.

    Writes are ordered by row id because client clocks are unreliable.
    """
    latest_levels = (
        _stock_entries(log)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.max("row_id").alias("row_id"),
            F.max_by("level", "row_id").alias("logged_stock"),
        )
    )
    verdict_expr = """
        CASE WHEN row_id IS NULL THEN 'unlogged'
             WHEN logged_stock = inventory THEN 'match'
             ELSE 'drift'
        END
    """
    return inventory.join(latest_levels, list(PRODUCT_KEY), "left").withColumn(
        "verdict", F.expr(verdict_expr)
    )


def stock_movements(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pair each logged stock level with the product's previous level and reconcile against the ledger.

    ``verdict`` is ``first`` if there is no previous level, ``no_amount`` if the ledger has no amount
    for the entry's transaction, and otherwise ``match`` or ``mismatch``. A mismatch indicates a lost
    update or a missing log entry.
    """
    entries = _stock_entries(log.dropna(subset="product_id")).distinct()
    movements = with_previous_value(
        slice_by_range(entries, *PRODUCT_KEY, "row_id"), PRODUCT_KEY, "row_id", "level"
    )
    verdict_expr = """
        CASE WHEN level_before IS NULL THEN 'first'
             WHEN amount IS NULL THEN 'no_amount'
             WHEN level = level_before - amount THEN 'match'
             ELSE 'mismatch'
        END AS verdict
    """
    return skew_join(movements, ledger.distinct(), LEDGER_KEY, "left").selectExpr(
        "site",
        "row_id",
        "product_id",
        "transaction_id",
        "level_before AS stock_before",
        "level AS stock_after",
        "amount AS ledger_amount",
        verdict_expr,
    )


def transaction_summary(
    log: DataFrame, timeout_ms: int = ORDER_TIMEOUT_MS
) -> DataFrame:
    """Summarize each transaction's log entries across sites and flag whether it exceeded the timeout.

    Duplicate entries count once. Deduplicating first would spread a transaction's entries over all
    tasks, making partial aggregation ineffective for the next shuffle. Instead, entries are aggregated
    map-side, and the duplicates found by a second scan are subtracted.
    """
    entries = log.dropna(subset="transaction_id").select(
        "transaction_id",
        "site",
        "row_id",
        "logged_at",
        is_ledger_insert().alias("is_insert"),
    )
    duplicates = entries.groupBy(*entries.columns).count().filter("count > 1")
    corrections = duplicates.selectExpr(*entries.columns, "1 - count AS weight")
    return (
        entries.withColumn("weight", F.lit(1))
        .unionByName(corrections)
        .groupBy("transaction_id")
        .agg(
            F.sum("weight").alias("entries"),
            F.count_distinct("site").alias("site_count"),
            F.expr("sum(IF(is_insert, weight, 0))").alias("ledger_inserts"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
        )
        .withColumn("duration_ms", milliseconds_between("started_at", "ended_at"))
        .withColumn("over_limit", F.col("duration_ms") > timeout_ms)
    )


def held_locks(log: DataFrame) -> DataFrame:
    """Return the locks acquired by a site's own clients that have no logged release.

    ``row_id`` is the entry that last acquired the lock. A lock is ``superseded`` if another transaction
    has since locked the product, meaning it was released but the release was not logged. Any other lock
    blocks its product for every client that uses locking; these jobs do not acquire locks.
    """
    acquire_row_id = F.when(isin_ignore_case("log_action", "insert"), F.col("row_id"))
    entries = log.filter(_matches_entry(LOCK_RELATION, "insert", "delete")).dropna(
        subset=LEDGER_KEY
    )
    locks = entries.groupBy(*LEDGER_KEY).agg(
        F.max(acquire_row_id).alias("row_id"), F.max("row_id").alias("last_entry")
    )
    last_acquired = entries.groupBy(*PRODUCT_KEY).agg(
        F.max(acquire_row_id).alias("last_taken")
    )
    unreleased = locks.filter("row_id = last_entry").join(
        last_acquired, list(PRODUCT_KEY)
    )
    return unreleased.selectExpr(
        *LEDGER_KEY, "row_id", "row_id < last_taken AS superseded"
    )


def is_ledger_insert() -> Column:
    """Return a predicate matching log entries that record a ledger insert."""
    return _matches_entry(LEDGER_RELATION, "insert")


def _stock_entries(log: DataFrame) -> DataFrame:
    """Return the logged inventory writes that contain a parseable stock ``level``."""
    level = F.nullif(
        F.regexp_extract("log_record", _LOGGED_LEVEL_PATTERN, 1), F.lit("")
    ).cast("bigint")
    return (
        log.filter(_matches_entry(INVENTORY_RELATION, "insert", "update"))
        .select(*LEDGER_KEY, "row_id", expand_once(F.struct(level.alias("level"))))
        .filter("level IS NOT NULL")
    )


def _with_entry_offsets(
    changes: DataFrame, order_by: Sequence[str], steps: Sequence[AuditStep]
) -> DataFrame:
    """Add ``entries_before``, the entry count of the site's preceding changes when sorted by ``order_by``.

    This gives a product's last entry its highest row id without numbering a whole site in one task.
    """
    with_counts = changes.withColumn("entries", F.lit(len(steps)))
    return with_running_totals(with_counts, ["site"], order_by, ["entries"]).drop(
        "entries", "entries_total"
    )


def _prepare_row_ids(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each site's ``last_id`` so that new row ids continue its log without gaps."""
    last_ids = get_last_row_ids(log).withColumnRenamed("row_id", "last_id")
    return skew_join(changes, broadcast_if_small(last_ids), ["site"], "left")


def _matches_entry(relation: str, *actions: str) -> Column:
    return isin_ignore_case("relation_name", relation) & isin_ignore_case(
        "log_action", *actions
    )
