"""Jobs that set up and maintain the tables of a site store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.jobs.orders import recover_orders, settle_order_files
from rainledger.jobs.site_log import append_log, get_log_end_ids
from rainledger.operators import audit, inventory, maintenance
from rainledger.operators.constraints import SITE_CONSTRAINTS, check_constraints
from rainledger.operators.frames import union_by_name
from rainledger.operators.orders import MAX_ID_LENGTH, PRODUCT_KEY
from rainledger.scratch import materialize
from rainledger.sources.store import Transaction, atomic
from rainledger.tables import (
    APPLIED_REQUESTS,
    CATEGORY_SITES,
    INVENTORY,
    LEDGER,
    LOAD_REPORT,
    LOG,
    QUARANTINE,
    REJECTED_REQUESTS,
    RESTOCK_REPORT,
    Table,
)


@atomic
def load_site_tables(tx: Transaction, exports: Mapping[Table, DataFrame]) -> None:
    """Create the four site tables from their exports, enforcing the declared constraints.

    Identical rows are deduplicated. Rows that violate a constraint are quarantined, as are the
    ledger and log rows of a rejected product. The load report accounts for every row.
    """
    tx.overwrite(CATEGORY_SITES, exports[CATEGORY_SITES])
    rejected_dfs, metrics_dfs = [], []
    for constraints in SITE_CONSTRAINTS:
        table = constraints.table
        table_name = F.lit(constraints.table.name)
        checked_df = check_constraints(
            exports[table], constraints, tx.read(INVENTORY, missing_ok=True)
        )
        checked_df = materialize(
            checked_df.withColumn("rule_name", F.get("broken_rules", 0))
        )
        tx.overwrite(table, checked_df.filter("rule_name IS NULL"))
        rejected_dfs.append(
            checked_df.filter("rule_name IS NOT NULL").withColumn(
                "table_name", table_name
            )
        )
        metrics_dfs.append(
            _compute_load_metrics(checked_df, tx.read(table)).withColumn(
                "table_name", table_name
            )
        )
    tx.overwrite(QUARANTINE, union_by_name(rejected_dfs))
    tx.overwrite(LOAD_REPORT, union_by_name(metrics_dfs))


@atomic
def restock_inventory(tx: Transaction, requests: DataFrame) -> None:
    """Set each product's stock level from its latest restock request and record rejected requests."""
    tx.overwrite(REJECTED_REQUESTS, inventory.get_rejected_requests(requests))
    _set_stock_levels(tx, inventory.get_latest_requests(requests, inventory.RESTOCK))


@atomic
def reset_assortment(
    tx: Transaction,
    transaction_id: str,
    levels: Mapping[int, int] = inventory.DEFAULT_STOCK_LEVELS,
) -> None:
    """Reset the initial assortment of every site in the catalog to the given stock ``levels``."""
    if len(transaction_id) > MAX_ID_LENGTH:
        raise ValueError(f"a transaction id has at most {MAX_ID_LENGTH} characters")
    if not levels or min(levels.values()) < 0:
        raise ValueError(
            "the assortment needs at least one level, and none may be negative"
        )
    targets_df = inventory.build_default_stock_targets(tx.read(CATEGORY_SITES), levels)
    audit_cols = {"transaction_id": F.lit(transaction_id), "request_id": F.lit(None)}
    _set_stock_levels(tx, targets_df.withColumns(audit_cols))


@atomic
def retire_products(tx: Transaction, requests: DataFrame) -> None:
    """Apply product delete requests, cascading to the ledger and log."""
    retired_df = materialize(
        inventory.get_products_to_delete(tx.read(INVENTORY), requests)
    )
    if retired_df.isEmpty():
        return
    for table in (INVENTORY, LEDGER, LOG):
        tx.overwrite(table, inventory.delete_products(tx.read(table), retired_df))


@atomic
def maintain_stock(tx: Transaction, requests: DataFrame) -> None:
    """Apply restock and delete requests in request ID order, regardless of arrival order.

    Restocks are logged, and deletes cascade to the product's ledger and log rows. Applied requests
    are persisted so that a late or duplicate request cannot undo a newer change.
    """
    applied_df = tx.read(APPLIED_REQUESTS, missing_ok=True)
    inventory_df = tx.read(INVENTORY)
    changes_df = materialize(
        maintenance.plan_inventory_changes(requests, applied_df, inventory_df)
    )
    if changes_df.isEmpty():
        return
    # Row IDs record when each restock was applied, so those IDs must not be reused after a delete.
    end_ids = get_log_end_ids(tx).union(applied_df.select("site", "row_id"))
    deletes_df = changes_df.filter("wipes AND wipe_from IS NOT NULL")
    if not deletes_df.isEmpty():
        tx.overwrite(
            LEDGER,
            maintenance.apply_ledger_deletes(tx.read(LEDGER), tx.read(LOG), deletes_df),
        )
        tx.overwrite(LOG, maintenance.apply_log_deletes(tx.read(LOG), deletes_df))
    remaining_df = inventory_df.join(
        changes_df.filter("unlists"), list(PRODUCT_KEY), "left_anti"
    )
    report_df = materialize(
        inventory.restock(remaining_df, changes_df.filter("restocks"))
    )
    tx.overwrite(INVENTORY, inventory.get_closing_inventory(report_df))
    append_log(tx, end_ids, audit.build_restock_log_rows(end_ids, report_df))
    tx.append(
        APPLIED_REQUESTS,
        maintenance.build_applied_requests(changes_df, tx.read_last_part(LOG)),
    )


@atomic
def run_site_cycle(
    tx: Transaction, interrupted: DataFrame, requests: DataFrame, files: DataFrame
) -> None:
    """Recover, delete, restock and settle in one transaction, each step seeing earlier writes."""
    recover_orders(tx, interrupted)
    retire_products(tx, requests)
    restock_inventory(tx, requests)
    settle_order_files(tx, files)


def _set_stock_levels(tx: Transaction, targets_df: DataFrame) -> None:
    tx.overwrite(RESTOCK_REPORT, inventory.restock(tx.read(INVENTORY), targets_df))
    report_df = tx.read(RESTOCK_REPORT)
    tx.overwrite(INVENTORY, inventory.get_closing_inventory(report_df))
    end_ids = get_log_end_ids(tx)
    append_log(tx, end_ids, audit.build_restock_log_rows(end_ids, report_df))


def _compute_load_metrics(checked_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    combined_df = union_by_name(
        [
            checked_df.select("site", "copies", "rule_name"),
            loaded_df.selectExpr("site", "1 AS loaded"),
        ]
    )
    return combined_df.groupBy("site").agg(
        F.sum("copies").alias("rows_read"),
        F.expr("sum(copies - 1)").alias("copies_dropped"),
        F.count("rule_name").alias("rows_refused"),
        F.count("loaded").alias("rows_loaded"),
    )
