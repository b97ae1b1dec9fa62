"""Queries for loading, restocking, recovering and auditing the site tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.jobs import stock
from rainledger.jobs.orders import recover_orders, roll_back_orders
from rainledger.operators import audit, inventory, recovery
from rainledger.operators.constraints import SITE_CONSTRAINTS, constraint_violations
from rainledger.operators.frames import union_by_name
from rainledger.operators.orders import PRODUCT_KEY, filter_by_transaction_ids
from rainledger.scratch import run_concurrently
from rainledger.sources.exports import Exports
from rainledger.sources.order_files import read_order_files
from rainledger.tables import (
    CATEGORY_SITES,
    INTERRUPTED_ORDERS,
    INVENTORY,
    LEDGER,
    LOAD_REPORT,
    LOG,
    ORDER_FILES,
    ORDER_OUTCOMES,
    RESTOCK_REPORT,
    SITE_TABLES,
    STOCK_REQUESTS,
    UNRECOVERABLE_LINES,
)

_ROW_IDS = (*PRODUCT_KEY, "transaction_id", "row_id")


def site_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load job, enforcing table constraints, and return the row count report."""
    exports = Exports(spark, data_dir)
    store = exports.new_store()
    stock.load_site_tables(store, {table: exports.read(table) for table in SITE_TABLES})
    return store.read(LOAD_REPORT)


def site_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported rows that violate each key, range, allowed-value or length constraint."""
    exports = Exports(spark, data_dir)
    checks = (
        partial(
            constraint_violations,
            exports.read(constraints.table),
            constraints,
            exports.read(INVENTORY),
            _ROW_IDS,
        )
        for constraints in SITE_CONSTRAINTS
    )
    return union_by_name(run_concurrently(spark, *checks)).select(
        "table_name", "rule_name", *_ROW_IDS, "copies"
    )


def inventory_restock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restock job on the stock requests and return each product's stock change."""
    exports = Exports(spark, data_dir)
    store = exports.new_store(INVENTORY, LOG)
    stock.restock_inventory(store, exports.read(STOCK_REQUESTS))
    return store.read(RESTOCK_REPORT).drop("transaction_id")


def inventory_default_restock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset every site's default assortment and return each product's stock change."""
    store = Exports(spark, data_dir).new_store(CATEGORY_SITES, INVENTORY, LOG)
    stock.reset_assortment(store, "standard-assortment")
    return store.read(RESTOCK_REPORT).drop("request_id", "transaction_id")


def refused_stock_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid stock requests with their rejection reason."""
    return inventory.get_rejected_requests(
        Exports(spark, data_dir).read(STOCK_REQUESTS)
    )


def restock_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit log entries for each restocked product: a read, then an insert or update."""
    exports = Exports(spark, data_dir)
    targets_df = inventory.get_latest_requests(
        exports.read(STOCK_REQUESTS), inventory.RESTOCK
    )
    changes_df = audit.select_restock_changes(
        inventory.restock(exports.read(INVENTORY), targets_df)
    )
    return audit.build_audit_log(changes_df, audit.RESTOCK_STEPS).select(
        *PRODUCT_KEY,
        "step_no",
        "transaction_id",
        "relation_name",
        "log_action",
        "stock_before",
        "stock_after",
        "logged_at",
        "log_record",
    )


def product_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete retired products and return the remaining inventory, ledger and log rows."""
    exports = Exports(spark, data_dir)
    store = exports.new_store(INVENTORY, LEDGER, LOG)
    stock.retire_products(store, exports.read(STOCK_REQUESTS))
    remaining_df = union_by_name(
        store.read(table).withColumn("table_name", F.lit(table.name))
        for table in (INVENTORY, LEDGER, LOG)
    )
    return remaining_df.selectExpr(
        "table_name", *_ROW_IDS, "int(nvl(inventory, amount)) AS quantity"
    )


def partly_applied_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each interrupted order's progress and its pending lines and units."""
    return recovery.summarize_recovery_progress(
        _load_interrupted_lines(Exports(spark, data_dir))
    )


def unrecoverable_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interrupted order lines that cannot be recovered and need manual follow-up."""
    exports = Exports(spark, data_dir)
    pending_df = recovery.get_pending_lines(
        _load_interrupted_lines(exports), exports.read(INVENTORY)
    )
    return UNRECOVERABLE_LINES.conform(recovery.unrecoverable_lines(pending_df))


def interrupted_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the interrupted orders and summarize the new ledger rows per product."""
    exports = Exports(spark, data_dir)
    store = exports.new_store(*SITE_TABLES)
    snapshot = store.snapshot()
    recover_orders(store, exports.read(INTERRUPTED_ORDERS))
    applied_df = inventory.apply_orders(
        exports.read(INVENTORY), store.written_since(LEDGER, snapshot)
    )
    return applied_df.selectExpr(
        *PRODUCT_KEY,
        "opening_stock",
        "lines_taken AS lines_applied",
        "units_taken AS units_applied",
        "closing_stock",
    )


def interrupted_order_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back unrecoverable interrupted orders and report the stock restored per product."""
    exports = Exports(spark, data_dir)
    store = exports.new_store(*SITE_TABLES)
    roll_back_orders(store, exports.read(INTERRUPTED_ORDERS))
    rolled_back_df = filter_by_transaction_ids(
        exports.read(LEDGER), store.read(ORDER_OUTCOMES, missing_ok=True)
    )
    combined_df = union_by_name(
        [
            exports.read(INVENTORY).selectExpr(*PRODUCT_KEY, "inventory AS opening"),
            store.read(INVENTORY).selectExpr(
                *PRODUCT_KEY, "inventory AS closing", "true AS stocked"
            ),
            rolled_back_df.distinct().selectExpr(
                *PRODUCT_KEY, "nvl(amount, 0) AS returned"
            ),
            store.read(LEDGER).distinct().selectExpr(*PRODUCT_KEY, "true AS remains"),
        ]
    )
    report_df = combined_df.groupBy(*PRODUCT_KEY).agg(
        F.expr("max(opening) AS opening_stock"),
        F.expr("count(returned) AS lines_undone"),
        F.expr("nvl(sum(returned), 0) AS units_returned"),
        F.expr("max(closing) AS closing_stock"),
        F.expr("count(remains) AS ledger_rows"),
        F.expr("any(stocked) AS stocked"),
    )
    return report_df.filter("stocked").drop("stocked")


def site_full_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover, delete, restock and settle in one job; return stock and ledger totals per product."""
    exports = Exports(spark, data_dir)
    store = exports.new_store(*SITE_TABLES)
    files_df = read_order_files(spark, exports.path(ORDER_FILES))
    interrupted_df = exports.read(INTERRUPTED_ORDERS)
    requests_df = exports.read(STOCK_REQUESTS)
    stock.run_site_cycle(store, interrupted_df, requests_df, files_df)
    ledger_totals_df = (
        store.read(LEDGER)
        .distinct()
        .groupBy(*PRODUCT_KEY)
        .agg(F.count("*").alias("ledger_rows"), F.sum("amount").alias("ledger_units"))
    )
    stock_df = store.read(INVENTORY).withColumnRenamed("inventory", "closing_stock")
    return stock_df.join(ledger_totals_df, list(PRODUCT_KEY), "left").fillna(
        0, ["ledger_rows", "ledger_units"]
    )


def ledger_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger rows with missing or duplicate log entries, and logged rows not in the ledger."""
    exports = Exports(spark, data_dir)
    mismatches_df = audit.ledger_log_mismatches(exports.read(LEDGER), exports.read(LOG))
    return mismatches_df.withColumn("amount", F.col("amount").cast("int"))


def inventory_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's current stock with its latest logged stock level."""
    exports = Exports(spark, data_dir)
    drift_df = audit.stock_drift(exports.read(INVENTORY), exports.read(LOG))
    return drift_df.withColumn("inventory", F.col("inventory").cast("int"))


def stock_movement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's logged stock history, reconciling each change against the ledger."""
    exports = Exports(spark, data_dir)
    movements_df = audit.stock_movements(exports.read(LOG), exports.read(LEDGER))
    return movements_df.withColumn("ledger_amount", F.col("ledger_amount").cast("int"))


def transaction_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each transaction across the site logs and flag those exceeding the time limit."""
    return audit.transaction_summary(Exports(spark, data_dir).read(LOG))


def unreleased_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product locks that the log shows as acquired but never released."""
    return audit.held_locks(Exports(spark, data_dir).read(LOG))


def _load_interrupted_lines(exports: Exports) -> DataFrame:
    interrupted_df = exports.read(INTERRUPTED_ORDERS)
    category_sites_df = exports.read(CATEGORY_SITES)
    return recovery.annotate_interrupted_lines(
        interrupted_df, category_sites_df, exports.read(LEDGER)
    )
