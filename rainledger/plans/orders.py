"""Queries for the order line backlog and the order file directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.jobs.drills import fail_and_restart
from rainledger.jobs.orders import (
    import_order_files,
    settle_backlog,
    settle_order_files,
)
from rainledger.operators import audit, inventory, orders, settlement
from rainledger.operators.frames import union_by_name
from rainledger.operators.orders import LEDGER_KEY, PRODUCT_KEY
from rainledger.sources.exports import Exports
from rainledger.sources.order_files import (
    extract_headers,
    parse_order_files,
    read_order_files,
)
from rainledger.tables import (
    CATEGORY_SITES,
    INVENTORY,
    LEDGER,
    LOG,
    ORDER_FILES,
    ORDER_LINES,
    ORDER_OUTCOMES,
    SITE_TABLES,
    STOCK_REQUESTS,
)

_LINE_COLUMNS = (
    "file_name",
    "line_no",
    "transaction_id",
    "category_id",
    "product_id",
    "amount",
)


def order_files_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the order files as typed order lines, mapping columns by header name."""
    exports = Exports(spark, data_dir)
    store = exports.new_store()
    import_order_files(store, read_order_files(spark, exports.path(ORDER_FILES)))
    return orders.with_transaction_id(store.read(ORDER_LINES)).select(*_LINE_COLUMNS)


def unreadable_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreadable order files with their header line and missing column names."""
    files_df = read_order_files(spark, Exports(spark, data_dir).path(ORDER_FILES))
    return (
        extract_headers(parse_order_files(files_df))
        .filter("NOT readable")
        .drop("readable")
    )


def order_site_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backlog line with the site that owns its category, or null if unmapped."""
    routed_df = orders.with_transaction_id(_route_backlog(Exports(spark, data_dir)))
    return routed_df.select(*_LINE_COLUMNS, "site")


def order_stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order's demand per product against opening stock, ignoring other orders."""
    exports = Exports(spark, data_dir)
    demand_df = orders.aggregate_order_demand(_route_backlog(exports))
    return orders.check_stock(demand_df, exports.read(INVENTORY)).select(
        "file_name",
        *PRODUCT_KEY,
        "line_count",
        "amount",
        "product_known",
        "stock",
        "fits",
    )


def order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backlog order's size and any validation error, regardless of stock levels."""
    exports = Exports(spark, data_dir)
    routed_df = _route_backlog(exports)
    validated_df = orders.validate_orders(
        routed_df, exports.read(INVENTORY), exports.read(LEDGER)
    )
    return validated_df.drop("units")


def approx_most_ordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's ten most ordered products, where contention for stock is highest."""
    return orders.get_most_ordered_products(_route_backlog(Exports(spark, data_dir)))


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle each backlog order all-or-nothing, in file name order, and return the outcomes."""
    return settlement.order_outcomes(*_settle_backlog(Exports(spark, data_dir))).drop(
        "units"
    )


def closing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stock and last accepted order after settling the backlog."""
    exports = Exports(spark, data_dir)
    _, settled = _settle_backlog(exports)
    last_order = F.max("file_name").alias("last_order")
    stock_df = inventory.apply_orders(
        exports.read(INVENTORY), settled.accepted_lines(), last_order
    )
    return stock_df.select(
        *PRODUCT_KEY, "opening_stock", "units_taken", "closing_stock", "last_order"
    )


def order_ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted backlog lines to the ledger and return it, flagging them with ``is_new``."""
    exports = Exports(spark, data_dir)
    store = exports.new_store()
    store.write(LEDGER, exports.read(LEDGER).distinct(), "overwrite")
    snapshot = store.snapshot()
    existing_df = store.read(LEDGER)
    _, settled = _settle_backlog(exports)
    store.write(LEDGER, settlement.build_ledger_rows(settled), "append")
    return union_by_name(
        df.selectExpr(*LEDGER_KEY, "int(amount) AS amount", f"{is_new} AS is_new")
        for df, is_new in (
            (existing_df, False),
            (store.written_since(LEDGER, snapshot), True),
        )
    )


def settlement_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three audit log entries per accepted backlog line, with stock before and after."""
    _, settled = _settle_backlog(Exports(spark, data_dir))
    changes_df = audit.with_stock_changes(settled.accepted_lines(), "file_name")
    return audit.build_audit_log(changes_df, audit.ORDER_STEPS).select(
        *LEDGER_KEY,
        "step_no",
        "relation_name",
        "log_action",
        "amount",
        "stock_before",
        "stock_after",
        "logged_at",
        "log_record",
    )


def order_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog lines that caused a rejection, with the stock shortfall at that point."""
    _, settled = _settle_backlog(Exports(spark, data_dir))
    return settlement.compute_shortfalls(settled).select(
        "file_name", "line_no", *PRODUCT_KEY, "amount", "stock_left", "shortfall"
    )


def site_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's fill rate for valid demand and its orders lost to shortages elsewhere."""
    exports = Exports(spark, data_dir)
    _, settled = _settle_backlog(exports)
    return settlement.compute_fill_rates(settled, exports.read(CATEGORY_SITES))


def backlog_restock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the restock targets needed to fill all backlog orders rejected for lack of stock."""
    _, settled = _settle_backlog(Exports(spark, data_dir))
    return settlement.compute_restock_needs(settled)


def restock_and_retry_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the backlog, restock, and return retry outcomes for orders that lacked stock."""
    exports = Exports(spark, data_dir)
    validated_df, initial_settlement = _settle_backlog(exports)
    remaining_df = inventory.apply_orders(
        exports.read(INVENTORY), initial_settlement.accepted_lines()
    )
    targets_df = inventory.get_latest_requests(
        exports.read(STOCK_REQUESTS), inventory.RESTOCK
    )
    restocked_df = inventory.restock(
        inventory.get_closing_inventory(remaining_df), targets_df
    )
    retried_df = settlement.retry_orders(
        validated_df, initial_settlement, inventory.get_closing_inventory(restocked_df)
    )
    return retried_df.drop("reason")


def order_folder_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order job: settle the order files, update the site tables and return the outcomes."""
    exports = Exports(spark, data_dir)
    store = exports.new_store(*SITE_TABLES)
    settle_order_files(store, read_order_files(spark, exports.path(ORDER_FILES)))
    return store.read(ORDER_OUTCOMES).drop("store_version")


def order_settlement_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure before backlog settlement writes its log, then restart the job.

    Return each product's stored stock and the number of ledger and log rows added.
    """
    exports = Exports(spark, data_dir)
    store = exports.new_store(*SITE_TABLES)
    snapshot = store.snapshot()
    backlog_df = exports.read(ORDER_LINES)
    fail_and_restart(
        lambda site_store: settle_backlog(site_store, backlog_df, run_id="backlog"),
        store,
        LOG,
    )
    added_df = union_by_name(
        store.written_since(table, snapshot).selectExpr(
            *PRODUCT_KEY, f"1 AS {flag_column}"
        )
        for table, flag_column in ((LEDGER, "in_ledger"), (LOG, "in_log"))
    )
    counts_df = added_df.groupBy(*PRODUCT_KEY).agg(
        F.count("in_ledger").alias("ledger_rows_added"),
        F.count("in_log").alias("log_rows_added"),
    )
    stock_df = store.read(INVENTORY).withColumnRenamed("inventory", "closing_stock")
    report_df = stock_df.join(counts_df, list(PRODUCT_KEY), "left")
    return report_df.fillna(0, ["ledger_rows_added", "log_rows_added"])


def _route_backlog(exports: Exports) -> DataFrame:
    return orders.route_orders(exports.read(ORDER_LINES), exports.read(CATEGORY_SITES))


def _settle_backlog(exports: Exports) -> tuple[DataFrame, settlement.Settlement]:
    routed_df = _route_backlog(exports)
    return settlement.validate_and_settle(
        routed_df, exports.read(INVENTORY), exports.read(LEDGER)
    )
