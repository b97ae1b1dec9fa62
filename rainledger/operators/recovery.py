"""Recovery of accepted orders that were interrupted while their sites were committing.

Each site updates its stock and ledger atomically, so the ledger shows which lines were committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators.orders import (
    LEDGER_KEY,
    PRODUCT_KEY,
    filter_by_transaction_ids,
    route_orders,
    with_ledger_flag,
    with_stock,
)
from rainledger.operators.skew import slice_by_range


def annotate_interrupted_lines(
    interrupted_lines: DataFrame, sites: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Deduplicate the lines of interrupted orders and add ``site`` and ``in_ledger``."""
    routed_lines = route_orders(interrupted_lines.distinct(), sites)
    return with_ledger_flag(
        routed_lines,
        filter_by_transaction_ids(ledger.select(*LEDGER_KEY), interrupted_lines),
    )


def summarize_recovery_progress(annotated_lines: DataFrame) -> DataFrame:
    """Summarize each order's pending work and classify it as complete, partial or untouched."""
    site_totals = annotated_lines.groupBy("transaction_id", "site").agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(NOT in_ledger) AS pending"),
        F.expr("sum(IF(in_ledger, 0, amount)) AS units"),
    )
    progress_sql = """
        CASE sum(pending) WHEN 0 THEN 'complete' WHEN sum(lines) THEN 'untouched' ELSE 'partial' END
    """
    return site_totals.groupBy("transaction_id").agg(
        F.sum("lines").alias("line_count"),
        F.count("site").alias("site_count"),
        F.sum("pending").alias("lines_pending"),
        F.sum("units").alias("units_pending"),
        F.expr("count_if(pending > 0 AND site IS NOT NULL)").alias("sites_pending"),
        F.expr(progress_sql).alias("progress"),
    )


def get_pending_lines(annotated_lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the annotated lines missing from the ledger, with their products' stock."""
    return with_stock(annotated_lines.filter("NOT in_ledger"), inventory)


def replay_orders(pending_lines: DataFrame) -> DataFrame:
    """Compute the stock deductions for the pending lines.

    Amounts are summed per order and product. The orders were already accepted, so stock is not
    rechecked and may go negative. The result is range-partitioned by product and transaction for the log.
    """
    grouped_lines = pending_lines.filter("product_known").groupBy(*LEDGER_KEY, "stock")
    return slice_by_range(
        grouped_lines.agg(F.sum("amount").alias("amount")),
        *PRODUCT_KEY,
        "transaction_id",
    )


def unrecoverable_lines(pending_lines: DataFrame) -> DataFrame:
    """Return the pending lines whose category or product no longer exists, with a ``reason``."""
    reason = F.expr("IF(site IS NULL, 'unknown_category', 'unknown_product')")
    return pending_lines.filter("NOT product_known").withColumn("reason", reason)


def get_rollback_lines(
    ledger: DataFrame, aborted_orders: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return the distinct ledger rows of ``aborted_orders``, with their products' stock.

    The ``amount`` is negated so that deducting it restores the stock. A null amount becomes 0.
    """
    committed_lines = filter_by_transaction_ids(ledger, aborted_orders).distinct()
    return with_stock(
        committed_lines.withColumn("amount", F.expr("-nvl(amount, 0)")), inventory
    )
