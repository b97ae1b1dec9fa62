"""Apply late, duplicate or out-of-order restocks and deletes as if they had arrived in order.

The request with the highest id determines a product's stock. A delete also purges the history that
precedes it: if it arrives after a newer restock, entries from that restock onward are retained.
Rows that were orphaned before the first request are also retained, since they belonged to no product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators.audit import is_ledger_insert
from rainledger.operators.inventory import DELETE, RESTOCK, get_latest_requests
from rainledger.operators.orders import LEDGER_KEY, PRODUCT_KEY, with_stock
from rainledger.operators.skew import skew_join, split_by_keys

_MIN_BIGINT = -(2**63)


def plan_inventory_changes(
    requests: DataFrame, applied: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return one row per product changed by a batch of ``requests``, given those already ``applied``.

    ``restocks`` is true if the restock sets the stock, and ``unlists`` if the delete removes the
    product from the inventory. If ``wipes`` is true, its log rows from ``wipe_from`` (inclusive) to
    ``wipe_until`` (exclusive) are to be deleted.
    """
    deletes = get_latest_requests(requests, DELETE).selectExpr(
        *PRODUCT_KEY, "request_id AS delete_id"
    )
    latest_requests = get_latest_requests(requests, RESTOCK).join(
        deletes, list(PRODUCT_KEY), "full"
    )
    prior_state = (
        skew_join(
            applied, latest_requests.select(*PRODUCT_KEY, "delete_id"), PRODUCT_KEY
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.expr("max(request_id) AS decided_by"),
            F.expr(f"max(IF(request_kind = '{DELETE}', request_id, NULL)) AS wiped_by"),
            F.expr("any(was_listed) AS was_listed"),
            F.expr("min(row_id) AS first_entry"),
            F.expr("min(IF(request_id > delete_id, row_id, NULL)) AS wipe_until"),
        )
    )
    return (
        with_stock(
            latest_requests.join(prior_state, list(PRODUCT_KEY), "left"), inventory
        )
        .withColumn("was_listed", F.coalesce("was_listed", "product_known"))
        .selectExpr(
            *latest_requests.columns,
            "was_listed",
            "nvl(request_id > greatest(decided_by, delete_id), request_id IS NOT NULL) AS restocks",
            "nvl(delete_id > decided_by, delete_id IS NOT NULL) AS unlists",
            "nvl(delete_id > wiped_by, delete_id IS NOT NULL) AS wipes",
            f"IF(was_listed, {_MIN_BIGINT}, first_entry) AS wipe_from",
            "wipe_until",
        )
        .filter("restocks OR wipes")
    )


def build_applied_requests(changes: DataFrame, restock_entries: DataFrame) -> DataFrame:
    """Build the applied-request state for later batches from ``changes`` and their restock log entries."""
    first_row_ids = restock_entries.groupBy(*PRODUCT_KEY).agg(
        F.min("row_id").alias("row_id")
    )
    restocks = changes.join(first_row_ids, list(PRODUCT_KEY)).select(
        *PRODUCT_KEY, "request_id", "request_kind", "was_listed", "row_id"
    )
    deletes = changes.filter("wipes")
    return restocks.union(
        deletes.selectExpr(
            *PRODUCT_KEY, "delete_id", f"'{DELETE}'", "was_listed", "NULL"
        )
    )


def apply_log_deletes(log: DataFrame, delete_ranges: DataFrame) -> DataFrame:
    candidates, unaffected = split_by_keys(log, delete_ranges, PRODUCT_KEY)
    return unaffected.unionByName(_exclude_deleted_ranges(candidates, delete_ranges))


def apply_ledger_deletes(
    ledger: DataFrame, log: DataFrame, delete_ranges: DataFrame
) -> DataFrame:
    """Remove ledger rows whose latest logged insert falls within a deleted range.

    Rows with no logged insert are treated as older than any log entry.
    """
    candidates, unaffected = split_by_keys(ledger, delete_ranges, PRODUCT_KEY)
    inserts, _ = split_by_keys(
        log.filter(is_ledger_insert()), delete_ranges, PRODUCT_KEY
    )
    insert_row_ids = inserts.groupBy(*LEDGER_KEY).agg(F.max("row_id").alias("row_id"))
    with_row_ids = skew_join(candidates, insert_row_ids, LEDGER_KEY, "left")
    with_row_ids = with_row_ids.withColumn(
        "row_id", F.coalesce("row_id", F.lit(_MIN_BIGINT))
    )
    return unaffected.unionByName(
        _exclude_deleted_ranges(with_row_ids, delete_ranges).drop("row_id")
    )


def _exclude_deleted_ranges(df: DataFrame, delete_ranges: DataFrame) -> DataFrame:
    joined = skew_join(
        df,
        delete_ranges.select(*PRODUCT_KEY, "wipe_from", "wipe_until"),
        PRODUCT_KEY,
        "left",
    )
    outside_range = "wipe_from IS NULL OR row_id < wipe_from OR row_id >= wipe_until"
    return joined.filter(outside_range).select(*df.columns)
