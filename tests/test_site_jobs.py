"""Tests for the state of a site store after the order and stock jobs run."""

import re

import pytest

from rainledger.jobs import orders, stock
from rainledger.jobs.drills import InjectedFailure, FaultInjectingStore
from rainledger.operators import audit
from rainledger.operators.constraints import (
    INVENTORY_CONSTRAINTS,
    constraint_violations,
)
from rainledger.sources.site_stores import SiteStores
from rainledger.tables import (
    CATEGORY_SITES,
    INTERRUPTED_ORDERS,
    INVENTORY,
    LEDGER,
    LOG,
    ORDER_FILES,
    ORDER_LINES,
    ORDER_OUTCOMES,
    SITE_TABLES,
    STOCK_REQUESTS,
)
from tests import odd_tables
from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.odd_tables import create_dataframe


@pytest.fixture
def sites(odd):
    return odd.new_store(*SITE_TABLES)


def test_stored_decisions_are_recomputed_when_stock_changes(spark, sites):
    backlog_df = create_dataframe(spark, ORDER_LINES, [("a.csv", 1, 1, 1, 10)])
    with pytest.raises(InjectedFailure):
        orders.settle_backlog(
            FaultInjectingStore(sites, LOG), backlog_df, run_id="monday"
        )
    sites.write(
        INVENTORY, create_dataframe(spark, INVENTORY, [("north", 1, 9)]), "overwrite"
    )
    orders.settle_backlog(sites, backlog_df, run_id="monday")
    version = sites.snapshot().version
    assert_rows_equal(
        sites.read(ORDER_OUTCOMES), [("a.csv", "a", "failed", "stock", 0, version)]
    )
    assert_rows_equal(sites.read(INVENTORY), [("north", 1, 9)])


def test_reset_assortment_runs_once_per_site_with_given_transaction_id(sites):
    initial_snapshot = sites.snapshot()
    stock.reset_assortment(sites, "spring")
    north_df = sites.read(INVENTORY).filter("site = 'north'").drop("site")
    assert_rows_equal(
        north_df,
        [(1, 48), *((product_id, 41) for product_id in range(2, 14)), (2**40, 3)],
    )
    log_counts_df = (
        sites.written_since(LOG, initial_snapshot)
        .groupBy("site", "transaction_id")
        .count()
    )
    assert_rows_equal(
        log_counts_df, [(site, "spring", 26) for site in ("north", "south", "idle")]
    )


@pytest.mark.parametrize(
    "arguments", [(odd_tables.LONG_ID,), ("id", {1: -1}), ("id", {})]
)
def test_reset_assortment_rejects_invalid_arguments(sites, arguments):
    with pytest.raises(ValueError):
        stock.reset_assortment(sites, *arguments)


def test_cascade_delete_preserves_other_rows_and_is_idempotent(odd, sites):
    retired_keys = {("north", 3), ("north", 5)}
    for _ in range(2):
        stock.retire_products(sites, odd.read(STOCK_REQUESTS))
    for table in (INVENTORY, LEDGER, LOG):
        site_index, product_index = table.columns.index("site"), table.columns.index(
            "product_id"
        )
        expected = [
            row
            for row in odd_tables.ROWS[table]
            if (row[site_index], row[product_index]) not in retired_keys
        ]
        assert_rows_equal(sites.read(table), expected)


def test_distinct_rows_with_same_key_violate_primary_key(spark):
    df = create_dataframe(
        spark, INVENTORY, [("a", 1, 5), ("a", 1, None), ("a", 1, 5), ("b", 1, 5)]
    )
    violations_df = constraint_violations(df, INVENTORY_CONSTRAINTS, df).drop(
        "table_name"
    )
    assert_rows_equal(
        violations_df, [("primary_key", "a", 1, 5, 2), ("primary_key", "a", 1, None, 1)]
    )


def test_rollback_restores_stock_once_and_recovery_skips_aborted_orders(
    spark, odd, sites
):
    unroutable_lines = [
        (transaction_id, 9, 1, 1)
        for transaction_id in ("old", "half", odd_tables.LONG_ID)
    ]
    interrupted_df = create_dataframe(
        spark,
        INTERRUPTED_ORDERS,
        [*unroutable_lines, ("old", 1, 1, 3), ("done", 2, 5, 2)],
    )
    initial_snapshot = sites.snapshot()
    for job in (
        orders.roll_back_orders,
        orders.roll_back_orders,
        orders.recover_orders,
    ):
        job(sites, interrupted_df)
    assert set(to_sorted_tuples(sites.read(INVENTORY))) - set(odd_tables.INVENTORY) == {
        ("north", 5, 8)
    }
    assert_rows_equal(
        sites.read(LEDGER), [("done", "south", 5, 2), ("refused", "north", 4, 1)]
    )
    assert_rows_equal(
        sites.read(ORDER_OUTCOMES).groupBy("outcome", "reason").count(),
        [("failed", "aborted", 3)],
    )
    new_log_df = sites.written_since(LOG, initial_snapshot)
    assert_rows_equal(
        new_log_df.groupBy("log_action").count(), [("update", 3), ("delete", 4)]
    )
    assert_rows_equal(
        new_log_df.filter("site = 'north'").select("row_id"), zip(range(11, 16))
    )
    assert (
        audit.stock_drift(sites.read(INVENTORY), new_log_df)
        .filter("verdict = 'drift'")
        .isEmpty()
    )


def test_late_delete_removes_only_history_before_newer_restock(spark, sites):
    def apply_requests(*rows):
        requests = [
            (seq, f"r{seq}", "north", product_id, action, 6)
            for seq, product_id, action in rows
        ]
        stock.maintain_stock(sites, create_dataframe(spark, STOCK_REQUESTS, requests))

    def get_transaction_ids(table, product_id):
        product_df = sites.read(table).filter(
            f"site = 'north' AND product_id = {product_id}"
        )
        return sorted(row.transaction_id for row in product_df.collect())

    apply_requests((5, 5, "restock"), (6, 77, "restock"))
    orders.recover_orders(
        sites, create_dataframe(spark, INTERRUPTED_ORDERS, [("new", 1, 5, 2)])
    )
    apply_requests(
        (3, 5, "delete"), (5, 5, "restock"), (7, 77, "delete"), (2, 77, "restock")
    )
    assert set(to_sorted_tuples(sites.read(INVENTORY))) - set(odd_tables.INVENTORY) == {
        ("north", 5, 4)
    }
    assert (get_transaction_ids(LEDGER, 5), get_transaction_ids(LOG, 5)) == (
        ["new"],
        ["new"] * 3 + ["r5"] * 2,
    )
    assert (
        get_transaction_ids(LEDGER, 77)
        == get_transaction_ids(LOG, 77)
        == [odd_tables.LONG_ID]
    )
    drift_df = audit.stock_drift(sites.read(INVENTORY), sites.read(LOG))
    assert (
        drift_df.filter("site = 'north' AND product_id = 5").first().verdict == "match"
    )


def create_site_stores(exports):
    catalog_df = exports.read(CATEGORY_SITES)
    tables = (INVENTORY, LEDGER, LOG)
    stores = SiteStores(
        catalog_df, {row.site: exports.new_store() for row in catalog_df.collect()}
    )
    stores.at_every_site(
        lambda store: store.commit(
            lambda tx: [tx.overwrite(t, exports.read(t)) for t in tables]
        )
    )
    return stores
