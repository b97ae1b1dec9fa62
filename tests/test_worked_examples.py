"""Tests for reports on small tables with hand-calculated results. All rows are synthetic."""

from datetime import datetime

import pytest

from rainledger import tables
from rainledger.operators.audit import transaction_summary
from rainledger.operators.rollups import compute_batch_control_totals
from rainledger.plans import feed, orders, sites, totals
from rainledger.sources.exports import Exports
from tests import odd_tables
from tests.compare import assert_rows_equal
from tests.odd_tables import messages, order_lines, payload, format_station_line

LISTED = "CA000000001"
DOUBLED = "CA000000002"
UNLISTED = "TZ000000009"
LOW, HIGH = ("1", "2", "150"), ("1", "2", "450")


def make_timestamp(second):
    return datetime(2025, 2, 1, 12, 0, second)


ROWS = {
    tables.STATION_LINES: [
        (format_station_line(LISTED, "49.0", "-123.0", "150.0"),),
        (format_station_line(DOUBLED, "91.0", "-123.0", "450.0"),),
        (format_station_line(DOUBLED, "n/a", "-123.0", ""),),
    ],
    tables.MESSAGES: [
        *messages(
            [
                payload(LISTED, 20200101, 10),
                payload(LISTED, 20200101, 10),
                payload(LISTED, 20200101, 40),
                payload(LISTED, 20200102, None),
                payload(LISTED, 20200103, 99, Q_Flag="X"),
                payload(LISTED, 20200230, 7),
                payload(LISTED, 20200101, -5, "TMIN"),
                "not json",
            ]
        ),
        *messages(
            [payload(UNLISTED, 19990101, 1), payload(UNLISTED, 20010101, 2)], "TZ"
        ),
    ],
    tables.STATION_BATCHES: [
        (LISTED, "CA", 2000, 100, 100, *LOW, 0),
        (LISTED, "CA", 2000, 300, 100, *LOW, 1),
        (LISTED, "CA", 2004, 800, 200, *LOW, 1),
        (DOUBLED, "CA", None, 30, 3, *HIGH, 1),
    ],
    tables.COUNTRY_BATCHES: [("CA", 2000, 400, 200, 0), ("CA", 2004, 850, 210, 1)],
    tables.CATEGORY_SITES: [(1, "north"), (2, "south"), (3, "idle")],
    tables.INVENTORY: [("north", 1, 5), ("north", 2, 1), ("south", 1, 2)],
    # Order a is allocated 3 of the 5 units. Order b is then short by 1 at the north site, so the
    # south site's stock remains available for order c. Order d is short by 3.
    tables.ORDER_LINES: order_lines(
        {
            "a.csv": [(1, 1, 3)],
            "b.csv": [(1, 1, 3), (2, 1, 2)],
            "c.csv": [(2, 1, 2)],
            "d.csv": [(1, 2, 4)],
            "e.csv": [(1, 9, 1), (1, 9, 2)],
        }
    ),
    tables.STOCK_REQUESTS: [
        (1, "r", "north", 1, "restock", 9),
        (2, "r", "north", 2, "restock", 4),
    ],
    tables.LEDGER: [("t1", "north", 1, 2)],
    tables.INTERRUPTED_ORDERS: [
        ("t1", 1, 1, 2),
        ("t1", 2, 1, 7),
        ("t1", 2, 1, 7),
        ("t2", 1, 2, 1),
    ],
    tables.LOG: [
        ("north", 1, make_timestamp(0), "Locks", "t1", 1, "insert", ""),
        ("north", 2, make_timestamp(1), "ProductsOrdered", "t1", 1, "insert", ""),
        ("north", 3, make_timestamp(2), "Locks", "t2", 1, "insert", ""),
        ("north", 4, make_timestamp(4), "Locks", "t2", 1, "delete", ""),
        ("north", 4, make_timestamp(4), "Locks", "t2", 1, "delete", ""),
        ("south", 1, make_timestamp(30), "locks", "t1", 1, "INSERT", ""),
    ],
}

EXPECTED = {
    feed.observation_feed_quality: [
        ("CA", "usable", 3),
        ("CA", "no_value", 1),
        ("CA", "flagged", 1),
        ("CA", "bad_date", 1),
        ("CA", "other_variable", 1),
        ("CA", "no_variable", 1),
        ("TZ", "unlisted_station", 2),
    ],
    feed.unlisted_station_readings: [(UNLISTED, 2, 2, 3, 1999, 2001)],
    feed.repeated_station_days: [(LISTED, 20200101, 3, 2, 10, 40)],
    feed.station_file_violations: [
        (DOUBLED, "repeated_id", 2),
        (DOUBLED, "bad_latitude", 2),
        (DOUBLED, "bad_elevation", 1),
    ],
    totals.variable_year_totals: [
        ("PRCP", "CA", 2020, 60, 3, 20.0),
        ("PRCP", "CA", None, 7, 1, 7.0),
        ("PRCP", "TZ", 1999, 1, 1, 1.0),
        ("PRCP", "TZ", 2001, 2, 1, 2.0),
        ("TMIN", "CA", 2020, -5, 1, -5.0),
    ],
    totals.elevation_band_coverage: [("CA", 0, 1, 2, 2, 400), ("CA", 400, 1, 1, 0, 3)],
    totals.station_precip_trends: [("CA", LISTED, *LOW, 2, 2000, 2004, 3.0, 0.5)],
    totals.rollup_reconciliation: [
        ("CA", 2000, 400, 200, 400, 200, 0, 0, True),
        ("CA", 2004, 850, 210, 800, 200, 50, 10, False),
        ("CA", None, 0, 0, 30, 3, -30, -3, False),
    ],
    orders.order_stock_check: [
        ("a.csv", "north", 1, 1, 3, True, 5, True),
        ("b.csv", "north", 1, 1, 3, True, 5, True),
        ("b.csv", "south", 1, 1, 2, True, 2, True),
        ("c.csv", "south", 1, 1, 2, True, 2, True),
        ("d.csv", "north", 2, 1, 4, True, 1, False),
        ("e.csv", "north", 9, 2, 3, False, None, False),
    ],
    orders.order_shortfalls: [
        ("b.csv", 1, "north", 1, 3, 2, 1),
        ("d.csv", 1, "north", 2, 4, 1, 3),
    ],
    orders.site_fill_rates: [
        ("north", 3, 1, 2, 0, 10, 3, 0.3),
        ("south", 2, 1, 0, 1, 4, 2, 0.5),
        ("idle", 0, 0, 0, 0, 0, 0, None),
    ],
    orders.restock_and_retry_orders: [
        ("b.csv", "b", "failed", 0),
        ("d.csv", "d", "succeeded", 4),
    ],
    orders.approx_most_ordered_products: [
        ("north", 1, 2, 5),
        ("north", 2, 1, 5),
        ("north", 9, 2, 5),
        ("south", 1, 2, 2),
    ],
    sites.partly_applied_orders: [
        ("t1", 2, 2, 1, 7, 1, "partial"),
        ("t2", 1, 1, 1, 1, 1, "untouched"),
    ],
    sites.transaction_log_summary: [
        ("t1", 3, 2, 1, make_timestamp(0), make_timestamp(30), 30_000, True),
        ("t2", 2, 1, 0, make_timestamp(2), make_timestamp(4), 2_000, False),
    ],
    sites.unreleased_locks: [("t1", "north", 1, 1, True), ("t1", "south", 1, 1, False)],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("worked"), ROWS)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, worked_dir, query):
    assert_rows_equal(query(spark, worked_dir), EXPECTED[query])


def test_transaction_summary_deduplicates_log_with_nulls_and_reused_ids(spark):
    def make_log_entry(
        transaction_id, site, row_id, timestamp, relation="ProductsOrdered"
    ):
        return (site, row_id, timestamp, relation, transaction_id, 1, "insert", None)

    log_entries = [
        *[make_log_entry("copied", "north", 1, make_timestamp(0))] * 3,
        *[make_log_entry("copied", "south", 1, make_timestamp(19), "Locks")] * 2,
        make_log_entry("reused", "north", 2, make_timestamp(1)),
        make_log_entry("reused", "north", 2, make_timestamp(2)),
        make_log_entry("reused", "north", 2, make_timestamp(2), "Locks"),
        *[make_log_entry("", None, None, None, None)] * 2,
        *[make_log_entry(None, "north", 3, make_timestamp(3))] * 2,
    ]
    assert_rows_equal(
        transaction_summary(spark.createDataFrame(log_entries, tables.LOG.schema)),
        [
            ("copied", 2, 2, 1, make_timestamp(0), make_timestamp(19), 19_000, True),
            ("reused", 3, 1, 2, make_timestamp(1), make_timestamp(2), 1_000, False),
            ("", 1, 0, 0, None, None, None, None),
        ],
    )
    assert_rows_equal(transaction_summary(tables.LOG.empty(spark)), [])


def test_compute_batch_control_totals(spark, worked_dir):
    batches_df = Exports(spark, worked_dir).read(tables.STATION_BATCHES)
    assert_rows_equal(
        compute_batch_control_totals(batches_df),
        [(0, 1, 0, 100, 100, 18), (1, 3, 1, 1130, 303, 54)],
    )
