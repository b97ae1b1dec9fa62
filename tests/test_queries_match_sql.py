"""Compare every SQL-expressible query with DuckDB on generated and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from rainledger.plans import (
    feed,
    feed_sql,
    models,
    models_sql,
    orders,
    orders_sql,
    sites,
    sites_sql,
    streams,
    streams_sql,
    totals,
    totals_sql,
)
from tests.compare import assert_matches_sql

STARTED_AT = datetime.now()
QUERY_SQL_PAIRS = [
    (feed.station_file_parse, feed_sql.STATION_FILE_PARSE),
    (feed.station_file_violations, feed_sql.STATION_FILE_VIOLATIONS),
    (feed.observation_decode, feed_sql.OBSERVATION_DECODE),
    (feed.precip_clean_readings, feed_sql.PRECIP_CLEAN_READINGS),
    (feed.precip_clustered_store, feed_sql.PRECIP_CLUSTERED_STORE),
    (feed.observation_feed_quality, feed_sql.OBSERVATION_FEED_QUALITY),
    (feed.unlisted_station_readings, feed_sql.UNLISTED_STATION_READINGS),
    (feed.repeated_station_days, feed_sql.REPEATED_STATION_DAYS),
    (totals.station_year_totals, totals_sql.STATION_YEAR_TOTALS),
    (totals.country_year_totals, totals_sql.COUNTRY_YEAR_TOTALS),
    (totals.variable_year_totals, totals_sql.VARIABLE_YEAR_TOTALS),
    (totals.elevation_profile, totals_sql.ELEVATION_PROFILE),
    (totals.yearly_precip_trend, totals_sql.YEARLY_PRECIP_TREND),
    (totals.country_precip_series, totals_sql.COUNTRY_PRECIP_SERIES),
    (totals.precip_publish_totals, totals_sql.PRECIP_PUBLISH_TOTALS),
    (totals.precip_late_data_upsert, totals_sql.PRECIP_LATE_DATA_UPSERT),
    (totals.precip_analysis_report, totals_sql.PRECIP_ANALYSIS_REPORT),
    (totals.elevation_band_coverage, totals_sql.ELEVATION_BAND_COVERAGE),
    (totals.station_precip_trends, totals_sql.STATION_PRECIP_TRENDS),
    (totals.rollup_reconciliation, totals_sql.ROLLUP_RECONCILIATION),
    (models.precip_training_rows, models_sql.PRECIP_TRAINING_ROWS),
    (models.precip_train_test_split, models_sql.PRECIP_TRAIN_TEST_SPLIT),
    (orders.order_files_parse, orders_sql.ORDER_FILES_PARSE),
    (orders.unreadable_order_files, orders_sql.UNREADABLE_ORDER_FILES),
    (orders.order_site_routing, orders_sql.ORDER_SITE_ROUTING),
    (orders.order_stock_check, orders_sql.ORDER_STOCK_CHECK),
    (orders.order_validation, orders_sql.ORDER_VALIDATION),
    (orders.approx_most_ordered_products, orders_sql.MOST_ORDERED_PRODUCTS),
    (orders.order_settlement, orders_sql.ORDER_SETTLEMENT),
    (orders.closing_inventory, orders_sql.CLOSING_INVENTORY),
    (orders.order_ledger_append, orders_sql.ORDER_LEDGER_APPEND),
    (orders.order_shortfalls, orders_sql.ORDER_SHORTFALLS),
    (orders.site_fill_rates, orders_sql.SITE_FILL_RATES),
    (orders.backlog_restock_needs, orders_sql.BACKLOG_RESTOCK_NEEDS),
    (orders.restock_and_retry_orders, orders_sql.RESTOCK_AND_RETRY_ORDERS),
    (orders.order_folder_settlement, orders_sql.ORDER_FOLDER_SETTLEMENT),
    (orders.order_settlement_restart, orders_sql.ORDER_SETTLEMENT_RESTART),
    (sites.site_tables_load, sites_sql.SITE_TABLES_LOAD),
    (sites.site_constraint_violations, sites_sql.SITE_CONSTRAINT_VIOLATIONS),
    (sites.inventory_restock, sites_sql.INVENTORY_RESTOCK),
    (sites.inventory_default_restock, sites_sql.INVENTORY_DEFAULT_RESTOCK),
    (sites.refused_stock_requests, sites_sql.REFUSED_STOCK_REQUESTS),
    (sites.product_cascade_delete, sites_sql.PRODUCT_CASCADE_DELETE),
    (sites.partly_applied_orders, sites_sql.PARTLY_APPLIED_ORDERS),
    (sites.unrecoverable_order_lines, sites_sql.UNRECOVERABLE_ORDER_LINES),
    (sites.interrupted_order_recovery, sites_sql.INTERRUPTED_ORDER_RECOVERY),
    (sites.site_full_cycle, sites_sql.SITE_FULL_CYCLE),
    (sites.ledger_log_reconciliation, sites_sql.LEDGER_LOG_RECONCILIATION),
    (sites.inventory_log_drift, sites_sql.INVENTORY_LOG_DRIFT),
    (sites.transaction_log_summary, sites_sql.TRANSACTION_LOG_SUMMARY),
    (sites.unreleased_locks, sites_sql.UNRELEASED_LOCKS),
    (sites.stock_movement_history, sites_sql.STOCK_MOVEMENT_HISTORY),
    (sites.interrupted_order_rollback, sites_sql.INTERRUPTED_ORDER_ROLLBACK),
    (streams.precip_stream_ingest, streams_sql.INGESTED_TOTALS),
    (streams.precip_ingest_restart, streams_sql.INGESTED_TOTALS),
    (streams.precip_ingest_batch_limit, streams_sql.INGESTED_TOTALS),
    (streams.stream_topic_landing, streams_sql.LANDED_MESSAGES),
    (streams.stream_live_country_totals, totals_sql.COUNTRY_YEAR_TOTALS),
    (streams.stream_deduplicated_totals, streams_sql.DEDUPLICATED_TOTALS),
    (streams.stream_order_settlement, streams_sql.STOCK_AFTER_ORDER_FILES),
    (streams.stream_stock_requests, streams_sql.STOCK_AFTER_REQUESTS),
    (streams.stream_stock_maintenance, streams_sql.TABLES_AFTER_REQUESTS),
]
AUDIT_LOG_SQL_PAIRS = [
    (orders.settlement_audit_log, orders_sql.SETTLEMENT_AUDIT_STEPS),
    (sites.restock_audit_log, sites_sql.RESTOCK_AUDIT_STEPS),
]


def parametrize_queries(pairs):
    return pytest.mark.parametrize(
        ("query", "sql"), pairs, ids=[query.__name__ for query, _ in pairs]
    )


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected query. Small queries are latency-bound, so they run concurrently."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    query_args = [
        (case["query"], request.getfixturevalue(case["data_dir"])) for case in cases
    ]
    pool = ThreadPoolExecutor(4)
    yield {args: pool.submit(run_query, *args) for args in query_args}
    pool.shutdown(cancel_futures=True)


@parametrize_queries(QUERY_SQL_PAIRS)
def test_query_matches_sql(results, data_dir, query, sql):
    assert_matches_sql(results[query, data_dir].result(), sql, data_dir)


@parametrize_queries(AUDIT_LOG_SQL_PAIRS)
def test_audit_log_matches_sql_and_has_valid_timestamp_and_messages(
    results, data_dir, query, sql
):
    entries = results[query, data_dir].result()
    assert_matches_sql(entries.drop(["logged_at", "log_record"]), sql, data_dir)
    (logged_at,) = entries["logged_at"].unique().to_pylist()
    assert STARTED_AT <= logged_at <= datetime.now()
    assert all(1 <= len(record) <= 2500 for record in entries["log_record"].to_pylist())
