"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from rainledger.jobs import stock
from rainledger.operators import audit, rollups
from rainledger.operators.observations import OBSERVATION_COLUMNS, get_clean_readings
from rainledger.operators.orders import PRODUCT_KEY, filter_by_transaction_ids
from rainledger.operators.skew import slice_by_range
from rainledger.plans import feed, models, orders, sites, totals
from rainledger.scratch import materialize
from rainledger.streaming.batches import run_stream
from rainledger.streaming.replay import replay_table
from rainledger.streaming.totals import deduplicate_observations
from rainledger.tables import (
    INTERRUPTED_ORDERS,
    LEDGER,
    LOG,
    MESSAGES,
    SITE_TABLES,
    STATION_BATCHES,
)
from tests.compare import get_physical_plan

AGGREGATION_QUERIES = [
    feed.observation_feed_quality,
    feed.unlisted_station_readings,
    feed.repeated_station_days,
    feed.approx_precip_quantiles,
    totals.country_year_totals,
    totals.variable_year_totals,
    totals.elevation_band_coverage,
    totals.station_precip_trends,
    totals.rollup_reconciliation,
    models.precip_country_models,
    sites.ledger_log_reconciliation,
    sites.transaction_log_summary,
]


def get_shuffle_inputs(query):
    """Return the child operator of each shuffle in the physical plan."""
    return re.findall(r"- Exchange .*\n(.*)", get_physical_plan(query))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", AGGREGATION_QUERIES, ids=lambda query: query.__name__)
def test_only_aggregated_rows_are_shuffled(spark, generated_dir, query):
    result_df = query(spark, generated_dir)
    shuffle_inputs = get_shuffle_inputs(result_df)
    assert shuffle_inputs and all(
        "Aggregate" in operator for operator in shuffle_inputs
    )
    assert not re.search(
        "Python|Cartesian|NestedLoop|Broadcast", get_physical_plan(result_df)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query", [feed.precip_clean_readings, orders.order_site_routing]
)
def test_cleaning_and_routing_do_not_shuffle(spark, generated_dir, query):
    assert get_shuffle_inputs(query(spark, generated_dir)) == []


@pytest.mark.usefixtures("as_if_large")
def test_lock_entries_are_aggregated_before_first_shuffle(spark, generated_dir):
    plan = get_physical_plan(sites.unreleased_locks(spark, generated_dir))
    scan_stages = [
        part.rpartition("Exchange")[2] for part in plan.split("FileScan")[:-1]
    ]
    assert scan_stages and all("Aggregate" in stage for stage in scan_stages)
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast|Window", plan)


def test_duplicate_detection_filters_out_unique_log_entries_before_next_shuffle(odd):
    plan = get_physical_plan(audit.transaction_summary(odd.read(LOG)))
    downstream_plan, _ = re.split(r"Exchange hashpartitioning.*row_id", plan)
    assert re.search(
        r"Filter \(count#\d+L > 1\)", downstream_plan.rpartition("Exchange")[2]
    )


def test_stream_aggregates_duplicate_readings_before_shuffle(spark, odd, tmp_path):
    stream_df = replay_table(spark, odd.path(MESSAGES), MESSAGES, batches=1).stream(
        spark, MESSAGES
    )
    deduplicated_df = deduplicate_observations(
        get_clean_readings(stream_df, columns=OBSERVATION_COLUMNS)
    )
    writer = deduplicated_df.writeStream.outputMode("update").format("noop")
    queries = []
    run_stream(writer, str(tmp_path), on_start=queries.append)
    (operator,) = get_shuffle_inputs(queries[0])
    assert "Aggregate" in operator


def test_training_pushes_down_year_filter_and_parses_coordinates_once(
    spark, generated_dir
):
    plan = get_physical_plan(models.precip_training_rows(spark, generated_dir))
    assert "GreaterThanOrEqual(obs_year,1950)" in plan
    assert plan.count("regexp_extract(latitude") == 1


def test_top_products_are_aggregated_or_limited_before_each_shuffle(
    spark, generated_dir
):
    shuffle_inputs = get_shuffle_inputs(
        orders.approx_most_ordered_products(spark, generated_dir)
    )
    assert all(
        "Aggregate" in operator or "WindowGroupLimit" in operator
        for operator in shuffle_inputs
    )


def test_small_order_lookup_uses_broadcast_join_without_shuffling_ledger(odd):
    matched_df = filter_by_transaction_ids(
        odd.read(LEDGER), odd.read(INTERRUPTED_ORDERS)
    )
    assert "BroadcastHashJoin" in get_physical_plan(matched_df)
    assert not any("site" in operator for operator in get_shuffle_inputs(matched_df))


def test_small_upsert_shuffles_only_affected_rows(odd):
    batches_df = odd.read(STATION_BATCHES)
    locations_df = rollups.count_station_locations(odd.stations())
    stored_df = materialize(rollups.compute_station_year_totals(batches_df))
    partials_df = batches_df.drop(*rollups.COORDINATES)
    upserted_df = rollups.upsert_station_totals(
        stored_df, partials_df, materialize(locations_df)
    )
    assert len(get_shuffle_inputs(upserted_df)) == 1


@pytest.mark.usefixtures("as_if_large")
def test_row_numbering_and_running_stock_share_one_shuffle(odd):
    lines_df = odd.read(LEDGER).selectExpr("*", "100L AS stock")
    sliced_df = slice_by_range(lines_df, *PRODUCT_KEY, "transaction_id")
    shuffle_inputs = get_shuffle_inputs(
        audit.build_order_log_rows(odd.read(LOG), sliced_df, "transaction_id")
    )
    assert sum("Aggregate" not in operator for operator in shuffle_inputs) == 1


@pytest.mark.usefixtures("as_if_large")
def test_validation_scans_order_lines_once(spark, generated_dir):
    validation_df = orders.order_validation(spark, generated_dir)
    assert (
        len(
            re.findall(
                r"FileScan parquet \[file_name", get_physical_plan(validation_df)
            )
        )
        == 1
    )
    assert len(get_shuffle_inputs(validation_df)) <= 7


@pytest.mark.usefixtures("as_if_large")
def test_recovery_filters_ledger_after_first_shuffle(spark, generated_dir):
    plan = get_physical_plan(sites.partly_applied_orders(spark, generated_dir))
    (join_subplan,) = re.findall(
        r"LeftSemi(.*?)FileScan parquet \[transaction_id#\d+,site", plan, re.DOTALL
    )
    assert join_subplan.count("Exchange") == 1 and "amount" not in join_subplan


@pytest.mark.usefixtures("as_if_large")
def test_constraint_checks_scan_log_once_and_shuffle_only_keys_and_candidate_violations(
    spark, odd_dir, plans_run
):
    plans = [
        get_physical_plan(sites.site_constraint_violations(spark, odd_dir)),
        *plans_run,
    ]
    (log_scan_plan,) = (plan for plan in plans if "log_record" in plan)
    assert "Exchange" not in log_scan_plan
    for shuffle_input in re.findall(r"- Exchange .*\n(?=(.*\n.*))", "".join(plans)):
        if "row_id" in shuffle_input and "product_id" in shuffle_input:
            assert re.search(
                "Aggregate.*rule_name|BroadcastHashJoin.*LeftSemi", shuffle_input
            )


def test_only_first_job_on_store_scans_log(odd, monkeypatch):
    store = odd.new_store(*SITE_TABLES)
    scanned_parts = []
    (initial_part,), original_scan = store.snapshot().parts[LOG.name], store.scan
    monkeypatch.setattr(
        store,
        "scan",
        lambda table, parts: scanned_parts.extend(parts) or original_scan(table, parts),
    )
    for transaction_id in ("first", "second"):
        stock.reset_assortment(store, transaction_id)
    assert scanned_parts.count(initial_part) == 1
    store.write(
        LOG, odd.read(LOG).withColumn("row_id", F.col("row_id") + 1000), "append"
    )
    stock.reset_assortment(store, "third")
    assert (
        store.read(LOG)
        .filter("transaction_id = 'third' AND site = 'north' AND row_id < 1000")
        .isEmpty()
    )
