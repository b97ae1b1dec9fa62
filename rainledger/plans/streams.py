"""Queries that replay an exported table through a streaming job and return the job's output."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.jobs.drills import fail_and_restart
from rainledger.jobs.weather import read_published_totals
from rainledger.operators.audit import get_last_row_ids, stock_drift
from rainledger.operators.frames import union_by_name
from rainledger.operators.orders import PRODUCT_KEY
from rainledger.operators.regression import fit_regression
from rainledger.operators.skew import broadcast_if_small
from rainledger.plans.models import precip_training_rows
from rainledger.scratch import new_scratch_path, scratch_scope
from rainledger.sources.exports import Exports
from rainledger.sources.folder_store import FolderStore
from rainledger.sources.messages import FolderSource
from rainledger.streaming import sites, totals
from rainledger.streaming.cycle import run_weather_cycle
from rainledger.streaming.ingest import (
    ingest_and_publish,
    ingest_earliest,
    land_messages,
)
from rainledger.streaming.replay import deliver_in_order, replay_table
from rainledger.tables import (
    BATCH_TABLES,
    COUNTRY_BATCHES,
    DEDUPLICATED_COUNTRY_TOTALS,
    INVENTORY,
    LEDGER,
    LIVE_COUNTRY_TOTALS,
    LOG,
    MESSAGES,
    ORDER_FILES,
    SCORED_STATION_YEARS,
    SEEN_REQUESTS,
    SITE_TABLES,
    STATION_LINES,
    STOCK_REQUESTS,
    Table,
)


def precip_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages from topics CA and TZ and return both published tables."""
    exports = Exports(spark, data_dir)
    store = exports.new_store()
    with _open_replay_source(exports, MESSAGES) as source:
        ingest_and_publish(
            source, exports.path(STATION_LINES), store, _checkpoint_path(store)
        )
    return read_published_totals(store).drop("change_kind")


def precip_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the ingest job between the two writes of its second micro-batch, then restart it."""
    exports = Exports(spark, data_dir)
    store = exports.new_store()

    def ingest(target: FolderStore) -> None:
        ingest_and_publish(
            source, exports.path(STATION_LINES), target, _checkpoint_path(target)
        )

    with _open_replay_source(exports, MESSAGES) as source:
        fail_and_restart(ingest, store, COUNTRY_BATCHES, writes_allowed=1)
    return read_published_totals(store).drop("change_kind")


def precip_ingest_batch_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest up to 100 batches of at most one million messages each and return the totals."""
    exports = Exports(spark, data_dir)
    store = exports.new_store()
    ingest_earliest(exports.read(MESSAGES), exports.path(STATION_LINES), store)
    return read_published_totals(store).drop("change_kind")


def precip_full_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into the stored history, then rerun the analyses and model comparison."""
    exports = Exports(spark, data_dir)
    store = exports.new_store(*BATCH_TABLES)
    with _open_replay_source(exports, MESSAGES) as source:
        return run_weather_cycle(
            source, exports.path(STATION_LINES), store, _checkpoint_path(store)
        )


def stream_topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw messages from topics CA and TZ exactly once and return them."""
    base_dir = new_scratch_path(spark, "landing")
    with _open_replay_source(Exports(spark, data_dir), MESSAGES) as source:
        return land_messages(
            spark, source, f"{base_dir}/messages", f"{base_dir}/checkpoint"
        )


def stream_live_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country-year totals for all topics, updated after every micro-batch."""
    exports = Exports(spark, data_dir)
    store = exports.new_store()
    with _open_replay_source(exports, MESSAGES) as source:
        totals.keep_country_totals(source, store, _checkpoint_path(store))
    return store.read(LIVE_COUNTRY_TOTALS)


def stream_deduplicated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country-year totals after deduplicating redelivered observations."""
    exports = Exports(spark, data_dir)
    store = exports.new_store()
    with _open_replay_source(exports, MESSAGES) as source:
        # Each micro-batch loads and commits every state partition, so use few for a small replay.
        num_partitions = max(
            exports.read(MESSAGES).rdd.getNumPartitions(), source.max_files
        )
        num_partitions = min(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        totals.keep_deduplicated_totals(
            source, store, _checkpoint_path(store), state_partitions=num_partitions
        )
    return store.read(DEDUPLICATED_COUNTRY_TOTALS)


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed station-year precipitation with a model trained on historical data."""
    exports = Exports(spark, data_dir)
    store = exports.new_store()
    model = fit_regression(precip_training_rows(spark, data_dir))
    with _open_replay_source(exports, MESSAGES) as source:
        totals.maintain_station_scores(
            source, exports.stations(), model, store, _checkpoint_path(store)
        )
    return store.read(SCORED_STATION_YEARS).drop("total_sum")


def stream_order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle order files in file name order and return filled orders and stock per product."""
    exports = Exports(spark, data_dir)
    store = exports.new_store(*SITE_TABLES)
    initial_snapshot = store.snapshot()
    with scratch_scope(spark):
        for inbox in deliver_in_order(exports.read(ORDER_FILES), "file_name"):
            sites.settle_arriving_orders(inbox, store, _checkpoint_path(store))
    order_totals_df = (
        store.written_since(LEDGER, initial_snapshot)
        .groupBy(*PRODUCT_KEY)
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("units"))
    )
    stock_df = store.read(INVENTORY).join(order_totals_df, list(PRODUCT_KEY), "left")
    return stock_df.selectExpr(
        *PRODUCT_KEY,
        "nvl(orders, 0) AS orders_filled",
        "nvl(units, 0) AS units_taken",
        "inventory AS closing_stock",
    )


def stream_stock_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of stock requests and return each product's stock and latest request."""
    exports = Exports(spark, data_dir)
    store = exports.new_store(INVENTORY)
    with _open_replay_source(exports, STOCK_REQUESTS) as source:
        sites.apply_stock_requests(source, store, _checkpoint_path(store))
    stock_df = store.read(INVENTORY).withColumnRenamed("inventory", "closing_stock")
    latest_requests_df = sites.get_latest_seen_requests(
        store.read(SEEN_REQUESTS, missing_ok=True)
    )
    return stock_df.join(latest_requests_df, list(PRODUCT_KEY), "left")


def stream_stock_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of stock requests and summarize the inventory, ledger and log per product."""
    exports = Exports(spark, data_dir)
    store = exports.new_store(INVENTORY, LEDGER, LOG)
    with _open_replay_source(exports, STOCK_REQUESTS) as source:
        sites.keep_stock_consistent(source, store, _checkpoint_path(store))
    final_view = store.view()
    last_row_ids_df = get_last_row_ids(exports.read(LOG)).withColumnRenamed(
        "row_id", "old_end"
    )
    log_df = final_view.read(LOG).join(
        broadcast_if_small(last_row_ids_df), "site", "left"
    )
    combined_df = union_by_name(
        [
            stock_drift(final_view.read(INVENTORY), final_view.read(LOG)),
            final_view.read(LEDGER).selectExpr(*PRODUCT_KEY, "true AS in_ledger"),
            log_df.selectExpr(*PRODUCT_KEY, "nvl(row_id > old_end, true) AS is_new"),
        ]
    )
    return combined_df.groupBy(*PRODUCT_KEY).agg(
        F.expr("count(verdict) > 0 AS stocked"),
        F.expr("max(inventory) AS closing_stock"),
        F.expr("max(logged_stock) AS logged_stock"),
        F.expr("count(in_ledger) AS ledger_rows"),
        F.expr("count_if(NOT is_new) AS old_log_rows"),
        F.expr("count_if(is_new) > 0 AS newly_logged"),
    )


@contextmanager
def _open_replay_source(exports: Exports, table: Table) -> Iterator[FolderSource]:
    """Yield the exported table as a streaming source, deleting any temporary copy on exit."""
    with scratch_scope(exports.spark):
        yield replay_table(exports.spark, exports.path(table), table)


def _checkpoint_path(store: FolderStore) -> str:
    return f"{store.root}/checkpoint"
