"""Tests for the streaming jobs across micro-batches, crashes, restarts and batch replays."""

import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pyarrow.parquet as pq
import pytest
from rainledger.jobs.orders import settle_order_files
from rainledger.plans import orders, streams
from rainledger.sources.messages import FolderSource
from rainledger.sources.order_files import read_order_files
from rainledger.streaming import sites, totals
from rainledger.streaming.batches import handle_batches
from rainledger.streaming.cycle import run_weather_cycle
from rainledger.streaming.replay import deliver_in_order, replay_table
from rainledger.tables import (
    COUNTRY_BATCHES,
    INVENTORY,
    LEDGER,
    MESSAGES,
    ORDER_FILES,
    ORDER_OUTCOMES,
    SITE_TABLES,
    STATION_BATCHES,
    STATION_LINES,
    STATION_TOTALS,
    STOCK_REQUESTS,
)
from tests import odd_tables
from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.odd_tables import arrow, csv_text, messages, payload, write_order_files


class FileStreamSource:
    """A streaming input directory, read one file per micro-batch, and its checkpoint location."""

    def __init__(self, base_dir):
        self.folder = base_dir / "inbox"
        self.folder.mkdir()
        self.source = FolderSource(str(self.folder), max_files=1)
        self.checkpoint = str(base_dir / "checkpoint")
        self._commits = base_dir / "checkpoint" / "commits"
        self._numbers = itertools.count()

    def deliver(self, table, rows):
        staging_path = self.folder.with_name("draft.parquet")
        pq.write_table(arrow(table, rows), staging_path)
        staging_path.rename(self.folder / f"{next(self._numbers)}.parquet")

    def deliver_values(self, *values):
        """Write one file per value, each with a single reading for the same station and day."""
        for value in values:
            self.deliver(MESSAGES, messages([payload(value=value)], start=value))

    def forget_last_batch(self):
        """Delete the latest checkpoint commit so that Spark replays the batch.

        This simulates a crash just before Spark marks the batch as committed.
        """
        latest_commit = max(
            self._commits.glob("[0-9]*"), key=lambda path: int(path.name)
        )
        for commit_file in (
            latest_commit,
            latest_commit.with_name(f".{latest_commit.name}.crc"),
        ):
            commit_file.unlink(missing_ok=True)


@pytest.fixture
def inbox(tmp_path):
    return FileStreamSource(tmp_path)


def test_new_csv_files_settle_against_stock_and_ids_from_earlier_batches(odd, inbox):
    store = odd.new_store(*SITE_TABLES)
    initial_snapshot = store.snapshot()

    def settle_files(files):
        write_order_files(inbox.folder, files)
        sites.settle_arriving_orders(
            FolderSource(str(inbox.folder)), store, inbox.checkpoint
        )

    settle_files(
        {"a 1.csv": csv_text([(1, 1, 7)]), "b.CSV": "no header", "void.csv": ""}
    )
    settled_snapshot = store.snapshot()
    settle_files({})
    assert store.snapshot() == settled_snapshot
    settle_files(
        {
            f"{name}.csv": csv_text([(1, 1, amount)])
            for name, amount in (("b", 1), ("c", 4), ("d", 3))
        }
    )
    assert_rows_equal(
        store.read(ORDER_OUTCOMES).select("file_name", "reason"),
        [
            ("a 1.csv", None),
            ("b.CSV", "unreadable"),
            ("b.csv", "bad_id"),
            ("c.csv", "stock"),
            ("d.csv", None),
            ("void.csv", "unreadable"),
        ],
    )
    assert_rows_equal(
        store.written_since(LEDGER, initial_snapshot),
        [("a 1", "north", 1, 7), ("d", "north", 1, 3)],
    )
    assert ("north", 1, 0) in to_sorted_tuples(store.read(INVENTORY))


def test_late_and_duplicate_stock_requests_do_not_overwrite_newer_changes(odd, inbox):
    store = odd.new_store(INVENTORY)

    def apply_requests(*requests):
        inbox.deliver(
            STOCK_REQUESTS, [(seq, None, "south", *fields) for seq, *fields in requests]
        )
        sites.apply_stock_requests(inbox.source, store, inbox.checkpoint)
        return dict(
            store.read(INVENTORY).filter("site = 'south'").drop("site").collect()
        )

    assert apply_requests((5, 1, "delete", None), (6, 2, "restock", 8)) == {2: 8, 5: 9}
    store.write(
        INVENTORY, store.read(INVENTORY).replace(8, 3, "inventory"), "overwrite"
    )
    inbox.forget_last_batch()
    stale_requests = [
        (4, 1, "restock", 50),
        (6, 2, "restock", 8),
        (3, 2, "delete", None),
    ]
    assert apply_requests(*stale_requests) == {2: 3, 5: 9}
    assert apply_requests((7, 1, "restock", 0)) == {1: 0, 2: 3, 5: 9}


@pytest.mark.filterwarnings("error:the job ended before the drill")
@pytest.mark.parametrize(
    "query", [streams.precip_ingest_restart, orders.order_settlement_restart]
)
def test_restart_queries_trigger_injected_failure(spark, odd_dir, query):
    query(spark, odd_dir)


def test_weather_cycle_adds_feed_to_history_exactly_once(odd, inbox):
    store = odd.new_store(STATION_BATCHES, COUNTRY_BATCHES)
    inbox.deliver(
        MESSAGES, messages([payload(value=110), payload(date=19510101, value=0)])
    )
    for checkpoint in (inbox.checkpoint, inbox.checkpoint, f"{inbox.checkpoint}-2"):
        report = run_weather_cycle(
            inbox.source, odd.path(STATION_LINES), store, checkpoint
        ).collect()
        assert [
            row.avg_prcp
            for row in report
            if (row.country, row.obs_year) == ("CA", 2020)
        ] == [200 / 4]
        # The late reading brings its year to 150 readings, qualifying that year as a fourth training row.
        model_row_counts = sorted(
            (row.sort_no, row.row_count) for row in report if row.analysis == "model"
        )
        assert model_row_counts == [(sort_no, 4) for sort_no in range(1, 7)]


def wait_until(condition, future):
    deadline = time.monotonic() + 120
    while not condition():
        assert not future.done() or future.result()
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_running_settlement_stream_processes_new_file(odd, inbox):
    stop_event = Event()
    store = odd.new_store(*SITE_TABLES)
    source = FolderSource(str(inbox.folder), 5, "200 milliseconds", stop_event)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            sites.settle_arriving_orders, source, store, inbox.checkpoint
        )
        try:
            time.sleep(2)
            write_order_files(inbox.folder, {"late.csv": ""})
            wait_until(lambda: ORDER_OUTCOMES.name in store.snapshot().parts, future)
        finally:
            stop_event.set()
    future.result()


def test_folder_table_and_stream_sources_produce_same_outcomes(spark, odd, inbox):
    file_names = ("_a.csv", ".b.csv", "2025-03-01T10:00.csv", "x.csv")
    files = {**dict.fromkeys(file_names, csv_text([(1, 1, 4)])), "x.CSV": ""}
    write_order_files(inbox.folder, files)
    stores = [odd.new_store(*SITE_TABLES) for _ in range(3)]
    settle_order_files(stores[0], read_order_files(spark, str(inbox.folder)))
    settle_order_files(
        stores[1], spark.createDataFrame(arrow(ORDER_FILES, files.items()))
    )
    sites.settle_arriving_orders(
        FolderSource(str(inbox.folder)), stores[2], inbox.checkpoint
    )
    for store in stores:
        reasons_df = store.read(ORDER_OUTCOMES).select("file_name", "reason")
        assert_rows_equal(
            reasons_df, zip(files, ("stock", None, None, "bad_id", "unreadable"))
        )


def replay_batches(spark, source, checkpoint):
    batches = []
    stream_df = source.stream(spark, MESSAGES)
    handle_batches(
        stream_df,
        lambda batch: batches.append(to_sorted_tuples(batch.rows)),
        checkpoint,
    )
    return batches


@pytest.mark.parametrize("max_batch_rows", [None, 8])
def test_replay_delivers_all_rows_in_bounded_batches(spark, odd, inbox, max_batch_rows):
    source = replay_table(spark, odd.path(MESSAGES), MESSAGES, 3, max_batch_rows)
    batches = replay_batches(spark, source, inbox.checkpoint)
    assert len(batches) >= 3
    assert max(map(len, batches)) <= (max_batch_rows or len(odd_tables.MESSAGES) // 2)
    assert_rows_equal(odd.read(MESSAGES), itertools.chain(*batches))


def test_multi_file_table_is_replayed_without_copying(spark, inbox):
    inbox.deliver_values(*range(7))
    source = replay_table(spark, str(inbox.folder), MESSAGES, 3, max_batch_rows=2)
    assert source.path == str(inbox.folder)
    assert list(map(len, replay_batches(spark, source, inbox.checkpoint))) == [
        2,
        2,
        2,
        1,
    ]


def test_deliver_in_order_writes_ascending_key_ranges(spark, odd):
    file_names = sorted(name for name, _ in odd_tables.ORDER_FILES)
    cumulative_counts = []
    for source in deliver_in_order(odd.read(ORDER_FILES), "file_name"):
        delivered_names = sorted(
            row.file_name for row in spark.read.parquet(source.path).collect()
        )
        assert delivered_names == file_names[: len(delivered_names)]
        cumulative_counts.append(len(delivered_names))
    assert (
        0
        < cumulative_counts[0]
        < cumulative_counts[1]
        < cumulative_counts[2]
        == len(file_names)
    )
