"""Test that file and JDBC stores preserve rows and commit each change atomically, at most once.

The JDBC tests use an in-memory Derby database embedded in the test's Spark process.
"""

import subprocess
import sys
import threading
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from rainledger import scratch
from rainledger.jobs.orders import settle_backlog
from rainledger.jobs.weather import read_published_totals
from rainledger.plans import orders_sql, streams_sql
from rainledger.sources import jdbc_store
from rainledger.sources.existing import ExistingTable, ExternalTableStore
from rainledger.sources.files import SharedPath
from rainledger.sources.jdbc_store import JdbcStore
from rainledger.streaming.ingest import ingest_and_publish
from rainledger.streaming.replay import replay_table
from rainledger.tables import (
    INVENTORY,
    LEDGER,
    LOG,
    MESSAGES,
    ORDER_LINES,
    SITE_TABLES,
    STATION_BATCHES,
    STATION_LINES,
)
from tests import odd_tables
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    to_sorted_tuples,
)
from tests.odd_tables import create_dataframe


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    # Disable predicate pushdown because Derby stores strings as CLOBs, which it cannot compare.
    options = {"pushDownPredicate": "false"}
    return JdbcStore(spark, url, options, {LOG.name: "product_id"}, connections=3)


@pytest.fixture(params=["store", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


def create_inventory_df(spark, *levels):
    return create_dataframe(
        spark, INVENTORY, [("north", level, level) for level in levels]
    )


def read_inventory_levels(view):
    return sorted(row.inventory for row in view.read(INVENTORY).collect())


def test_jdbc_scan_is_partitioned_and_preserves_null_keys(odd, database):
    database.write(STATION_BATCHES, odd.read(STATION_BATCHES), "overwrite")
    result_df = database.read(STATION_BATCHES)
    assert (result_df.rdd.getNumPartitions(), result_df.count()) == (
        3,
        len(odd_tables.STATION_BATCHES),
    )


def test_duplicate_rows_from_task_retry_are_not_committed(spark, database, monkeypatch):
    original_write = database._write
    monkeypatch.setattr(
        database, "_write", lambda df, *args: original_write(df.union(df), *args)
    )
    with pytest.raises(RuntimeError, match="twice"):
        database.write(INVENTORY, create_inventory_df(spark, 1), "append")
    assert not database.snapshot().parts


def test_messages_are_ingested_into_jdbc_store(spark, odd, odd_dir, database, tmp_path):
    source = replay_table(spark, odd.path(MESSAGES), MESSAGES, batches=2)
    ingest_and_publish(
        source, odd.path(STATION_LINES), database, str(tmp_path / "checkpoint")
    )
    totals_df = read_published_totals(database).drop("change_kind")
    assert_matches_sql(totals_df, streams_sql.INGESTED_TOTALS, odd_dir)


def test_settlement_in_jdbc_store_matches_sql(odd, odd_dir, database):
    database.commit(
        lambda tx: [tx.overwrite(table, odd.read(table)) for table in SITE_TABLES]
    )
    settle_backlog(database, odd.read(ORDER_LINES))
    closing_sql = (
        f"SELECT site, product_id, closing_stock FROM ({orders_sql.CLOSING_INVENTORY})"
    )
    assert_rows_equal(
        database.read(INVENTORY), to_sorted_tuples(run_sql(closing_sql, odd_dir))
    )


@pytest.mark.parametrize(("swap", "copies"), [(True, 0), (False, 1)])
def test_jdbc_overwrite_swaps_or_copies_staging_table(
    spark, database, monkeypatch, swap, copies
):
    statements = []
    original_execute = jdbc_store._Database.execute
    monkeypatch.setattr(
        jdbc_store._Database,
        "execute",
        lambda db, *args: statements.append(args[0]) or original_execute(db, *args),
    )
    database.write(INVENTORY, create_inventory_df(spark, 1), "append")
    statements.clear()
    JdbcStore(spark, database._url, swap=swap).write(
        INVENTORY, create_inventory_df(spark, 2), "overwrite"
    )
    assert read_inventory_levels(database) == [2]
    assert sum(f"INSERT INTO {INVENTORY.name}" in sql for sql in statements) == copies


def test_external_jdbc_table_applies_column_mapping_and_is_read_only(spark, database):
    external_df = create_dataframe(
        spark, "extra int, Level int, place string, item int", [(0, 5, "north", 1)]
    )
    external_df.write.jdbc(database._url, "shelves")
    column_mapping = {"Level": "inventory", "place": "site", "item": "product_id"}
    external_store = ExternalTableStore(
        spark, {INVENTORY: ExistingTable(database._url, "shelves", column_mapping)}
    )
    assert_rows_equal(external_store.read(INVENTORY), [("north", 1, 5)])
    with pytest.raises(PermissionError):
        external_store.write(INVENTORY, create_inventory_df(spark, 1), "append")


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_path = SharedPath(
            spark, scratch.materialize(spark.range(3)).inputFiles()[0]
        )
        assert str(scoped_path).startswith(
            str(SharedPath(spark, scratch.shared_root(spark)))
        )
    assert not scoped_path.exists()
    assert outer_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert scratch.shared_root(configured_session) == "hdfs:///work"


def test_local_shared_root_is_removed_on_exit_and_leaves_session_unchanged():
    script = """
from types import SimpleNamespace as Stub
from rainledger.scratch import shared_root
print(shared_root(Stub(conf={}, sparkContext=Stub(master="local", getCheckpointDir=lambda: None))))
"""
    project_dir = Path(scratch.__file__).parents[1]
    root_uri = subprocess.check_output(
        [sys.executable, "-c", script], cwd=project_dir, text=True
    ).strip()
    assert (
        root_uri.startswith("file:/")
        and not Path(root_uri.removeprefix("file:")).exists()
    )


def test_concurrent_steps_overlap_and_share_scratch_scope(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def run_step(row_count):
        start_barrier.wait()
        return scratch.materialize(spark.range(row_count))

    with scratch.scratch_scope(spark):
        dfs = scratch.run_concurrently(spark, lambda: run_step(1), lambda: run_step(2))
        assert [df.count() for df in dfs] == [1, 2]
        paths = [SharedPath(spark, df.inputFiles()[0]) for df in dfs]
    assert not any(path.exists() for path in paths)
    with pytest.raises(ZeroDivisionError):
        scratch.run_concurrently(
            spark, lambda: spark.range(1), lambda: spark.range(1 // 0)
        )


def test_text_file_round_trips_in_timestamped_directory(spark, tmp_path):
    path = SharedPath(spark, f"{tmp_path}/2025-03-01T10:00") / "note.json"
    path.create_text("{}")
    assert (
        path.read_text()
        == (tmp_path / "2025-03-01T10:00" / "note.json").read_text()
        == "{}"
    )
