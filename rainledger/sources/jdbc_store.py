"""A table store backed by a SQL database over JDBC."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rainledger.scratch import materialize
from rainledger.sources.store import ConcurrentWriteError, Snapshot, TableStore
from rainledger.tables import Table

_COMMITS_TABLE = "rainledger_commits"
# Table rename statements for the dialects that support renaming within a transaction.
_RENAME_SQL_BY_DIALECT = {
    "derby": "RENAME TABLE {old} TO {new}",
    "postgresql": "ALTER TABLE {old} RENAME TO {new}",
    "sqlserver": "EXEC sp_rename '{old}', '{new}'",
}


class JdbcStore(TableStore):
    """A store backed by regular tables in the database at ``url``.

    Executors load new rows into staging tables in parallel. Publishing moves them into the target
    tables in one database transaction, which also adds a row to ``rainledger_commits``. Where the
    database supports it, an overwrite swaps in the staging table. Set ``swap=False`` to copy the
    rows instead, which preserves the target table's indexes and grants.

    ``options`` are Spark's JDBC options and connection properties, such as ``user``.
    ``connections`` limits the number of connections per scan or write. Scans are range-partitioned
    on the table's first integer column, unless ``partition_columns`` maps its name to another.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        partition_columns: Mapping[str, str] | None = None,
        connections: int = 16,
        swap: bool = True,
    ):
        super().__init__(spark)
        self._url = url
        self._options = dict(options or {})
        self._split_columns = dict(partition_columns or {})
        self._connections = connections
        self._rename = _RENAME_SQL_BY_DIALECT.get(url.split(":")[1]) if swap else None
        self._staged: dict[str, Table] = {}

    def snapshot(self) -> Snapshot:
        with self._connect() as database:
            table_names = database.table_names()
            parts = {name: [name] for name in table_names}
            if _COMMITS_TABLE not in table_names:
                return Snapshot(0, parts)
            commit_rows = database.query(
                f"SELECT version_no, run_id, step_no FROM {_COMMITS_TABLE} "
                f"WHERE version_no = (SELECT MAX(version_no) FROM {_COMMITS_TABLE})"
            )
        version, run_id, step = commit_rows[0] if commit_rows else (0, None, 0)
        return Snapshot(int(version), parts, {run_id: int(step)} if run_id else {})

    def last_step(self, snapshot: Snapshot, run_id: str) -> int:
        if not snapshot.version:
            return -1
        with self._connect() as database:
            steps = database.query(
                f"SELECT step_no FROM {_COMMITS_TABLE} WHERE run_id = ?", run_id
            )
        return max((int(step) for (step,) in steps), default=-1)

    def scan(self, table: Table, parts: Sequence[str]) -> DataFrame:
        partition_column = self._split_columns.get(
            table.name, table.first_integer_column
        )
        part_dfs = (
            table.conform(self.scan_in_ranges(part, partition_column)) for part in parts
        )
        return functools.reduce(DataFrame.union, part_dfs)

    def scan_in_ranges(
        self, table_name: str, partition_column: str | None
    ) -> DataFrame:
        """Read any database table, range-partitioned on an optional integer ``partition_column``."""
        options = {
            "url": self._url,
            "dbtable": table_name,
            "preferTimestampNTZ": True,
            **self._options,
        }
        if partition_column:
            with self._connect() as database:
                quoted = database.quote(partition_column)
                [(lower_bound, upper_bound)] = database.query(
                    f"SELECT MIN({quoted}), MAX({quoted}) FROM {table_name}"
                )
            if lower_bound is not None:
                options.update(
                    partitionColumn=partition_column,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self._connections,
                )
        return self.spark.read.format("jdbc").options(**options).load()

    def stage(self, table: Table, df: DataFrame) -> str:
        df = materialize(df)
        staging_table = f"stage_{uuid.uuid4().hex[:20]}"
        self._write(table.empty(self.spark), staging_table, "errorifexists")
        self._staged[staging_table] = table
        try:
            self._write(df, staging_table, "append")
            # A task lost after committing but before reporting success is retried, duplicating rows.
            with self._connect() as database:
                [(staged_count,)] = database.query(
                    f"SELECT COUNT(*) FROM {staging_table}"
                )
            if int(staged_count) != df.count():
                raise RuntimeError(
                    f"a retried task wrote rows of {table.name} twice; run again"
                )
        except BaseException:
            self.release(staging_table)
            raise
        return staging_table

    def publish(self, previous: Snapshot, current: Snapshot) -> None:
        new_parts = (parts[-1] for parts in current.parts.values())
        changed_tables = [
            self._staged[part] for part in new_parts if part in self._staged
        ]
        for table in changed_tables:
            self._write(table.empty(self.spark), table.name, "ignore")
        run_id, step = next(
            iter(current.runs.items() - previous.runs.items()), (None, 0)
        )
        with self._connect() as database:
            if _COMMITS_TABLE not in database.table_names():
                database.execute(
                    f"CREATE TABLE {_COMMITS_TABLE} (version_no DECIMAL(19) PRIMARY KEY, "
                    "run_id VARCHAR(255), step_no DECIMAL(19))"
                )
                database.execute(
                    f"CREATE INDEX {_COMMITS_TABLE}_runs ON {_COMMITS_TABLE} (run_id)"
                )
            if database.query(
                f"SELECT 1 FROM {_COMMITS_TABLE} WHERE version_no >= {current.version}"
            ):
                raise ConcurrentWriteError(f"version {current.version} exists already")
            database.execute(f"DELETE FROM {_COMMITS_TABLE} WHERE run_id = ?", run_id)
            insert_sql = (
                f"INSERT INTO {_COMMITS_TABLE} VALUES ({current.version}, ?, {step})"
            )
            database.execute(insert_sql, run_id)
            for table in changed_tables:
                database.move_in(table, current.parts[table.name], self._rename)

    def release(self, part: str) -> None:
        del self._staged[part]
        with self._connect() as database:
            if part in database.table_names():
                database.execute(f"DROP TABLE {part}")

    def _write(self, df: DataFrame, table_name: str, mode: str) -> None:
        options = {"numPartitions": str(self._connections), **self._options}
        df.write.jdbc(self._url, table_name, mode, options)

    @contextmanager
    def _connect(self) -> Iterator[_Database]:
        """Open a database transaction that commits on success and rolls back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, str(value))
        connection = jvm.java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield _Database(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class _Database:
    """Runs the statements that Spark's JDBC source cannot issue. Never fetches table data."""

    def __init__(self, connection):
        self._connection = connection

    def execute(self, sql: str, *params: str | None) -> None:
        self._prepared(sql, params).execute()

    def query(self, sql: str, *params: str) -> list[tuple[str | None, ...]]:
        result_set = self._prepared(sql, params).executeQuery()
        column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
        rows = []
        while result_set.next():
            rows.append(tuple(result_set.getString(index) for index in column_indexes))
        return rows

    def table_names(self) -> set[str]:
        catalog = self._connection.getCatalog()
        schema = self._connection.getSchema()
        result_set = self._connection.getMetaData().getTables(
            catalog, schema, "%", None
        )
        names = set()
        while result_set.next():
            names.add(result_set.getString("TABLE_NAME").lower())
        return names

    def quote(self, column: str) -> str:
        quote_char = self._connection.getMetaData().getIdentifierQuoteString().strip()
        return f"{quote_char}{column}{quote_char}"

    def move_in(
        self, table: Table, parts: Sequence[str], rename_sql: str | None
    ) -> None:
        """Load ``parts`` into the table, appending if they include its name, else overwriting."""
        if table.name not in parts and rename_sql:
            self.execute(f"DROP TABLE {table.name}")
            self.execute(rename_sql.format(old=parts[0], new=table.name))
            parts = parts[1:]
        elif table.name not in parts:
            self.execute(f"DELETE FROM {table.name}")
        columns = ", ".join(map(self.quote, table.columns))
        for part in parts:
            if part != table.name:
                self.execute(
                    f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {part}"
                )

    def _prepared(self, sql: str, params: Sequence[str | None]):
        statement = self._connection.prepareStatement(sql)
        for index, param in enumerate(params, 1):
            statement.setString(index, param)
        return statement
