"""Read-only access to externally managed tables, mapped to this library's schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rainledger.sources.jdbc_store import JdbcStore
from rainledger.sources.store import Snapshot, TableStore
from rainledger.tables import Table


@dataclass(frozen=True)
class ExistingTable:
    """The table ``name`` at ``location``, which is a directory of Parquet tables or a JDBC URL.

    ``columns`` maps source column names to this library's names where they differ. ``options``
    holds the JDBC options.
    """

    location: str
    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_as(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the data with the schema of ``table``, setting its bookkeeping columns to null."""
        target_to_source = {target: source for source, target in self.columns.items()}
        source_columns = {
            column: target_to_source.get(column, column) for column in table.columns
        }
        if self.location.startswith("jdbc:"):
            jdbc_store = JdbcStore(spark, self.location, self.options)
            df = jdbc_store.scan_in_ranges(
                self.name, source_columns.get(table.first_integer_column)
            )
        else:
            df = spark.read.parquet(f"{self.location}/{self.name}")
        exprs = {
            c: "NULL" if c in table.bookkeeping else f"`{source_columns[c]}`"
            for c in source_columns
        }
        return table.conform(
            df.selectExpr(*(f"{expr} AS {c}" for c, expr in exprs.items()))
        )


class ExternalTableStore(TableStore):
    """A read-only store of external tables, usable by any job that does not write."""

    def __init__(self, spark: SparkSession, tables: Mapping[Table, ExistingTable]):
        super().__init__(spark)
        self._tables = dict(tables)

    def snapshot(self) -> Snapshot:
        return Snapshot(
            parts={
                table.name: [external.name] for table, external in self._tables.items()
            }
        )

    def scan(self, table: Table, parts: Sequence[str]) -> DataFrame:
        return self._tables[table].read_as(self.spark, table)

    def stage(self, table: Table, df: DataFrame) -> str:
        raise PermissionError("another tool's tables are only read")

    def publish(self, previous: Snapshot, current: Snapshot) -> None:
        raise PermissionError("another tool's tables are only read")
