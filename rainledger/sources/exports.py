"""Reader for a directory of exported tables, each stored as ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rainledger.scratch import new_scratch_path
from rainledger.sources.folder_store import FolderStore
from rainledger.sources.stations import read_stations
from rainledger.tables import STATION_LINES, Table


@dataclass(frozen=True)
class Exports:
    """Read-only access to the tables in ``folder``, always with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def stations(self) -> DataFrame:
        return read_stations(self.spark, self.path(STATION_LINES))

    def new_store(self, *tables: Table) -> FolderStore:
        """Create a store in the shared scratch directory, seeded with the given exported tables."""
        store = FolderStore(self.spark, new_scratch_path(self.spark, "store"))
        if tables:
            store.attach({table: self.path(table) for table in tables})
        return store
