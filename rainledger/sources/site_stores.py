"""Per-site table stores, whose tables have no ``site`` column."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators.frames import union_by_name
from rainledger.sources.store import Snapshot, TableStore
from rainledger.tables import Table

MAX_CONCURRENT_SITES = 8


class SiteStore(TableStore):
    """Wrapper for one site's store that adds the ``site`` column on read and drops it on write."""

    def __init__(self, site: str, store: TableStore):
        super().__init__(store.spark)
        self.site = site
        self._store = store

    def own(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows for this site."""
        return df.filter(F.col("site") == self.site)

    def snapshot(self) -> Snapshot:
        return self._store.snapshot()

    def last_step(self, snapshot: Snapshot, run_id: str) -> int:
        return self._store.last_step(snapshot, run_id)

    def scan(self, table: Table, parts: Sequence[str]) -> DataFrame:
        df = self._store.scan(table.without("site"), parts)
        return table.conform(df.withColumn("site", F.lit(self.site)))

    def stage(self, table: Table, df: DataFrame) -> str:
        return self._store.stage(table.without("site"), self.own(df).drop("site"))

    def publish(self, previous: Snapshot, current: Snapshot) -> None:
        self._store.publish(previous, current)

    def release(self, part: str) -> None:
        self._store.release(part)


class SiteStores:
    """The stores for all sites in a category catalog. ``stores`` must have an entry per site."""

    def __init__(self, catalog_df: DataFrame, stores: Mapping[str, TableStore]):
        self.catalog = catalog_df
        # Collecting len(stores) + 1 sites is enough to detect a site without a store.
        sites = sorted(
            row.site
            for row in catalog_df.select("site").distinct().take(len(stores) + 1)
        )
        if missing_sites := [site for site in sites if site not in stores]:
            raise ValueError(f"no store is given for the sites {missing_sites}")
        self._stores = [SiteStore(site, stores[site]) for site in sites]

    def gather(self, *tables: Table) -> list[DataFrame]:
        """Union each table across all sites, reading from a single snapshot per site."""
        views = [store.view() for store in self._stores]
        spark = self.catalog.sparkSession
        return [
            union_by_name([t.empty(spark), *(view.read(t) for view in views)])
            for t in tables
        ]

    def at_every_site(self, func: Callable[[SiteStore], object]) -> None:
        """Run ``func`` for each site concurrently. If one site fails, the others still finish."""
        func = inheritable_thread_target(self.catalog.sparkSession)(func)
        with ThreadPoolExecutor(MAX_CONCURRENT_SITES) as pool:
            futures = [
                pool.submit(copy_context().run, func, store) for store in self._stores
            ]
        for future in futures:
            future.result()
