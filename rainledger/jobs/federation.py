"""Order settlement across sites that each have their own store.

Separate stores cannot commit atomically, so decisions are first committed to a coordinator store,
the ``hub``, after which they are final. Each site applies its lines exactly once. If a run is
interrupted, the next run completes the remaining sites before making any new decisions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.jobs.orders import decide_backlog, record_outcomes, deduct_stock
from rainledger.operators.audit import sequence_lines
from rainledger.operators.skew import SLICE_COLUMN
from rainledger.scratch import materialize, scratch_scope
from rainledger.sources.site_stores import SiteStore, SiteStores
from rainledger.sources.store import TableStore, Transaction
from rainledger.tables import (
    DECIDED_LINES,
    DECIDED_ORDERS,
    INVENTORY,
    LEDGER,
    OPEN_BOOKINGS,
)


def settle_across_sites(
    hub: TableStore, sites: SiteStores, lines: DataFrame, run_id: str | None = None
) -> bool:
    """Settle order ``lines`` against the site stores and record the outcomes in the ``hub``.

    Outcomes become visible only after all sites have committed. Returns False if this run's
    decisions were already committed. No other job may deduct stock at the sites between committing
    a decision and applying it.
    """

    def write_decisions(tx: Transaction) -> None:
        decide_backlog(tx, lines, sites.catalog, *sites.gather(INVENTORY, LEDGER))
        tx.overwrite(
            OPEN_BOOKINGS, tx.spark.sql(f"SELECT '{uuid.uuid4().hex}' AS booking_id")
        )

    apply_pending_bookings(hub, sites)
    is_new_run = hub.commit(write_decisions, run_id and f"settle_across_sites/{run_id}")
    apply_pending_bookings(hub, sites)
    return is_new_run


def apply_pending_bookings(hub: TableStore, sites: SiteStores) -> None:
    """Apply the hub's pending decisions, if any, at every site that has not yet committed them."""
    hub_view = hub.view()
    booking = hub_view.read(OPEN_BOOKINGS, missing_ok=True).first()
    if booking is None:
        return

    def close_booking(tx: Transaction) -> None:
        record_outcomes(tx, hub_view.read(DECIDED_ORDERS))
        tx.overwrite(OPEN_BOOKINGS, OPEN_BOOKINGS.empty(tx.spark))

    with scratch_scope(hub.spark):
        _book_lines(sites, hub_view.read(DECIDED_LINES), booking.booking_id)
    hub.commit(close_booking, booking.booking_id)


def _book_lines(sites: SiteStores, accepted_df: DataFrame, booking_id: str) -> None:
    """Sequence the lines of all sites together, then commit each site's lines to its store."""
    # The running totals already produce this sort order, which lets each site skip the data pages
    # of other sites.
    lines = materialize(
        sequence_lines(accepted_df, "file_name").sortWithinPartitions(
            SLICE_COLUMN, "site"
        )
    )
    max_product_ids = dict(lines.groupBy("site").max("product_id").collect())

    def commit_site(store: SiteStore) -> None:
        if store.site in max_product_ids:
            # Log entries are numbered by product, so the max product ID has the site's last entry.
            tail_filter = F.col("product_id") == max_product_ids[store.site]
            store.commit(
                lambda tx: deduct_stock(tx, store.own(lines), "file_name", tail_filter),
                booking_id,
            )

    sites.at_every_site(commit_site)
