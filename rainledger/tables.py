"""Names and declared schemas of the tables that the jobs read and write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table name and its DDL schema string (``name type, name type, ...``).

    ``bookkeeping`` lists the metadata columns populated only by this library's own jobs.
    """

    name: str
    schema: str
    bookkeeping: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def first_integer_column(self) -> str | None:
        return next(
            (name for name, dtype in self.types.items() if dtype.endswith("int")), None
        )

    def without(self, column: str) -> Table:
        return Table(
            self.name,
            ", ".join(f"{c} {t}" for c, t in self.types.items() if c != column),
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(f"CAST({c} AS {t}) AS {c}" for c, t in self.types.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (f"CAST(NULL AS {t}) AS {c}" for c, t in self.types.items())
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


# Weather

MESSAGES = Table(
    "observation_messages",
    "topic string, partition_id bigint, msg_offset bigint, received_at timestamp, "
    "msg_key string, payload string",
)
STATION_LINES = Table("station_lines", "line_text string")
READINGS = Table(
    "readings",
    "topic string, partition_id bigint, msg_offset bigint, station_id string, country string, "
    "obs_date int, obs_year int, obs_value int",
)
STATION_BATCHES = Table(
    "station_year_batches",
    "station_id string, country string, obs_year int, prcp_sum bigint, prcp_count bigint, "
    "latitude string, longitude string, elevation string, batch_id bigint",
)
COUNTRY_BATCHES = Table(
    "country_year_batches",
    "country string, obs_year int, prcp_sum bigint, prcp_count bigint, batch_id bigint",
)
BATCH_TABLES = (STATION_BATCHES, COUNTRY_BATCHES)
# Batches from an incremental feed, which extends the history in the two tables above
# instead of replacing it.
FEED_STATION_BATCHES = Table("feed_station_year_batches", STATION_BATCHES.schema)
FEED_COUNTRY_BATCHES = Table("feed_country_year_batches", COUNTRY_BATCHES.schema)
FEED_BATCH_TABLES = (FEED_STATION_BATCHES, FEED_COUNTRY_BATCHES)
# In the two final tables, change_kind records how the latest load affected the row.
STATION_TOTALS = Table(
    "station_year_final",
    "country string, station_id string, obs_year int, latitude string, longitude string, "
    "elevation string, total_sum bigint, total_count bigint, avg_prcp double, change_kind string",
    bookkeeping=("change_kind",),
)
COUNTRY_TOTALS = Table(
    "country_year_final",
    "country string, obs_year int, total_sum bigint, total_count bigint, avg_prcp double, "
    "change_kind string",
    bookkeeping=("change_kind",),
)
LIVE_COUNTRY_TOTALS = Table(
    "country_year_live",
    "country string, obs_year int, total_sum bigint, total_count bigint, avg_prcp double",
)
DEDUPLICATED_COUNTRY_TOTALS = Table(
    "country_year_deduplicated", LIVE_COUNTRY_TOTALS.schema
)
SCORED_STATION_YEARS = Table(
    "station_year_scored",
    "country string, station_id string, obs_year int, latitude string, longitude string, "
    "elevation string, total_sum bigint, total_count bigint, avg_prcp double, prediction double",
)
STATION_SKETCHES = Table(
    "station_sketches", "country string, obs_year int, readings bigint, sketch binary"
)

# Orders and stock

CATEGORY_SITES = Table("category_sites", "category_id bigint, site string")
ORDER_FILES = Table("order_files", "file_name string, csv_text string")
ORDER_LINES = Table(
    "order_lines",
    "file_name string, line_no bigint, category_id bigint, product_id bigint, amount int",
)
UNREADABLE_FILES = Table(
    "unreadable_order_files", "file_name string, header string, missing_columns string"
)
INTERRUPTED_ORDERS = Table(
    "interrupted_orders",
    "transaction_id string, category_id bigint, product_id bigint, amount int",
)
STOCK_REQUESTS = Table(
    "stock_requests",
    "request_id bigint, transaction_id string, site string, product_id bigint, "
    "request_kind string, target_stock int",
)
# Stock and ledger amounts are 64-bit because recovery sums order lines and applies them without
# validation. Parquet exports that store them as 32-bit integers are upcast on read.
INVENTORY = Table(
    "products_inventory", "site string, product_id bigint, inventory bigint"
)
LEDGER = Table(
    "products_ordered",
    "transaction_id string, site string, product_id bigint, amount bigint",
)
LOG = Table(
    "site_log",
    "site string, row_id bigint, logged_at timestamp_ntz, relation_name string, "
    "transaction_id string, product_id bigint, log_action string, log_record string",
)
SITE_TABLES = (CATEGORY_SITES, INVENTORY, LEDGER, LOG)
LOG_ENDS = Table("site_log_ends", "site string, row_id bigint, log_part string")

# Output tables of the order and stock jobs

DECIDED_ORDERS = Table(
    "decided_orders",
    "file_name string, transaction_id string, outcome string, reason string, units bigint",
)
# A resubmitted order gets an additional outcome; the latest has the highest store_version.
ORDER_OUTCOMES = Table(
    "order_outcomes", f"{DECIDED_ORDERS.schema}, store_version bigint"
)
DECIDED_LINES = Table(
    "decided_lines", f"file_name string, {LEDGER.schema}, stock bigint, slice_no int"
)
OPEN_BOOKINGS = Table("open_bookings", "booking_id string")
UNRECOVERABLE_LINES = Table(
    "unrecoverable_lines",
    "transaction_id string, category_id bigint, product_id bigint, amount int, site string, "
    "reason string",
)
REJECTED_REQUESTS = Table(
    "refused_stock_requests", f"{STOCK_REQUESTS.schema}, reason string"
)
SEEN_REQUESTS = Table(
    "seen_stock_requests", "site string, product_id bigint, request_id bigint"
)
APPLIED_REQUESTS = Table(
    "applied_stock_requests",
    f"{SEEN_REQUESTS.schema}, request_kind string, was_listed boolean, row_id bigint",
)
RESTOCK_REPORT = Table(
    "restock_report",
    "site string, product_id bigint, change_kind string, opening_stock bigint, "
    "closing_stock bigint, request_id bigint, transaction_id string",
)
QUARANTINE = Table(
    "quarantine",
    f"table_name string, rule_name string, {LOG.schema}, inventory bigint, amount bigint",
)
LOAD_REPORT = Table(
    "load_report",
    "table_name string, site string, rows_read bigint, copies_dropped bigint, "
    "rows_refused bigint, rows_loaded bigint",
)
