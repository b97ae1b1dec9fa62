"""Command-line interface for the jobs. Run ``python -m rainledger JOB --help`` for usage."""

from __future__ import annotations

import argparse
import importlib
import json
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from pathlib import Path
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from rainledger import tables
from rainledger.jobs import federation, learning, orders, stock, weather
from rainledger.operators import analysis, features, model_selection
from rainledger.operators.regression import LinearModel
from rainledger.scratch import scratch_scope
from rainledger.session import build_session
from rainledger.sources import messages
from rainledger.sources.existing import ExistingTable, ExternalTableStore
from rainledger.sources.exports import Exports
from rainledger.sources.folder_store import FolderStore
from rainledger.sources.jdbc_store import JdbcStore
from rainledger.sources.order_files import read_order_files
from rainledger.sources.site_stores import SiteStores
from rainledger.sources.stations import read_stations
from rainledger.sources.store import TableStore
from rainledger.streaming.cycle import run_weather_cycle
from rainledger.streaming.ingest import ingest_and_publish, land_messages
from rainledger.streaming.sites import (
    apply_stock_requests,
    keep_stock_consistent,
    settle_arriving_orders,
)
from rainledger.streaming.totals import (
    keep_country_totals,
    keep_deduplicated_totals,
    maintain_station_scores,
)

_SHOWN_ROWS = 200
_TABLES = {t.name: t for t in vars(tables).values() if isinstance(t, tables.Table)}


def _required_option(help_text: str) -> dict:
    return {"required": True, "help": help_text}


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"rainledger.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"rainledger.plans has no query {name}"
        ) from error


_OPTIONS = {
    "store": _required_option("a folder, or the JDBC URL of a database"),
    "store-options": {"help": "JSON file of JDBC options, such as user and password"},
    "mapping": {
        "help": "JSON file that makes --store a place of another tool's tables: "
        '{"station_year_final": {"name": "theirs", "columns": {"year": "obs_year"}}, ...}'
    },
    "site-stores": _required_option(
        "JSON file with the folder or JDBC URL of each site"
    ),
    "inventory-only": {
        "action": "store_true",
        "help": "leave ledger and log as they are",
    },
    "run-id": {"help": "name of this run; a run that has finished is not repeated"},
    "source": _required_option(
        "a folder in which files arrive or, for messages, kafka://HOST:PORT"
    ),
    "source-options": {"help": "JSON file of options for the Kafka connector"},
    "checkpoint": _required_option(
        "shared folder in which the stream keeps its progress"
    ),
    "interval": {"help": "time between batches, such as '5 seconds'"},
    "follow": {
        "action": "store_true",
        "help": "stay up through pauses, until interrupted",
    },
    "batch-size": {
        "type": int,
        "help": "most messages (broker) or files (folder) in a batch",
    },
    "max-batches": {"type": int, "help": "publish and stop after this many batches"},
    "topics": {"nargs": "+", "default": messages.DEFAULT_TOPICS, "help": "'*' for all"},
    "stations": _required_option("the fixed-width station file"),
    "messages": _required_option("Parquet table of messages"),
    "landing": _required_option("folder of the landing table"),
    "deduplicate": {
        "action": "store_true",
        "help": "count a repeated observation once",
    },
    "max-group-rows": {
        "type": int,
        "help": "split a station-year with more readings than this",
    },
    "band-width": {"type": int, "default": analysis.BAND_WIDTH, "help": "in metres"},
    "countries": {"nargs": "+", "default": analysis.COMPARED_COUNTRIES},
    "since": {
        "type": int,
        "default": analysis.COMPARED_SINCE,
        "help": "first year compared",
    },
    "feature-sets": {
        "nargs": "+",
        "type": lambda names: names.split(","),
        "default": model_selection.FEATURE_SETS,
        "help": "such as lat,lon lat,lon,ele",
    },
    "penalties": {"nargs": "+", "type": float, "default": model_selection.PENALTIES},
    "folds": {"type": int, "default": features.FOLDS},
    "features": {
        "nargs": "+",
        "choices": features.FEATURES,
        "default": features.FEATURES,
    },
    "penalty": {"type": float, "default": 0.0},
    "model": _required_option("JSON file of the model"),
    "year": {"type": int, "help": "by default the year after the training data"},
    "output": {
        "help": "new folder for the results; without it their first rows are shown"
    },
    "exports": _required_option("folder with one <table>.parquet per exported table"),
    "name": {
        "type": _query,
        **_required_option("a query in rainledger.plans, as module.function"),
    },
    "orders": _required_option(
        "folder of CSV order files, or a .parquet table of them"
    ),
    "backlog": _required_option("Parquet table of order lines"),
    "interrupted": _required_option("Parquet table of the interrupted orders' lines"),
    "requests": _required_option("Parquet table of stock requests"),
    "transaction-id": _required_option("the id under which the change is logged"),
    "table": {"required": True, "choices": sorted(_TABLES), "metavar": "TABLE"},
}
_STORE_OPTIONS = ("store", "store-options")
_TOTALS_OPTIONS = (*_STORE_OPTIONS, "mapping")
_RUN_OPTIONS = (*_STORE_OPTIONS, "run-id")
_STREAM_OPTIONS = ("source", "checkpoint", "interval", "batch-size", "follow")
_FEED_OPTIONS = (*_STREAM_OPTIONS, "source-options", "topics")


class Run:
    """Job context that builds inputs and stores from the parsed command-line options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def store(self) -> TableStore:
        return self.store_at(self.options.store)

    def store_at(self, location: str) -> TableStore:
        if location.startswith("jdbc:"):
            return JdbcStore(
                self.spark, location, _load_json(self.options.store_options)
            )
        return FolderStore(self.spark, location)

    def totals(self) -> TableStore:
        """Return the totals store, backed by external tables if ``--mapping`` is set."""
        o = self.options
        if not o.mapping:
            return self.store()
        external_tables = {
            _TABLES[name]: ExistingTable(
                o.store, **config, options=_load_json(o.store_options)
            )
            for name, config in _load_json(o.mapping).items()
        }
        return ExternalTableStore(self.spark, external_tables)

    def until(self) -> Event | None:
        """Return a stop event that is set on SIGINT or SIGTERM, or None without ``--follow``."""
        if not self.options.follow:
            return None
        stop_event = Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        return stop_event

    def read(self, table: tables.Table, path: str) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(path)

    def stations(self) -> DataFrame:
        return read_stations(self.spark, self.options.stations)

    def folder(self) -> messages.FolderSource:
        o = self.options
        return messages.FolderSource(o.source, o.batch_size, o.interval, self.until())

    def source(self) -> messages.MessageSource:
        o = self.options
        if not o.source.startswith("kafka://"):
            return self.folder()
        settings = {
            "max_messages": o.batch_size,
            "interval": o.interval,
            "until": self.until(),
        }
        overrides = {name: value for name, value in settings.items() if value}
        servers = o.source.removeprefix("kafka://")
        return messages.BrokerSource(
            servers, options=_load_json(o.source_options), **overrides
        )

    def topics(self) -> Sequence[str] | None:
        return None if "*" in self.options.topics else self.options.topics

    def once(self, job: Callable[..., bool], *inputs: object) -> None:
        if not job(self.store(), *inputs, run_id=self.options.run_id):
            print(f"Run {self.options.run_id} had already finished.", file=sys.stderr)

    def deliver(self, **results: DataFrame) -> None:
        for name, df in results.items():
            if self.options.output:
                df.write.parquet(f"{self.options.output}/{name}")
            else:
                print(name)
                df.show(_SHOWN_ROWS, truncate=False)


Job = Callable[[Run, argparse.Namespace], None]
_JOBS: dict[Job, Sequence[str]] = {}


def _register_job(*options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[job] = options
        return job

    return register


@_register_job(*_STORE_OPTIONS, *_FEED_OPTIONS, "stations", "max-batches")
def ingest(run: Run, o: argparse.Namespace) -> None:
    """Stream messages into the batch tables, then publish the yearly totals."""
    ingest_and_publish(
        run.source(), o.stations, run.store(), o.checkpoint, run.topics(), o.max_batches
    )


@_register_job(*_FEED_OPTIONS, "landing")
def land(run: Run, o: argparse.Namespace) -> None:
    """Write raw messages to a landing table for replay."""
    land_messages(run.spark, run.source(), o.landing, o.checkpoint, run.topics())


@_register_job(*_STORE_OPTIONS, *_FEED_OPTIONS, "deduplicate")
def live_totals(run: Run, o: argparse.Namespace) -> None:
    """Update country-year totals after every micro-batch."""
    job = keep_deduplicated_totals if o.deduplicate else keep_country_totals
    job(run.source(), run.store(), o.checkpoint, run.topics())


@_register_job(*_RUN_OPTIONS)
def publish(run: Run, o: argparse.Namespace) -> None:
    """Merge the stored batch tables into the final yearly totals."""
    run.once(weather.publish_totals)


@_register_job(*_RUN_OPTIONS, "messages", "stations")
def upsert(run: Run, o: argparse.Namespace) -> None:
    """Upsert new and late-arriving messages into the published totals."""
    run.once(
        weather.upsert_readings, run.read(tables.MESSAGES, o.messages), run.stations()
    )


@_register_job(*_RUN_OPTIONS, "messages", "max-group-rows")
def archive(run: Run, o: argparse.Namespace) -> None:
    """Archive the cleaned readings, clustered by station-year."""
    run.once(
        weather.archive_readings,
        run.read(tables.MESSAGES, o.messages),
        o.max_group_rows,
    )


@_register_job(*_TOTALS_OPTIONS, "band-width", "countries", "since", "output")
def analyse(run: Run, o: argparse.Namespace) -> None:
    """Aggregate precipitation by elevation band, by year, and by country and year."""
    series = weather.analyse_totals(run.totals(), o.band_width, o.countries, o.since)
    run.deliver(**series._asdict())


@_register_job(*_TOTALS_OPTIONS, "feature-sets", "penalties", "folds", "output")
def compare_models(run: Run, o: argparse.Namespace) -> None:
    """Cross-validate a model per feature set and report its error on held-out rows."""
    run.deliver(
        models=learning.compare_models(
            run.totals(), o.feature_sets, o.penalties, o.folds
        )
    )


@_register_job(*_TOTALS_OPTIONS, "feature-sets", "output")
def backtest(run: Run, o: argparse.Namespace) -> None:
    """Predict each year from prior years and compare against a historical-mean baseline."""
    training_df = features.select_training_rows(
        run.totals().read(tables.STATION_TOTALS)
    )
    run.deliver(backtest=model_selection.backtest(training_df, o.feature_sets))


@_register_job(*_STORE_OPTIONS, *_FEED_OPTIONS, "stations", "output")
def weather_cycle(run: Run, o: argparse.Namespace) -> None:
    """Ingest the feed into the stored history, then rerun the analyses and model comparison."""
    report_df = run_weather_cycle(
        run.source(), o.stations, run.store(), o.checkpoint, run.topics()
    )
    run.deliver(report=report_df)


@_register_job(*_TOTALS_OPTIONS, "model", "features", "penalty")
def train(run: Run, o: argparse.Namespace) -> None:
    """Fit a model on the published station-years and save it."""
    learning.train_model(run.totals(), o.model, o.features, o.penalty)


@_register_job(*_STORE_OPTIONS, "model", "stations", "year", "output")
def forecast(run: Run, o: argparse.Namespace) -> None:
    """Predict a year's mean precipitation at every listed station."""
    year = o.year or learning.get_first_forecast_year(run.store())
    run.deliver(forecast=learning.forecast_stations(run.stations(), o.model, year))


@_register_job(*_STORE_OPTIONS, *_FEED_OPTIONS, "model", "stations")
def score(run: Run, o: argparse.Namespace) -> None:
    """Update observed and predicted precipitation per station-year as messages arrive."""
    model = LinearModel.load(run.spark, o.model)
    stations = run.stations()
    maintain_station_scores(
        run.source(), stations, model, run.store(), o.checkpoint, run.topics()
    )


@_register_job(*_RUN_OPTIONS, "exports")
def load_sites(run: Run, o: argparse.Namespace) -> None:
    """Create a site store from the sites' exports, enforcing table constraints."""
    reader = Exports(run.spark, o.exports)
    run.once(
        stock.load_site_tables,
        {table: reader.read(table) for table in tables.SITE_TABLES},
    )


@_register_job(*_RUN_OPTIONS, "orders")
def settle(run: Run, o: argparse.Namespace) -> None:
    """Settle a folder of order files atomically, in file name order."""
    run.once(orders.settle_order_files, read_order_files(run.spark, o.orders))


@_register_job(*_RUN_OPTIONS, "backlog")
def settle_backlog(run: Run, o: argparse.Namespace) -> None:
    """Settle a backlog stored as a table of order lines."""
    run.once(orders.settle_backlog, run.read(tables.ORDER_LINES, o.backlog))


@_register_job(*_RUN_OPTIONS, "site-stores", "backlog")
def settle_sites(run: Run, o: argparse.Namespace) -> None:
    """Settle a backlog against one store per site. --store holds the catalog and the outcomes."""
    stores = {
        site: run.store_at(location)
        for site, location in _load_json(o.site_stores).items()
    }
    sites = SiteStores(run.store().read(tables.CATEGORY_SITES), stores)
    run.once(
        federation.settle_across_sites, sites, run.read(tables.ORDER_LINES, o.backlog)
    )


@_register_job(*_STORE_OPTIONS, *_STREAM_OPTIONS)
def settle_stream(run: Run, o: argparse.Namespace) -> None:
    """Settle order files as they arrive."""
    settle_arriving_orders(run.folder(), run.store(), o.checkpoint)


@_register_job(*_RUN_OPTIONS, "interrupted")
def recover(run: Run, o: argparse.Namespace) -> None:
    """Complete orders that were interrupted mid-commit."""
    run.once(orders.recover_orders, run.read(tables.INTERRUPTED_ORDERS, o.interrupted))


@_register_job(*_RUN_OPTIONS, "interrupted")
def roll_back(run: Run, o: argparse.Namespace) -> None:
    """Roll back interrupted orders that cannot be recovered."""
    run.once(
        orders.roll_back_orders, run.read(tables.INTERRUPTED_ORDERS, o.interrupted)
    )


@_register_job(*_RUN_OPTIONS, "requests")
def restock(run: Run, o: argparse.Namespace) -> None:
    """Set stock levels from restock requests."""
    run.once(stock.restock_inventory, run.read(tables.STOCK_REQUESTS, o.requests))


@_register_job(*_STORE_OPTIONS, *_STREAM_OPTIONS, "inventory-only")
def restock_stream(run: Run, o: argparse.Namespace) -> None:
    """Apply restock and delete requests as they arrive."""
    job = apply_stock_requests if o.inventory_only else keep_stock_consistent
    job(run.folder(), run.store(), o.checkpoint)


@_register_job(*_RUN_OPTIONS, "transaction-id")
def reset_assortment(run: Run, o: argparse.Namespace) -> None:
    """Reset every site's initial assortment to the default stock levels."""
    run.once(stock.reset_assortment, o.transaction_id)


@_register_job(*_RUN_OPTIONS, "requests")
def retire(run: Run, o: argparse.Namespace) -> None:
    """Delete retired products with their ledger and log rows."""
    run.once(stock.retire_products, run.read(tables.STOCK_REQUESTS, o.requests))


@_register_job(*_RUN_OPTIONS, "interrupted", "requests", "orders")
def cycle(run: Run, o: argparse.Namespace) -> None:
    """Recover, delete, restock and settle in a single transaction."""
    interrupted = run.read(tables.INTERRUPTED_ORDERS, o.interrupted)
    requests = run.read(tables.STOCK_REQUESTS, o.requests)
    run.once(
        stock.run_site_cycle,
        interrupted,
        requests,
        read_order_files(run.spark, o.orders),
    )


@_register_job(*_STORE_OPTIONS, "table", "output")
def show(run: Run, o: argparse.Namespace) -> None:
    """Show or export a stored table."""
    run.deliver(**{o.table: run.store().read(_TABLES[o.table])})


@_register_job("store", "table")
def compact(run: Run, o: argparse.Namespace) -> None:
    """Compact a table's files in a folder store and list the unreferenced folders."""
    store = FolderStore(run.spark, o.store)
    store.compact(_TABLES[o.table])
    print(*store.unused_folders(_TABLES[o.table]), sep="\n")


@_register_job("name", "exports", "output")
def query(run: Run, o: argparse.Namespace) -> None:
    """Run a predefined query on a folder of exported tables."""
    run.deliver(**{o.name.__name__: o.name(run.spark, o.exports)})


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rainledger")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rainledger").setLevel(logging.INFO)
    spark = build_session(f"rainledger {options.job.__name__}")
    with scratch_scope(spark):
        options.job(Run(spark, options), options)


def _load_json(path: str | None) -> dict:
    """Load settings from an optional JSON file, which keeps passwords out of the process list."""
    return json.loads(Path(path).read_text()) if path else {}
