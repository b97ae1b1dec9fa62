"""End-to-end tests for running jobs through the CLI."""

import json
import shutil

import pytest
from rainledger.cli import Run, build_parser, main
from rainledger.sources.messages import BrokerSource
from rainledger.tables import MESSAGES, STATION_LINES, STOCK_REQUESTS


def create_inbox_with_file(source_file, base_dir):
    inbox_dir = base_dir / "inbox"
    inbox_dir.mkdir()
    shutil.copy(source_file, inbox_dir)
    return inbox_dir


def test_runs_query_by_name(spark, odd_dir, capsys):
    main(["query", "--name=sites.inventory_log_drift", f"--exports={odd_dir}"])
    assert "unlogged" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "--name=sites.nothing", f"--exports={odd_dir}"])


def test_builds_kafka_source_from_broker_url():
    arguments = (
        "land --source kafka://a.invalid:9092 --checkpoint c --landing l --batch-size 5"
    )
    options = build_parser().parse_args(arguments.split())
    assert Run(None, options).source() == BrokerSource("a.invalid:9092", 5, "1 second")
