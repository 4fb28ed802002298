"""Test that failures and operations for one client do not affect other clients."""

import json
from dataclasses import replace
from datetime import date

import pytest

from nightmart.alerts.dispatch import AlertDispatcher
from nightmart.cli import main
from nightmart.marts.calendar import PERFORMANCE, RECONCILIATION, SCORECARD
from nightmart.marts.store import MartStore
from nightmart.run import DEFAULT_RUN
from nightmart.sources.schemas import ADS, WEB
from nightmart.sources.warehouse import Warehouse
from tests.support import (
    collect_sorted_rows,
    write_inputs,
)

SECOND_ATTEMPT = replace(DEFAULT_RUN, attempt=2)


def make_two_client_tables(spend: float = 5.0) -> dict[str, list[dict]]:
    """Build input tables for clients 'a' and 'b' that pass every check on 2021-02-01."""
    date_fields = {"source_date": date(2021, 1, 31)}
    ad_fields = {
        "platform": "p",
        "campaign_name": "n",
        "matched_ga4_campaign": "k",
        "spend": spend,
    }
    feature_flags = {"date_shift": False, "issue_alerts": False, "chat_alerts": False}
    rows_by_table = {
        "deployments": [feature_flags | {"display_name": "A spa"}],
        "source_tables": [
            {"table_name": name, "source_name": name, "source_category": category}
            for name, category in [("site", WEB), ("ads", ADS)]
        ],
        WEB: [date_fields | {"table_name": "site", "campaign": "k", "purchases": 1}],
        ADS: [
            date_fields
            | ad_fields
            | {"table_name": "ads", "platform_reported_conversions": 1}
        ],
    }
    return {
        table: [
            row | {"client_id": client_id, "dataset_prefix": client_id}
            for client_id in "ab"
            for row in rows
        ]
        for table, rows in rows_by_table.items()
    }


@pytest.fixture
def command(spark, warehouse, tmp_path_factory):
    def run_cli(command_line: str, tables: dict | None) -> int:
        data_dir = tmp_path_factory.mktemp("inputs")
        if tables is not None:
            write_inputs(data_dir, tables)
        path_args = ["--data", str(data_dir), "--warehouse", warehouse.root]
        return main([*command_line.split(), *path_args, "--run-date", "2021-02-01"])

    return run_cli


def read_client_spend(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(MartStore(warehouse)[SCORECARD], "client_id", "spend")


def test_run_without_readable_input_still_queues_alert(command, warehouse):
    assert (command("run", None), command("alerts", None)) == (1, 0)
    (message,) = AlertDispatcher(warehouse).outbox.read().collect()
    assert (message.client_id, message.channel) == ("unknown", "issue")
    assert "PATH_NOT_FOUND" in message.body
