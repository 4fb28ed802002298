"""Test the nightly job's steps, run reports and alerts through the CLI."""

import json
from datetime import date
from pathlib import Path

import pytest

from nightmart.alerts.dispatch import AlertDispatcher
from nightmart.cli import main
from nightmart.marts.store import MartStore
from nightmart.sources.inputs import InputTables
from nightmart.sources.schemas import ADS, WEB
from tests.support import collect_sorted_rows, write_inputs


@pytest.fixture
def healthy(spark, tmp_path) -> Path:
    """Write input tables for one client that passes every check on 2021-02-01."""
    base_row = {"client_id": "c", "source_date": date(2021, 1, 31)}
    ad_fields = {
        "platform": "p",
        "campaign_name": "n",
        "matched_ga4_campaign": "k",
        "spend": 5.0,
    }
    feature_flags = {"date_shift": False, "issue_alerts": True, "chat_alerts": True}
    tables = {
        "deployments": [{"client_id": "c", "dataset_prefix": "c"} | feature_flags],
        "source_tables": [
            {
                "client_id": "c",
                "table_name": name,
                "source_name": name,
                "source_category": category,
            }
            for name, category in [("site", WEB), ("ads", ADS), ("idle", ADS)]
        ],
        WEB: [base_row | {"table_name": "site", "campaign": "k", "purchases": 1}],
        ADS: [
            base_row
            | ad_fields
            | {"table_name": "ads", "platform_reported_conversions": 1}
        ],
    }
    return write_inputs(tmp_path / "inputs", tables)


@pytest.fixture
def command(healthy, warehouse):
    return lambda args: main(
        [*args.split(), "--data", str(healthy), "--warehouse", warehouse.root]
    )


def read_run_report(warehouse, run_date: str, attempt: int = 1) -> dict:
    report_dir = Path(
        warehouse.path(f"quality/reports/run_date={run_date}/attempt={attempt}")
    )
    (line,) = [
        line
        for file in report_dir.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    return json.loads(line)


def test_steps_run_individually_and_reports_open_and_close_issue(
    command, healthy, warehouse
):
    dispatcher = AlertDispatcher(warehouse)
    assert command("run --run-date 2021-02-01 --step transform") == 1
    (failure,) = read_run_report(warehouse, "2021-02-01")["checks"]
    assert (
        failure["check"] == "pipeline_execution" and "extract step" in failure["value"]
    )
    assert command("alerts --run-date 2021-02-01") == 0
    assert collect_sorted_rows(dispatcher.issues.read(), "issue_state", "action") == [
        ("open", "created")
    ]

    assert command("run --run-date 2021-02-01 --step extract") == 0
    assert MartStore(warehouse).built().isEmpty()
    assert command("run --run-date 2021-02-01 --step transform") == 0

    # Deliberately corrupt this test's raw tables to verify that the checks step never reads them.
    for file in [
        healthy / f"{ADS}.parquet",
        *Path(warehouse.path("raw")).rglob("*.parquet"),
    ]:
        file.write_text("broken")
    assert command("run --run-date 2021-02-01 --step checks --attempt 2") == 0
    assert command("alerts --run-date 2021-02-01 --attempt 2") == 0
    assert collect_sorted_rows(dispatcher.issues.read(), "issue_state", "action") == [
        ("closed", "resolved")
    ]
    assert read_run_report(warehouse, "2021-02-01")["pipeline_status"] == "failed"

    assert command("run --run-date 2021-02-02 --step checks") == 1
    failed_checks = [
        c["check"]
        for c in read_run_report(warehouse, "2021-02-02")["checks"]
        if not c["passed"]
    ]
    assert failed_checks == ["presentation_alignment"]


@pytest.mark.parametrize(
    ("options", "status"), [("", "missing"), ("--outcome skipped", "skipped")]
)
def test_alerts_when_run_report_is_missing(command, warehouse, options, status):
    assert command(f"alerts --run-date 2021-02-01 {options}") == 0
    chat_alert = (
        AlertDispatcher(warehouse).outbox.read().filter("channel = 'chat'").first()
    )
    assert f"status={status}" in chat_alert.body


def test_named_queries_can_be_listed_and_run_for_any_run_date(
    spark, healthy, tmp_path, capsys
):
    assert main(["list"]) == 0
    assert "source_gaps" in capsys.readouterr().out

    output_path = str(tmp_path / "gaps")
    args = ["--data", str(healthy), "--run-date", "2021-02-04", "--output", output_path]
    assert main(["query", "source_gaps", *args]) == 0
    gaps = collect_sorted_rows(
        spark.read.parquet(output_path), "table_name", "missing_days"
    )
    assert gaps == [("ads", 3), ("idle", None), ("site", 3)]
