"""Test alert decisions, digests, incidents and dispatch. All run reports are synthetic."""

import json
from datetime import datetime, timezone

import pytest

from nightmart.alerts.decisions import add_alert_decisions, summarize_decisions
from nightmart.alerts.digests import build_digests
from nightmart.alerts.dispatch import AlertDispatcher
from nightmart.alerts.incidents import derive_incidents_from_runs
from nightmart.sources.warehouse import Table
from tests.support import SimulatedCrash, make_input_df, collect_sorted_rows, stop_after

WARNING_CHECK_RESULT = {
    "check": "spend_anomaly",
    "severity": "warn",
    "value": 2,
    "threshold": 0,
    "passed": False,
}
ALERT_TITLE = "Pipeline alert — c"


def run(day: int, *checks: object, **overrides) -> dict:
    finished_at = datetime(2021, 1, day, 23, tzinfo=timezone.utc)
    report = json.dumps({"checks": checks}, indent=2)
    return {
        "run_id": day,
        "finished_at": finished_at,
        "outcome": "success",
        "report": report,
    } | overrides


def test_derives_alert_decisions_from_run_reports(spark):
    runs_df = make_input_df(
        spark,
        "run_reports",
        run(
            1, WARNING_CHECK_RESULT | {"passed": True}, json.dumps(WARNING_CHECK_RESULT)
        ),
        run(2, 7, None, WARNING_CHECK_RESULT),
        run(3, WARNING_CHECK_RESULT, outcome="failure"),
        run(4, report=None),
    )
    decisions_df = summarize_decisions(add_alert_decisions(runs_df)).drop(
        "client_id", "is_clean"
    )
    assert collect_sorted_rows(decisions_df) == [
        (1, "success", False, 0, 0, None, "2021-01-01"),
        (2, "success", True, 1, 0, "spend_anomaly", "2021-01-02"),
        (3, "failure", True, 2, 1, "pipeline_execution", "2021-01-03"),
        (4, "missing", True, 1, 1, "pipeline_execution", "2021-01-04"),
    ]


def test_digest_escapes_cells_and_truncates_only_summary(spark):
    special_chars_check = WARNING_CHECK_RESULT | {
        "value": "a|b\r\nc\nd",
        "threshold": None,
    }
    digest = build_digests(
        add_alert_decisions(
            make_input_df(spark, "run_reports", run(1, *[special_chars_check] * 7))
        )
    ).first()

    assert digest.title == ALERT_TITLE
    assert digest.summary.count("spend_anomaly (WARN)") == 5
    expected_line = r"| `spend_anomaly` | `WARN` | `a\|b<br>c<br>d` | `None` |"
    assert digest.item_table.split("\n")[2:] == [expected_line] * 7


def test_incidents_open_update_resolve_and_reopen(spark):
    runs = [
        run(1),
        run(2, WARNING_CHECK_RESULT),
        run(3, WARNING_CHECK_RESULT),
        run(4),
        run(5, WARNING_CHECK_RESULT),
    ]
    incidents_df = derive_incidents_from_runs(
        make_input_df(spark, "run_reports", *reversed(runs))
    )
    columns = [
        "incident_number",
        "opened_run_id",
        "last_alert_run_id",
        "resolved_run_id",
    ]
    assert collect_sorted_rows(incidents_df, *columns) == [
        (1, 2, 3, 4),
        (2, 5, 5, None),
    ]


def test_dispatch_queues_each_message_once_after_crash(spark, warehouse):
    deployments_df = make_input_df(
        spark, "deployments", {"issue_alerts": True, "chat_alerts": True}
    )
    titles = {1: ALERT_TITLE, 2: f"{ALERT_TITLE} — 2020-12-01", 3: f"{ALERT_TITLE}2"}
    issues = (
        {"issue_number": issue_number, "title": title}
        for issue_number, title in titles.items()
    )
    dispatcher = AlertDispatcher(warehouse)
    dispatcher.import_issues(
        make_input_df(spark, "alert_issues", *issues, issue_state="open")
    )

    alerting_runs_df = make_input_df(spark, "run_reports", run(1, WARNING_CHECK_RESULT))
    with stop_after(Table, "upsert"), pytest.raises(SimulatedCrash):
        dispatcher.dispatch(deployments_df, alerting_runs_df)
    for _ in range(2):
        dispatcher.dispatch(deployments_df, alerting_runs_df)
        actual = collect_sorted_rows(
            dispatcher.issues.read(), "issue_number", "action", "superseded_by"
        )
        assert actual == [(1, "updated", None), (2, "superseded", 1), (3, "none", None)]

    dispatcher.dispatch(
        deployments_df,
        make_input_df(spark, "run_reports", run(1, WARNING_CHECK_RESULT), run(2)),
    )
    assert collect_sorted_rows(
        dispatcher.outbox.read(), "run_id", "channel", "issue_number", "action"
    ) == [
        (1, "chat", None, "notified"),
        (1, "issue", 1, "updated"),
        (1, "issue", 2, "superseded"),
        (2, "issue", 1, "resolved"),
    ]
    assert dispatcher.outbox.read().filter("body IS NULL").isEmpty()


def test_issue_creation_is_idempotent(spark, warehouse):
    deployments_df = make_input_df(
        spark, "deployments", {"issue_alerts": True, "chat_alerts": False}
    )
    dispatcher = AlertDispatcher(warehouse)
    for day, action in [(1, "created"), (1, "created"), (2, "updated")]:
        dispatcher.dispatch(
            deployments_df,
            make_input_df(spark, "run_reports", run(day, WARNING_CHECK_RESULT)),
        )
        assert collect_sorted_rows(dispatcher.issues.read(), "title", "action") == [
            (ALERT_TITLE, action)
        ]
    assert collect_sorted_rows(dispatcher.outbox.read(), "run_id", "action") == [
        (1, "created"),
        (2, "updated"),
    ]
