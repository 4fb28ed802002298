"""Named queries for alerts and incidents."""

from pyspark.sql import DataFrame, SparkSession

from nightmart.alerts.decisions import add_alert_decisions, summarize_decisions
from nightmart.alerts.digests import build_digests
from nightmart.alerts.dispatch import ISSUES_SCHEMA, OUTBOX_SCHEMA, AlertDispatcher
from nightmart.alerts.incidents import (
    INCIDENTS_SCHEMA,
    derive_incidents_from_runs,
    summarize_resolution_times,
)
from nightmart.sources.inputs import InputTables
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.warehouse import Warehouse


def alert_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's alert decision, based on its scheduler outcome and failed checks."""
    return summarize_decisions(
        add_alert_decisions(InputTables(spark, data_dir)["run_reports"])
    )


def alert_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each alerting run's issue title, failed-check table and chat summary."""
    digests = build_digests(
        add_alert_decisions(InputTables(spark, data_dir)["run_reports"])
    )
    return Warehouse.scratch(spark).store("alerts/digests", digests)


def alert_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all issues after each client's latest run has opened, updated or closed them."""
    return conform_to_schema(
        _dispatch_alerts(InputTables(spark, data_dir)).issues.read(), ISSUES_SCHEMA
    )


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue comments and chat messages queued by dispatching the latest runs."""
    return conform_to_schema(
        _dispatch_alerts(InputTables(spark, data_dir)).outbox.read(), OUTBOX_SCHEMA
    )


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's incidents, opened by an alerting run and resolved by a clean one."""
    table = Warehouse.scratch(spark).table("alerts/incidents", INCIDENTS_SCHEMA)
    return table.replace(
        derive_incidents_from_runs(InputTables(spark, data_dir)["run_reports"])
    )


def incident_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts and resolution times, grouped by the triggering check."""
    return summarize_resolution_times(
        derive_incidents_from_runs(InputTables(spark, data_dir)["run_reports"])
    )


def _dispatch_alerts(inputs: InputTables) -> AlertDispatcher:
    dispatcher = AlertDispatcher(Warehouse.scratch(inputs.spark))
    dispatcher.import_issues(inputs["alert_issues"])
    dispatcher.dispatch(inputs["deployments"], inputs["run_reports"])
    return dispatcher
