"""Group a client's consecutive alerting runs into incidents, resolved by the next clean run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightmart.alerts.decisions import add_alert_decisions, summarize_decisions
from nightmart.functions.dates import MICROS_PER_HOUR
from nightmart.marts.calendar import CLIENT_KEY
from nightmart.operators.joins import join_on
from nightmart.operators.ordering import has_skewed_group, row_number, scan
from nightmart.operators.ranking import value_at_rank, compute_value_distribution
from nightmart.operators.spells import find_failure_streaks
from nightmart.quality.history import RUN_ORDER
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.scratch import materialize

RUN_DECISIONS_SCHEMA = """client_id STRING, finished_at TIMESTAMP, run_id BIGINT, should_alert BOOLEAN,
    first_check STRING"""
INCIDENTS_SCHEMA = """client_id STRING, incident_number BIGINT, opened_run_id BIGINT, opened_at TIMESTAMP,
    last_alert_run_id BIGINT, alert_runs BIGINT, resolved_run_id BIGINT, resolved_at TIMESTAMP"""


def run_verdicts(runs: DataFrame) -> DataFrame:
    """Return each run's alert decision with only the columns needed to derive incidents."""
    return conform_to_schema(
        summarize_decisions(add_alert_decisions(runs), "finished_at"),
        RUN_DECISIONS_SCHEMA,
    )


def derive_incidents(decisions: DataFrame, split: bool | None = None) -> DataFrame:
    """Return one row per incident. `cause` is the first failed check of the run that opened it."""
    if split is None:
        split = has_skewed_group(decisions, CLIENT_KEY)
    streaks = find_failure_streaks(
        decisions, CLIENT_KEY, [*RUN_ORDER, "first_check"], "should_alert", split
    )
    numbered_streaks = scan(
        streaks.filter("failures > 0"),
        CLIENT_KEY,
        ["earlier_successes"],
        split=split,
        incident_number=row_number(),
    )
    return numbered_streaks.selectExpr(
        "client_id",
        "incident_number",
        "first_failure.run_id AS opened_run_id",
        "first_failure.finished_at AS opened_at",
        "last_failure.run_id AS last_alert_run_id",
        "failures AS alert_runs",
        "recovery.run_id AS resolved_run_id",
        "recovery.finished_at AS resolved_at",
        "first_failure.first_check AS cause",
    )


def derive_incidents_from_runs(runs: DataFrame) -> DataFrame:
    """Derive incidents directly from the run history, parsing each report only once."""
    if has_skewed_group(runs, CLIENT_KEY):
        return derive_incidents(materialize(run_verdicts(runs)), split=True)
    return derive_incidents(run_verdicts(runs), split=False)


def summarize_resolution_times(incidents: DataFrame) -> DataFrame:
    """Compute incident counts and exact resolution time statistics, in hours, per cause."""
    durations = materialize(
        incidents.selectExpr(
            "cause",
            "client_id",
            "alert_runs",
            f"(unix_micros(resolved_at) - unix_micros(opened_at)) / {MICROS_PER_HOUR} AS hours",
        )
    )
    cause_stats = durations.groupBy("cause").agg(
        expr("count(*) AS incidents"),
        expr("count(DISTINCT client_id) AS affected_clients"),
        expr("count_if(hours IS NULL) AS still_open"),
        expr("sum(alert_runs) AS alert_runs"),
        expr("avg(hours) AS mean_hours"),
    )
    percentiles = (
        compute_value_distribution(durations, ["cause"], "hours")
        .groupBy("cause")
        .agg(
            value_at_rank("hours", "(population + 1) div 2").alias("median_hours"),
            value_at_rank("hours", "(9 * population + 9) div 10").alias("p90_hours"),
        )
    )
    return join_on(cause_stats, percentiles, ["cause"])
