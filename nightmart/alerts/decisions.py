"""Determine whether a run should trigger an alert and which failed checks it lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, expr, when

from nightmart.functions.dates import to_utc_date
from nightmart.functions.labels import null_if_empty
from nightmart.quality.checks import CRITICAL, EXECUTION_CHECK
from nightmart.quality.history import parse_reports
from nightmart.quality.reports import failed_execution

# Run outcomes reported by the scheduler.
OUTCOMES = ("success", "failure", "cancelled", "skipped")
# Fallback alert message for a run that failed without reporting a reason.
DEFAULT_FAILURE_MESSAGE = "Pipeline step exited nonzero."


def add_alert_decisions(runs: DataFrame) -> DataFrame:
    """Add `status`, `items`, `should_alert` and `report_date` to each run.

    The status comes from the scheduler's outcome, never from the report. A successful run with no
    readable report is 'missing', so a lost file cannot close an incident. `items` holds failed
    checks of any severity; a failed execution check is prepended if an unsuccessful run has none.
    """
    runs_with_status = parse_reports(runs).selectExpr(
        "*",
        "if(outcome = 'success' AND NOT readable, 'missing', outcome) AS status",
        "filter(checks, item -> NOT item.passed) AS items",
    )
    needs_execution_check = expr(
        f"status != 'success' AND NOT exists(items, item -> item.`check` <=> '{EXECUTION_CHECK}')"
    )
    items_with_execution_check = concat(
        array(failed_execution(DEFAULT_FAILURE_MESSAGE)), "items"
    )
    return runs_with_status.withColumns(
        {
            "should_alert": expr("status != 'success' OR size(items) > 0"),
            "items": when(needs_execution_check, items_with_execution_check).otherwise(
                col("items")
            ),
            "report_date": coalesce(
                null_if_empty("generated_at").substr(1, 10),
                to_utc_date("finished_at").cast("string"),
            ),
        }
    )


def summarize_decisions(decisions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one flat summary row per run, with `extra_columns` appended."""
    critical_items_sql = f"filter(items, item -> item.severity = '{CRITICAL}')"
    return decisions.selectExpr(
        "run_id",
        "client_id",
        "status",
        "should_alert",
        "NOT should_alert AS is_clean",
        "CAST(size(items) AS BIGINT) AS item_count",
        f"CAST(size({critical_items_sql}) AS BIGINT) AS critical_count",
        "get(items, 0).`check` AS first_check",
        "report_date",
        *extra_columns,
    )
