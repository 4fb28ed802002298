"""The twelve data quality checks, each evaluated against one row of metrics per client.

The metrics come from `nightmart.quality.figures`. All of a client's checks read the same row, so
they need no additional join or shuffle, and a failed check does not block the others.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightmart.marts.calendar import FUNNEL, MART_SOURCES, PERFORMANCE, RECONCILIATION
from nightmart.run import DEFAULT_RUN, Run

CRITICAL, WARN = SEVERITIES = ("CRITICAL", "WARN")
MAX_DIVERGENCE_DAYS = 1

# Name and threshold of the check that reports on the pipeline run itself.
EXECUTION_CHECK = "pipeline_execution"
EXECUTION_THRESHOLD = "successful pipeline execution"

CHECK_RESULTS_SCHEMA = """client_id STRING, check_name STRING, severity STRING, value STRING,
    threshold STRING, passed BOOLEAN, run_status STRING"""

# Key columns that must be non-null in each mart.
MART_KEYS = {
    PERFORMANCE: ("date", "platform", "campaign"),
    RECONCILIATION: ("date", "platform"),
    FUNNEL: ("date",),
}


@dataclass(frozen=True)
class Check:
    """A named rule. `passed`, `findings` and `reported_*` hold SQL over the client's metrics row."""

    name: str
    severity: str
    passed: str
    findings: Mapping[str, str]
    """The typed output columns returned when the check is run standalone."""
    mart: str | None = None
    """The check applies only to clients for which this mart is built."""
    reported_value: str | None = None
    reported_threshold: str | None = None
    """Struct expressions that replace the `value` and `threshold` findings in reports."""

    def applies(self) -> str:
        return f"array_contains(built_marts, '{self.mart}')" if self.mart else "true"

    def outcome(self, details: Mapping[str, str]) -> str:
        """Return SQL for a struct of name, severity, `details` and `passed`; null if not applicable."""
        fields = {
            "check": f"'{self.name}'",
            "severity": f"upper(coalesce(overrides['{self.name}'].severity, '{self.severity}'))",
            **details,
            "passed": f"coalesce({self.passed}, false)",
        }
        struct_args = ", ".join(f"'{name}', {value}" for name, value in fields.items())
        return f"if({self.applies()}, named_struct({struct_args}), NULL)"

    def reported(self) -> dict[str, str]:
        """Return SQL for value and threshold as VARIANT, which can hold numbers, dates and objects."""
        structs = {"value": self.reported_value, "threshold": self.reported_threshold}
        return {
            name: (
                f"to_variant_object({struct})"
                if struct
                else f"({self.findings[name]})::VARIANT"
            )
            for name, struct in structs.items()
        }


def client_threshold_expr(check_name: str, default: int) -> str:
    """Return SQL for the client's threshold override for a check, falling back to `default`."""
    return f"CAST(coalesce(overrides['{check_name}'].threshold, {default}) AS BIGINT)"


def expected_marts_built() -> Check:
    """Check that every mart expected from the client's sources was built."""
    built_expr = "filter(expected_marts, mart -> array_contains(built_marts, mart))"
    missing_expr = f"array_except(expected_marts, {built_expr})"
    mart_arrays = {
        "expected": "expected_marts",
        "built": built_expr,
        "missing": missing_expr,
    }
    return Check(
        "expected_marts_built",
        CRITICAL,
        passed=f"size({missing_expr}) = 0",
        findings={
            name: f"array_join({marts}, ',')" for name, marts in mart_arrays.items()
        },
        reported_value=f"named_struct('built', {built_expr}, 'missing', {missing_expr})",
        reported_threshold="named_struct('expected', expected_marts)",
    )


def build_watermark_divergence_check() -> Check:
    """Check that the latest dates of the client's source categories are at most one day apart."""
    divergence_days = "CAST(datediff(newest_date, watermark) AS BIGINT)"
    return Check(
        "source_watermark_divergence",
        WARN,
        passed=f"{divergence_days} <= {MAX_DIVERGENCE_DAYS}",
        findings={
            "oldest_date": "watermark",
            "newest_date": "newest_date",
            "value": divergence_days,
            "threshold": f"{MAX_DIVERGENCE_DAYS}L",
        },
        reported_threshold=f"named_struct('max_divergence_days', {MAX_DIVERGENCE_DAYS})",
    )


def presentation_alignment(run: Run) -> Check:
    """Check that the performance mart ends yesterday, or earlier by no more than the allowed lag."""
    name = "presentation_alignment"
    expected_date = f"DATE '{run.yesterday}'"
    lag_days = f"CAST(datediff({expected_date}, {PERFORMANCE}_last_date) AS BIGINT)"
    max_lag_days = client_threshold_expr(name, 0)
    return Check(
        name,
        CRITICAL,
        passed=f"{lag_days} BETWEEN 0 AND {max_lag_days}",
        findings={
            "value": f"{PERFORMANCE}_last_date",
            "lag_days": lag_days,
            "threshold": max_lag_days,
        },
        mart=PERFORMANCE,
        reported_threshold=f"named_struct('expected_date', {expected_date}, 'max_lag_days', {max_lag_days})",
    )


def row_count(mart: str) -> Check:
    """Check that the mart meets the client's minimum row count."""
    name = f"{mart}_row_count"
    num_rows = f"coalesce({mart}_rows, 0)"
    min_rows = client_threshold_expr(name, 1)
    return Check(
        name,
        CRITICAL,
        f"{num_rows} >= {min_rows}",
        {"value": num_rows, "threshold": min_rows},
        mart,
    )


def build_key_nulls_check(mart: str) -> Check:
    """Check that the mart has no nulls in its key columns."""
    null_count = f"coalesce({mart}_null_keys, 0)"
    return Check(
        f"{mart}_nulls",
        CRITICAL,
        f"{null_count} = 0",
        {"value": null_count, "threshold": "0L"},
        mart,
    )


def spend_anomaly() -> Check:
    """Check that daily spend has no spikes in the window. The client's setting tunes detection."""
    return _build_window_count_check("spend_anomaly", "spikes", "0L", PERFORMANCE)


def build_reconciliation_flags_check() -> Check:
    """Check that flagged reconciliation rows in the window do not exceed the client's threshold."""
    name = "reconciliation_flag_count"
    return _build_window_count_check(
        name, "flags", client_threshold_expr(name, 0), RECONCILIATION
    )


def build_mart_checks(run: Run) -> list[Check]:
    """Return the checks that depend only on stored marts and settings."""
    return [
        presentation_alignment(run),
        *(row_count(mart) for mart in MART_SOURCES),
        *(build_key_nulls_check(mart) for mart in MART_KEYS),
        spend_anomaly(),
        build_reconciliation_flags_check(),
    ]


def build_all_checks(run: Run) -> list[Check]:
    """Return all checks for a full run, in report order."""
    return [
        expected_marts_built(),
        build_watermark_divergence_check(),
        *build_mart_checks(run),
    ]


def get_check_names() -> list[str]:
    """Return the check names that clients can use to override a threshold or severity."""
    return [check.name for check in build_all_checks(DEFAULT_RUN)]


def findings(metrics_df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Return one typed row per client and applicable check. Checks must share a findings schema."""
    results_expr = _applicable_results_expr(
        check.outcome(check.findings) for check in checks
    )
    results_df = metrics_df.selectExpr("client_id", f"inline({results_expr})")
    return results_df.withColumnRenamed("check", "check_name")


def evaluate_checks(metrics_df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Add `checks` and `run_status` columns for each client. Only critical failures fail the run.

    A client with a `fault` skips the checks and fails the execution check, with the fault as its
    value.
    """
    execution_failure_expr = f"""named_struct('check', '{EXECUTION_CHECK}', 'severity', '{CRITICAL}',
        'value', fault::VARIANT, 'threshold', '{EXECUTION_THRESHOLD}'::VARIANT, 'passed', false)"""
    results_expr = _applicable_results_expr(
        check.outcome(check.reported()) for check in checks
    )
    checks_expr = f"if(fault IS NULL, {results_expr}, array({execution_failure_expr}))"
    has_critical_failure = (
        f"exists(checks, item -> NOT item.passed AND item.severity = '{CRITICAL}')"
    )
    return metrics_df.withColumn("checks", expr(checks_expr)).withColumn(
        "run_status", expr(f"if({has_critical_failure}, 'failed', 'success')")
    )


def explode_check_results(results_df: DataFrame) -> DataFrame:
    """Explode `evaluate_checks` output to one row per client and check, with values as strings."""
    return results_df.selectExpr(
        "client_id", "inline(checks)", "run_status"
    ).selectExpr(
        "client_id",
        "`check` AS check_name",
        "severity",
        "CAST(value AS STRING) AS value",
        "CAST(threshold AS STRING) AS threshold",
        "passed",
        "run_status",
    )


def _build_window_count_check(
    name: str, metric_prefix: str, threshold_expr: str, mart: str
) -> Check:
    window_count = f"coalesce({metric_prefix}_in_window, 0)"
    finding_exprs = {
        "value": window_count,
        "history_total": f"coalesce({metric_prefix}_in_history, 0)",
        "threshold": threshold_expr,
    }
    return Check(name, WARN, f"{window_count} <= {threshold_expr}", finding_exprs, mart)


def _applicable_results_expr(result_exprs: Iterable[str]) -> str:
    return f"filter(array({', '.join(result_exprs)}), outcome -> outcome IS NOT NULL)"
