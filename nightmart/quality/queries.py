"""Named queries for individual data quality checks, source health and report history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightmart.marts.calendar import (
    MART_SOURCES,
    PERFORMANCE,
    RECONCILIATION,
    SCORECARD,
    build_client_calendar,
)
from nightmart.marts.days import aggregate_daily_mart_spend, aggregate_daily_spend
from nightmart.marts.reconciliation import compute_matched_counts, reconcile
from nightmart.marts.store import MartStore
from nightmart.operators.combine import stack
from nightmart.plans.transform import transform
from nightmart.quality import checks, drift, figures, freshness, history, raw_rows
from nightmart.run import DEFAULT_RUN, Run
from nightmart.sources.inputs import InputTables
from nightmart.sources.schemas import ADS, BOOKINGS, WEB
from nightmart.sources.scratch import materialize
from nightmart.sources.warehouse import Warehouse


def check_expected_marts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check that every expected mart exists, both midway through a build and at its end."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stage_by_mart = {RECONCILIATION: "partial", SCORECARD: "full"}
    snapshots: dict[str, DataFrame] = {}

    def snapshot_marts(mart: str) -> None:
        if mart in stage_by_mart:
            snapshots[stage_by_mart[mart]] = materialize(
                figures.built_marts(MartStore(warehouse))
            )

    calendar = transform(
        inputs["deployments"],
        inputs["source_tables"],
        inputs.daily(),
        warehouse,
        run,
        snapshot_marts,
    )

    def check_stage(stage: str) -> DataFrame:
        metrics = figures.join_check_metrics(
            calendar, inputs["check_settings"], snapshots[stage]
        )
        results = checks.findings(metrics, [checks.expected_marts_built()])
        return results.select(
            "client_id", lit(stage).alias("stage"), *results.columns[1:]
        )

    return stack(check_stage(stage) for stage in snapshots)


def check_watermark_divergence(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check that the watermarks of each client's source categories are at most a day apart."""
    inputs = InputTables(spark, data_dir)
    calendar = build_client_calendar(
        inputs["deployments"], inputs["source_tables"], inputs.daily(), run
    )
    metrics = figures.join_check_metrics(calendar, inputs["check_settings"])
    return checks.findings(metrics, [checks.build_watermark_divergence_check()])


def check_presentation_alignment(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check that each client's performance mart ends yesterday, within its allowed lag."""
    build = _ScratchMartBuild(InputTables(spark, data_dir), run, PERFORMANCE)
    return build.findings(
        [checks.presentation_alignment(run)], build.shape(PERFORMANCE)
    )


def check_row_counts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check that each client's marts meet their minimum row counts."""
    build = _ScratchMartBuild(InputTables(spark, data_dir), run)
    rules = [checks.row_count(mart) for mart in MART_SOURCES]
    return build.findings(rules, *map(build.shape, MART_SOURCES))


def check_key_nulls(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check each client's marts for rows with a null date, platform or campaign."""
    build = _ScratchMartBuild(InputTables(spark, data_dir), run)
    rules = [checks.build_key_nulls_check(mart) for mart in checks.MART_KEYS]
    return build.findings(rules, *map(build.shape, checks.MART_KEYS))


def check_spend_anomaly(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check for daily spend spikes within each client's reporting window."""
    inputs = InputTables(spark, data_dir)
    build = _ScratchMartBuild(inputs, run, PERFORMANCE)
    daily_spend = aggregate_daily_mart_spend(build.marts[PERFORMANCE])
    spike_counts = figures.count_spend_spikes(
        daily_spend, inputs.settings(), build.calendar
    )
    return build.findings([checks.spend_anomaly()], spike_counts)


def check_reconciliation_flags(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check the number of flagged reconciliation rows in each client's window against its limit."""
    build = _ScratchMartBuild(InputTables(spark, data_dir), run, RECONCILIATION)
    flagged_counts = figures.count_flagged_rows(
        build.marts[RECONCILIATION], build.calendar
    )
    return build.findings([checks.build_reconciliation_flags_check()], flagged_counts)


def reconciliation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days where platform conversions disagree with web purchases."""
    inputs = InputTables(spark, data_dir)
    matched_counts = compute_matched_counts(inputs[ADS], inputs[WEB])
    return drift.find_flagged_streaks(reconcile(matched_counts, inputs["deployments"]))


def source_max_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's latest date, exposing stale or empty sources masked by a fresh one."""
    inputs = InputTables(spark, data_dir)
    return freshness.compute_source_freshness(inputs["source_tables"], inputs.daily())


def source_gaps(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find interior and trailing date gaps in every configured raw table."""
    inputs = InputTables(spark, data_dir)
    return freshness.source_gaps(inputs["source_tables"], inputs.daily(), run)


def table_backlog(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the date range each configured table needs to backfill through yesterday."""
    inputs = InputTables(spark, data_dir)
    return freshness.compute_table_backlog(inputs["source_tables"], inputs.daily(), run)


def rows_with_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw daily rows with a null date or label, along with their source table."""
    return raw_rows.find_rows_with_null_keys(InputTables(spark, data_dir).daily())


def missing_ad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per ad table that are missing the join key, spend or all count metrics."""
    return raw_rows.count_missing_ad_values(InputTables(spark, data_dir)[ADS])


def ad_row_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each platform's credits, free clicks and other anomalous rows, with their spend."""
    return raw_rows.summarize_ad_row_conditions(InputTables(spark, data_dir)[ADS])


def booking_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments per booking table that are neither completed nor no-shows."""
    return raw_rows.compute_booking_balance(InputTables(spark, data_dir)[BOOKINGS])


def read_quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report history as one row per check, and quarantine malformed reports."""
    parsed = materialize(
        history.parse_reports(InputTables(spark, data_dir)["run_reports"])
    )
    malformed = parsed.filter("report IS NOT NULL").select(*history.RUN_KEYS, "report")
    Warehouse.scratch(spark).store("quarantine/run_reports", malformed)
    return history.explode_report_checks(parsed)


def reported_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window and all-history totals reported by each past run."""
    return history.extract_report_metadata(InputTables(spark, data_dir)["run_reports"])


def check_failure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently failing, persistently failing or flapping checks in the report history."""
    return history.check_failure_history(InputTables(spark, data_dir)["run_reports"])


def extraction_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw tables whose row count dropped by more than half between consecutive runs."""
    return history.extraction_volume_drops(InputTables(spark, data_dir)["run_reports"])


class _ScratchMartBuild:
    """Builds marts in a scratch warehouse so that a single check can run against them."""

    def __init__(self, inputs: InputTables, run: Run, up_to: str | None = None):
        warehouse = Warehouse.scratch(inputs.spark)
        sources = inputs["deployments"], inputs["source_tables"], inputs.daily()
        self._check_settings = inputs["check_settings"]
        self.calendar = transform(*sources, warehouse, run, up_to=up_to)
        self.marts = MartStore(warehouse)

    def shape(self, mart: str) -> DataFrame:
        return figures.profile_mart(mart, self.marts[mart])

    def findings(self, rules: list[checks.Check], *metric_dfs: DataFrame) -> DataFrame:
        built_marts = figures.built_marts(self.marts)
        metrics = figures.join_check_metrics(
            self.calendar, self._check_settings, built_marts, *metric_dfs
        )
        return checks.findings(metrics, rules)
