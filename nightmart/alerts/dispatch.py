"""Sync issues with each client's latest run: keep one open while alerting, close it when clean.

This module sends nothing. Messages are written to an outbox table for downstream delivery.
"""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    format_string,
    get_json_object,
    isnull,
    lit,
)

from nightmart.alerts.decisions import add_alert_decisions
from nightmart.alerts.digests import (
    DATED_TITLE_SEPARATOR,
    chat_summary,
    issue_title,
    item_table,
)
from nightmart.functions.dates import collect_distinct_dates, to_utc_date
from nightmart.marts.calendar import CLIENT_KEY
from nightmart.operators.combine import stack
from nightmart.operators.joins import join_on, anti_join
from nightmart.operators.ranking import top_k_per_group
from nightmart.quality.history import RUN_ORDER
from nightmart.quality.reports import UNKNOWN_CLIENT, ReportHistory
from nightmart.quality.settings import REFUSED
from nightmart.run import Run
from nightmart.sources.inputs import InputTables
from nightmart.sources.scratch import materialize
from nightmart.sources.warehouse import Warehouse

ISSUES_SCHEMA = """client_id STRING, issue_number BIGINT, title STRING, issue_state STRING, action STRING,
    superseded_by BIGINT, run_id BIGINT"""
OUTBOX_SCHEMA = """client_id STRING, run_id BIGINT, run_day DATE, channel STRING, issue_number BIGINT,
    action STRING, title STRING, body STRING"""

_MESSAGE_KEY = ["client_id", "run_id", "channel", "issue_number"]
_ISSUE_CHANGE_KEY = ["client_id", "run_id", "issue_number"]
_CHANNEL_COLUMNS = ["issue_alerts", "chat_alerts"]


class AlertDispatcher:
    """Maintains the issue and outbox tables of a warehouse.

    Open issues have their own partition and closed issues are partitioned by close date, so a
    dispatch never rewrites the full history.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        partition_sql = (
            "if(issue_state = 'open', 'open', coalesce(string(closed_on), 'imported'))"
        )
        schema = f"{ISSUES_SCHEMA}, closed_on DATE, shelf STRING"
        self.issues = warehouse.table(
            "alerts/issues", schema, shelf=expr(partition_sql)
        )
        self.outbox = warehouse.table(
            "alerts/outbox", OUTBOX_SCHEMA, run_day=col("run_day")
        )

    def import_issues(self, tracker_issues: DataFrame) -> None:
        """Overwrite the issue table with the tracker's current issues."""
        null_columns = (
            f"NULL AS {name}" for name in ("superseded_by", "run_id", "closed_on")
        )
        self.issues.replace(
            tracker_issues.selectExpr("*", "'none' AS action", *null_columns)
        )

    def dispatch(self, routes: DataFrame, runs: DataFrame) -> None:
        """Merge the latest decisions into the issue table and queue their messages. Idempotent.

        `routes` holds each client's issue_alerts and chat_alerts flags. The outbox is written
        first, so if the job fails between the two writes, a retry computes the same changes and
        upserts the same messages.
        """
        notifications = materialize(get_latest_notifications(routes, runs))
        partitions = {
            f"shelf={value}"
            for value in ("open", *collect_distinct_dates(notifications, "run_day"))
        }

        def merge_and_enqueue(stored_issues: DataFrame) -> DataFrame:
            is_open = col("shelf") == "open"
            merged = materialize(
                merge_issues(stored_issues.filter(is_open), notifications)
            )
            self.outbox.upsert(
                build_outbox_messages(merged, notifications), _MESSAGE_KEY
            )
            return stack(
                [
                    anti_join(
                        stored_issues.filter(~is_open), merged, _ISSUE_CHANGE_KEY
                    ),
                    merged,
                ]
            )

        self.issues.revise(merge_and_enqueue, partitions)

    def dispatch_run(
        self, inputs: InputTables, run: Run, outcome: str | None = None
    ) -> None:
        """Dispatch alerts for a run's stored reports, using the routes in its settings.

        A client with rejected or missing settings always gets an issue, so a bad configuration
        cannot suppress its own alert. If no settings are readable, the issue is assigned to the
        client 'unknown'.
        """
        history = ReportHistory(self._warehouse)
        try:
            configured_routes = materialize(
                inputs["deployments"].select(*CLIENT_KEY, *_CHANNEL_COLUMNS)
            )
        except (Py4JJavaError, PySparkException):
            configured_routes = inputs.spark.sql(
                f"VALUES ('{UNKNOWN_CLIENT}', true, false)"
            )
        reason = get_json_object("report", "$.checks[0].value")
        config_failures = history.latest(run).filter(
            reason.startswith(REFUSED) | isnull("client_id")
        )
        forced_routes = config_failures.selectExpr(
            f"coalesce(client_id, '{UNKNOWN_CLIENT}')", "true", "false"
        )
        routes = (
            configured_routes.union(forced_routes)
            .toDF(*CLIENT_KEY, *_CHANNEL_COLUMNS)
            .groupBy(CLIENT_KEY)
            .agg(*(bool_or(name).alias(name) for name in _CHANNEL_COLUMNS))
        )
        self.dispatch(routes, history.as_runs(run, routes, outcome))


def get_latest_notifications(routes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the alert decision, message text and channels for each routed client's latest run."""
    latest_runs = top_k_per_group(
        runs, CLIENT_KEY, [desc(name) for name in RUN_ORDER], 1, "recency"
    )
    routed_runs = latest_runs.join(
        routes.select(*CLIENT_KEY, *_CHANNEL_COLUMNS), CLIENT_KEY
    )
    heading = format_string(
        "The run of %s ended with status `%s`.", "report_date", "status"
    )
    return add_alert_decisions(routed_runs).select(
        "client_id",
        col("run_id").alias("latest_run_id"),
        to_utc_date("finished_at").alias("run_day"),
        "issue_alerts",
        "chat_alerts",
        "should_alert",
        "report_date",
        chat_summary().alias("summary"),
        concat_ws("\n\n", heading, item_table()).alias("digest"),
    )


def merge_issues(issues: DataFrame, notifications: DataFrame) -> DataFrame:
    """Apply notifications to issues, skipping clients whose latest run was already applied.

    If a client has several open alert issues, prefer the one with the stable title, then the
    newest.
    """
    has_stable_title = col("title") == issue_title()
    has_dated_title = col("title").startswith(
        concat(issue_title(), lit(DATED_TITLE_SEPARATOR))
    )
    flagged_issues = issues.withColumns(
        {
            "is_stable": has_stable_title,
            "is_match": (col("issue_state") == "open")
            & (has_stable_title | has_dated_title),
        }
    )
    decision_columns = [*CLIENT_KEY, "latest_run_id", "run_day", "should_alert"]
    issue_decisions = notifications.filter("issue_alerts").select(decision_columns)
    client_state = (
        join_on(flagged_issues, issue_decisions, CLIENT_KEY, "inner")
        .groupBy(CLIENT_KEY)
        .agg(
            expr(
                "max(struct(is_stable, issue_number)) FILTER (WHERE is_match) AS kept"
            ),
            expr("bool_or(run_id <=> latest_run_id) AS has_acted"),
        )
    )
    pending_decisions = issue_decisions.join(client_state, CLIENT_KEY, "left").filter(
        "NOT has_acted <=> true"
    )
    existing_issues = (
        join_on(flagged_issues, pending_decisions, CLIENT_KEY)
        .selectExpr(
            "*",
            """CASE WHEN latest_run_id IS NULL OR NOT is_match THEN NULL
                    WHEN NOT should_alert THEN 'resolved'
                    WHEN issue_number <=> kept.issue_number THEN 'updated'
                    ELSE 'superseded' END AS change""",
        )
        .withColumn("stable_title", issue_title())
        .selectExpr(
            "client_id",
            "issue_number",
            "if(change = 'updated', stable_title, title) AS title",
            "if(change IN ('resolved', 'superseded'), 'closed', issue_state) AS issue_state",
            "coalesce(change, action) AS action",
            "if(change = 'superseded', kept.issue_number, superseded_by) AS superseded_by",
            "if(change IS NULL, run_id, latest_run_id) AS run_id",
            "if(change IN ('resolved', 'superseded'), run_day, NULL) AS closed_on",
        )
    )
    new_issues = (
        pending_decisions.filter("should_alert AND kept IS NULL")
        .selectExpr(
            "client_id",
            "'open' AS issue_state",
            "'created' AS action",
            "latest_run_id AS run_id",
        )
        .withColumn("title", issue_title())
    )
    return stack([existing_issues, new_issues])


def build_outbox_messages(issues: DataFrame, notifications: DataFrame) -> DataFrame:
    """Build a comment for each issue changed by a latest run, plus chat alerts where enabled."""
    notifications = notifications.withColumnRenamed("latest_run_id", "run_id")
    run_columns = ["client_id", "run_id", "run_day"]
    issue_comments = join_on(
        issues, notifications, [*CLIENT_KEY, "run_id"], "inner"
    ).selectExpr(
        *run_columns,
        "'issue' AS channel",
        "issue_number",
        "action",
        "title",
        """CASE action
               WHEN 'resolved' THEN concat('Closing: the run of ', report_date, ' was clean.')
               WHEN 'superseded' THEN concat('Closing: this alert continues in ',
                   coalesce(concat('#', superseded_by), 'a new issue'), '.')
               ELSE digest END AS body""",
    )
    chat_messages = notifications.filter("chat_alerts AND should_alert").selectExpr(
        *run_columns, "'chat' AS channel", "'notified' AS action", "summary AS body"
    )
    return stack([issue_comments, chat_messages])
