"""Column expressions that format alert messages from `decisions.add_alert_decisions` output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    format_string,
    inline,
    lit,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

# Message templates. Existing issues are matched by title, so the title must never change.
TITLE_TEMPLATE = "Pipeline alert — %s"
DATED_TITLE_SEPARATOR = " — "
SUMMARY_TEMPLATE = "Pipeline alert for %s: status=%s. Checks: %s"
MAX_SUMMARY_ITEMS = 5
TABLE_HEADER = ("| Check | Severity | Value | Threshold |", "| --- | --- | --- | --- |")
TABLE_ROW_TEMPLATE = "| `%s` | `%s` | `%s` | `%s` |"
NULL_PLACEHOLDER = "None"


def issue_title() -> Column:
    """Return the client's stable issue title."""
    return format_string(TITLE_TEMPLATE, "client_id")


def chat_summary() -> Column:
    """Return a one-line summary with the status and up to `MAX_SUMMARY_ITEMS` failed checks."""
    check_labels = transform(
        F.slice("items", 1, MAX_SUMMARY_ITEMS),
        lambda item: format_string(
            "%s (%s)", _fill_null_text(item["check"]), item["severity"]
        ),
    )
    return format_string(
        SUMMARY_TEMPLATE, "client_id", "status", array_join(check_labels, ", ")
    )


def item_table() -> Column:
    """Return a Markdown table of all failed checks."""
    rows = transform(
        "items",
        lambda item: format_string(
            TABLE_ROW_TEMPLATE,
            _fill_null_text(item["check"]),
            item["severity"],
            _escape_table_cell(item["value"]),
            _escape_table_cell(item["threshold"]),
        ),
    )
    return concat_ws("\n", *map(lit, TABLE_HEADER), rows)


def build_digests(decisions: DataFrame) -> DataFrame:
    """Build the title, summary and failed-check table for each alerting run."""
    digest = struct(
        issue_title().alias("title"),
        chat_summary().alias("summary"),
        item_table().alias("item_table"),
    )
    # Filtering on `should_alert` directly would parse each report's checks a second time.
    digest_if_alerting = inline(when(col("should_alert"), array(digest)))
    return decisions.select("run_id", "client_id", digest_if_alerting)


def _fill_null_text(text: Column) -> Column:
    return coalesce(text, lit(NULL_PLACEHOLDER))


def _escape_table_cell(text: Column) -> Column:
    """Escape newlines and pipes so the text is safe inside a Markdown table cell."""
    single_line = regexp_replace(_fill_null_text(text), r"\r?\n", "<br>")
    return replace(single_line, lit("|"), lit(r"\|"))
