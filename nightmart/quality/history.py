"""Parse historical quality reports, tolerating missing or malformed ones, and compute trends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    inline_outer,
    schema_of_variant,
    struct,
    transform,
    try_sum,
    when,
    zip_with,
)

from nightmart.functions.dates import parse_iso_date, parse_iso_timestamp
from nightmart.functions.json_text import (
    plain_notation_sql,
    parse_strict_object,
    parse_json_fields,
    to_json_object,
    parse_array_objects,
    evaluate_once,
    parse_well_formed_object,
)
from nightmart.functions.money import ratio
from nightmart.operators.ordering import has_skewed_group, previous_row, scan
from nightmart.operators.spells import find_failure_streaks
from nightmart.quality.checks import WARN

RUN_KEYS = ["run_id", "client_id", "finished_at"]
RUN_ORDER = ["finished_at", "run_id"]

_CHECK_SCHEMA = (
    "`check` STRING, severity STRING, value STRING, threshold STRING, passed BOOLEAN"
)
_QUOTED_OBJECT_PATTERN = r'"(\{|\\u007[bB])'


def parse_reports(runs: DataFrame) -> DataFrame:
    """Add `readable`, `report_status`, `generated_at` (unparsed) and `checks` to each run.

    A report is readable if it is a well-formed JSON object. Unreadable reports yield no parsed
    fields, and only they retain their raw `report` text. `checks` holds the objects in the report's
    `checks` array. Severity is upper-cased and defaults to 'WARN'; only JSON true counts as passed.
    """
    header_schema = "generated_at STRING, pipeline_status STRING"

    def parse_check_items(partial_report: Column) -> Column:
        items = parse_array_objects(
            _drop_quoted_objects(partial_report["checks"]), _CHECK_SCHEMA
        )
        return partial_report.withField("checks", items)

    parsed = coalesce(
        parse_strict_object(
            "report", f"{header_schema}, checks ARRAY<STRUCT<{_CHECK_SCHEMA}>>"
        ),
        parse_well_formed_object(
            "report", f"{header_schema}, checks ARRAY<STRING>", parse_check_items
        ),
    )
    return runs.select("*", evaluate_once(parsed).alias("parsed")).selectExpr(
        "* EXCEPT (report, parsed)",
        "parsed IS NOT NULL AS readable",
        """CASE WHEN report IS NULL THEN 'missing' WHEN parsed IS NULL THEN 'unreadable'
                ELSE parsed.pipeline_status END AS report_status""",
        "parsed.generated_at",
        f"""transform(array_compact(coalesce(parsed.checks, array())), item -> struct(
                item.`check` AS `check`, upper(coalesce(item.severity, '{WARN}')) AS severity,
                {plain_notation_sql("item.value", "report")} AS value,
                {plain_notation_sql("item.threshold", "report")} AS threshold,
                item.passed <=> true AS passed)) AS checks""",
        "if(parsed IS NULL, report, NULL) AS report",
    )


def explode_report_checks(parsed_df: DataFrame) -> DataFrame:
    """Return one row per run and check, numbered from 1. A run with no checks gets position 0."""
    timestamped_df = parsed_df.withColumn(
        "generated_at", parse_iso_timestamp(col("generated_at"))
    )
    return timestamped_df.selectExpr(
        "*", "posexplode_outer(checks) AS (place, item)"
    ).selectExpr(
        "run_id",
        "coalesce(place + 1, 0) AS position",
        "client_id",
        "report_status",
        "generated_at",
        "item.`check` AS check_name",
        "item.severity",
        "item.value",
        "item.threshold",
        "item.passed",
    )


def extract_report_metadata(runs: DataFrame) -> DataFrame:
    """Extract each readable report's window and historical totals as columns and a JSON `note`."""
    metadata_schema = """metadata STRUCT<window_start STRING, window_end STRING,
        historical_totals STRUCT<spend_anomaly BIGINT, reconciliation_flag_count BIGINT>>"""
    metadata_df = (
        runs.select(
            *RUN_KEYS,
            evaluate_once(parse_well_formed_object("report", metadata_schema)).alias(
                "parsed"
            ),
        )
        .filter("parsed IS NOT NULL")
        .select(
            *RUN_KEYS,
            parse_iso_date(col("parsed.metadata.window_start")).alias("window_start"),
            parse_iso_date(col("parsed.metadata.window_end")).alias("window_end"),
            col("parsed.metadata.historical_totals.spend_anomaly").alias("spikes"),
            col("parsed.metadata.historical_totals.reconciliation_flag_count").alias(
                "flags"
            ),
        )
    )
    note = to_json_object(
        **{name: col(name) for name in ("window_end", "spikes", "flags")}
    )
    return metadata_df.withColumn("note", note)


def check_failure_history(runs: DataFrame) -> DataFrame:
    """Summarize failure counts, longest failure streak and pass/fail flips per client and check.

    Checks are deduplicated within a run: a check counts once and fails if any of its entries failed.
    """
    results_df = (
        parse_reports(runs)
        .selectExpr(
            *RUN_KEYS,
            "array_distinct(filter(checks, item -> NOT item.passed).`check`) AS failing",
            "array_except(checks.`check`, failing) AS passing",
        )
        .selectExpr(
            *RUN_KEYS,
            """inline(concat(
                   transform(failing, name -> struct(name AS check_name, true AS failed)),
                   transform(passing, name -> struct(name AS check_name, false AS failed))))""",
        )
        .filter("check_name IS NOT NULL")
    )
    check_keys = ["client_id", "check_name"]
    streaks_df = find_failure_streaks(
        results_df,
        check_keys,
        RUN_ORDER,
        "failed",
        has_skewed_group(runs, ["client_id"]),
    )
    return streaks_df.groupBy(*check_keys).agg(
        expr("sum(failures) + count(recovery) AS runs"),
        expr("sum(failures) AS failures"),
        expr("""count_if(failures > 0 AND earlier_successes > 0)
               + count_if(failures > 0 AND recovery IS NOT NULL) AS flips"""),
        expr("max(failures) AS longest_failing"),
        expr("max(last_failure.finished_at) AS last_failed_at"),
        expr("bool_or(recovery IS NULL) AS is_failing"),
    )


def extraction_volume_drops(runs: DataFrame) -> DataFrame:
    """Return raw table loads whose row count is less than half that of the previous load."""
    loads_df = (
        runs.select(*RUN_KEYS, inline_outer(_parse_extractions()))
        .select(*RUN_KEYS, inline("tables"))
        .filter("table_fqn IS NOT NULL AND rows_loaded IS NOT NULL")
        .groupBy(*RUN_KEYS, "table_fqn")
        .agg(try_sum("rows_loaded").alias("rows_loaded"))
    )
    with_previous_df = scan(
        loads_df,
        ["client_id", "table_fqn"],
        RUN_ORDER,
        split=has_skewed_group(runs, ["client_id"]),
        before=previous_row("run_id", "rows_loaded"),
    )
    return (
        with_previous_df.filter(
            "before.rows_loaded > 0 AND 2.0 * rows_loaded < before.rows_loaded"
        )
        .selectExpr(
            "run_id",
            "table_fqn",
            "client_id",
            "finished_at",
            "rows_loaded",
            "before.run_id AS previous_run_id",
            "before.rows_loaded AS previous_rows",
        )
        .withColumn("drop_share", ratio("previous_rows - rows_loaded", "previous_rows"))
    )


def _parse_extractions() -> Column:
    """Parse a report's extractions, each with the `tables` it loaded."""
    table_entry_schema = "table_fqn STRING, rows_loaded BIGINT"

    def parse_extraction_items(partial_report: Column) -> Column:
        extractions = parse_array_objects(
            partial_report["metadata"]["extractions"], "tables ARRAY<STRING>"
        )
        return transform(
            extractions,
            lambda extraction: struct(
                parse_array_objects(extraction["tables"], table_entry_schema).alias(
                    "tables"
                )
            ),
        )

    strict_schema = f"metadata STRUCT<extractions ARRAY<STRUCT<tables ARRAY<STRUCT<{table_entry_schema}>>>>>"
    return coalesce(
        parse_strict_object("report", strict_schema)["metadata"]["extractions"],
        parse_well_formed_object(
            "report",
            "metadata STRUCT<extractions ARRAY<STRING>>",
            parse_extraction_items,
        ),
    )


def _drop_quoted_objects(items: Column) -> Column:
    """Null out JSON strings that look like objects once unquoted.

    A regex guard limits the second parse to the few reports that need it.
    """
    variant_items = parse_json_fields("report", "checks ARRAY<VARIANT>")["checks"]
    non_string_items = zip_with(
        items,
        coalesce(variant_items, array()),
        lambda text, variant: when(
            ~schema_of_variant(variant).eqNullSafe("STRING"), text
        ),
    )
    return when(
        col("report").rlike(_QUOTED_OBJECT_PATTERN), non_string_items
    ).otherwise(items)
