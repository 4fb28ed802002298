"""Per-client date shifts, reporting windows and expected marts.

`source_date` is the event date. A mart's `date` is the event date plus the client's shift, which
moves its latest data to the day before the run. Windows are expressed in terms of `date`.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    date_add,
    date_from_unix_date,
    expr,
    lit,
)

from nightmart.functions.dates import truncate_to_week
from nightmart.functions.measures import nullable_sums
from nightmart.operators.combine import stack
from nightmart.operators.joins import join_on
from nightmart.run import Run
from nightmart.sources.inputs import DailyTables, InputTables
from nightmart.sources.schemas import ADS, BOOKINGS, CATEGORIES, WEB
from nightmart.sources.scratch import materialize

CLIENT_KEY = ["client_id"]
CLIENT_DAY_KEY = ["client_id", "date"]
WINDOW_DAYS_SQL = "coalesce(rolling_window_days, 28)"

PERFORMANCE = "daily_performance"
RECONCILIATION = "reconciliation"
FUNNEL = "booking_funnel"
SCORECARD = "kpi_summary"

# Source categories required by each mart. Reports list the marts in this order.
MART_SOURCES = {
    PERFORMANCE: (WEB, ADS),
    RECONCILIATION: (WEB, ADS),
    SCORECARD: (WEB, ADS),
    FUNNEL: (WEB, ADS, BOOKINGS),
}

REPORTING_WINDOW_SCHEMA = """client_id STRING, shift_days BIGINT, watermark DATE,
    rolling_window_days BIGINT, window_start DATE, window_end DATE"""

# The raw measures that the marts sum, and the magnitude at which those sums risk overflow.
_MEASURES_BY_SOURCE = {
    WEB: ("sessions", "purchases", "purchase_revenue"),
    ADS: ("impressions", "clicks", "spend", "platform_reported_conversions"),
    BOOKINGS: (
        "appointments_booked",
        "appointments_completed",
        "no_shows",
        "booking_revenue",
    ),
}
MAX_MAGNITUDE = 1e18


class DayRange(NamedTuple):
    """An inclusive date range in days since the Unix epoch. Empty if the bounds are None."""

    first: int | None
    last: int | None

    def cut(self, df: DataFrame, date_col: str) -> DataFrame:
        """Filter to the range. The bounds are pushed down to the scan and prune week partitions."""
        first, last = (date_from_unix_date(lit(bound).cast("int")) for bound in self)
        if "week" in df.columns:
            df = df.filter(col("week").between(truncate_to_week(first), last))
        return df.filter(col(date_col).between(first, last))


class WindowRanges(NamedTuple):
    """The smallest range covering all client windows, in source (`observed`) and mart (`shown`) dates."""

    observed: DayRange
    shown: DayRange


def compute_date_shifts(
    deployments: DataFrame, daily: DailyTables, run: Run
) -> DataFrame:
    """Return `latest_date` and `shift_days` for every client with raw rows, deployed or not."""
    latest_dates = (
        daily.source_dates()
        .groupBy(CLIENT_KEY)
        .agg(F.max("source_date").alias("latest_date"))
    )
    return latest_dates.join(deployments, CLIENT_KEY, "left").select(
        *CLIENT_KEY, "latest_date", _shift_days(run)
    )


def build_client_calendar(
    deployments: DataFrame, source_tables: DataFrame, daily: DailyTables, run: Run
) -> DataFrame:
    """Build one calendar row per deployed client in a single pass over the raw layer.

    `watermark` is the latest date reached by all of the client's configured source categories, and
    `newest_date` the latest reached by any. If a configured category has no dated rows, both are
    null, as is the window. `fault` holds an error message if the measures are too large to sum.
    """
    configured_sources = source_tables.selectExpr(
        "client_id", "source_category", "true AS listed"
    )
    category_stats = (
        stack(
            [
                *(
                    _select_dates_and_magnitudes(*table)
                    for table in daily.by_category().items()
                ),
                configured_sources,
            ]
        )
        .groupBy("client_id", "source_category")
        .agg(
            F.max("source_date").alias("max_date"),
            bool_or("listed").alias("listed"),
            F.sum("magnitude").alias("magnitude"),
        )
    )
    is_complete = "count_if(listed AND max_date IS NULL) = 0"
    client_stats = category_stats.groupBy(CLIENT_KEY).agg(
        expr("max(max_date) AS latest_date"),
        expr(
            f"if({is_complete}, min(max_date) FILTER (WHERE listed), NULL) AS watermark"
        ),
        expr(
            f"if({is_complete}, max(max_date) FILTER (WHERE listed), NULL) AS newest_date"
        ),
        expr(
            f"""map_from_entries(sort_array(collect_list(struct(source_category, max_date))
                FILTER (WHERE listed AND source_category IN {CATEGORIES}))) AS category_dates"""
        ),
        expr(
            f"""min(format_string('The %s figures add up to %.3g, too much to compute with.',
                source_category, magnitude)) FILTER (WHERE magnitude >= {MAX_MAGNITUDE}) AS fault"""
        ),
    )
    return deployments.join(client_stats, CLIENT_KEY, "left").select(
        "client_id",
        "dataset_prefix",
        "reconciliation_threshold_pct",
        "watermark",
        "newest_date",
        "category_dates",
        "fault",
        _shift_days(run),
        expr("date_add(watermark, shift_days) AS window_end"),
        expr(f"date_sub(window_end, {WINDOW_DAYS_SQL} - 1) AS window_start"),
        expr(f"{WINDOW_DAYS_SQL} AS rolling_window_days"),
        _expected_marts(),
    )


def materialize_date_shifts(inputs: InputTables, run: Run) -> DataFrame:
    """Materialize the result of `compute_date_shifts` for reuse in downstream joins."""
    return materialize(compute_date_shifts(inputs["deployments"], inputs.daily(), run))


def materialize_calendar(inputs: InputTables, run: Run) -> DataFrame:
    """Materialize the result of `build_client_calendar` for reuse in downstream joins."""
    deployments = inputs["deployments"]
    source_tables = inputs["source_tables"]
    calendar = build_client_calendar(deployments, source_tables, inputs.daily(), run)
    return materialize(calendar.drop("fault"))


def compute_window_ranges(calendar: DataFrame) -> WindowRanges:
    """Return the date ranges a job must scan to cover these clients' windows."""
    bounds = calendar.selectExpr(
        "min(unix_date(window_start) - shift_days)",
        "max(unix_date(watermark))",
        "min(unix_date(window_start))",
        "max(unix_date(window_end))",
    ).first()
    return WindowRanges(DayRange(*bounds[:2]), DayRange(*bounds[2:]))


def filter_clients_for_mart(calendar: DataFrame, mart: str) -> DataFrame:
    """Filter the calendar to clients that have the sources required by `mart`."""
    return calendar.filter(array_contains("expected_marts", mart))


def shift_dates(df: DataFrame, shifts: DataFrame | None) -> DataFrame:
    """Set `date` to the shifted `source_date`, keeping only the clients in `shifts`.

    If `shifts` is None, all rows are kept and `date` is unshifted.
    """
    if shifts is None:
        return df.withColumn("date", col("source_date"))
    joined = join_on(df, shifts.select(*CLIENT_KEY, "shift_days"), CLIENT_KEY, "inner")
    return joined.withColumn("date", date_add("source_date", "shift_days")).drop(
        "shift_days"
    )


def add_window_flag(
    df: DataFrame, windows: DataFrame, without_window: bool
) -> DataFrame:
    """Add an `in_window` flag that is true when `date` is in the client's window, inclusive.

    `without_window` is the default for clients with a null window bound.
    """
    bounds = windows.select(*CLIENT_KEY, "window_start", "window_end")
    return join_on(df, bounds, CLIENT_KEY).selectExpr(
        *df.columns,
        f"""if(window_start IS NULL OR window_end IS NULL, {without_window},
               coalesce(date BETWEEN window_start AND window_end, false)) AS in_window""",
    )


def filter_window_strict(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Filter to each client's window, dropping clients without one. Use for totals."""
    return (
        add_window_flag(df, windows, without_window=False)
        .filter("in_window")
        .drop("in_window")
    )


def filter_window_lenient(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Filter to each client's window, keeping all rows of clients without one. Use for checks."""
    return (
        add_window_flag(df, windows, without_window=True)
        .filter("in_window")
        .drop("in_window")
    )


def filter_unshifted_to_window(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep the daily totals whose shifted date would be in the client's window, without shifting."""
    windows = calendar.selectExpr(
        *CLIENT_KEY,
        "date_sub(window_start, shift_days) AS window_start",
        "watermark AS window_end",
    )
    return filter_window_strict(shift_dates(df, None), windows).drop("date")


def aggregate_window_totals(daily_totals: DataFrame, windows: DataFrame) -> DataFrame:
    """Add each client's in-window measure totals to `windows`, null if the window has no rows."""
    measures = [name for name in daily_totals.columns if name not in CLIENT_DAY_KEY]
    totals = (
        filter_window_strict(daily_totals, windows)
        .groupBy(CLIENT_KEY)
        .agg(*nullable_sums(*measures))
    )
    return windows.join(totals, CLIENT_KEY, "left")


def _select_dates_and_magnitudes(category: str, df: DataFrame) -> DataFrame:
    abs_measures = ", ".join(
        f"abs(double({name}))" for name in _MEASURES_BY_SOURCE[category]
    )
    return df.selectExpr(
        "client_id",
        f"'{category}' AS source_category",
        "source_date",
        f"greatest({abs_measures}) AS magnitude",
    )


def _shift_days(run: Run) -> Column:
    return expr(
        f"if(date_shift, datediff(DATE '{run.yesterday}', latest_date), 0) AS shift_days"
    )


def _expected_marts() -> Column:
    def build_mart_expr(mart: str) -> str:
        conditions = (
            f"map_contains_key(category_dates, '{name}')" for name in MART_SOURCES[mart]
        )
        return f"if({' AND '.join(conditions)}, '{mart}', NULL)"

    mart_exprs = ", ".join(build_mart_expr(mart) for mart in MART_SOURCES)
    return expr(f"array_compact(array({mart_exprs})) AS expected_marts")
