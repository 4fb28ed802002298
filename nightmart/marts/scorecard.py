"""Scorecard mart: each client's rolling-window totals, and their historical backfill."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import array_contains, col, count, expr, lit, try_sum, when

from nightmart.functions.money import to_money_decimal
from nightmart.marts.calendar import (
    CLIENT_KEY,
    CLIENT_DAY_KEY,
    FUNNEL,
    SCORECARD,
    WINDOW_DAYS_SQL,
    WindowRanges,
    filter_clients_for_mart,
    shift_dates,
    aggregate_window_totals,
)
from nightmart.marts.days import (
    SOURCE_DAY_KEY,
    aggregate_daily_activity,
    aggregate_daily_web,
)
from nightmart.operators.combine import aggregate_on_spine, add_ratio_metrics
from nightmart.operators.trailing import TrailingFrames
from nightmart.sources.inputs import DailyTables
from nightmart.sources.schemas import conform_to_schema

KPI_SUMMARY_SCHEMA = """client_id STRING, rolling_window_days BIGINT, window_start DATE, window_end DATE,
    spend DOUBLE, clicks BIGINT, impressions BIGINT, ga4_sessions BIGINT, ga4_purchases BIGINT,
    ga4_revenue DOUBLE, platform_conversions BIGINT, cost_per_booking DOUBLE, no_show_rate DOUBLE,
    reconciliation_flag_count BIGINT"""

KPI_HISTORY_SCHEMA = """client_id STRING, window_end DATE, days_with_data BIGINT, spend DOUBLE,
    clicks BIGINT, platform_conversions BIGINT, sessions BIGINT, purchases BIGINT,
    web_revenue DOUBLE, appointments_booked BIGINT, no_shows BIGINT, cost_per_booking DOUBLE,
    no_show_rate DOUBLE, previous_spend DOUBLE, previous_booked BIGINT"""

BOOKING_RATIO_SPECS = {
    "cost_per_booking": ("spend", "appointments_booked", 2),
    "no_show_rate": ("no_shows", "appointments_booked", 4),
}

AD_DELIVERY_METRICS = ["clicks", "impressions", "platform_conversions"]


def kpi_summary(
    ad_metrics: DataFrame,
    bookings: DataFrame,
    web: DataFrame,
    calendar: DataFrame,
    window_ranges: WindowRanges,
) -> DataFrame:
    """Return one row per client that has the sources required for a scorecard.

    `window_ranges` must be derived from `calendar`. `ad_metrics` holds spend rounded to cents,
    delivery metrics and reconciliation flags, and `bookings` holds appointments, both by client
    and `date`. Web metrics come from the raw rows to avoid fan-out from the campaign join. Only
    dates within some client's window are read, and they are aggregated before the join to clients.
    Sums over an empty window are null, as are rates for clients without a booking system.
    """
    clients = filter_clients_for_mart(calendar, SCORECARD)
    flags = col("is_flagged").cast("int").alias("flags")
    ad_metrics, bookings = (
        window_ranges.shown.cut(df, "date") for df in (ad_metrics, bookings)
    )
    metric_dfs = [
        ad_metrics.select(
            *CLIENT_DAY_KEY,
            to_money_decimal("spend").alias("spend"),
            *AD_DELIVERY_METRICS,
            flags,
        ),
        bookings.select(*CLIENT_DAY_KEY, "appointments_booked", "no_shows"),
        shift_dates(
            aggregate_daily_web(window_ranges.observed.cut(web, "source_date")), clients
        ).drop("source_date"),
    ]
    has_booking_system = array_contains("expected_marts", FUNNEL)
    window_totals = aggregate_window_totals(
        aggregate_on_spine(metric_dfs, CLIENT_DAY_KEY), clients
    ).withColumns(
        {
            "appointments_booked": when(has_booking_system, col("appointments_booked")),
            "no_shows": expr("coalesce(no_shows, 0)"),
            "reconciliation_flag_count": expr("coalesce(flags, 0)"),
        }
    )
    return conform_to_schema(
        add_ratio_metrics(window_totals, BOOKING_RATIO_SPECS), KPI_SUMMARY_SCHEMA
    )


def compute_kpi_history(daily: DailyTables, deployments: DataFrame) -> DataFrame:
    """Compute rolling and previous-period totals as of each historical date. Dates are not shifted."""
    activity = (
        aggregate_daily_activity(daily)
        .filter("source_date IS NOT NULL")
        .withColumn("days_with_data", lit(1))
    )
    frames = TrailingFrames(
        CLIENT_KEY, "datediff(source_date, DATE '0001-01-01')", WINDOW_DAYS_SQL
    )

    def rolling_sum(measure: str, frame: WindowSpec) -> Column:
        value = expr(f"if({WINDOW_DAYS_SQL} >= 1, {measure}, NULL)")
        is_empty = count(value).over(frame) == 0
        return when(is_empty, 0).otherwise(try_sum(value).over(frame))

    current_frame = frames.current()
    previous_frame = frames.previous()
    rolling_totals = frames.prepare(
        activity.join(deployments, CLIENT_KEY, "left")
    ).select(
        "client_id",
        col("source_date").alias("window_end"),
        *(
            rolling_sum(name, current_frame).alias(name)
            for name in activity.columns
            if name not in SOURCE_DAY_KEY
        ),
        rolling_sum("spend", previous_frame).alias("previous_spend"),
        rolling_sum("appointments_booked", previous_frame).alias("previous_booked"),
    )
    return conform_to_schema(
        add_ratio_metrics(rolling_totals, BOOKING_RATIO_SPECS), KPI_HISTORY_SCHEMA
    )
