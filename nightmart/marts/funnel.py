"""The funnel mart: spend, sessions, bookings and booking revenue per client and day."""

from pyspark.sql import DataFrame

from nightmart.functions.money import to_money_decimal
from nightmart.marts.calendar import CLIENT_DAY_KEY, shift_dates
from nightmart.marts.days import (
    SOURCE_DAY_KEY,
    aggregate_daily_bookings,
    aggregate_daily_web,
)
from nightmart.operators.combine import (
    aggregate_on_spine,
    add_ratio_metrics,
    stack,
    zero_fill,
)
from nightmart.sources.schemas import conform_to_schema

BOOKING_FUNNEL_SCHEMA = """client_id STRING, date DATE, spend DOUBLE, ga4_sessions BIGINT,
    appointments_booked BIGINT, appointments_completed BIGINT, no_shows BIGINT,
    booking_revenue DOUBLE, cost_per_booking DOUBLE, revenue_per_spend_dollar DOUBLE"""

FUNNEL_RATIO_SPECS = {
    "cost_per_booking": ("spend", "appointments_booked", 2),
    "revenue_per_spend_dollar": ("booking_revenue", "spend", 4),
}


def booking_funnel(
    performance: DataFrame,
    web: DataFrame,
    bookings: DataFrame,
    shifts: DataFrame | None = None,
) -> DataFrame:
    """Build the funnel mart, with one row per client and day present in any input.

    `shifts` must match the shifts used to build `performance`. Rows with a null date collapse into
    one zero-filled row per client, which the null check then reports.
    """
    source_totals = stack(
        [
            aggregate_daily_web(web).select(*SOURCE_DAY_KEY, "ga4_sessions"),
            aggregate_daily_bookings(bookings),
        ]
    )
    daily_totals = aggregate_on_spine(
        [
            performance.select(
                *CLIENT_DAY_KEY, to_money_decimal("spend").alias("spend")
            ),
            shift_dates(source_totals, shifts).drop("source_date"),
        ],
        CLIENT_DAY_KEY,
    )
    measures = [name for name in daily_totals.columns if name not in CLIENT_DAY_KEY]
    masked_totals = daily_totals.selectExpr(
        *CLIENT_DAY_KEY, *(f"if(date IS NULL, NULL, {m}) AS {m}" for m in measures)
    )
    return conform_to_schema(
        zero_fill(add_ratio_metrics(masked_totals, FUNNEL_RATIO_SPECS), measures),
        BOOKING_FUNNEL_SCHEMA,
    )
