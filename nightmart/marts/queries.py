"""Named queries for the marts and for their intermediate stages, used to debug unexpected values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightmart.functions.dates import truncate_to_month, truncate_to_week
from nightmart.functions.measures import nullable_sums
from nightmart.functions.money import cast_decimals_to_double, to_money_decimal
from nightmart.marts import calendar, days, funnel, performance, scorecard
from nightmart.marts.calendar import CLIENT_KEY, CLIENT_DAY_KEY, shift_dates
from nightmart.marts.reconciliation import (
    classify_discrepancy,
    compute_matched_counts,
    aggregate_platform_daily,
    reconcile,
)
from nightmart.marts.store import MartStore
from nightmart.operators.combine import combine_summaries, add_ratio_metrics, zero_fill
from nightmart.operators.joins import semi_join
from nightmart.run import DEFAULT_RUN, Run
from nightmart.sources.inputs import InputTables
from nightmart.sources.schemas import ADS, BOOKINGS, WEB, conform_to_schema
from nightmart.sources.scratch import materialize
from nightmart.sources.warehouse import Warehouse
from nightmart.web.events import flatten, event_date_between


def daily_performance(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return daily spend, matched web metrics, cost per purchase and ROAS per ad campaign."""
    inputs = InputTables(spark, data_dir)
    mart_df = performance.daily_performance(
        inputs[ADS], inputs[WEB], calendar.materialize_date_shifts(inputs, run)
    )
    return _round_trip_mart(calendar.PERFORMANCE, mart_df)


def reconciliation(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare each platform's daily conversions with matched web purchases and flag discrepancies."""
    inputs = InputTables(spark, data_dir)
    counts = compute_matched_counts(
        inputs[ADS], inputs[WEB], calendar.materialize_date_shifts(inputs, run)
    )
    return _round_trip_mart(
        calendar.RECONCILIATION, reconcile(counts, inputs["deployments"])
    )


def booking_funnel(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return spend, sessions, bookings, completions, no-shows and revenue per client and day."""
    inputs = InputTables(spark, data_dir)
    daily = inputs.daily()
    shifts = calendar.materialize_date_shifts(inputs, run)
    spend = shift_dates(
        cast_decimals_to_double(days.aggregate_daily_spend(daily.ads)), shifts
    )
    return _round_trip_mart(
        calendar.FUNNEL, funnel.booking_funnel(spend, daily.web, daily.bookings, shifts)
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each client's totals and rates over the rolling window covered by all its sources."""
    return _build_scorecard_mart(InputTables(spark, data_dir), run)[calendar.SCORECARD]


def reporting_window(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each client's date shift, common watermark and rolling reporting window."""
    inputs = InputTables(spark, data_dir)
    clients = calendar.build_client_calendar(
        inputs["deployments"], inputs["source_tables"], inputs.daily(), run
    )
    return conform_to_schema(clients, calendar.REPORTING_WINDOW_SCHEMA)


def rolling_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling scorecard as of each historical date, with previous-period totals."""
    inputs = InputTables(spark, data_dir)
    return scorecard.compute_kpi_history(inputs.daily(), inputs["deployments"])


def web_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web side of the campaign join: traffic per day and lowercased campaign."""
    return cast_decimals_to_double(
        performance.aggregate_web_campaigns(InputTables(spark, data_dir)[WEB])
    )


def ad_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad side of the join: unrounded metrics per day, platform, campaign and raw key."""
    return cast_decimals_to_double(
        performance.aggregate_ad_campaigns(InputTables(spark, data_dir)[ADS])
    )


def matched_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined ad and web totals with their join key, before rounding and zero-filling."""
    inputs = InputTables(spark, data_dir)
    ad_totals = performance.aggregate_ad_campaigns(inputs[ADS])
    return cast_decimals_to_double(
        performance.match_campaigns(
            ad_totals, performance.aggregate_web_campaigns(inputs[WEB])
        )
    )


def platform_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return platform conversions and GA4 purchases per platform and source date."""
    inputs = InputTables(spark, data_dir)
    return aggregate_platform_daily(compute_matched_counts(inputs[ADS], inputs[WEB]))


def campaign_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ad campaign over all dates to trace the source of a platform's discrepancy."""
    inputs = InputTables(spark, data_dir)
    campaigns = (
        compute_matched_counts(inputs[ADS], inputs[WEB])
        .groupBy("client_id", "platform", "campaign_name")
        .agg(*nullable_sums("ga4_purchases", "platform_conversions"))
    )
    return classify_discrepancy(campaigns, inputs["deployments"])


def booking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings, completions, no-shows and revenue per client and source date."""
    return cast_decimals_to_double(
        days.aggregate_daily_bookings(InputTables(spark, data_dir)[BOOKINGS])
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each client has raw data, used as its dashboards' date axis."""
    return days.build_date_spine(InputTables(spark, data_dir).daily())


def activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ad, web and booking metrics, with nulls where a source has no data."""
    return cast_decimals_to_double(
        days.aggregate_daily_activity(InputTables(spark, data_dir).daily())
    )


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, sessions and bookings per client and week, zero-filled for charting."""
    measures = ["spend", "sessions", "appointments_booked"]
    activity = days.aggregate_daily_activity(InputTables(spark, data_dir).daily())
    weekly_totals = activity.groupBy(
        *CLIENT_KEY, truncate_to_week("source_date").alias("week")
    ).agg(*nullable_sums(*measures))
    return cast_decimals_to_double(zero_fill(weekly_totals, measures))


def monthly_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per booking, revenue per dollar and no-show rate per client and month."""
    ratio_specs = funnel.FUNNEL_RATIO_SPECS | scorecard.BOOKING_RATIO_SPECS
    monthly_totals = (
        days.aggregate_daily_activity(InputTables(spark, data_dir).daily())
        .groupBy(*CLIENT_KEY, truncate_to_month("source_date").alias("month"))
        .agg(
            *nullable_sums(
                "spend", "appointments_booked", "no_shows", "booking_revenue"
            )
        )
    )
    return add_ratio_metrics(monthly_totals, ratio_specs).select(
        *CLIENT_KEY, "month", *ratio_specs
    )


def client_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per client with its all-time spend, sessions and bookings."""
    daily = InputTables(spark, data_dir).daily()
    summaries = [
        daily.ads.groupBy(CLIENT_KEY).agg(
            *nullable_sums(spend=to_money_decimal("spend"))
        ),
        daily.web.groupBy(CLIENT_KEY).agg(*nullable_sums("sessions", "purchases")),
        daily.bookings.groupBy(CLIENT_KEY).agg(
            *nullable_sums("appointments_booked", "no_shows")
        ),
    ]
    return cast_decimals_to_double(combine_summaries(summaries, CLIENT_KEY))


def date_shifts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each client's latest source date and the day offset applied to its mart dates."""
    inputs = InputTables(spark, data_dir)
    return calendar.compute_date_shifts(inputs["deployments"], inputs.daily(), run)


def shifted_bookings(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return raw booking rows with shifted mart dates, for drilling down from the funnel."""
    inputs = InputTables(spark, data_dir)
    return shift_dates(inputs[BOOKINGS], calendar.materialize_date_shifts(inputs, run))


def web_days_in_window(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return daily web traffic within each client's scorecard window."""
    inputs = InputTables(spark, data_dir)
    clients = calendar.filter_clients_for_mart(
        calendar.materialize_calendar(inputs, run), calendar.SCORECARD
    )
    daily_web = days.aggregate_daily_web(
        calendar.compute_window_ranges(clients).observed.cut(inputs[WEB], "source_date")
    )
    return cast_decimals_to_double(
        calendar.filter_window_strict(shift_dates(daily_web, clients), clients)
    )


def checked_spend_days(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the daily spend the checks cover: the client's window, or all history if it has none."""
    inputs = InputTables(spark, data_dir)
    clients = calendar.filter_clients_for_mart(
        calendar.materialize_calendar(inputs, run), calendar.PERFORMANCE
    )
    spend = shift_dates(days.aggregate_daily_spend(inputs[ADS]), clients).select(
        *CLIENT_DAY_KEY, "spend"
    )
    return cast_decimals_to_double(calendar.filter_window_lenient(spend, clients))


def booking_window_totals(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the booking totals used for each client's cost per booking and no-show rate."""
    inputs = InputTables(spark, data_dir)
    clients = calendar.filter_clients_for_mart(
        calendar.materialize_calendar(inputs, run), calendar.FUNNEL
    )
    daily_bookings = shift_dates(
        days.aggregate_daily_bookings(inputs[BOOKINGS]), clients
    ).drop("source_date")
    windows = clients.select(*CLIENT_KEY, "window_start", "window_end")
    return cast_decimals_to_double(
        calendar.aggregate_window_totals(daily_bookings, windows)
    )


def stored_windows(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the windows that a later checks-only run reads from the stored scorecard."""
    return _build_scorecard_mart(InputTables(spark, data_dir), run).windows()


def _build_scorecard_mart(inputs: InputTables, run: Run) -> MartStore:
    """Build the nightly scorecard, computing only the upstream mart dates and columns it needs."""
    clients = calendar.filter_clients_for_mart(
        calendar.materialize_calendar(inputs, run), calendar.SCORECARD
    )
    window_ranges = calendar.compute_window_ranges(clients)
    daily = inputs.daily().each(
        lambda df: window_ranges.observed.cut(df, "source_date")
    )
    platform_totals = (
        performance.daily_performance(daily.ads, daily.web.filter("purchases != 0"))
        .groupBy(*CLIENT_KEY, col("date").alias("source_date"), "platform")
        .agg(
            *nullable_sums(
                *scorecard.AD_DELIVERY_METRICS,
                "ga4_purchases",
                spend=to_money_decimal("spend")
            )
        )
    )
    ad_metrics = shift_dates(
        classify_discrepancy(cast_decimals_to_double(platform_totals), clients), clients
    )
    daily_bookings = shift_dates(days.aggregate_daily_bookings(daily.bookings), clients)
    summary = scorecard.kpi_summary(
        ad_metrics, daily_bookings, daily.web, clients, window_ranges
    )
    store = MartStore(Warehouse.scratch(inputs.spark))
    store.table(calendar.SCORECARD).replace(summary)
    return store


def _round_trip_mart(mart: str, df: DataFrame) -> DataFrame:
    return (
        MartStore(Warehouse.scratch(df.sparkSession))
        .table(mart)
        .replace(df)
        .drop("week")
    )
