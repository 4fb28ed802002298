"""Session-scoped and multi-touch alternatives to the marts' first-user attribution model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_micros

from nightmart.functions.dates import MICROS_PER_DAY
from nightmart.functions.labels import DEFAULT_LABELS
from nightmart.functions.measures import sums_or_zero
from nightmart.operators.joins import semi_join
from nightmart.operators.ordering import has_skewed_group, running_sum, scan
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.scratch import materialize
from nightmart.web.events import HAS_SESSION_KEYS, VISITOR_KEYS

UNATTRIBUTED = "(unattributed)"

SCOPED_ATTRIBUTION_SCHEMA = """client_id STRING, campaign STRING, first_user_purchases BIGINT,
    first_user_revenue DOUBLE, session_purchases BIGINT, session_revenue DOUBLE"""
MULTI_TOUCH_ATTRIBUTION_SCHEMA = """client_id STRING, channel STRING, linear_purchases DOUBLE, linear_revenue DOUBLE,
    first_touch_revenue DOUBLE, last_touch_revenue DOUBLE"""


def compute_session_scoped_attribution(flat_events: DataFrame) -> DataFrame:
    """Attribute each purchase to both its first-user campaign and its session campaign.

    Each purchase is exploded into two rows: one keyed by its first-user campaign, and one keyed by
    session, which the aggregation combines with that session's earliest `session_start` event.
    """
    event_filter = f"event_name = 'purchase' OR (event_name = 'session_start' AND {HAS_SESSION_KEYS})"
    scoped_events = flat_events.filter(event_filter).selectExpr(
        "*",
        "explode(if(event_name = 'purchase', array(true, false), array(true))) AS by_session",
    )
    session_start = "struct(event_timestamp IS NULL, event_timestamp, lower(session_campaign) AS label)"
    scope_totals = scoped_events.groupBy(
        "client_id",
        "by_session",
        expr("if(by_session, user_pseudo_id, NULL) AS visitor"),
        expr("if(by_session, ga_session_id, NULL) AS session"),
        expr("if(by_session, NULL, lower(campaign)) AS settled"),
    ).agg(
        expr(
            f"min({session_start}) FILTER (WHERE event_name = 'session_start') AS start"
        ),
        expr("count_if(event_name = 'purchase') AS purchases"),
        expr("sum(revenue) FILTER (WHERE event_name = 'purchase') AS revenue"),
    )
    campaign = expr(
        f"coalesce(settled, start.label, '{DEFAULT_LABELS['campaign']}') AS campaign"
    )
    campaign_totals = (
        scope_totals.filter("purchases > 0")
        .groupBy("client_id", campaign)
        .agg(
            *sums_or_zero(
                first_user_purchases=expr("if(by_session, NULL, purchases)"),
                first_user_revenue=expr("if(by_session, NULL, revenue)"),
                session_purchases=expr("if(by_session, purchases, NULL)"),
                session_revenue=expr("if(by_session, revenue, NULL)"),
            )
        )
    )
    return conform_to_schema(campaign_totals, SCOPED_ATTRIBUTION_SCHEMA)


def build_visitor_timeline(flat_events: DataFrame) -> DataFrame:
    """Materialize each visitor's distinct touches and purchase times for reuse across passes.

    `moment` is in epoch microseconds. Touch rows have a `channel`; purchase rows have a null
    `channel` and carry `purchases` and `revenue`.
    """
    return materialize(
        flat_events.filter("event_name IN ('session_start', 'purchase')")
        .filter("user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL")
        .groupBy(
            *VISITOR_KEYS,
            unix_micros("event_timestamp").alias("moment"),
            expr("if(event_name = 'session_start', channel, NULL) AS channel"),
        )
        .agg(
            expr("count_if(event_name = 'purchase') AS purchases"),
            *sums_or_zero("revenue"),
        )
    )


def multi_touch_attribution(
    flat_events: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per client and channel.

    A difference array avoids joining purchases to touches. Each visitor's touches are numbered,
    so a purchase covers a range of touch numbers. Its share is added at the start of the range
    and subtracted just past the end, so a running sum gives each touch its credit.
    """
    timeline = build_visitor_timeline(flat_events)
    is_skewed = has_skewed_group(timeline, VISITOR_KEYS)
    buyer_timeline = semi_join(timeline, timeline.filter("purchases > 0"), VISITOR_KEYS)
    credit_deltas = _compute_credit_deltas(
        _add_touch_ranges(buyer_timeline, lookback_days, is_skewed)
    )
    touch_credits = scan(
        credit_deltas,
        VISITOR_KEYS,
        ["touch"],
        split=is_skewed,
        linear_purchases=running_sum(col("purchase_share")),
        linear_revenue=running_sum(col("revenue_share")),
    )
    credited_touches = touch_credits.filter(
        "channel IS NOT NULL AND linear_purchases > 0"
    )
    channel_totals = credited_touches.groupBy("client_id", "channel").agg(
        *sums_or_zero(
            "linear_purchases",
            "linear_revenue",
            "first_touch_revenue",
            "last_touch_revenue",
        )
    )
    return conform_to_schema(channel_totals, MULTI_TOUCH_ATTRIBUTION_SCHEMA)


def _add_touch_ranges(
    timeline: DataFrame, lookback_days: int, is_skewed: bool
) -> DataFrame:
    """Add `first` and `last`, the range of touch numbers that each timeline row covers."""
    # Break timestamp ties by phase: lookback window starts (0), touches (1), then purchases (2).
    phases = expr("explode(if(channel IS NULL, array(0, 2), array(1)))")
    marker_time = expr(f"moment - if(phase = 0, {lookback_days * MICROS_PER_DAY}, 0)")
    markers = timeline.withColumn("phase", phases).withColumn("marked_at", marker_time)
    touch_counts = scan(
        markers,
        VISITOR_KEYS,
        ["marked_at", "phase", "channel"],
        split=is_skewed,
        touches=running_sum(expr("if(phase = 1, 1, 0)")),
    )
    return touch_counts.groupBy(*timeline.columns).agg(
        expr("min(touches + if(phase = 1, 0, 1)) AS first"),
        expr("max(touches) AS last"),
    )


def _compute_credit_deltas(touch_ranges: DataFrame) -> DataFrame:
    """Return channel, first/last-touch revenue and linear share deltas per visitor and touch.

    A purchase with no touches gets a synthetic touch, numbered -1 to avoid colliding with real
    ones. Shares are decimals, so additions and later subtractions cancel exactly. As in
    `to_money_decimal`, amounts that would overflow are clamped.
    """
    clamped_amount = "signum(amount) * least(abs(double(amount)), 1e15)"
    range_shares = touch_ranges.selectExpr(
        *VISITOR_KEYS,
        f"if(first > last, '{UNATTRIBUTED}', channel) AS label",
        "if(first > last, -1, first) AS low",
        "if(first > last, -1, last) AS high",
        "if(channel IS NULL, revenue, 0) AS amount",
        "CAST(purchases / (high - low + 1) AS DECIMAL(36, 20)) AS purchase_share",
        f"CAST({clamped_amount} / (high - low + 1) AS DECIMAL(36, 20)) AS revenue_share",
    )
    boundaries = range_shares.selectExpr(
        "*",
        "explode(if(purchase_share = 0, array('low'), array('low', 'high', 'past'))) AS edge",
    )
    touch_number = expr(
        "CASE edge WHEN 'low' THEN low WHEN 'high' THEN high ELSE high + 1 END AS touch"
    )
    delta_template = (
        "sum(CASE edge WHEN 'low' THEN {0} WHEN 'past' THEN -{0} ELSE 0 END) AS {0}"
    )
    return boundaries.groupBy(*VISITOR_KEYS, touch_number).agg(
        expr("max(label) FILTER (WHERE edge = 'low') AS channel"),
        expr("sum(amount) FILTER (WHERE edge = 'low') AS first_touch_revenue"),
        expr("sum(amount) FILTER (WHERE edge = 'high') AS last_touch_revenue"),
        expr(delta_template.format("purchase_share")),
        expr(delta_template.format("revenue_share")),
    )
