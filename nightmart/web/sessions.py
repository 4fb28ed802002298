"""Session-level aggregation and checkout funnel analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, substring_index

from nightmart.functions.measures import sums_or_zero
from nightmart.operators.combine import aggregate_on_spine
from nightmart.operators.joins import join_on
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.scratch import materialize
from nightmart.web.events import HAS_SESSION_KEYS, SESSION_KEYS

WEB_SESSIONS_SCHEMA = """client_id STRING, user_pseudo_id STRING, ga_session_id BIGINT,
    started_at TIMESTAMP, ended_at TIMESTAMP, events BIGINT, page_views BIGINT, purchases BIGINT,
    is_engaged BOOLEAN, revenue DOUBLE, landing_page STRING"""

CHECKOUT_STEPS = ("session", "view_item", "add_to_cart", "begin_checkout", "purchase")


def build_session_table(flat_events: DataFrame) -> DataFrame:
    """Build one row per session. The landing page is the earliest URL, without query or fragment."""
    first_page_expr = """min(struct(event_timestamp, page))
        FILTER (WHERE event_timestamp IS NOT NULL AND page IS NOT NULL)"""
    sessions = (
        flat_events.filter(HAS_SESSION_KEYS)
        .withColumn(
            "page", substring_index(substring_index("page_location", "?", 1), "#", 1)
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            expr("min(event_timestamp) AS started_at"),
            expr("max(event_timestamp) AS ended_at"),
            expr("count(*) AS events"),
            expr("count_if(event_name = 'page_view') AS page_views"),
            expr("count_if(event_name = 'purchase') AS purchases"),
            expr("bool_or(event_name <=> 'user_engagement') AS is_engaged"),
            *sums_or_zero("revenue"),
            expr(f"({first_page_expr}).page AS landing_page"),
        )
    )
    return conform_to_schema(sessions, WEB_SESSIONS_SCHEMA)


def compute_checkout_funnel(flat_events: DataFrame) -> DataFrame:
    """Count sessions that completed the funnel in order up to each step, per client.

    Avoids sorting or collecting a session's events by using its first item view and last purchase
    as bounds. A session reaches the cart step if an add-to-cart occurs at or after that view, and
    the purchase step if the first such add-to-cart is no later than the last checkout at or before
    that purchase.
    """
    funnel_events = materialize(_extract_funnel_events(flat_events))
    sessions = funnel_events.groupBy(*SESSION_KEYS).agg(
        count("viewed").alias("view_item")
    )
    step_counts = aggregate_on_spine(
        [
            sessions.selectExpr("client_id", "1 AS session", "view_item"),
            _flag_steps_after_view(funnel_events),
        ],
        ["client_id"],
    )
    count_exprs = ", ".join(f"coalesce({step}, 0)" for step in CHECKOUT_STEPS)
    return (
        step_counts.selectExpr("client_id", f"array({count_exprs}) AS counts")
        .selectExpr("*", "posexplode(counts) AS (step, sessions)")
        .selectExpr(
            "client_id",
            "step",
            f"array{CHECKOUT_STEPS}[step] AS step_name",
            "sessions",
            "try_divide(sessions, get(counts, step - 1)) AS step_rate",
        )
    )


def _extract_funnel_events(flat_events: DataFrame) -> DataFrame:
    """Return each session's distinct cart and checkout events, plus a null-step row of its bounds."""
    is_mid_funnel = "event_name IN ('add_to_cart', 'begin_checkout')"
    return (
        flat_events.filter(f"{HAS_SESSION_KEYS} AND event_timestamp IS NOT NULL")
        .groupBy(
            *SESSION_KEYS,
            expr(f"if({is_mid_funnel}, event_name, NULL) AS step"),
            expr(f"if({is_mid_funnel}, event_timestamp, NULL) AS moment"),
        )
        .agg(
            expr(
                "min(event_timestamp) FILTER (WHERE event_name = 'view_item') AS viewed"
            ),
            expr(
                "max(event_timestamp) FILTER (WHERE event_name = 'purchase') AS bought"
            ),
        )
    )


def _flag_steps_after_view(funnel_events: DataFrame) -> DataFrame:
    """Flag each later funnel step reached with a 1, for sessions that continued past an item view."""
    session_bounds = funnel_events.filter("viewed IS NOT NULL").select(
        *SESSION_KEYS, "viewed", "bought"
    )
    step_events = funnel_events.filter("step IS NOT NULL").select(
        *SESSION_KEYS, "step", "moment"
    )
    is_checkout = "step = 'begin_checkout'"
    return (
        join_on(step_events, session_bounds, SESSION_KEYS, "inner")
        .filter("moment >= viewed")
        .groupBy(*SESSION_KEYS)
        .agg(
            expr(f"min(moment) FILTER (WHERE NOT {is_checkout}) AS cart"),
            expr(f"max(moment) FILTER (WHERE {is_checkout}) AS checkout"),
            expr(
                f"max(moment) FILTER (WHERE {is_checkout} AND moment <= bought) AS paid"
            ),
        )
        .selectExpr(
            "client_id",
            "int(cart IS NOT NULL) AS add_to_cart",
            "int(checkout >= cart) AS begin_checkout",
            "int(paid >= cart) AS purchase",
        )
    )
