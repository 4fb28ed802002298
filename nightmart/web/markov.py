"""Channel attribution using removal effects in a first-order Markov chain.

With observed frequencies as transition probabilities, the chain reproduces the observed conversion
rate and channel visit counts. Removing a channel loses every converting journey that visits it,
and each such journey has exactly one last visit to it. Lost conversions therefore equal the
channel's visit count times the probability of converting from it without returning, so the chain
only needs to be solved once for all channels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from nightmart.marts.calendar import CLIENT_KEY
from nightmart.operators.joins import join_on, add_group_aggregates
from nightmart.operators.ordering import has_skewed_group, next_row, previous_row, scan
from nightmart.sources.scratch import materialize
from nightmart.web.attribution import build_visitor_timeline
from nightmart.web.chains import CHANNEL_KEYS, MAX_CHANNELS_PER_TASK, wins_through
from nightmart.web.events import VISITOR_KEYS


def compute_markov_attribution(
    flat_events: DataFrame, task_channels: int = MAX_CHANNELS_PER_TASK
) -> DataFrame:
    """Compute each channel's `removal_effect` and allocate the client's buyers proportionally."""
    transitions = materialize(count_transitions(build_visitor_timeline(flat_events)))
    client_totals = transitions.groupBy(CLIENT_KEY).agg(
        expr("sum(starts) AS journeys"), expr("sum(wins) AS buyers")
    )
    channel_conversions = materialize(wins_through(transitions, task_channels))
    conversions_with_totals = add_group_aggregates(
        channel_conversions, CLIENT_KEY, F.sum("wins_through").alias("passes")
    )
    return join_on(conversions_with_totals, client_totals, CLIENT_KEY).selectExpr(
        *CHANNEL_KEYS,
        "buyers / journeys AS base_probability",
        "try_divide(wins_through, buyers) AS removal_effect",
        "buyers * try_divide(wins_through, passes) AS credited_buyers",
    )


def count_transitions(timeline: DataFrame) -> DataFrame:
    """Count transitions from `channel` to `next_channel`, which is null at the end of a journey.

    A journey is a visitor's touchpoints up to their first purchase. `moves` counts all transitions,
    `starts` those that begin a journey, and `wins` those that end one with a purchase.
    """
    first_purchases = (
        timeline.filter("channel IS NULL")
        .groupBy(*VISITOR_KEYS)
        .agg(F.min("moment").alias("bought"))
    )
    touchpoints = timeline.filter("channel IS NOT NULL").select(
        *VISITOR_KEYS, "moment", "channel"
    )
    journeys = scan(
        join_on(touchpoints, first_purchases, VISITOR_KEYS).filter(
            "bought IS NULL OR moment <= bought"
        ),
        VISITOR_KEYS,
        ["moment", "channel"],
        split=has_skewed_group(touchpoints, VISITOR_KEYS),
        before=previous_row("moment"),
        after=next_row("channel"),
    )
    return journeys.groupBy(
        *CHANNEL_KEYS, col("after.channel").alias("next_channel")
    ).agg(
        expr("count(*) AS moves"),
        expr("count_if(before IS NULL) AS starts"),
        expr("count_if(after IS NULL AND bought IS NOT NULL) AS wins"),
    )
