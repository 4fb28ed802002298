"""Approximate metrics from fixed-size sketches, for logs where exact counts are too expensive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
    when,
    xxhash64,
)

from nightmart.marts.calendar import CLIENT_KEY
from nightmart.marts.days import SOURCE_DAY_KEY
from nightmart.operators.joins import add_group_aggregates
from nightmart.sources.scratch import materialize
from nightmart.web.events import HAS_SESSION_KEYS

# 2^14 HLL buckets or Theta sketch entries: standard error is under 1%, and small sets are exact.
SKETCH_BITS = 14
# Limits quantile rank error to 1/2000 of the group size.
QUANTILE_ACCURACY = 2000
# Approximate number of channels per side of each tile in the blocked self-join.
CHANNELS_PER_TILE = 200


def estimate_daily_traffic(flat_events: DataFrame) -> DataFrame:
    """Estimate users and sessions per client, day and medium. Only sketches are shuffled."""
    session_hash = when(
        expr(HAS_SESSION_KEYS), xxhash64("user_pseudo_id", "ga_session_id")
    )
    return (
        flat_events.filter("source_date IS NOT NULL")
        .groupBy(*SOURCE_DAY_KEY, "medium")
        .agg(
            expr("count(*) AS events"),
            expr("count_if(event_name = 'purchase') AS purchases"),
            hll_sketch_estimate(hll_sketch_agg(_visitor_hash(), SKETCH_BITS)).alias(
                "approx_users"
            ),
            hll_sketch_estimate(hll_sketch_agg(session_hash, SKETCH_BITS)).alias(
                "approx_sessions"
            ),
        )
    )


def build_daily_visitor_sketches(flat_events: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of visitors per client and day."""
    return (
        flat_events.filter("source_date IS NOT NULL AND user_pseudo_id IS NOT NULL")
        .groupBy(SOURCE_DAY_KEY)
        .agg(
            count("*").alias("events"),
            hll_sketch_agg(_visitor_hash(), SKETCH_BITS).alias("visitors"),
        )
    )


def estimate_rolling_reach(daily_sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct visitors over trailing calendar days from `build_daily_visitor_sketches` output."""
    client_window = Window.partitionBy(CLIENT_KEY).orderBy(unix_date("source_date"))
    rolling_window = client_window.rangeBetween(1 - days, 0)
    return daily_sketches.select(
        "client_id",
        col("source_date").alias("window_end"),
        count("*").over(rolling_window).alias("days_with_data"),
        F.sum("events").over(rolling_window).alias("events"),
        hll_sketch_estimate(hll_union_agg("visitors").over(rolling_window)).alias(
            "approx_visitors"
        ),
    )


def estimate_order_value_quantiles(flat_events: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate p50, p90 and p99 order values per client and medium."""
    quantiles = percentile_approx(
        "purchase_revenue", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        flat_events.filter("event_name = 'purchase' AND purchase_revenue IS NOT NULL")
        .groupBy("client_id", "medium")
        .agg(
            count("*").alias("purchases"),
            F.min("purchase_revenue").alias("min_value"),
            F.max("purchase_revenue").alias("max_value"),
            quantiles.alias("q"),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def estimate_audience_overlap(flat_events: DataFrame) -> DataFrame:
    """Estimate the union and intersection of visitors for each pair of a client's channels.

    Self-joins one Theta sketch per channel instead of visitor rows, returning one row per pair.
    The join is split into tiles to distribute a single client's pairs across many tasks.
    """
    channel_sketches = materialize(
        flat_events.filter(
            "event_name = 'session_start' AND user_pseudo_id IS NOT NULL"
        )
        .groupBy("client_id", "channel")
        .agg(theta_sketch_agg(_visitor_hash(), SKETCH_BITS).alias("audience"))
    )
    num_blocks = ceil(count("*") / CHANNELS_PER_TILE).alias("blocks")
    tile_keys = [*CLIENT_KEY, "block_a", "block_b"]
    # The self-join expands a small input into many rows, so do not size partitions by input bytes.
    num_partitions = int(
        channel_sketches.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left, right = (
        add_group_aggregates(channel_sketches, CLIENT_KEY, num_blocks)
        .selectExpr(
            "client_id",
            f"channel AS channel_{side}",
            f"audience AS audience_{side}",
            f"pmod(xxhash64(channel), blocks) AS block_{side}",
            f"explode(sequence(0, blocks - 1)) AS block_{other_side}",
        )
        .repartition(num_partitions, *tile_keys)
        for side, other_side in ("ab", "ba")
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    return (
        left.hint("merge")
        .join(right, tile_keys)
        .filter("channel_a < channel_b")
        .withColumn("approx_union", union_size)
        .withColumn("approx_shared", least(intersection_size, "approx_union"))
        .drop("audience_a", "audience_b", "block_a", "block_b")
    )


def _visitor_hash() -> Column:
    """Hash the visitor ID, preserving nulls. Needed because sketches ignore empty strings."""
    return expr("if(user_pseudo_id IS NULL, NULL, xxhash64(user_pseudo_id))")
