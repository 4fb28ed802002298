"""Visitor-level analyses: acquisition cohorts, holdout buckets and identity stitching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first

from nightmart.functions.dates import truncate_to_week
from nightmart.functions.hashing import stable_hash, scale_hash_to_range
from nightmart.functions.measures import nullable_sums, sums_or_zero
from nightmart.operators.combine import combine_summaries
from nightmart.operators.components import find_connected_components
from nightmart.operators.joins import join_on
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.scratch import materialize
from nightmart.web.events import VISITOR_KEYS

COHORTS_SCHEMA = """client_id STRING, cohort_week DATE, medium STRING, week_number BIGINT,
    cohort_size BIGINT, active_visitors BIGINT, retention DOUBLE, revenue DOUBLE,
    cumulative_revenue DOUBLE"""


def compute_acquisition_cohorts(flat_events: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by first-visit week and medium.

    Events are pre-aggregated per visitor and week, so each window partition has at most one row
    per week.
    """
    first_visit_expr = (
        "min(struct(source_date, medium)) FILTER (WHERE event_name = 'first_visit')"
    )
    weekly_activity = (
        flat_events.filter("source_date IS NOT NULL AND user_pseudo_id IS NOT NULL")
        .groupBy(*VISITOR_KEYS, truncate_to_week("source_date").alias("week"))
        .agg(expr(first_visit_expr).alias("won"), *nullable_sums("revenue"))
        .withColumn("won", F.min("won").over(Window.partitionBy(*VISITOR_KEYS)))
        .select(
            "client_id",
            truncate_to_week("won.source_date").alias("cohort_week"),
            "won.medium",
            "week",
            "revenue",
        )
    )
    cohort_keys = ["client_id", "cohort_week", "medium"]
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("week_number")
    cohorts = (
        weekly_activity.filter("week >= cohort_week")
        .groupBy(*cohort_keys, expr("datediff(week, cohort_week) div 7 AS week_number"))
        .agg(count("*").alias("active_visitors"), *sums_or_zero("revenue"))
        .withColumns(
            {
                "cohort_size": first("active_visitors").over(cumulative_window),
                "cumulative_revenue": F.sum("revenue").over(cumulative_window),
            }
        )
        .withColumn("retention", expr("active_visitors / cohort_size"))
    )
    return conform_to_schema(cohorts, COHORTS_SCHEMA)


def assign_visitor_buckets(
    events: DataFrame, seed: int, num_buckets: int = 2
) -> DataFrame:
    """Assign each visitor a seeded hash, a ratio in [0, 1) and a bucket, all stable across runs."""
    hash_value = col("hash_value")
    return (
        events.filter("user_pseudo_id IS NOT NULL")
        .groupBy(*VISITOR_KEYS)
        .agg(count("*").alias("events"))
        .withColumn("hash_value", stable_hash(seed, *VISITOR_KEYS))
        .select(
            *VISITOR_KEYS,
            hash_value,
            scale_hash_to_range(hash_value).alias("ratio"),
            (hash_value % num_buckets).cast("int").alias("bucket"),
            "events",
        )
    )


def stitch_identities(flat_events: DataFrame) -> DataFrame:
    """Map each visitor to a person: a connected component of visitors linked by shared logins."""
    visitor_logins = materialize(
        flat_events.filter("user_pseudo_id IS NOT NULL")
        .select(*VISITOR_KEYS, "login")
        .distinct()
    )
    person_keys = ["client_id", "component"]
    components = find_connected_components(
        visitor_logins.filter("login IS NOT NULL"),
        "client_id",
        ["user_pseudo_id"],
        "login",
    )
    persons = components.groupBy(*person_keys).agg(
        expr("min(user_pseudo_id) AS person_key"),
        expr("count(DISTINCT user_pseudo_id) AS person_visitors"),
        expr("count(DISTINCT login) AS person_logins"),
    )
    identified = join_on(
        components.select(*VISITOR_KEYS, "component").distinct(), persons, person_keys
    )
    anonymous = visitor_logins.filter("login IS NULL").select(VISITOR_KEYS)
    return combine_summaries(
        [identified.drop("component"), anonymous], VISITOR_KEYS
    ).selectExpr(
        *VISITOR_KEYS,
        "coalesce(person_key, user_pseudo_id) AS person_key",
        "coalesce(person_visitors, 1) AS person_visitors",
        "coalesce(person_logins, 0) AS person_logins",
    )
