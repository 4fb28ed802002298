"""Test that skew handling preserves results and that query plans avoid unnecessary I/O."""

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, sequence

from nightmart.catalog import discover_queries
from nightmart.marts.performance import daily_performance
from nightmart.operators.joins import (
    MAX_BROADCAST_ROWS_SETTING,
    broadcast_if_small,
    add_group_aggregates,
)
from nightmart.operators.ordering import MAX_GROUP_ROWS_SETTING
from nightmart.session import run_in_parallel
from nightmart.sources.inputs import InputTables
from nightmart.sources.schemas import ADS, WEB
from nightmart.web.events import flatten
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    make_input_df,
    get_formatted_plan,
    session_settings,
)

QUERIES = discover_queries()

KEY_SPLITTING_QUERIES = {
    "histories": [
        "ad_revision_history",
        "check_failure_history",
        "extraction_volume_drops",
        "incident_history",
        "incident_resolution_times",
    ],
    "rankings": [
        "apportion_bookings",
        "apportion_conversions",
        "campaign_scorecard",
        "seeded_campaign_pairing",
        "service_no_show_benchmark",
        "sorted_extract",
    ],
    "journeys": ["campaign_families", "identity_stitching", "multi_touch_attribution"],
}

ALL_KEYS_HOT_CONF = {
    MAX_GROUP_ROWS_SETTING: 1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.mark.parametrize("family", KEY_SPLITTING_QUERIES)
def test_results_do_not_change_when_groups_are_split(spark, folders, family):
    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, str(folders["awkward"])), name, folders["awkward"]
        )

    with session_settings(spark, ALL_KEYS_HOT_CONF):
        run_in_parallel(
            spark,
            *(partial(check_query, name) for name in KEY_SPLITTING_QUERIES[family]),
        )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 5000), 1) AS key", "md5(string(id)) AS text"
    )
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined_df = add_group_aggregates(skewed_df, ["key"], count("*").alias("size"))
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max("text"), F.max("size"))
        )


def test_daily_performance_uses_skew_join_for_hot_campaign_key(spark):
    base_row = {"source_date": date(2021, 1, 1)}
    ads_df = (
        make_input_df(spark, ADS, base_row)
        .withColumn("id", explode(sequence(lit(1), lit(60_000))))
        .withColumn("campaign_name", expr("md5(string(id))"))
        .withColumn("matched_ga4_campaign", expr("if(id % 3 = 0, 'hot', string(id))"))
    )
    web_df = make_input_df(spark, WEB, base_row | {"campaign": "Hot"})
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in get_final_plan(daily_performance(ads_df, web_df))


@pytest.mark.parametrize(
    ("ids", "join"), [(5, "BroadcastHashJoin"), (6, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_limit(spark, ids, join):
    with session_settings(
        spark, LOW_SKEW_THRESHOLD_CONF | {MAX_BROADCAST_ROWS_SETTING: 5}
    ):
        assert join in get_formatted_plan(
            spark.range(100).join(broadcast_if_small(spark.range(ids)), "id")
        )


def test_counting_performance_mart_does_not_scan_web_table(spark, folders):
    inputs = InputTables(spark, str(folders["sample"]))
    counts_df = daily_performance(inputs[ADS], inputs[WEB]).groupBy("client_id").count()
    assert f"{WEB}.parquet" not in get_formatted_plan(counts_df)


def test_top_n_limit_is_applied_before_shuffle(spark, folders):
    plan = get_formatted_plan(QUERIES["top_campaigns"](spark, str(folders["sample"])))
    assert re.search(r"row_number\(\), 6, Partial", plan)
