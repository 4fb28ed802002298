"""Test the generic operators against brute-force reference results."""

from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from nightmart.operators import ordering
from nightmart.operators.apportion import RemainderPolicy, apportion
from nightmart.operators.components import find_connected_components
from nightmart.operators.joins import join_on, semi_join, anti_join
from nightmart.operators.ranking import value_at_rank, compute_value_distribution
from tests.support import assert_same_rows, collect_sorted_rows, session_settings

MANY_PARTITIONS_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_all_join_types_are_null_safe(spark):
    left_df = table(spark, key=["a", None, "", "b"], n=[1, 2, 3, 4])
    right_df = table(spark, key=["a", None], m=[10, 20])

    assert collect_sorted_rows(join_on(left_df, right_df, ["key"]), "n", "m") == [
        (1, 10),
        (2, 20),
        (3, None),
        (4, None),
    ]
    assert collect_sorted_rows(semi_join(left_df, right_df, ["key"]), "n") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(anti_join(left_df, right_df, ["key"]), "n") == [
        (3,),
        (4,),
    ]


@pytest.mark.parametrize("split", [False, True])
def test_scan_matches_sequential_pass_over_each_sorted_group(spark, split):
    rng = Random(3)
    groups = [rng.choice(["hot"] * 6 + [None, None, *"abcdefgh"]) for _ in range(600)]
    sort_keys = rng.sample([None, *range(599)], 600)
    values = [rng.randrange(-5, 9) for _ in groups]

    expected = []
    for group in set(groups):
        group_rows = [
            (sort_key, value)
            for g, sort_key, value in zip(groups, sort_keys, values)
            if g == group
        ]
        group_rows.sort(key=lambda row: -1 if row[0] is None else row[0])
        series = [value for _, value in group_rows]
        padded = [None, *series, None]
        expected += [
            (
                group,
                sort_key,
                n + 1,
                sum(series[: n + 1]),
                sum(series),
                padded[n],
                padded[n + 2],
            )
            for n, (sort_key, _) in enumerate(group_rows)
        ]

    with session_settings(spark, MANY_PARTITIONS_CONF):
        scanned_df = ordering.scan(
            table(spark, group=groups, place=sort_keys, value=values),
            ["group"],
            ["place"],
            split=split,
            number=ordering.row_number(),
            so_far=ordering.running_sum(col("value")),
            overall=ordering.group_sum(col("value")),
            before=ordering.previous_row("value"),
            after=ordering.next_row("value"),
        )
        flattened_df = scanned_df.withColumns(
            {"before": col("before.value"), "after": col("after.value")}
        )
        assert_same_rows(flattened_df.drop("value"), expected)


def test_group_is_skewed_only_above_row_limit(spark):
    df = table(spark, key=[None, None, None, "a"])
    for limit, is_skewed in [(2, True), (3, False)]:
        with session_settings(spark, {ordering.MAX_GROUP_ROWS_SETTING: limit}):
            assert ordering.has_skewed_group(df, ["key"]) == is_skewed


def test_global_row_number_spreads_duplicate_rows_across_partitions(spark):
    df = spark.range(8000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 4000, id) AS value"
    )
    with session_settings(spark, MANY_PARTITIONS_CONF):
        numbered_rows = collect_sorted_rows(
            ordering.add_global_row_number(df).withColumn("part", spark_partition_id())
        )
    row_numbers, values, partition_ids = zip(*numbered_rows)

    assert list(row_numbers) == list(range(1, 8001))
    assert list(values) == sorted(values) and list(partition_ids) == sorted(
        partition_ids
    )
    assert max(Counter(partition_ids).values()) < 2000


def test_percentiles_count_ties_and_skip_nulls(spark):
    df = table(spark, key=["k"] * 7, value=[5, 1, 5, None, 9, 5, 2])
    rank_exprs = [value_at_rank("value", str(rank)) for rank in range(1, 8)]
    actual = compute_value_distribution(df, ["key"], "value").agg(*rank_exprs).first()
    assert tuple(actual) == (1, 2, 5, 5, 5, 9, None)


@pytest.mark.parametrize(
    ("leftovers", "total", "weights", "shares"),
    [
        (RemainderPolicy.LARGEST_FRACTION, 7, [6, 3, 1], [4, 2, 1]),
        (RemainderPolicy.LARGEST_WEIGHT, 7, [6, 3, 1], [5, 2, 0]),
        (RemainderPolicy.LARGEST_FRACTION, 4, [6, 3, 1], [2, 1, 1]),
        (RemainderPolicy.LARGEST_FRACTION, 9, [0, -2, 0], [1, 1, 1]),
        (RemainderPolicy.LARGEST_WEIGHT, -3, [1, 1, 1], [0, 0, 0]),
    ],
)
def test_apportion(spark, leftovers, total, weights, shares):
    df = table(spark, key=["k"] * 3, item=[1, 2, 3], total=[total] * 3, weight=weights)
    actual = collect_sorted_rows(
        apportion(df, ["key"], "item", leftovers), "item", "allocated"
    )
    assert [share for _, share in actual] == shares


@pytest.mark.parametrize("task_capacity", [3, 1000])
def test_connected_components_resolve_long_chains_and_hubs_per_scope(
    spark, task_capacity
):
    links = [f"k{number:03}" for number in Random(2).sample(range(150), 150)]
    chain_edges = [
        ("a", f"m{n}", link) for n, pair in enumerate(pairwise(links)) for link in pair
    ]
    hub_edges = [("b", "hub", link) for link in ["k149", "😀", "Ｚ", "k007"]] + [
        ("b", None, "😀")
    ]
    isolated_edges = [("b", "alone", "k000"), ("b", "anonymous", None)]
    scopes, members, keys = zip(*chain_edges, *hub_edges, *isolated_edges)

    with session_settings(spark, {ordering.MAX_GROUP_ROWS_SETTING: task_capacity}):
        edges_df = table(spark, client=scopes, member=members, link=keys)
        result_df = find_connected_components(edges_df, "client", ["member"], "link")
    expected = [(*row, "k000") for row in chain_edges] + [
        (*row, "k007") for row in hub_edges
    ]
    assert_same_rows(result_df, expected + [(*row, row[2]) for row in isolated_edges])
