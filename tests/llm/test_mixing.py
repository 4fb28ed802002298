"""Test source targets against an iterative reference allocation, and systematic sampling guarantees."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from nightmart.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from nightmart.operators.ordering import MAX_GROUP_ROWS_SETTING
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import collect_sorted_rows, session_settings

DOCUMENTS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    MAX_GROUP_ROWS_SETTING: 1,
}


def compute_expected_allocation(
    sizes: dict, weights: dict, volume: float = 1.5, epochs: float = 2
) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = volume * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source
            for source in uncapped_weights
            if shares[source] > epochs * sizes[source]
        ]
        if not over_cap:
            return capped | shares
        capped |= {source: epochs * sizes[source] for source in over_cap}


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(7)
    source_counts = {
        "hot": 700,
        "Zeta": 30,
        "alpha": 200,
        "é": 150,
        "😀": 90,
        "Ｚ": 300,
        "": 5,
        None: 120,
    }
    rows = [
        (source, "w " * int(rng.lognormvariate(3, 1)))
        for source, count in source_counts.items()
        for _ in range(count)
    ]
    rows += [("silent", None), ("silent", " \n"), ("hot", "w " * 5_000)]
    return table(
        spark, DOCUMENTS_SCHEMA, ((doc_id, *row) for doc_id, row in enumerate(rows))
    )


def test_sampled_size_is_within_one_document_of_source_target(spark, docs):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        plan_rows = plan_mix(docs, assign_cyclic_weights(docs)).collect()
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    sorted_sources = [*sorted(source for source in sizes if source is not None), None]
    targets = compute_expected_allocation(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )

    assert len(plan_rows) == docs.count() and sizes["silent"] == 0
    for source, rows in rows_by_source.items():
        expected_copies = round(targets[source] / max(sizes[source], 1), 9)
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        assert {row.copies for row in rows} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert abs(sum(row.copies for row in rows) - expected_copies * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max(
            r.size for r in rows
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs):
    weights_df = assign_cyclic_weights(docs)
    plan_rows = collect_sorted_rows(plan_mix(docs, weights_df))
    with session_settings(spark, MANY_PARTITIONS_CONF):
        assert (
            collect_sorted_rows(plan_mix(docs.repartition(5), weights_df)) == plan_rows
        )
    assert (
        collect_sorted_rows(plan_mix(docs, weights_df, MixSettings(seed=1)))
        != plan_rows
    )


def test_emits_one_row_per_sampled_copy(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "x y z w"),
        (3, "unwanted", "x y"),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    weights_df = table(
        spark, WEIGHTS_SCHEMA, [("a", 3), (None, 1), ("unwanted", 0), ("absent", 9)]
    )
    mixed_df = mix_sources(docs_df, weights_df, MixSettings(volume=1.6, max_epochs=3))

    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "copies")) == {
        (1, "own"): 6,
        (None, "own"): 1,
    }


def test_excess_volume_caps_every_source_at_max_epochs(spark):
    docs_df = table(spark, DOCUMENTS_SCHEMA, [(1, "a", "x"), (2, "b", "x y")])
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df), MixSettings(volume=10))
    assert collect_sorted_rows(plan_df, "target", "taken") == [(2, 2), (4, 4)]
