"""Test that sharding assigns each row once, uses contiguous slots and balances bytes within tolerance."""

from collections import defaultdict
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest

from nightmart.llm.sharding import ShardSettings, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import get_final_plan, collect_sorted_rows, session_settings


def size_of(row) -> int:
    return len((row.text or "").encode()) + 1


def assert_shards_balanced_and_contiguous(rows: list, settings: ShardSettings) -> None:
    shards = [
        [row for row in rows if row.shard == shard] for shard in range(settings.shards)
    ]
    target_bytes = sum(map(size_of, rows)) / settings.shards
    max_deviation = max(settings.tolerance * target_bytes, max(map(size_of, rows)) / 2)

    assert sum(map(len, shards)) == len(rows)
    for shard_count, cumulative_bytes in enumerate(
        accumulate(sum(map(size_of, shard_rows)) for shard_rows in shards), 1
    ):
        assert abs(cumulative_bytes - shard_count * target_bytes) <= max_deviation
    for shard_rows in shards:
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


@pytest.mark.parametrize(
    "settings", [ShardSettings(), ShardSettings(3, 0), ShardSettings(1)]
)
def test_splits_skewed_text_and_colocates_small_duplicate_groups(spark, settings):
    rng = Random(8)
    duplicated_texts = [prose(rng, rng.randint(1, 20)) for _ in range(1_000)]
    texts = [
        *duplicated_texts,
        *duplicated_texts,
        *[prose(rng, 25)] * 1_000,
        prose(rng, 60),
        None,
        "",
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": 20}):
        rows = assign_shards(documents(spark, texts), settings).collect()

    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert_shards_balanced_and_contiguous(rows, settings)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert all(len(shards_by_text[text]) == 1 for text in duplicated_texts)


def test_assigns_edge_case_rows_and_preserves_columns(spark):
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, None), (None, None)]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id BIGINT, text STRING, shard STRING", input_rows)
    )
    sharded_df = assign_shards(docs_df)

    assert sharded_df.columns == [*docs_df.columns, "slot"]
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df.drop("shard")
    )
    assert_shards_balanced_and_contiguous(sharded_df.collect(), ShardSettings())


def test_assignment_shuffles_once_and_is_independent_of_partitioning(spark):
    rng = Random(9)
    docs_df = documents(spark, [prose(rng, 10) for _ in range(300)])
    sharded_df = assign_shards(docs_df)

    assert get_final_plan(sharded_df).count("Exchange") == 1
    assert collect_sorted_rows(
        assign_shards(docs_df.repartition(7))
    ) == collect_sorted_rows(sharded_df)


def test_output_files_are_ordered_by_slot(spark, tmp_path):
    rng = Random(10)
    docs_df = documents(spark, [prose(rng, 10) for _ in range(300)])
    write_shards(docs_df, str(tmp_path / "shards"), ShardSettings(2))

    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *docs_df.columns
    ) == collect_sorted_rows(docs_df)
