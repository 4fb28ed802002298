"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from fractions import Fraction
from itertools import combinations
from random import Random

import duckdb
import pytest

from nightmart.llm import incidence, queries
from nightmart.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from nightmart.llm.statements import load_sql
from nightmart.operators.joins import MAX_BROADCAST_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    edited,
    prose,
    build_shingle_set,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, session_settings


def generate_edge_case_corpus() -> list[str | None]:
    random = Random(3)
    base_text = prose(random, 120)
    shared_prefix = prose(random, 60)
    long_text = prose(random, 30_000)
    sliding_window_words = prose(random, 400).split()
    boundary_words = prose(random, 21).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE two three FOUR",
        *[base_text] * 40,
        *(edited(random, base_text, random.randint(1, 5)) for _ in range(60)),
        *(f"{shared_prefix} {prose(random, random.randint(1, 40))}" for _ in range(60)),
        *(
            " ".join(sliding_window_words[start : start + 100])
            for start in range(0, 300, 10)
        ),
        # Threshold boundary: 12 of 16 shingles is exactly 0.75; 12 of 17 falls below it.
        *(" ".join(boundary_words[:num_words]) for num_words in (16, 20, 21)),
        long_text,
        edited(random, long_text, 500),
        edited(random, long_text, 3_000),
        *(prose(random, 50) for _ in range(20)),
    ]
    return random.sample(texts, len(texts))


def brute_force_similar_pairs(
    texts: list, threshold: Fraction, width: int = 5
) -> dict[tuple[int, int], tuple]:
    shingle_sets = [
        build_shingle_set(split_words(ascii_lower(text)), width) for text in texts
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(texts)), 2)
    )
    return {
        (a, b): (overlap, overlap / union)
        for a, b, overlap in overlaps
        if overlap
        and overlap
        >= threshold * (union := len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


@pytest.mark.parametrize(
    ("settings", "most_rows"),
    [
        (JaccardSettings(), 10_000),
        (JaccardSettings(strip_rows=7, strip_entries=20_000), 3),
    ],
    ids=["whole groups", "many strips and pieces"],
)
def test_groups_and_edge_counts_match_brute_force(spark, settings, most_rows):
    texts = generate_edge_case_corpus()
    edges = brute_force_similar_pairs(texts, Fraction(3, 4))
    groups = [{doc_id} for doc_id in range(len(texts))]
    for a, b in edges:
        for member in (merged := groups[a] | groups[b]):
            groups[member] = merged
    expected = [
        (
            doc_id,
            len(build_shingle_set(split_words(ascii_lower(text)))),
            min(groups[doc_id]),
            sum(doc_id in pair for pair in edges),
        )
        for doc_id, text in enumerate(texts)
    ]

    row_limit_keys = (
        "spark.sql.execution.arrow.maxRecordsPerBatch",
        MAX_BROADCAST_ROWS_SETTING,
    )
    with session_settings(spark, dict.fromkeys(row_limit_keys, most_rows)):
        assert_same_rows(
            find_near_duplicate_groups(documents(spark, texts), settings), expected
        )
        deduplicated_df = drop_near_duplicates(documents(spark, texts), settings)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        {(min(group),) for group in groups}
    )


def test_deduplication_tile_count_is_linear_in_cluster_size(spark, monkeypatch):
    random = Random(20)
    text = prose(random, 200)
    tile_count = spark.sparkContext.accumulator(0)
    original_tile_summary = incidence.tile_summary

    def spy_tile_summary(tile, threshold):
        tile_count.add(1)
        return original_tile_summary(tile, threshold)

    monkeypatch.setattr(incidence, "tile_summary", spy_tile_summary)
    near_duplicates_df = documents(
        spark, [edited(random, text, 2) for _ in range(2_000)]
    )

    assert collect_sorted_rows(
        drop_near_duplicates(near_duplicates_df, JaccardSettings(strip_rows=20)),
        "doc_id",
    ) == [(0,)]
    assert 100 <= tile_count.value <= 300


def test_finds_all_similar_pairs_of_distinct_texts_at_custom_threshold(
    spark, monkeypatch
):
    # Use small column blocks so that each task processes several.
    monkeypatch.setattr("nightmart.llm.jaccard._TEXT_BYTES_PER_BLOCK", 4_000)
    texts = generate_edge_case_corpus()
    settings = JaccardSettings(threshold=0.4, shingle_words=3, strip_rows=25)
    pairs_df, members_df = find_similar_pairs(documents(spark, texts), settings)
    canonical_ids = [
        texts.index(text) if split_words(text) else doc_id
        for doc_id, text in enumerate(texts)
    ]
    edges = brute_force_similar_pairs(texts, Fraction(2, 5), 3)

    assert collect_sorted_rows(members_df) == list(enumerate(canonical_ids))
    assert_same_rows(
        pairs_df,
        [
            (a, b, *metrics)
            for (a, b), metrics in edges.items()
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    random = Random(4)
    text = prose(random, 80)
    other_text = prose(random, 80)
    rows = [
        (7, text),
        (7, text),
        (-2, edited(random, text, 1)),
        (9, other_text),
        (9, other_text),
    ]
    rows += [(None, text), (11, None), (12, None)]
    docs_df = with_conflicting_columns(table(spark, "doc_id BIGINT, text STRING", rows))
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (-2,),
        (9,),
        (9,),
        (11,),
        (12,),
    ]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(load_sql("jaccard_groups")).to_arrow_table()
    assert_same_rows(queries.jaccard_groups(spark, str(data_dir)), expected)


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError, match="threshold"):
        JaccardSettings(threshold)
