"""Test containment search against a brute-force comparison of all item-document pairs."""

import re
from random import Random

import pytest

from nightmart.llm.decontamination import (
    ContainmentSettings,
    flag_contamination,
    decontaminate,
    find_contained_items,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    prose,
    build_shingle_set,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def shingles(text: str | None) -> set[tuple]:
    return build_shingle_set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.mark.parametrize(
    "settings",
    [ContainmentSettings(), ContainmentSettings(threshold=0.8, block_shingles=700)],
    ids=["one block", "several blocks"],
)
def test_matches_brute_force_across_item_and_document_sizes(spark, settings):
    random = Random(5)
    items = [
        prose(random, num_words)
        for num_words in (2, 5, 6, 9, 13, 20, 21, 37, 60, 130, 300, 1_200)
    ]
    texts = [*EDGE_CASE_TEXTS, *items, *(prose(random, 200) for _ in range(30))]
    for item in items:
        words = item.split()
        split_index = len(words) // 3
        words_with_gap = [
            *words[:split_index],
            prose(random, 3_000),
            *words[split_index:],
        ]
        variants = [
            item,
            "“" + item.upper().replace(" ", ",\n") + "”",
            edited(random, item, len(words) // 15),
            edited(random, item, len(words) // 6),
            " ".join(words[: len(words) // 2 + 2]),
            " ".join(words[:split_index]),
            " ".join(words_with_gap),
        ]
        texts += [
            f"{prose(random, 40)} {variant} {prose(random, 40)}" for variant in variants
        ]
    texts.append(f"{prose(random, 200_000)} {items[3]}")

    doc_shingle_sets = [shingles(text) for text in texts]
    expected = [
        (doc_id, item_id, containment)
        for item_id, item_shingles in enumerate(map(shingles, items))
        for doc_id, doc_shingles in enumerate(doc_shingle_sets)
        if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
        >= settings.threshold
    ]
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [*enumerate(items), (3, items[3]), (90, None), (91, " ... ")],
    )
    assert (len(texts) - 1, 3, 1.0) in expected
    assert_same_rows(
        find_contained_items(documents(spark, texts), benchmark_df, settings), expected
    )


def test_flagging_and_removal_handle_nulls_and_duplicates(spark):
    random = Random(6)
    item = prose(random, 30)
    clean_text = prose(random, 30)
    rows = [
        (1, item),
        (1, item),
        (2, clean_text),
        (2, clean_text),
        (3, None),
        (None, clean_text),
    ]
    docs_df = with_conflicting_columns(table(spark, "doc_id BIGINT, text STRING", rows))
    benchmark_df = with_conflicting_columns(
        table(spark, BENCHMARK_SCHEMA, [(None, item), (8, item)])
    )

    assert (
        collect_sorted_rows(
            flag_contamination(docs_df, benchmark_df).filter("contaminated")
        )
        == [(1, True, 2, 1.0)] * 2
    )
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [(None,), (2,), (2,), (3,)]


def test_empty_benchmark_removes_nothing(spark):
    assert (
        decontaminate(
            documents(spark, EDGE_CASE_TEXTS), table(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 8
    )


def test_looser_size_bounds_require_more_hash_functions():
    settings = ContainmentSettings(threshold=0.5, miss_chance=1e-6)
    bounds = [(1, 1), (32, 32), (17, 32)]
    assert [settings.hash_functions(*sizes) for sizes in bounds] == [20, 48, 71]
