"""Test license scanning against brute-force template matching. All notices are synthetic."""

import re
from itertools import pairwise
from random import Random

import pytest

from nightmart.llm.licenses import match_templates, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    prose,
    collect_by_key,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def tokenize_license_text(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    random = Random(11)

    def generate_phrase(max_words: int) -> str:
        return " ".join(
            random.choices("abcDEé", (9, 5, 3, 2, 1, 1), k=random.randint(1, max_words))
        )

    templates = [(f"label {i % 7}", generate_phrase(14)) for i in range(25)]
    blocks_by_doc = [[f"{generate_phrase(40)}." for _ in range(3)] for _ in range(60)]
    expected = [
        (doc_id, block_index, template_id, label, overlap / len(template_bigrams))
        for doc_id, blocks in enumerate(blocks_by_doc)
        for block_index, block in enumerate(blocks)
        for template_id, (label, template) in enumerate(templates)
        if (template_bigrams := set(pairwise(tokenize_license_text(template))))
        if 100
        * (
            overlap := len(
                template_bigrams & set(pairwise(tokenize_license_text(block)))
            )
        )
        >= percent * len(template_bigrams)
    ]
    docs_df = documents(spark, ["\n".join(blocks) for blocks in blocks_by_doc])

    assert len(expected) > 100
    assert_same_rows(match_templates(docs_df, templates, percent / 100), expected)


def test_detects_license_phrases_and_notices(spark):
    long_text = prose(Random(12), 50_000)
    wrapped_notice = (
        "# Permission is hereby granted, free of charge, to anybody obtaining a copy of\n"
        "# this software and associated documentation files (the Software), to deal in\n"
        "# the Software without restriction."
    )
    cases = {
        "CC_BY and the MIT\n\n LICENSE, cc-by-NC": (
            [0, 4, 6],
            ["cc-by", "cc-by-nc", "mit"],
        ),
        "submit license; apache licenses; MİT license; cc\u00a0by": ([], []),
        "Under the GNU Lesser General Public License.": ([], ["lgpl"]),
        "That is all.\nRights reserved for members are few.": ([], []),
        f"{long_text} GNU General Public License": ([50_000], ["gpl"]),
        wrapped_notice: ([], ["mit"]),
    } | dict.fromkeys(EDGE_CASE_TEXTS, ([], []))
    results = collect_by_key(scan_licenses(documents(spark, cases)))

    for doc_id, (text, (word_offsets, labels)) in enumerate(cases.items()):
        row = results[doc_id]
        assert ([match.word for match in row.places], row.labels) == (
            word_offsets,
            labels,
        ), doc_id
        assert row.n_words == len(tokenize_license_text(text))
        assert (
            0.8 <= row.score < 1
            if text == wrapped_notice
            else row.score == bool(labels)
        )


def test_handles_duplicate_rows_null_ids_and_no_templates(spark):
    rows = [(1, "All rights reserved.")] * 2 + [(None, "Apache License")]
    docs_df = with_conflicting_columns(table(spark, "doc_id BIGINT, text STRING", rows))

    assert collect_sorted_rows(scan_licenses(docs_df), "doc_id", "labels") == [
        (None, ["apache"]),
        *[(1, ["all-rights-reserved"])] * 2,
    ]
    assert (
        collect_sorted_rows(scan_licenses(docs_df, templates=[], phrases={}), "labels")
        == [([],)] * 3
    )
