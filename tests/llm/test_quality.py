"""Test quality rules against handwritten lines, a Python reference and labelled documents."""

import re
from collections import Counter
from random import Random

from nightmart.llm import queries
from nightmart.llm.quality import QualityRules, clean_documents, evaluate_documents
from nightmart.llm.tables import read_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_by_key,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

BODY_TEXT = prose(Random(1), 60)
# Synthetic low-quality lines and their expected (punctuation, navigation, boilerplate) failure counts.
LOW_QUALITY_LINES = {
    "Read more": (1, 0, 0),
    "buy$$$ cheap### pills*** now&&& today.": (1, 0, 0),
    "WOW!! BEST!! DEAL!! EVER!!": (1, 0, 0),
    "Home » Articles » Spring is here.": (0, 1, 0),
    "Home | News | Contact": (1, 1, 0),
    "This site uses cookies, see our Privacy Policy.": (0, 0, 1),
}
CLEAN_LINES = [
    "She asked: “Is it really over?”",
    "Stop! Now!",
    "It costs $5 & rises by 3%.",
    "今日は晴れです。明日は雨です",
    "The first sentence ends. The second was cut",
    "",
]


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_python_reference(spark):
    rng = Random(2)
    fragments = ["a ", "a ", "A ", "b ", "é#\t", "\n", "\r\n", " \n", "<😀> "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        prose(rng, 100_000) + f" {BODY_TEXT}" * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    # Boundary case: 10 repeated words out of 50 is exactly the threshold.
    texts += [f"a b c d e {prose(rng, num_words)} a b c d e" for num_words in (39, 40)]
    evaluated_df = evaluate_documents(documents(spark, texts))

    expected = [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(evaluated_df.select(evaluated_df.columns[:7]), expected)
    assert evaluated_df.filter("kept AND base_failed").isEmpty()


def test_removes_low_quality_lines_and_keeps_clean_lines(spark):
    lines = [*LOW_QUALITY_LINES, *CLEAN_LINES]
    rows_by_id = collect_by_key(
        evaluate_documents(documents(spark, [f"{line}\n{BODY_TEXT}" for line in lines]))
    )

    for doc_id, line in enumerate(lines):
        row = rows_by_id[doc_id]
        failures = (
            row.n_punctuation_lines,
            row.n_navigation_lines,
            row.n_boilerplate_lines,
        )
        assert failures == LOW_QUALITY_LINES.get(line, (0, 0, 0)), line
        assert row.kept and row.clean_text == (
            BODY_TEXT if line in LOW_QUALITY_LINES else f"{line}\n{BODY_TEXT}"
        )


def test_rejects_documents_exceeding_max_lost_share(spark):
    sentence = "aa bb cc dd ee ff gg hh ii j."
    docs_df = documents(
        spark, [f"{sentence}\n{'x' * removed_chars}" for removed_chars in (20, 21)]
    )

    assert collect_sorted_rows(evaluate_documents(docs_df), "lost_share", "kept") == [
        (0.5, True),
        (21 / 41, False),
    ]
    assert clean_documents(docs_df, QualityRules(max_lost_share=0.1)).isEmpty()


def test_cleaning_preserves_duplicate_rows_and_all_columns(spark):
    text = f"A heading.\n{BODY_TEXT}\nA heading.\nHome | News | Contact"
    rows = [(1, text, None, None, None)] * 2 + [(None, BODY_TEXT), (2, None), (3, "")]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    cleaned_df = clean_documents(docs_df)

    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars", "kept") == [
        (None, BODY_TEXT, len(BODY_TEXT), "own"),
        *[(1, f"A heading.\n{BODY_TEXT}", len(BODY_TEXT) + 11, "own")] * 2,
    ]


def test_verdicts_match_ground_truth_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    verdicts_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled_df = verdicts_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "quality", "kept"))

    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.03 * confusion_matrix[0, False]
