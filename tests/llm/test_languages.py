"""Test language identification on held-out texts. The toy languages are synthetic."""

import zlib
from random import Random

import numpy as np
import pytest

from nightmart.llm import queries
from nightmart.llm.languages import (
    BinaryClassifier,
    TrainingSettings,
    fit_language_model,
    identify_languages,
)
from nightmart.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_key,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELLED_TEXT_SCHEMA = "text STRING, lang STRING"
# Three related languages that share most syllables, two in another script, and one unrelated.
SYLLABLES = {
    "da": "en er de til for ved hed øj",
    "nb": "en er de til for ved het øy",
    "sv": "en ar de till för vid het öj",
    "ru": "на по ст ов ый это",
    "uk": "на по ст ів ий це",
    "zz": "漢 字 語 文",
}


def generate_text(random: Random, language: str, num_words: int = 40) -> str:
    syllables = SYLLABLES[language].split()
    return " ".join("".join(random.choices(syllables, k=2)) for _ in range(num_words))


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    random = Random(15)
    rows = [
        (generate_text(random, language), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    return [*rows, *rows[:1] * 120, (None, "fr"), ("123", "fr"), ("unlabelled", None)]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_language_model(
        with_conflicting_columns(table(spark, LABELLED_TEXT_SCHEMA, examples))
    )


def test_trains_one_vs_one_classifiers_only_within_families(model):
    assert model.families == (("da", "nb", "sv"), ("ru", "uk"), ("zz",))
    assert len(model.weights) == 3 + 3 + 1
    assert BinaryClassifier(("da",), ("nb",)) in model.weights


def test_distinguishes_related_languages_using_full_text(spark, model):
    random = Random(16)
    labels = [language for language in SYLLABLES for _ in range(30)]
    texts = [generate_text(random, language).upper() for language in labels]
    texts.append(
        f"{generate_text(random, 'ru', 2_000)} {generate_text(random, 'nb', 100_000)}"
    )
    predictions = collect_by_key(identify_languages(documents(spark, texts), model))

    assert [predictions[doc_id].lang_pred for doc_id in range(len(texts))] == [
        *labels,
        "nb",
    ]
    assert all(0.5 < row.score <= 1 for row in predictions.values())


def test_only_text_without_letters_is_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 😀 ½", "ß"]
    predictions = collect_by_key(
        identify_languages(with_conflicting_columns(documents(spark, texts)), model)
    )
    for doc_id, text in enumerate(texts):
        if any(map(str.isalpha, text or "")):
            assert (
                predictions[doc_id].lang_pred in SYLLABLES
                and 0 <= predictions[doc_id].score <= 1
            )
        else:
            assert predictions[doc_id][1:] == ("und", 0)


def test_training_sample_is_independent_of_row_order(spark, examples):
    settings = TrainingSettings(sample_rows=60)
    forward_model, reversed_model = (
        fit_language_model(table(spark, LABELLED_TEXT_SCHEMA, rows), settings)
        for rows in (examples, examples[::-1])
    )
    assert all(
        np.array_equal(
            forward_model.weights[classifier], reversed_model.weights[classifier]
        )
        for classifier in forward_model.weights
    )


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([("ja", "de")], ("de", 1))]
)
def test_handles_fewer_than_two_training_languages(spark, rows, answer):
    docs_df = table(spark, "doc_id BIGINT, text STRING", [(None, "word")] * 2)
    predictions_df = identify_languages(
        docs_df, fit_language_model(table(spark, LABELLED_TEXT_SCHEMA, rows))
    )
    assert collect_sorted_rows(predictions_df) == [(None, *answer)] * 2


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(
        collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "lang")
    )
    predictions = queries.document_languages(spark, data_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0
