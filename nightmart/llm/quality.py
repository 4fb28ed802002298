"""Rule-based quality filtering: remove non-prose lines, then accept or reject each document.

Each line is checked against punctuation, navigation and boilerplate rules. A document is rejected
if those rules remove too much of its text, if it has too few words, or if it is too repetitive.
Each document is evaluated independently and in full, in a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from nightmart.llm.shingles import (
    SHINGLE_WORDS,
    WHITESPACE,
    Ragged,
    hash_spans,
    iter_chunks,
    is_in_byte_set,
    mix64,
    build_shingles,
    is_run_start,
    sum_between,
    to_utf8_bytes,
    find_word_spans,
)
from nightmart.llm.tables import select_key_and_text
from nightmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Sentence terminators in Latin, CJK, Arabic, Indic and Ethiopic scripts; the closing brackets and
# quotes that may follow them; and the separators between menu or breadcrumb entries.
_SENTENCE_END_PATTERN = "[.!?:…。！？؟۔।።]"
_CLOSING_PUNCTUATION_PATTERN = r"""[\s"'”’“»«)\]」』]*"""
_MENU_SEPARATOR_PATTERN = r"\||\s[>»›·•/]\s"

# Common web page boilerplate, matched case-insensitively.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "click here",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "share this article",
    "skip to content",
    "skip to main content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
)

_QUALITY_RESULT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN, n_punctuation_lines BIGINT, "
    "n_navigation_lines BIGINT, n_boilerplate_lines BIGINT, lost_share DOUBLE, clean_text STRING"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Lines with no words always pass."""

    min_words: int = 10
    max_repeat_percent: int = 20
    """Maximum percentage of a document's words that fall within repeated 5-grams."""
    max_lost_share: float = 0.5
    """Maximum fraction of a document's word characters that may be on removed lines."""
    short_line_words: int = 25
    """Lines up to this length need a sentence terminator and must have no boilerplate phrase."""
    max_symbol_share: float = 0.1
    """Maximum ratio of symbols to word characters in a line. Three symbols are always allowed."""
    max_exclamations_per_word: float = 0.5
    """Two exclamation marks per line are always allowed."""
    max_words_per_sentence: int = 150
    max_menu_entry_words: int = 4
    """A line with two or more separators is a menu if its entries average at most this length."""
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics for each (doc_id, text) row, including duplicates and null IDs.

    Words are split on ASCII whitespace, and null text has zero words. `word_chars` counts the code
    points in words, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words in 5-grams that occur more than once. `base_failed` is true if the
    document is too short or too repetitive; `kept` is true if it is neither and `lost_share` is
    within the limit. A line counts toward every rule category it violates. Other input columns are
    ignored.
    """
    return select_key_and_text(docs).mapInArrow(
        partial(_verdicts, rules=rules), _QUALITY_RESULT_SCHEMA
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the accepted documents with failing lines removed, recomputing `n_chars` if present.

    Null and empty texts are rejected. All other columns pass through, regardless of their names.
    """
    # Use positional column names, since Spark misparses names with dots when calling mapInArrow.
    renamed = docs.toDF(
        *(name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns))
    )
    cleaned = renamed.mapInArrow(
        partial(_clean_batches, rules=rules), renamed.schema
    ).toDF(*docs.columns)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def _verdicts(
    batches: Iterator[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"]} | _evaluate_texts(chunk["text"], rules)
        )


def _clean_batches(
    batches: Iterator[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        results = _evaluate_texts(chunk["text"], rules)
        text_index = chunk.schema.get_field_index("text")
        field = chunk.schema.field(text_index)
        cleaned = chunk.set_column(
            text_index, field, results["clean_text"].cast(field.type)
        )
        yield cleaned.filter(results["kept"])


def _evaluate_texts(
    texts: pa.Array, rules: QualityRules
) -> dict[str, np.ndarray | pa.Array]:
    lines_by_doc = pc.split_pattern(texts.cast(pa.string()).fill_null(""), "\n")
    lines = lines_by_doc.flatten()
    line_offsets = lines_by_doc.offsets.to_numpy()
    sum_per_doc = partial(sum_between, bounds=line_offsets)

    data, byte_offsets = to_utf8_bytes(lines)
    starts, ends = find_word_spans(data)
    word_offsets = np.searchsorted(starts, byte_offsets)
    word_counts = np.diff(word_offsets)
    char_counts = sum_between(
        ~is_in_byte_set(data, WHITESPACE + _CONTINUATION_BYTES), byte_offsets
    )
    symbol_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_in_byte_set(data, _SYMBOLS)), byte_offsets)
    )

    is_duplicate = (word_counts > 0) & _is_duplicate_line(lines, line_offsets)
    fails_punctuation = (word_counts > 0) & _violates_punctuation_rules(
        lines, word_counts, char_counts, symbol_counts, rules
    )
    is_navigation = _is_navigation(lines, word_counts, rules)
    is_boilerplate = is_duplicate | _has_boilerplate_phrase(lines, word_counts, rules)
    line_failed = fails_punctuation | is_navigation | is_boilerplate

    n_words = sum_per_doc(word_counts)
    word_chars = sum_per_doc(char_counts)
    n_repeat_words = _count_repeated_words(
        Ragged(hash_spans(data, starts, ends), word_offsets[line_offsets])
    )
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < max(rules.min_words, 1)) | too_repetitive
    lost_share = sum_per_doc(char_counts * line_failed) / np.maximum(word_chars, 1)
    clean_offsets = np.concatenate([[0], np.cumsum(sum_per_doc(~line_failed))]).astype(
        np.int32
    )
    clean_lines = pa.ListArray.from_arrays(clean_offsets, lines.filter(~line_failed))
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum_per_doc(symbol_counts),
        "n_dup_lines": sum_per_doc(is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "n_punctuation_lines": sum_per_doc(fails_punctuation),
        "n_navigation_lines": sum_per_doc(is_navigation),
        "n_boilerplate_lines": sum_per_doc(is_boilerplate),
        "lost_share": lost_share,
        "clean_text": pc.binary_join(clean_lines, "\n"),
    }


def _violates_punctuation_rules(
    lines: pa.Array,
    word_counts: np.ndarray,
    char_counts: np.ndarray,
    symbol_counts: np.ndarray,
    rules: QualityRules,
) -> np.ndarray:
    """Flag fragments, run-on sentences and lines with too many symbols or exclamation marks."""
    sentence_counts = _count_matches(
        lines,
        rf"{_SENTENCE_END_PATTERN}{_CLOSING_PUNCTUATION_PATTERN}(?:\s|$)|[。！？]",
    )
    exclamation_counts = pc.count_substring(lines, "!").to_numpy()
    return (
        ((sentence_counts == 0) & (word_counts <= rules.short_line_words))
        | (word_counts > rules.max_words_per_sentence * np.maximum(sentence_counts, 1))
        | (symbol_counts > np.maximum(rules.max_symbol_share * char_counts, 3))
        | (
            exclamation_counts
            > np.maximum(rules.max_exclamations_per_word * word_counts, 2)
        )
    )


def _is_navigation(
    lines: pa.Array, word_counts: np.ndarray, rules: QualityRules
) -> np.ndarray:
    separator_counts = _count_matches(lines, _MENU_SEPARATOR_PATTERN)
    return (separator_counts >= 2) & (
        word_counts - separator_counts
        <= rules.max_menu_entry_words * (separator_counts + 1)
    )


def _has_boilerplate_phrase(
    lines: pa.Array, word_counts: np.ndarray, rules: QualityRules
) -> np.ndarray:
    has_phrase = np.zeros(len(lines), np.bool_)
    if rules.boilerplate_phrases:
        is_short = word_counts <= rules.short_line_words
        pattern = "|".join(rf"\Q{phrase}\E" for phrase in rules.boilerplate_phrases)
        has_phrase[is_short] = (
            _count_matches(lines.filter(is_short), f"(?i){pattern}") > 0
        )
    return has_phrase


def _is_duplicate_line(lines: pa.Array, line_offsets: np.ndarray) -> np.ndarray:
    line_ids = Ragged(lines.dictionary_encode().indices.to_numpy(), line_offsets)
    _, first_occurrences = np.unique(
        line_ids.rows * len(lines) + line_ids.values, return_index=True
    )
    is_duplicate = np.ones(len(lines), np.bool_)
    is_duplicate[first_occurrences] = False
    return is_duplicate


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    """Count the words in each document that are covered by a shingle repeated in that document."""
    shingles = build_shingles(word_hashes)
    rows = shingles.rows
    keys = shingles.values + mix64(rows.astype(np.uint64))
    sort_order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(~is_run_start(keys[sort_order]))
    repeated_shingles = sort_order[
        np.concatenate([duplicate_positions - 1, duplicate_positions])
    ]
    shingle_starts = (
        repeated_shingles
        + (word_hashes.bounds - shingles.bounds)[rows[repeated_shingles]]
    )
    is_covered = np.zeros(len(word_hashes.values), np.bool_)
    for offset in range(SHINGLE_WORDS):
        is_covered[shingle_starts + offset] = True
    return sum_between(is_covered, word_hashes.bounds)


def _count_matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy()
