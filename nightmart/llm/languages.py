"""Two-stage language identification: predict the family, then the language within it.

A one-vs-rest linear support vector machine (SVM) per family selects the family. Within it,
one-vs-one classifiers vote on the language. These are never trained on unrelated languages, so
their weights capture only what distinguishes closely related ones.

Features are the hashed character n-grams of the whole text. Each classifier is trained in its own
task on a bounded sample; prediction is a single pass over the texts without a shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from nightmart.llm.shingles import Ragged, iter_chunks, is_run_start, sum_between
from nightmart.llm.tables import (
    sanitize_utf8,
    create_literal_table,
    select_key_and_text,
)
from nightmart.operators.ranking import top_k_per_group
from nightmart.session import register_pickle_by_value
from nightmart.sources.scratch import materialize

register_pickle_by_value(__name__)

UNDETERMINED = "und"

# ISO 639-1 codes of easily confused languages, by family. An unlisted language is its own family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}
FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in LANGUAGE_FAMILIES.items()
    for code in codes.split()
}

# Together these limit the model size to 128 MB.
MAX_CLASSIFIERS = 1_000
_FEATURE_BITS = 15

_NGRAM_LENGTHS = (2, 3, 4)
_PADDING = " " * max(_NGRAM_LENGTHS)
_SEGMENT_CHARS = 1 << 20
_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_FOLDED_ASCII = np.array(
    [code if chr(code).isalpha() else _SPACE for code in range(128)], "<u4"
)
# Limit rows per chunk so that the row index fits above the feature bits of a 32-bit key.
_PIECE_BYTES = 1 << 19
_PIECE_ROWS = 1 << (32 - _FEATURE_BITS)


@dataclass(frozen=True)
class TrainingSettings:
    """Training sample size and SVM hyperparameters."""

    sample_rows: int = 4_000
    """Maximum number of distinct training texts, split evenly across languages."""
    cost: float = 1.0
    """The SVM C parameter, which trades off training error against margin width."""
    epochs: int = 8


class BinaryClassifier(NamedTuple):
    """The languages in the positive and negative classes of a binary classifier."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """The languages of each family and the weights of each classifier."""

    families: tuple[tuple[str, ...], ...]
    weights: Mapping[BinaryClassifier, np.ndarray]

    def family_machines(self) -> list[BinaryClassifier]:
        all_languages = sorted(
            language for family in self.families for language in family
        )
        return [
            BinaryClassifier(
                family, tuple(other for other in all_languages if other not in family)
            )
            for family in self.families
            if len(self.families) > 1
        ]

    def pair_machines(self, family: tuple[str, ...]) -> list[BinaryClassifier]:
        return [
            BinaryClassifier((first,), (second,))
            for first, second in combinations(family, 2)
        ]


def fit_language_model(
    labelled_docs: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
) -> LanguageModel:
    """Fit a model on deduplicated (text, lang) rows, skipping those with no label or no letters.

    Sampling takes each language's texts with the smallest hashes, so the model depends only on the
    labelled texts. Raises ValueError if the labels need more than `MAX_CLASSIFIERS` classifiers.
    """
    valid_docs = labelled_docs.select(
        sanitize_utf8("text"), sanitize_utf8("lang")
    ).filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    valid_docs = valid_docs.withColumn("draw", xxhash64("text"))
    text_hashes = materialize(valid_docs.select("lang", "draw").distinct())
    counts = dict(text_hashes.groupBy("lang").count().take(MAX_CLASSIFIERS + 1))
    languages = sorted(counts)
    languages_by_family: dict[object, list[str]] = {}
    for language in languages:
        languages_by_family.setdefault(
            family_by_language.get(language, (language,)), []
        ).append(language)
    untrained_model = LanguageModel(tuple(map(tuple, languages_by_family.values())), {})
    classifiers = untrained_model.family_machines()
    for family in untrained_model.families:
        classifiers += untrained_model.pair_machines(family)
    if len(classifiers) > MAX_CLASSIFIERS or len(languages) > settings.sample_rows:
        raise ValueError(
            f"{len(languages)} or more different labels are too many for one model"
        )
    if not classifiers:
        return untrained_model

    label_rows = [
        (classifier_id, language, sign)
        for classifier_id, classifier in enumerate(classifiers)
        for sign, class_languages in zip((1, -1), classifier)
        for language in class_languages
    ]
    class_labels = create_literal_table(
        labelled_docs.sparkSession, label_rows, "machine: INT, lang: STRING, sign: INT"
    )
    fitted = (
        _sample_per_language(
            valid_docs, text_hashes, counts, settings.sample_rows // len(languages)
        )
        .mapInArrow(
            _build_examples,
            "lang STRING, draw BIGINT, features ARRAY<INT>, values ARRAY<FLOAT>",
        )
        .join(broadcast(class_labels), "lang")
        .repartitionById(len(classifiers), "machine")
        .groupBy("machine")
        .applyInArrow(
            lambda examples: _fit_classifier(examples, settings),
            "machine INT, weights BINARY",
        )
    )
    weights = {
        classifiers[row.machine]: np.frombuffer(row.weights, np.float32)
        for row in fitted.collect()
    }
    return LanguageModel(untrained_model.families, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score) for each row of (doc_id, text), based only on the text.

    The score ranges from 0 to 1 and increases with the predicted language's smallest margin. Null
    texts, texts without letters, and all texts under an empty model get 'und' and 0. Vote ties are
    broken by the larger sum of margins, then by language code in code point order.
    """
    texts = select_key_and_text(docs).select("doc_id", sanitize_utf8("text"))
    return texts.mapInArrow(
        partial(_predict, model=model), "doc_id BIGINT, lang_pred STRING, score DOUBLE"
    )


def _sample_per_language(
    docs: DataFrame, text_hashes: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample each language by ranking only the hashes, then semi-joining back to the texts.

    Hashes are uniform, so a language's count gives the expected cutoff for its smallest ones. Only
    hashes below about twice that cutoff are ranked, however many texts the language has.
    """
    fractions = (
        (language, (2 * sample_size + 50) / count) for language, count in counts.items()
    )
    cutoffs = create_literal_table(
        text_hashes.sparkSession, fractions, "lang STRING, share DOUBLE"
    )
    candidates = text_hashes.join(broadcast(cutoffs), "lang").filter(
        f"draw / {2.0**64}D + 0.5 <= share"
    )
    sampled_hashes = top_k_per_group(
        candidates, ["lang"], ["draw"], sample_size, "place"
    )
    return docs.join(
        broadcast(sampled_hashes), ["lang", "draw"], "left_semi"
    ).distinct()


def _iter_row_limited_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, piece_bytes=_PIECE_BYTES):
        yield from (
            chunk.slice(offset, _PIECE_ROWS)
            for offset in range(0, len(chunk), _PIECE_ROWS)
        )


def _vectorize(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's feature indices and values (sqrt of relative frequency; unit L2 norm)."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), _PADDING, ""
    )
    joined = "".join([*padded.to_pylist(), _PADDING])
    text_offsets = np.append(0, np.cumsum(pc.utf8_length(padded).to_numpy()))
    row_keys = np.arange(len(texts), dtype=np.uint32) << np.uint32(_FEATURE_BITS)

    # Count n-grams one segment at a time to keep memory use close to the size of the text.
    segment_counts = []
    for start in range(0, text_offsets[-1], _SEGMENT_CHARS):
        end = min(start + _SEGMENT_CHARS, text_offsets[-1])
        char_rows = np.repeat(
            row_keys, np.diff(text_offsets.clip(start, end + len(_PADDING)))
        )
        segment_counts.append(
            _count_ngrams(joined[start : end + len(_PADDING)], char_rows, end - start)
        )
    keys, counts = map(np.concatenate, zip(*segment_counts))
    if len(segment_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)

    bounds = np.append(np.searchsorted(keys, row_keys), len(keys))
    features = Ragged(keys.astype(np.intp) & ((1 << _FEATURE_BITS) - 1), bounds)
    counts = counts.astype(np.float32)
    totals = sum_between(counts, bounds, np.float32)
    return features, np.sqrt(counts / np.repeat(totals, features.sizes))


def _count_ngrams(
    text: str, char_rows: np.ndarray, num_positions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (row, feature) keys and counts of n-grams starting before `num_positions`."""
    characters = np.frombuffer(text.encode("utf-32-le"), "<u4")
    characters = np.where(
        characters < 128, _FOLDED_ASCII.take(characters, mode="clip"), characters
    )
    end_rows = np.pad(char_rows, (0, len(_PADDING)), "edge")[len(_PADDING) - 1 :]
    char_rows, within_text = (
        char_rows[:num_positions],
        char_rows[:num_positions] == end_rows[:num_positions],
    )
    hashes = np.zeros(num_positions, np.uint32)
    has_letter = np.zeros(num_positions, np.bool_)
    keys = []
    for length in range(1, len(_PADDING) + 1):
        last_chars = characters[length - 1 : length - 1 + num_positions]
        hashes = (hashes + last_chars) * np.uint32(0x9E3779B1)
        has_letter |= last_chars != _SPACE
        if length in _NGRAM_LENGTHS:
            keys.append(
                (char_rows | hashes >> np.uint32(32 - _FEATURE_BITS))[
                    has_letter & within_text
                ]
            )
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(is_run_start(sorted_keys))
    return sorted_keys[run_starts], np.diff(run_starts, append=len(sorted_keys))


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_row_limited_chunks(batches):
        features, values = _vectorize(chunk["text"])
        list_arrays = (
            pa.ListArray.from_arrays(features.bounds.astype(np.int32), flat_values)
            for flat_values in (features.values.astype(np.int32), values)
        )
        yield pa.record_batch(
            [chunk["lang"], chunk["draw"], *list_arrays],
            names=["lang", "draw", "features", "values"],
        )


def _fit_classifier(examples: pa.Table, settings: TrainingSettings) -> pa.Table:
    """Fit a linear SVM by dual coordinate descent on squared hinge loss (Hsieh et al., 2008)."""
    examples = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
    labels = examples["sign"].to_pylist()
    features = [row.values.to_numpy().astype(np.intp) for row in examples["features"]]
    values = [row.values.to_numpy() for row in examples["values"]]
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    ridge = 1 / (2 * settings.cost)
    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for row in rng.permutation(len(labels)).tolist():
            margin = labels[row] * float(weights[features[row]] @ values[row])
            step = max((1 - margin - ridge * duals[row]) / (1 + ridge), -duals[row])
            if step:
                duals[row] += step
                weights[features[row]] += step * labels[row] * values[row]
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _predict(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_row_limited_chunks(batches):
        languages = np.full(len(chunk), UNDETERMINED, object)
        scores = np.zeros(len(chunk))
        has_letter = pc.match_substring_regex(chunk["text"], _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if model.families and has_letter.any():
            languages[has_letter], scores[has_letter] = _classify_texts(
                chunk["text"].filter(has_letter), model
            )
        yield pa.record_batch(
            [chunk["doc_id"], pa.array(languages, pa.string()), pa.array(scores)],
            names=["doc_id", "lang_pred", "score"],
        )


def _classify_texts(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    features, values = _vectorize(texts)

    def compute_margins(
        classifiers: list[BinaryClassifier], row_mask: np.ndarray
    ) -> list[np.ndarray]:
        entry_mask = np.repeat(row_mask, features.sizes)
        selected_features = Ragged.of_sizes(
            features.values[entry_mask], features.sizes[row_mask]
        )
        selected_values = values[entry_mask]
        products = (
            model.weights[classifier][selected_features.values] * selected_values
            for classifier in classifiers
        )
        return [
            sum_between(product, selected_features.bounds, np.float32)
            for product in products
        ]

    family_ids = np.zeros(len(texts), np.intp)
    min_margins = np.full(len(texts), np.inf)
    if classifiers := model.family_machines():
        family_margins = np.array(
            compute_margins(classifiers, np.ones(len(texts), np.bool_))
        )
        second, best = np.sort(family_margins, axis=0)[-2:]
        family_ids = family_margins.argmax(axis=0)
        min_margins = (best - second).astype(np.float64) / 2

    languages = np.empty(len(texts), object)
    for family_id in np.unique(family_ids):
        family, row_mask = model.families[family_id], family_ids == family_id
        pair_margins = np.zeros((row_mask.sum(), len(family), len(family)))
        pairs = combinations(range(len(family)), 2)
        for (first, second), margin in zip(
            pairs, compute_margins(model.pair_machines(family), row_mask)
        ):
            pair_margins[:, first, second], pair_margins[:, second, first] = (
                margin,
                -margin,
            )
        # Scale the sum of margins into (-0.5, 0.5) so that it only breaks vote ties.
        winner = (
            (pair_margins > 0).sum(axis=2) + np.arctan(pair_margins.sum(axis=2)) / np.pi
        ).argmax(axis=1)
        winner_margins = pair_margins[np.arange(len(winner)), winner]
        winner_margins[np.arange(len(winner)), winner] = np.inf
        languages[row_mask] = np.array(family, object)[winner]
        min_margins[row_mask] = np.minimum(
            min_margins[row_mask], winner_margins.min(axis=1)
        )
    # A margin of 1 scores 0.98, and a tie scores 0.5.
    return languages, (1 + np.tanh(2 * min_margins)) / 2
