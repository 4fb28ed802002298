"""License detection using an exact set-similarity join of text blocks and license templates.

A block is a paragraph, tokenized into word bigrams. It matches a template if it contains a given
fraction of the template's tokens, so a notice is detected even when it is line-wrapped, commented
out or slightly reworded. The join follows PPJoin (Xiao et al., 2008): tokens are sorted by
ascending corpus frequency, only short prefixes are joined, length and positional filters prune most
candidate pairs, and the rest are verified. The filters produce no false negatives.

Only DataFrame functions are used. Document text is never shuffled, and all broadcast data derives
from the templates, which the caller already holds in memory.
"""

import re
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    broadcast,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from nightmart.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from nightmart.llm.tables import create_literal_table, select_key_and_text
from nightmart.sources.scratch import materialize

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Every non-alphanumeric ASCII character is a word separator. They are listed individually because
# Java regex uses a lookup table for those, but tests ranges sequentially, which is 4x slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
# A block ends at a line that ends a sentence or precedes a blank line. Other breaks are line wraps.
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*\n)"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return doc_id, n_words, places, labels and score for each (doc_id, text) row.

    See `find_phrases` for `places`. `labels` holds the sorted, distinct labels of the matched
    phrases and templates. `score` is 1 if a phrase matches, otherwise the highest containment of a
    matched template, or 0 if there is none. Null text is treated as empty. Rows with the same
    doc_id share template matches, and rows with a null doc_id get phrase matches only. Other
    columns are ignored.
    """
    template_matches = (
        match_templates(docs, templates, threshold)
        .groupBy("doc_id")
        .agg(collect_set("label").alias("matched"), F.max("containment").alias("best"))
    )
    return (
        find_phrases(docs, phrases)
        .join(template_matches, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "places",
            "array_sort(array_union(places.label, coalesce(matched, array()))) AS labels",
            "if(size(places) > 0, 1D, coalesce(best, 0D)) AS score",
        )
    )


def find_phrases(
    docs: DataFrame, phrases: Mapping[str, str] = LICENSE_PHRASES
) -> DataFrame:
    """Find license phrases in each document and return (doc_id, n_words, places).

    `places` lists the (word, label) of each match in order, where `word` is a 0-based word offset.
    """
    phrase_labels = {
        tuple(re.findall(_WORD_PATTERN, text.lower())): label
        for text, label in phrases.items()
    }
    phrase_labels.pop((), None)
    # A single regex prefilter rules out nearly all documents without tokenizing them.
    prefilter_pattern = "|".join(
        f"[{_SEPARATORS}]+".join(phrase) for phrase in phrase_labels
    )
    candidate_text = when(
        col("text").rlike(f"(?i){prefilter_pattern}"), col("text")
    ).otherwise("")
    tokenized = select_key_and_text(docs).select(
        "doc_id",
        regexp_count("text", lit(_WORD_PATTERN)).cast("long").alias("n_words"),
        _split_words(candidate_text).alias("words"),
    )

    def match_phrases_at(_: Column, start: Column) -> Column:
        match_exprs = (
            when(
                F.slice("words", start + 1, len(phrase)) == lit(list(phrase)),
                struct(start.cast("long"), lit(label)),
            )
            for phrase, label in phrase_labels.items()
        )
        return array(*match_exprs).cast("ARRAY<STRUCT<word: BIGINT, label: STRING>>")

    matches = array_compact(flatten(transform("words", match_phrases_at)))
    return tokenized.select("doc_id", "n_words", matches.alias("places"))


def match_templates(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return (doc_id, block, template, label, containment) for each match meeting the threshold.

    `templates` holds (label, text) pairs; `template` and `block` are 0-based indices. A template
    with fewer than two words has no tokens and never matches. Duplicate rows count once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    numerator, denominator = (
        Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )
    rows = ((index, *template) for index, template in enumerate(templates))
    templates_df = create_literal_table(
        docs.sparkSession, rows, "template: INT, label: STRING, text: STRING"
    )
    template_tokens = _extract_bigrams(templates_df, "template", "label")

    # Tokens absent from every template cannot add to an overlap, so drop them before the shuffle.
    blocks = select_key_and_text(docs).select(
        "doc_id", posexplode(split("text", _BLOCK_END_PATTERN)).alias("block", "text")
    )
    block_tokens = materialize(
        _extract_bigrams(blocks, "doc_id", "block")
        .join(broadcast(template_tokens), ["first", "second"], "left_semi")
        .groupBy("doc_id", "block")
        .agg(collect_set(struct("first", "second")).alias("tokens"))
    ).select("doc_id", "block", size("tokens").alias("length"), inline("tokens"))

    ranks = broadcast(
        materialize(_rank_tokens_by_rarity(template_tokens, block_tokens))
    )
    template_sets = _build_ranked_token_sets(
        template_tokens, ranks, "template", "label"
    ).selectExpr(
        "template",
        "label",
        "tokens AS wanted",
        f"CAST((size(tokens) * {numerator}L + {denominator - 1}) div {denominator} AS INT) AS needed",
    )
    template_sets = materialize(template_sets)
    min_overlap = template_sets.agg(F.min("needed")).first()[0] or 1
    block_sets = _build_ranked_token_sets(
        block_tokens.filter(col("length") >= min_overlap), ranks, "doc_id", "block"
    )
    return (
        _find_candidate_pairs(block_sets, template_sets, min_overlap)
        .withColumn("overlap", size(array_intersect("tokens", "wanted")))
        .filter("overlap >= needed")
        .selectExpr(
            "doc_id",
            "block",
            "template",
            "label",
            "overlap / size(wanted) AS containment",
        )
    )


def _split_words(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        lit(_WORD_PATTERN),
        0,
    )


def _extract_bigrams(df: DataFrame, *keys: str) -> DataFrame:
    """Return (*keys, first, second) for each word bigram in the `text` column."""
    return (
        df.select(*keys, _split_words(col("text")).alias("words"))
        .select(*keys, "words", posexplode_outer("words").alias("place", "first"))
        .filter("place + 1 < size(words)")
        .selectExpr(*keys, "first", "get(words, place + 1) AS second")
    )


def _rank_tokens_by_rarity(
    template_tokens: DataFrame, block_tokens: DataFrame
) -> DataFrame:
    """Rank template tokens by the number of corpus blocks containing them, rarest first."""
    counts = block_tokens.groupBy("first", "second").count()
    vocabulary = template_tokens.select("first", "second").distinct()
    window = Window.partitionBy(lit(0)).orderBy("count", "first", "second")
    return vocabulary.join(counts, ["first", "second"], "left").select(
        "first", "second", row_number().over(window).alias("rank")
    )


def _build_ranked_token_sets(
    tokens: DataFrame, ranks: DataFrame, *keys: str
) -> DataFrame:
    return (
        tokens.join(ranks, ["first", "second"])
        .groupBy(*keys)
        .agg(sort_array(collect_set("rank")).alias("tokens"))
    )


def _find_candidate_pairs(
    block_sets: DataFrame, template_sets: DataFrame, min_overlap: int
) -> DataFrame:
    """Return the distinct (block, template) pairs that pass all three PPJoin filters."""
    # Prefix filter: sets that share `needed` tokens share one with at least `needed - 1` after it.
    block_prefixes = block_sets.selectExpr(
        "*",
        f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap} + 1)) AS (at, token)",
    )
    template_prefixes = template_sets.selectExpr(
        "*",
        "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, token)",
    )
    return (
        block_prefixes.join(broadcast(template_prefixes), "token")
        # Length filter.
        .filter("size(tokens) >= needed")
        # Positional filter: the shorter suffix starting at the first match bounds the overlap.
        .filter("least(size(tokens) - at, size(wanted) - wanted_at) >= needed")
        # Keep each pair only at its first shared token, which avoids a shuffle to deduplicate.
        .filter("NOT arrays_overlap(slice(tokens, 1, at), slice(wanted, 1, wanted_at))")
    )
