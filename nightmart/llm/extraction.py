"""Main text extraction from web pages using gradient-boosted trees over DOM nodes.

The model predicts the probability that a node contains article text, given that its parent does. A
node is kept if the product of these probabilities from the root down to it exceeds 0.5. The product
never increases along a path, so dropping a node drops its whole subtree. A long user comment is
therefore removed with its thread, however much it resembles article prose.

Training needs no manual labels. Pages that mark up their article provide weak labels, and synthetic
pages (`nightmart.llm.layouts`) cover other layouts. Each page is also augmented with a copy whose
semantic tags and attributes are masked, so the model learns not to depend on them. Extraction is a
single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from nightmart.llm.boosting import BoostedTrees, fit_trees
from nightmart.llm.dom import HINT_FLAGS, KIND_IDS, DomForest, parse_pages
from nightmart.llm.layouts import compose_page, is_article_text
from nightmart.llm.node_features import has_boilerplate_markup, compute_node_features
from nightmart.llm.shingles import iter_chunks, mix64
from nightmart.llm.tables import sanitize_utf8
from nightmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_EXAMPLE_SCHEMA = "draw BIGINT, in_article BOOLEAN, features ARRAY<FLOAT>"
_CHUNK_BYTES = 1 << 20
_SYNTHETIC_BATCH_SIZE = 200
# Log probabilities are summed in fixed point, so a page's result does not depend on its batch.
_LOG_UNIT = 1e-6


@dataclass(frozen=True)
class ExtractorTrainingSettings:
    """Size limits for the extractor's training sample."""

    crawled_pages: int = 400
    """Approximate number of input pages to sample, selected by a hash of their HTML."""
    composed_pages: int = 4_000
    max_nodes: int = 150_000
    """Maximum number of training examples (nodes) across crawled and synthetic pages."""


def fit_extractor(
    pages: DataFrame, settings: ExtractorTrainingSettings = ExtractorTrainingSettings()
) -> BoostedTrees:
    """Fit the model on a table with an `html` column, which may be empty or lack article markup."""
    sample_fraction = min(settings.crawled_pages / max(pages.count(), 1), 1)
    crawled_examples = (
        pages.select(sanitize_utf8("html"))
        .withColumn("seed", xxhash64("html"))
        .filter(shiftrightunsigned("seed", 11) < int(sample_fraction * 2**53))
        .distinct()
        .mapInArrow(_build_crawled_examples, _EXAMPLE_SCHEMA)
    )
    synthetic_examples = pages.sparkSession.range(settings.composed_pages).mapInArrow(
        _build_synthetic_examples, _EXAMPLE_SCHEMA
    )
    sample = (
        crawled_examples.unionByName(synthetic_examples)
        .orderBy("draw")
        .limit(settings.max_nodes)
        .toArrow()
    )
    if not sample.num_rows:
        raise ValueError("no page marks its article, and none was composed")
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(sample.num_rows, -1)
        .T.copy()
    )
    return fit_trees(features, sample["in_article"].to_numpy())


def extract_main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Return (page_id, url, text) for each (page_id, url, html) row, including duplicates.

    The text consists of the kept blocks in document order, separated by blank lines. Within a
    block, character references are decoded and whitespace, including single line breaks, collapses
    to one space. Scripts, styles, form controls and hidden elements are always excluded. Null or
    empty HTML yields an empty string, and a null page_id or URL is passed through. Other columns
    are ignored.
    """
    input_df = pages.select(
        pages.page_id.cast("long"), pages.url.cast("string"), sanitize_utf8("html")
    )
    schema = "page_id BIGINT, url STRING, text STRING"
    return input_df.mapInArrow(partial(_extract_batches, trees=trees), schema)


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of nodes to keep, given each node's log-odds conditional on its parent."""
    neg_log_prob = np.where(_is_candidate_node(forest), np.logaddexp(0, -log_odds), 0)
    return forest.along_path(np.rint(neg_log_prob / _LOG_UNIT)) < np.log(2) / _LOG_UNIT


def _is_candidate_node(forest: DomForest) -> np.ndarray:
    """Flag nodes to classify, skipping roots and nodes with no text or all of a parent element's."""
    chars = forest.in_subtree(forest.chars)
    needs_prediction = forest.is_root[forest.parent] | (chars < chars[forest.parent])
    return (chars > 0) & ~forest.is_root & needs_prediction


def _extract_batches(
    batches: Iterator[pa.RecordBatch], trees: BoostedTrees
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html", _CHUNK_BYTES):
        forest = parse_pages(chunk["html"].to_pylist())
        is_text = forest.kind == KIND_IDS["text"]
        keep_mask = decode(forest, trees.log_odds(compute_node_features(forest)))[
            is_text
        ]
        blocks: list[list[str]] = [[] for _ in range(len(chunk))]
        for page, text in compress(
            zip(forest.page[is_text].tolist(), forest.texts), keep_mask
        ):
            blocks[page].append(text)
        texts = pa.array(map("\n\n".join, blocks), pa.string())
        yield chunk.drop_columns("html").append_column("text", texts)


def _build_crawled_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build examples from pages with a single <article> containing a headline outside boilerplate.

    Nodes outside the article, or marked as boilerplate within it, are negative examples. Its
    paragraphs, lists and similar elements are positive. Unmarked generic containers within it are
    ambiguous and are left out of training.
    """
    for chunk in iter_chunks(batches, "html", _CHUNK_BYTES):
        forest = parse_pages(chunk["html"].to_pylist())
        is_article = forest.kind == KIND_IDS["article"]
        in_boilerplate = forest.along_path(has_boilerplate_markup(forest)) > 0
        in_article = (forest.along_path(is_article) > 0) & ~in_boilerplate
        has_headline = (
            np.bincount(forest.page, in_article & (forest.kind == KIND_IDS["headline"]))
            > 0
        )
        train_mask = (has_headline & (np.bincount(forest.page, is_article) == 1))[
            forest.page
        ]
        train_mask &= (
            forest.along_path(in_article & (forest.kind == KIND_IDS["box"])) == 0
        )
        yield from _build_node_examples(
            forest, in_article, chunk["seed"].to_numpy(), train_mask
        )


def _build_synthetic_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SYNTHETIC_BATCH_SIZE):
            seeds = batch["id"].slice(start, _SYNTHETIC_BATCH_SIZE)
            forest = parse_pages(map(compose_page, seeds.to_pylist()))
            in_article = np.zeros(len(forest.kind), np.bool_)
            in_article[forest.kind == KIND_IDS["text"]] = list(
                map(is_article_text, forest.texts)
            )
            yield from _build_node_examples(forest, in_article, seeds.to_numpy())


def _build_node_examples(
    forest: DomForest,
    in_article: np.ndarray,
    seeds: np.ndarray,
    train_mask: np.ndarray | bool = True,
) -> Iterator[pa.RecordBatch]:
    """Yield examples for candidate nodes whose parent is kept, with and without markup cues."""
    contains_article = forest.in_subtree(forest.chars * in_article) > 0
    node_idx = np.arange(len(contains_article))
    train_mask = (
        train_mask
        & _is_candidate_node(forest)
        & (contains_article | forest.is_root)[forest.parent]
    )
    offset_in_page = (node_idx - np.searchsorted(forest.page, forest.page)).astype(
        np.uint64
    )
    sample_keys = mix64(seeds.view(np.uint64))[forest.page] + offset_in_page
    masked_kind = np.where(
        forest.kind >= KIND_IDS["article"], KIND_IDS["box"], forest.kind
    )
    masked_forest = forest._replace(
        kind=masked_kind,
        hints=forest.hints & HINT_FLAGS["copyright"],
        # Half of the pages keep opaque class names, and the other half have no class names.
        look=np.where(seeds[forest.page] % 2 == 0, forest.look, masked_kind),
    )
    for variant in (forest, masked_forest):
        selected = train_mask & ~_is_ambiguous_boilerplate(variant, contains_article)
        sample_keys = mix64(sample_keys)
        features = compute_node_features(variant)[:, selected]
        offsets = np.arange(features.shape[1] + 1, dtype=np.int32) * len(features)
        yield pa.record_batch(
            {
                "draw": sample_keys[selected].view(np.int64),
                "in_article": contains_article[selected],
                "features": pa.ListArray.from_arrays(offsets, features.T.ravel()),
            }
        )


def _is_ambiguous_boilerplate(
    forest: DomForest, contains_article: np.ndarray
) -> np.ndarray:
    """Flag boilerplate with no cues that lies among article blocks or on a page with no article.

    These nodes are label noise: training on them would make the model drop real text at random.
    """
    is_marked = has_boilerplate_markup(forest) | (
        forest.hints & HINT_FLAGS["copyright"] > 0
    )
    has_no_cues = (
        forest.in_subtree(is_marked + forest.link_chars + forest.controls) == 0
    )
    node_idx = np.arange(len(is_marked))
    is_positive = contains_article & ~forest.is_root
    first_positive_child = np.full(len(node_idx), len(node_idx))
    np.minimum.at(
        first_positive_child, forest.parent[is_positive], node_idx[is_positive]
    )
    num_positive_siblings = np.bincount(forest.parent, is_positive)[forest.parent]
    among_article_blocks = (num_positive_siblings > 1) & (
        node_idx > first_positive_child[forest.parent]
    )
    is_small = forest.in_subtree(forest.chars > 0) <= 3
    page_has_no_article = np.bincount(forest.page, contains_article)[forest.page] == 0
    return (
        ~contains_article
        & has_no_cues
        & ((among_article_blocks & is_small) | page_has_no_article)
    )
