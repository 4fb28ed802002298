"""DOM node features for the tree models in `nightmart.llm.extraction`.

No feature depends on the vocabulary of the text, so one model works for every language.
"""

import numpy as np

from nightmart.llm.dom import HINT_FLAGS, KIND_IDS, DomForest
from nightmart.llm.shingles import is_run_start
from nightmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BOILERPLATE_HINTS = sum(
    HINT_FLAGS[name]
    for name in ("side", "menu", "footer", "advert", "notice", "comment", "extra")
)
# Minimum length of the lead paragraph. Shorter blocks are too small to locate the article.
_LEAD_CHARS = 60


def has_boilerplate_markup(forest: DomForest) -> np.ndarray:
    """Return a mask of nodes whose own tag or attributes mark them as boilerplate."""
    has_boilerplate_tag = (forest.kind == KIND_IDS["furniture"]) | (
        forest.kind == KIND_IDS["form"]
    )
    return has_boilerplate_tag | (forest.hints & _BOILERPLATE_HINTS > 0)


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return the feature matrix, with shape (n_features, n_nodes)."""
    is_boilerplate = has_boilerplate_markup(forest)
    # An element containing the headline is a page wrapper, so keep it regardless of its markup.
    is_excluded = is_boilerplate & (
        forest.in_subtree(forest.kind == KIND_IDS["headline"]) == 0
    )
    prose_chars = (forest.chars - forest.link_chars) * (
        forest.along_path(is_excluded) == 0
    )
    features = [
        *_markup_features(forest, is_boilerplate),
        *_density_features(forest, prose_chars),
        *_sibling_features(forest, is_boilerplate),
        *_position_features(forest, prose_chars),
    ]
    return np.array(features, np.float32)


def _markup_features(forest: DomForest, is_boilerplate: np.ndarray) -> list[np.ndarray]:
    """Compute depth, tag and attribute hint features for each node and its context."""
    is_landmark = (forest.kind == KIND_IDS["article"]) | (
        forest.kind == KIND_IDS["main"]
    )
    has_content_hint = forest.hints & HINT_FLAGS["content"] > 0
    root = np.searchsorted(forest.page, forest.page)
    is_content_element = (forest.kind >= KIND_IDS["paragraph"]) & (
        forest.kind <= KIND_IDS["inset"]
    )
    return [
        *(forest.kind == kind for kind in KIND_IDS.values()),
        *(forest.hints & hint > 0 for hint in HINT_FLAGS.values()),
        is_boilerplate,
        (is_content_element & (forest.kind != KIND_IDS["table"]))[forest.parent],
        forest.in_subtree(forest.hints & HINT_FLAGS["copyright"] > 0),
        *(forest.in_subtree(flag) for flag in (is_landmark, has_content_hint)),
        *(
            forest.along_path(flag)[forest.parent]
            for flag in (is_landmark, has_content_hint)
        ),
        forest.along_path(forest.kind == KIND_IDS["article"])[forest.parent],
        forest.along_path(np.ones_like(forest.kind)),
        # The absence of a boilerplate hint is a stronger signal on pages that use such hints.
        forest.in_subtree(forest.hints & _BOILERPLATE_HINTS > 0)[root],
        forest.in_subtree(forest.hints & HINT_FLAGS["comment"] > 0)[root],
    ]


def _density_features(forest: DomForest, prose_chars: np.ndarray) -> list[np.ndarray]:
    """Compute text length and density features for each node's subtree."""
    chars = forest.in_subtree(forest.chars)
    blocks = forest.in_subtree(forest.chars > 0)
    non_link_chars = chars - forest.in_subtree(forest.link_chars)
    subtree_prose = forest.in_subtree(prose_chars)
    subtree_size = forest.end - np.arange(len(chars))
    root = np.searchsorted(forest.page, forest.page)
    unpunctuated_blocks = forest.in_subtree((forest.chars > 0) & (forest.marks == 0))
    # Break the text down by its parent element's kind, so wrapper elements do not hide that signal.
    parent_kind = forest.kind[forest.parent]
    content_kinds = (
        KIND_IDS[name] for name in ("paragraph", "heading", "item", "table", "inset")
    )
    return [
        *(
            _safe_ratio(forest.in_subtree(forest.chars * (parent_kind == kind)), chars)
            for kind in content_kinds
        ),
        chars,
        blocks,
        forest.in_subtree(forest.controls),
        _safe_ratio(non_link_chars, chars),
        _safe_ratio(chars, subtree_size),
        _safe_ratio(chars, blocks),
        _safe_ratio(subtree_size, blocks),
        _safe_ratio(forest.in_subtree(forest.marks), chars),
        _safe_ratio(unpunctuated_blocks, blocks),
        _safe_ratio(forest.in_subtree(2 * forest.link_chars > forest.chars), blocks),
        _safe_ratio(subtree_prose, non_link_chars),
        _safe_ratio(non_link_chars, non_link_chars[root]),
        _safe_ratio(subtree_prose, subtree_prose[root]),
        _safe_ratio(non_link_chars, chars)[forest.parent],
        _safe_ratio(chars, chars[root])[forest.parent],
    ]


def _sibling_features(
    forest: DomForest, is_boilerplate: np.ndarray
) -> list[np.ndarray]:
    """Compute features comparing each node with its siblings that contain text."""
    n_nodes = len(forest.parent)
    chars = forest.in_subtree(forest.chars) * (forest.parent != np.arange(n_nodes))
    link_density = _safe_ratio(forest.in_subtree(forest.link_chars), chars)
    max_child_chars = np.zeros(n_nodes, np.int64)
    np.maximum.at(max_child_chars, forest.parent, chars)
    group_ids = _sibling_group_ids(forest)
    group_sizes = np.bincount(group_ids, chars > 0)[group_ids]
    is_repeated_container = (group_sizes > 1) & (
        forest.in_subtree(forest.chars > 0) > 1
    )

    children = np.flatnonzero(chars > 0)
    children = children[np.argsort(forest.parent[children], kind="stable")]
    same_parent = ~is_run_start(forest.parent[children])[1:]
    prev_siblings = children[:-1][same_parent]
    next_siblings = children[1:][same_parent]
    neighbour_features = []
    for values in (link_density, is_boilerplate, forest.kind):
        for node, neighbour in (
            (prev_siblings, next_siblings),
            (next_siblings, prev_siblings),
        ):
            neighbour_features.append(np.full(n_nodes, -1.0))
            neighbour_features[-1][node] = values[neighbour]
    parent_chars = forest.in_subtree(forest.chars)[forest.parent]
    return [
        np.bincount(forest.parent, chars > 0, n_nodes)[forest.parent],
        group_sizes,
        _safe_ratio(np.bincount(group_ids, chars)[group_ids], parent_chars),
        _safe_ratio(chars, parent_chars),
        _safe_ratio(chars, max_child_chars[forest.parent]),
        forest.in_subtree(is_repeated_container) - is_repeated_container,
        *neighbour_features,
    ]


def _position_features(forest: DomForest, prose_chars: np.ndarray) -> list[np.ndarray]:
    """Compute each node's position relative to three anchor nodes.

    The anchors are the container with the most prose, the headline and the lead paragraph after it.
    """
    n_nodes = len(prose_chars)
    node = np.arange(n_nodes)
    is_only_child = forest.end[forest.parent] - forest.parent == 2
    container = np.where(is_only_child, forest.parent[forest.parent], forest.parent)
    main_container = _argmax_per_page(
        forest, np.bincount(container, prose_chars, n_nodes)
    )
    is_headline = (forest.kind == KIND_IDS["headline"]) & (
        forest.in_subtree(forest.chars) > 0
    )
    headline = _argmax_per_page(
        forest, is_headline * (1 + forest.in_subtree(prose_chars))
    )
    after_headline = node >= np.where(headline < 0, 0, forest.end[headline])
    lead = _argmax_per_page(
        forest, (after_headline & (prose_chars >= _LEAD_CHARS)) * (n_nodes - node)
    )

    features = []
    group_ids = _sibling_group_ids(forest)
    for anchor in (main_container, headline, lead):
        contains_anchor = (node <= anchor) & (anchor < forest.end)
        direction = np.where(anchor < 0, 2, np.sign(node - anchor) * ~contains_anchor)
        lca_depth = forest.along_path(contains_anchor)
        features += [
            contains_anchor,
            direction,
            np.bincount(group_ids, contains_anchor)[group_ids],
        ]
        # Distances from the node and from the anchor to their lowest common ancestor (LCA).
        features += [
            forest.along_path(~contains_anchor),
            (lca_depth[anchor] - lca_depth) * (anchor >= 0),
        ]
    return features


def _sibling_group_ids(forest: DomForest) -> np.ndarray:
    """Return a group ID for each node, shared by siblings with the same tag and class."""
    return np.unique(forest.parent << 32 | forest.look, return_inverse=True)[1]


def _argmax_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """Map each node to the first top-scoring node on its page, or -1 if no score is positive."""
    roots = np.flatnonzero(is_run_start(forest.page))
    best_nodes = np.flatnonzero(
        (scores > 0) & (scores == np.maximum.reduceat(scores, roots)[forest.page])
    )
    best_nodes = best_nodes[is_run_start(forest.page[best_nodes])]
    best_by_page = np.full(len(roots), -1)
    best_by_page[forest.page[best_nodes]] = best_nodes
    return best_by_page[forest.page]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
