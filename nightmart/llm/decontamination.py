"""Benchmark decontamination using size-partitioned MinHash search with exact verification.

A document contains an item if it includes a given fraction of the item's shingles. Their Jaccard
similarity may still be tiny, so plain MinHash would miss the match. As in LSH Ensemble (Zhu et al.,
2016), items are therefore partitioned by size. For each partition, documents are split into windows
of the partition's maximum size. The size bounds convert the containment threshold into a lower
bound on the probability that one MinHash value of the item matches that of some window, and each
partition uses just enough hash functions to meet the target false negative rate. Every candidate is
then verified by exact containment against the whole document, so there are no false positives.

The index is broadcast in blocks of bounded size, and document text is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from nightmart.llm.shingles import (
    PUNCTUATION_AND_SPACE,
    SHINGLE_WORDS,
    Ragged,
    split_balanced_ranges,
    hash_words,
    iter_chunks,
    mix64,
    build_shingles,
    expand_counts,
    is_run_start,
)
from nightmart.llm.tables import sanitize_utf8, select_key_and_text, exclude_doc_ids
from nightmart.operators.combine import stack
from nightmart.operators.ordering import running_sum, scan
from nightmart.session import register_pickle_by_value
from nightmart.sources.scratch import materialize

register_pickle_by_value(__name__)

# Non-ASCII punctuation and spaces: Latin-1, the General Punctuation block, and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{00A0}\x{00A1}\x{00AB}\x{00BB}\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
)

# Small enough for a chunk's hashes to stay in the CPU cache across all hash functions.
_CHUNK_BYTES = 1 << 20
# Number of item shingles looked up in a document per verification batch.
_VERIFY_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class ContainmentSettings:
    """Contamination threshold and search sizing parameters."""

    threshold: float = 0.5
    """Minimum fraction of an item's shingles. At 0.5, partly reworded items still match."""
    shingle_words: int = SHINGLE_WORDS
    miss_chance: float = 1e-6
    """False negative rate for an item exactly at the threshold. Far lower for a full copy."""
    block_shingles: int = 2_000_000
    """Number of item shingles per broadcast index. Each additional block costs one more pass."""

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "the threshold and the miss chance must lie between 0 and 1"
            )

    def hash_functions(self, min_size: int, window_size: int) -> int:
        """Return the number of hash functions needed for a minimum item size and a window size.

        The probability that an item's minimum shingle is in the document and is also the minimum
        of its window is at least threshold * size / (size + window_size - 1), regardless of where
        the shingles occur.
        """
        match_prob = self.threshold * min_size / (min_size + window_size - 1)
        return (
            1
            if match_prob == 1
            else math.ceil(math.log(self.miss_chance) / math.log1p(-match_prob))
        )


class _SizePartition(NamedTuple):
    """Index of the items whose shingle count is in (window_size / 2, window_size]."""

    functions: int
    keys: np.ndarray
    """Sorted keys: hash function index in the upper 32 bits, MinHash value in the lower 32."""
    items: np.ndarray
    """Item index for each key."""
    seen: np.ndarray
    """Prefilter, indexed by the low bits of a MinHash value: True if it may be among the keys."""


class _MinHashIndex(NamedTuple):
    item_ids: pa.Array
    sets: Ragged
    partitions: dict[int, _SizePartition]
    """Keyed by level; level n uses windows of 2^n shingles."""


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return (doc_id, item_id, containment) for each (doc_id, text) row and each item it contains.

    `items` must have item_id and text columns. Case, punctuation and line breaks are ignored. A
    text shorter than the shingle width becomes a single shingle, so such an item only matches a
    document with no other words. Null texts and texts without words never match. Duplicate items
    count once, null IDs are passed through, and other columns are ignored.
    """
    item_sets = materialize(
        select_key_and_text(items, "item_id")
        .select("item_id", sanitize_utf8("text"))
        .distinct()
        .mapInArrow(
            partial(_build_item_shingle_sets, settings=settings),
            "item_id BIGINT, set ARRAY<BIGINT>",
        )
        .selectExpr(
            "*", "size(set) AS size", "xxhash64(item_id, set) AS tie", "0 AS everything"
        )
        .filter("size > 0")
    )
    total_shingles = item_sets.agg(F.sum("size")).first()[0] or 0
    # Assign items to blocks in size order, so that each block spans few size partitions.
    ordered_items = scan(
        item_sets, ["everything"], ["size", "tie"], upto=running_sum(col("size"))
    )
    doc_texts = select_key_and_text(docs).select("doc_id", sanitize_utf8("text"))

    def search_block(block: int) -> DataFrame:
        block_items = ordered_items.filter(
            f"(upto - size) div {settings.block_shingles} = {block}"
        )
        index = _build_index(block_items.select("item_id", "set").toArrow(), settings)
        return doc_texts.mapInArrow(
            partial(_search_index, index=index, settings=settings),
            "doc_id BIGINT, item_id BIGINT, containment DOUBLE",
        )

    return stack(
        map(
            search_block,
            range(max(math.ceil(total_shingles / settings.block_shingles), 1)),
        )
    )


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return contaminated, n_items and the maximum containment (0 if none) per document row.

    Rows with the same doc_id get the same result. Rows with a null doc_id are never flagged.
    """
    match_stats = (
        find_contained_items(docs, items, settings)
        .groupBy("doc_id")
        .agg(
            count_distinct(struct("item_id")).alias("n"),
            F.max("containment").alias("best"),
        )
    )
    return (
        select_key_and_text(docs)
        .join(match_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "coalesce(best, 0) AS containment",
        )
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return the documents that `flag_contamination` does not flag, keeping all columns."""
    return exclude_doc_ids(docs, find_contained_items(docs, items, settings))


def _shingle_texts(texts: pa.Array, settings: ContainmentSettings) -> Ragged:
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
    )
    return build_shingles(
        hash_words(normalized, PUNCTUATION_AND_SPACE), settings.shingle_words
    )


def _build_item_shingle_sets(
    batches: Iterator[pa.RecordBatch], settings: ContainmentSettings
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = _shingle_texts(chunk["text"], settings).distinct()
        yield pa.record_batch({"item_id": chunk["item_id"], "set": sets.to_arrow()})


def _make_hash_multipliers(num_hashes: int) -> np.ndarray:
    """Return odd multipliers, each of which permutes the (already random) 32-bit hashes."""
    return mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)


def _build_index(items: pa.Table, settings: ContainmentSettings) -> _MinHashIndex:
    sets = Ragged.from_arrow(items["set"])
    levels = np.ceil(np.log2(sets.sizes)).astype(np.int64)
    partitions = {}
    for level in np.unique(levels).tolist():
        item_indices = np.flatnonzero(levels == level)
        sizes = sets.sizes[item_indices]
        hashes = Ragged.of_sizes(
            sets.values[levels[sets.rows] == level].astype(np.uint32), sizes
        )
        num_hashes = settings.hash_functions(int(sizes.min()), 1 << level)
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes.values * multiplier, hashes.bounds[:-1])
                for multiplier in _make_hash_multipliers(num_hashes)
            ]
        )
        keys = (np.arange(num_hashes)[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        prefilter = np.zeros(1 << max((4 * len(keys)).bit_length(), 18), np.bool_)
        prefilter[minhashes & (len(prefilter) - 1)] = True
        key_items = item_indices[order % len(item_indices)].astype(np.int32)
        partitions[level] = _SizePartition(
            num_hashes, keys[order], key_items, prefilter
        )
    return _MinHashIndex(items["item_id"].combine_chunks(), sets, partitions)


def _search_index(
    batches: Iterator[pa.RecordBatch],
    index: _MinHashIndex,
    settings: ContainmentSettings,
) -> Iterator[pa.RecordBatch]:
    sizes = index.sets.sizes
    for chunk in iter_chunks(batches, piece_bytes=_CHUNK_BYTES):
        if not index.partitions:
            continue
        shingles = _shingle_texts(chunk["text"], settings)
        matches = []
        for row, items in _find_candidates(shingles, index):
            containment = (
                _count_overlaps(np.unique(shingles.row(row)), index.sets, items)
                / sizes[items]
            )
            is_match = containment >= settings.threshold
            matches.append(
                (np.full(is_match.sum(), row), items[is_match], containment[is_match])
            )
        if matches:
            rows, items, containment = map(np.concatenate, zip(*matches))
            yield pa.record_batch(
                [
                    chunk["doc_id"].take(rows),
                    index.item_ids.take(items),
                    pa.array(containment),
                ],
                names=["doc_id", "item_id", "containment"],
            )


def _find_candidates(
    shingles: Ragged, index: _MinHashIndex
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, candidate items) for each text where a window and an item share a MinHash."""
    matches_by_row: dict[int, list[tuple[_SizePartition, np.ndarray]]] = {}
    for level, partition in index.partitions.items():
        rows, keys = _find_minhash_matches(shingles, 1 << level, partition)
        row_starts = np.flatnonzero(is_run_start(rows))
        for row, row_keys in zip(
            rows[row_starts].tolist(), np.split(keys, row_starts[1:])
        ):
            matches_by_row.setdefault(row, []).append((partition, np.unique(row_keys)))
    for row, matches in matches_by_row.items():
        items = []
        for partition, keys in matches:
            starts = np.searchsorted(partition.keys, keys)
            key_idx, offset = expand_counts(
                np.searchsorted(partition.keys, keys, "right") - starts
            )
            items.append(partition.items[starts[key_idx] + offset])
        yield row, np.unique(np.concatenate(items))


def _find_minhash_matches(
    shingles: Ragged, window_size: int, partition: _SizePartition
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and key of each window MinHash that matches an item, ordered by row."""
    row, window_idx = expand_counts(-(-shingles.sizes // window_size))
    # One column per window. A text's last window is padded with its last shingle.
    positions = (
        shingles.bounds[row]
        + window_idx * window_size
        + np.arange(window_size)[:, None]
    )
    hashes = shingles.values.astype(np.uint32)[
        np.minimum(positions, shingles.bounds[row + 1] - 1)
    ]
    permuted = np.empty_like(hashes)
    minhashes = np.empty((partition.functions, len(row)), np.uint32)
    for multiplier, signature in zip(
        _make_hash_multipliers(partition.functions), minhashes
    ):
        np.multiply(hashes, multiplier, out=permuted).min(axis=0, out=signature)

    candidates = np.flatnonzero(
        partition.seen.take(minhashes & np.uint32(len(partition.seen) - 1))
    )
    hash_idx, column = np.divmod(candidates, max(len(row), 1))
    keys = hash_idx << 32 | minhashes[hash_idx, column]
    is_match = (
        partition.keys.take(np.searchsorted(partition.keys, keys), mode="clip") == keys
    )
    order = np.argsort(column[is_match])
    return row[column[is_match][order]], keys[is_match][order]


def _count_overlaps(
    doc_shingles: np.ndarray, sets: Ragged, items: np.ndarray
) -> np.ndarray:
    """Count how many of each item's shingles occur in the document's sorted shingle set."""
    sizes = sets.bounds[items + 1] - sets.bounds[items]
    overlaps = np.zeros(len(items), np.int64)
    for start, end in split_balanced_ranges(sizes, _VERIFY_BATCH_SIZE):
        item_idx, offset = expand_counts(sizes[start:end])
        item_shingles = sets.values[sets.bounds[items[start:end]][item_idx] + offset]
        in_doc = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        overlaps[start:end] = np.bincount(item_idx[in_doc], minlength=end - start)
    return overlaps
