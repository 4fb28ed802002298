"""Per-task operations on blocks of the document-by-shingle incidence matrix.

`nightmart.llm.jaccard` partitions the matrix into blocks and shuffles them. This module finds the
entries of a column block that are shared between rows, and multiplies pairs of row strips.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightmart.llm.shingles import (
    Ragged,
    split_balanced_ranges,
    hash_words,
    iter_chunks,
    build_shingles,
    expand_counts,
    is_run_start,
    sum_between,
)
from nightmart.operators.components import find_local_component_roots
from nightmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

SET_SCHEMA = "doc_id BIGINT, copies BIGINT, size BIGINT, shingles ARRAY<BIGINT>"
ROW_BLOCK_SCHEMA = "block INT, tallies BINARY"
COLUMN_BLOCK_SCHEMA = (
    f"{ROW_BLOCK_SCHEMA}, owners BINARY, runs BINARY, columns BINARY, common BINARY"
)
SHINGLE_COUNTS_SCHEMA = "text_id BIGINT, size BIGINT, shared BIGINT"
PAIR_SCHEMA = "left_id BIGINT, right_id BIGINT, overlap BIGINT, jaccard DOUBLE"
SUMMARY_SCHEMA = "doc_id BIGINT, least_id BIGINT, links BIGINT"

_SHINGLE_COUNTS_DTYPE = np.dtype(
    [("text_id", "<i8"), ("size", "<i4"), ("shared", "<i4")]
)
# Sentinel size reported by column blocks, which see only part of each text.
_UNKNOWN_SIZE = -1
# Number of dense factor cells, or enumerated sparse products, held in memory at once.
_WORKING_CELLS = 1 << 21
# Approximate number of dense multiplications that cost as much as enumerating one sparse product.
_DENSE_ADVANTAGE = 500


def shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Convert (doc_id, copies, text) rows into incidence matrix rows (shingle sets)."""
    for chunk in iter_chunks(batches):
        sets = _build_shingle_sets(chunk["text"], width)
        yield pa.record_batch(
            [chunk["doc_id"], chunk["copies"], pa.array(sets.sizes), sets.to_arrow()],
            names=["doc_id", "copies", "size", "shingles"],
        )


def deal_to_column_blocks(
    batches: Iterator[pa.RecordBatch], width: int, blocks: int
) -> Iterator[pa.RecordBatch]:
    """Partition the entries of (text_id, text) rows by column block, with initial per-text counts.

    A column that occurs in several texts of a chunk is combined map-side: it is counted as shared
    and emitted once, as `common`. A block thus receives one entry per chunk for even the most
    frequent shingle. Within a block, columns are identified by a 32-bit hash; a collision can only
    make an entry appear shared.
    """
    for chunk in iter_chunks(batches):
        text_ids, first_rows = np.unique(chunk["text_id"].to_numpy(), return_index=True)
        sets = _build_shingle_sets(chunk["text"].take(first_rows), width)
        order = np.argsort(sets.values)
        duplicate_idx = np.flatnonzero(~is_run_start(sets.values[order]))
        is_shared = np.zeros(len(order), np.bool_)
        is_shared[order[duplicate_idx]] = is_shared[order[duplicate_idx - 1]] = True
        common = np.unique(sets.values[order[duplicate_idx]])
        counts = _build_shingle_counts(
            text_ids, sets.sizes, sum_between(is_shared, sets.bounds)
        )

        # Sets are sorted, so a text's columns in a block are contiguous: run-length encode its ID.
        unshared = sets.values[~is_shared]
        text_idx = sets.rows[~is_shared]
        block_ids = _assign_blocks(unshared, blocks)
        run_starts = np.flatnonzero(is_run_start(text_idx) | is_run_start(block_ids))
        yield _pack_blocks(
            tallies=(_assign_blocks(text_ids, blocks), counts),
            owners=(block_ids[run_starts], text_ids[text_idx[run_starts]]),
            runs=(
                block_ids[run_starts],
                np.diff(run_starts, append=len(text_idx)).astype(np.uint32),
            ),
            columns=(block_ids, unshared.astype(np.uint32)),
            common=(_assign_blocks(common, blocks), common.astype(np.uint32)),
        )


def tally_column_block(block: pa.Table, row_blocks: int) -> pa.Table:
    """Add each text's count of columns shared with other texts, and pack counts by row block."""
    text_ids, run_text_idx = np.unique(
        _unpack_array(block["owners"], np.int64), return_inverse=True
    )
    # Encode the column in the upper 32 bits and the text index in the lower, so that a single sort
    # groups entries by column and makes entries from duplicates of a text adjacent.
    common = _unpack_array(block["common"], np.uint32)
    entries = np.concatenate(
        [_unpack_array(block["columns"], np.uint32), common], dtype=np.uint64
    )
    entries <<= np.uint64(32)
    run_lengths = np.append(_unpack_array(block["runs"], np.uint32), len(common))
    entries |= np.repeat(
        np.append(run_text_idx, len(text_ids)).astype(np.uint32), run_lengths
    )
    entries.sort()
    entries = entries[is_run_start(entries)]
    is_column_start = is_run_start(entries >> np.uint64(32))
    is_singleton = is_column_start & np.roll(is_column_start, -1)
    shared = np.bincount(
        entries[~is_singleton].astype(np.uint32), minlength=len(text_ids) + 1
    )[:-1]
    block_counts = _build_shingle_counts(text_ids, _UNKNOWN_SIZE, shared)[shared > 0]
    counts = np.concatenate(
        [_unpack_array(block["tallies"], _SHINGLE_COUNTS_DTYPE), block_counts]
    )
    return pa.table(
        _pack_blocks(tallies=(_assign_blocks(counts["text_id"], row_blocks), counts))
    )


def sum_row_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally aggregate a row block's partial counts into each text's size and shared count.

    Every duplicate of a text reports its size and the entries shared within its chunk. Any one of
    these records is sufficient, and the counts from all column blocks are added to it.
    """
    merged = np.zeros(0, _SHINGLE_COUNTS_DTYPE)
    for chunk in iter_chunks(batches, "tallies"):
        merged = np.concatenate(
            [merged, _unpack_array(chunk["tallies"], _SHINGLE_COUNTS_DTYPE)]
        )
        merged = merged[np.lexsort((merged["size"], merged["text_id"]))]
        group_starts = np.flatnonzero(
            is_run_start(merged["text_id"]) | is_run_start(merged["size"])
        )
        sum_shared, min_shared = (
            ufunc.reduceat(merged["shared"], group_starts)
            for ufunc in (np.add, np.minimum)
        )
        merged = merged[group_starts]
        merged["shared"] = np.where(
            merged["size"] == _UNKNOWN_SIZE, sum_shared, min_shared
        )
    group_starts = np.flatnonzero(is_run_start(merged["text_id"]))
    yield pa.record_batch(
        {
            "text_id": merged["text_id"][group_starts],
            "size": np.maximum.reduceat(merged["size"], group_starts, dtype=np.int64),
            "shared": np.add.reduceat(merged["shared"], group_starts, dtype=np.int64),
        }
    )


def tile_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the similar pairs in a tile, with the smaller doc_id as left_id."""
    left, right, overlap = _find_similar_rows(tile, threshold)
    ids = tile["doc_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    return pa.table(
        {
            "left_id": np.minimum(ids[left], ids[right]),
            "right_id": np.maximum(ids[left], ids[right]),
            "overlap": overlap,
            "jaccard": overlap / (sizes[left] + sizes[right] - overlap),
        }
    )


def tile_summary(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched row's neighbor count and the minimum doc_id in its connected component.

    Both are local to the tile, and the count includes the neighbors' copies. This is all that
    clustering needs, and the output scales with the tile's rows rather than its pairs.
    """
    tile = tile.sort_by("doc_id")
    left, right, _ = _find_similar_rows(tile, threshold)
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    neighbor_counts = np.zeros(len(ids), np.int64)
    np.add.at(neighbor_counts, left, copies[right])
    np.add.at(neighbor_counts, right, copies[left])
    root_ids = ids[find_local_component_roots(len(ids), left, right)]
    return pa.table(
        {"doc_id": ids, "least_id": root_ids, "links": neighbor_counts}
    ).filter(neighbor_counts > 0)


def count_overlaps(
    sets: Ragged, in_left: np.ndarray, in_right: np.ndarray
) -> np.ndarray:
    """Compute pairwise overlap counts as left @ right.T, accumulated over the columns.

    Products from sparse columns are enumerated and counted. Columns that occur in many rows use
    dense matrix multiplication instead, which keeps large clusters of near-duplicates cheap.
    """
    num_left = int(in_left.sum())
    num_right = int(in_right.sum())
    order = np.argsort(sets.values)
    rows = sets.rows[order]
    column = np.cumsum(is_run_start(sets.values[order])) - 1

    def group_by_column(row_mask: np.ndarray) -> Ragged:
        entry_mask = row_mask[rows]
        sizes = np.bincount(column[entry_mask], minlength=column[-1] + 1)
        return Ragged.of_sizes((np.cumsum(row_mask) - 1)[rows[entry_mask]], sizes)

    left = group_by_column(in_left)
    right = group_by_column(in_right)
    right_sizes = right.sizes
    pair_counts = left.sizes * right_sizes
    is_dense = pair_counts * _DENSE_ADVANTAGE > num_left * num_right
    overlaps = np.zeros((num_left, num_right), np.int64)

    sparse_cols = np.flatnonzero((pair_counts > 0) & ~is_dense)
    for start, end in split_balanced_ranges(pair_counts[sparse_cols], _WORKING_CELLS):
        col_idx, pair_idx = expand_counts(pair_counts[sparse_cols[start:end]])
        pair_cols = sparse_cols[start:end][col_idx]
        left_offset, right_offset = np.divmod(pair_idx, right_sizes[pair_cols])
        cells = (
            left.values[left.bounds[pair_cols] + left_offset],
            right.values[right.bounds[pair_cols] + right_offset],
        )
        np.add.at(overlaps.reshape(-1), cells[0] * num_right + cells[1], 1)

    dense_cols = np.flatnonzero(is_dense)
    batch_size = max(_WORKING_CELLS // max(num_left, num_right), 1)
    for start in range(0, len(dense_cols), batch_size):
        batch_cols = dense_cols[start : start + batch_size]
        partial = _build_dense_factor(
            left, batch_cols, num_left
        ).T @ _build_dense_factor(right, batch_cols, num_right)
        overlaps += partial.astype(np.int64)
    return overlaps


def _find_similar_rows(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and overlaps of the pairs that meet the Jaccard threshold."""
    sets = Ragged.from_arrow(tile["shingles"])
    in_left = tile["in_left"].to_numpy()
    in_right = tile["in_right"].to_numpy()
    left = np.flatnonzero(in_left)
    right = np.flatnonzero(in_right)
    overlaps = count_overlaps(sets, in_left, in_right)
    numerator, denominator = threshold.as_integer_ratio()
    is_similar = (numerator + denominator) * overlaps >= numerator * np.add.outer(
        sets.sizes[left], sets.sizes[right]
    )
    if (in_left & in_right).any():
        is_similar = np.triu(is_similar, 1)
    left_idx, right_idx = np.nonzero(is_similar)
    return left[left_idx], right[right_idx], overlaps[left_idx, right_idx]


def _build_dense_factor(
    rows_by_column: Ragged, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    col_idx, offset = expand_counts(rows_by_column.sizes[columns])
    factor = np.zeros((len(columns), num_rows), np.float32)
    factor[
        col_idx, rows_by_column.values[rows_by_column.bounds[columns][col_idx] + offset]
    ] = 1
    return factor


def _build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    return build_shingles(hash_words(pc.ascii_lower(texts)), width).distinct()


def _assign_blocks(hashes: np.ndarray, blocks: int) -> np.ndarray:
    block_ids = (
        (hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(blocks)
    ) >> np.uint64(32)
    return block_ids.astype(np.min_scalar_type(blocks))


def _build_shingle_counts(
    text_ids: np.ndarray, sizes: np.ndarray | int, shared: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(text_ids), _SHINGLE_COUNTS_DTYPE)
    counts["text_id"], counts["size"], counts["shared"] = text_ids, sizes, shared
    return counts


def _pack_blocks(**fields: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Serialize one row per non-empty block. Each field is (block_ids, values), of equal length."""
    sort_orders = {
        name: np.argsort(block_ids, kind="stable")
        for name, (block_ids, _) in fields.items()
    }
    sorted_block_ids = {
        name: fields[name][0][order] for name, order in sort_orders.items()
    }
    blocks = np.unique(
        np.concatenate(
            [
                block_ids[is_run_start(block_ids)]
                for block_ids in sorted_block_ids.values()
            ]
        )
    )
    columns = {"block": blocks.astype(np.int32)}
    for name, (_, values) in fields.items():
        offsets = (
            np.append(np.searchsorted(sorted_block_ids[name], blocks), len(values))
            * values.itemsize
        )
        buffers = offsets.astype(np.int32), values[sort_orders[name]].view(np.uint8)
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(blocks), [None, *map(pa.py_buffer, buffers)]
        )
    return pa.record_batch(columns)


def _unpack_array(
    packed: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
