"""Vectorized tokenization and word shingling of text batches into 64-bit hashes.

These functions run inside tasks and operate directly on Arrow's UTF-8 buffers, which avoids a
Python object per word. Two distinct shingles collide with a probability of about 2^-64.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_WORDS = 5

# Target amount of text a task processes at a time. A larger document is processed whole.
CHUNK_BYTES = 4 << 20

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION_AND_SPACE = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """A ragged array in which row i holds `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))

    @classmethod
    def from_arrow(cls, hashes: pa.ListArray | pa.ChunkedArray) -> "Ragged":
        values = pc.list_flatten(hashes).to_numpy().view(np.uint64)
        return cls.of_sizes(values, pc.list_value_length(hashes).to_numpy())

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for index in np.flatnonzero(self.sizes > 1):
            sorted_rows.row(index).sort()
        is_first = is_run_start(sorted_rows.values)
        is_first[self.bounds[:-1][self.sizes > 0]] = True
        return Ragged.of_sizes(
            sorted_rows.values[is_first], sum_between(is_first, self.bounds)
        )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    piece_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so task memory does not depend on Spark's batch size."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_balanced_ranges(sizes, piece_bytes):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return each text's UTF-8 bytes, newline-terminated so that no word spans two texts."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()), "", "\n", null_handling="replace"
    )
    _, offsets, data = terminated.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(np.int64)
    return Ragged(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `byte_set`."""
    lookup_table = bytes(code in byte_set for code in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), np.bool_)


def find_word_spans(
    data: np.ndarray, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each word."""
    boundaries = np.flatnonzero(
        np.diff(is_in_byte_set(data, separators), prepend=True, append=True)
    )
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in eight-byte blocks. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def load_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (8 * np.maximum(8 - remaining, 0)).astype(
            np.uint64
        )

    lengths = ends - starts
    hashes = (
        mix64(load_blocks(starts, lengths)) + lengths.astype(np.uint64) * _GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    span_idx, block_idx = expand_counts((lengths[long_spans] - 1) // 8)
    span_idx = long_spans[span_idx]
    offset = 8 * (block_idx + 1)
    tail_hashes = mix64(
        load_blocks(starts[span_idx] + offset, lengths[span_idx] - offset)
    )
    np.add.at(
        hashes, span_idx, mix64(tail_hashes + offset.astype(np.uint64) * _GOLDEN_GAMMA)
    )
    return mix64(hashes)


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Ragged:
    """Tokenize each text and return its word hashes in order."""
    data, bounds = to_utf8_bytes(texts)
    starts, ends = find_word_spans(data, separators)
    return Ragged(hash_spans(data, starts, ends), np.searchsorted(starts, bounds))


def build_shingles(words: Ragged, width: int = SHINGLE_WORDS) -> Ragged:
    """Return the hashes of each text's `width`-word shingles in order.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    word_counts = words.sizes
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    # Zero-pad each text so all windows are hashed the same way, including those of short texts.
    pad_size = width - 1
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_size), 0)
    window_hashes = np.zeros(max(len(padded) - pad_size, 0), np.uint64)
    for offset in range(width):
        window_hashes *= _GOLDEN_GAMMA
        window_hashes += padded[offset : offset + len(window_hashes)]
    row_idx, position = expand_counts(shingle_counts)
    first_window = words.bounds[:-1] + pad_size * np.arange(len(word_counts))
    return Ragged.of_sizes(
        mix64(window_hashes[first_window[row_idx] + position]), shingle_counts
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index `i` repeated `counts[i]` times, with positions 0 to `counts[i] - 1`."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_first = np.ones(len(sorted_values), np.bool_)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return is_first


def sum_between(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment between consecutive bounds, which must run from 0 to `len(values)`."""
    non_empty = bounds[:-1] < bounds[1:]
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def split_balanced_ranges(sizes: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """Split items into consecutive index ranges with a total size of about `capacity` each.

    A range may exceed `capacity`, but by less than the size of its last item.
    """
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    starts = np.flatnonzero(
        is_run_start((cumulative_sizes - sizes) // capacity)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))
