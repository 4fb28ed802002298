"""Split documents into size-balanced shards using histogram sort (Kale and Krishnan, 1993).

Documents are sorted by a hash of their text, which randomizes their order and keeps duplicates
adjacent. Each round computes the exact byte total below each candidate boundary across all
partitions, and the next round refines the histogram only where a splitter is still out of
tolerance. The documents are then shuffled once. The same rounds subdivide each shard into key
ranges, which preserves parallelism with a few large shards and means that no task has to hold an
entire shard.

Only DataFrame functions are used. The data collected to the driver scales with the number of
splitters, not the number of rows.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from nightmart.llm.tables import unique_column_name
from nightmart.sources.scratch import materialize

# The sort key is 40 bits of the text hash, then 22 bits of the doc_id hash to salt duplicate texts.
_TEXT_BITS, _ID_BITS = 40, 22
_KEY_BITS = _TEXT_BITS + _ID_BITS
# Each round splits every unresolved bin at up to 2^6 probe points.
_PROBE_BITS = 6
# Ranges only distribute work, so their boundaries may be off by this fraction of a range's size.
_RANGE_TOLERANCE = 0.25


@dataclass(frozen=True)
class ShardSettings:
    """Settings for the number of shards and their size tolerance."""

    shards: int = 8
    tolerance: float = 0.001
    """Allowed deviation of a boundary from its target offset, as a fraction of a shard's bytes."""
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.tolerance < 0:
            raise ValueError(
                "there must be a shard, and the tolerance cannot be negative"
            )


class _HistogramBin(NamedTuple):
    """Statistics for all rows with keys from `least` to `greatest`, inclusive."""

    least: int
    greatest: int
    size: int
    rows: int
    largest_row: int


class _Splitter(NamedTuple):
    key: int
    rows_below: int


def document_size_bytes(text: Column) -> Column:
    """Return a document's size in a shard: its UTF-8 byte length (0 if null) plus one separator."""
    return coalesce(octet_length(text.cast("string")), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Add a 0-based `shard` ID and `slot`, the contiguous 0-based row number within the shard.

    `docs` needs doc_id and text. All columns are preserved, except that an existing shard or slot
    is overwritten. Each boundary is within the tolerance of its target offset or, if documents are
    too large for that, within half the size of the largest document. Identical texts share a shard
    unless that would violate this guarantee. Null IDs and texts are treated like any other value.
    Duplicate rows count as one document and get adjacent slots. If there are fewer documents than
    shards, some shards are empty.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_per_shard = -(-n_partitions // settings.shards)
    text = col("text").cast("string")
    text_hash, id_hash = (
        xxhash64(value, lit(settings.seed)) for value in (text, "doc_id")
    )
    sort_key = shiftleft(shiftrightunsigned(text_hash, 64 - _TEXT_BITS), _ID_BITS)
    sort_key += shiftrightunsigned(id_hash, 64 - _ID_BITS)
    keys = materialize(
        docs.select(sort_key.alias("key"), document_size_bytes(text).alias("size"))
    )
    splitters = [_Splitter(0, 0), *_find_splitters(keys, ranges_per_shard, settings)]
    slot_offsets = [
        splitter.rows_below
        - splitters[range_id - range_id % ranges_per_shard].rows_below
        for range_id, splitter in enumerate(splitters)
    ]

    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "piece")
    row_number = F.row_number().over(
        Window.partitionBy(range_col).orderBy(key_col, "doc_id", text_hash)
    )
    return (
        docs.withColumn(key_col, sort_key)
        .withColumn(
            range_col,
            _binary_search_floor(
                col(key_col), [splitter.key for splitter in splitters]
            ),
        )
        .repartitionById(len(splitters), range_col)
        .withColumns(
            {
                "shard": floor(col(range_col) / ranges_per_shard).cast("int"),
                "slot": _array_literal(slot_offsets)[col(range_col)] + row_number - 1,
            }
        )
        .drop(key_col, range_col)
    )


def write_shards(
    docs: DataFrame, path: str, settings: ShardSettings = ShardSettings()
) -> None:
    """Write a new Parquet dataset partitioned by shard, with each shard's files in slot order."""
    sharded = assign_shards(docs, settings).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def _find_splitters(
    keys: DataFrame, ranges_per_shard: int, settings: ShardSettings
) -> list[_Splitter]:
    """Return the start key and the number of preceding rows for every range except the first."""
    n_ranges = settings.shards * ranges_per_shard
    bins = _build_histogram(keys, _KEY_BITS - n_ranges.bit_length() - 3)
    total_size = sum(bin_.size for bin_ in bins)
    max_doc_size = max((bin_.largest_row for bin_ in bins), default=0)
    while True:
        size_below = list(accumulate((bin_.size for bin_ in bins), initial=0))
        split_indices, unresolved_bins = [], set()
        for range_id in range(1, n_ranges):
            target_offset = total_size * range_id / n_ranges
            bin_index = min(bisect_right(size_below, target_offset), len(bins)) - 1
            split_index = min(
                max(bin_index, 0),
                bin_index + 1,
                key=lambda edge: abs(size_below[edge] - target_offset),
            )
            split_indices.append(split_index)
            tolerance = _RANGE_TOLERANCE / n_ranges
            if range_id % ranges_per_shard == 0:
                tolerance = min(tolerance, settings.tolerance / settings.shards)
            if abs(
                size_below[split_index] - target_offset
            ) > tolerance * total_size and _is_splittable(
                bins[bin_index], max_doc_size
            ):
                unresolved_bins.add(bins[bin_index])
        if not unresolved_bins:
            break
        bins = _refine_bins(keys, bins, unresolved_bins)

    rows_below = list(accumulate((bin_.rows for bin_ in bins), initial=0))
    start_keys = [*(bin_.least for bin_ in bins), 1 << _KEY_BITS]
    return [
        _Splitter(start_keys[split_index], rows_below[split_index])
        for split_index in split_indices
    ]


def _is_splittable(bin_: _HistogramBin, max_doc_size: int) -> bool:
    """Return whether a bin has multiple texts, or duplicates totalling more than `max_doc_size`."""
    has_multiple_texts = bin_.least >> _ID_BITS < bin_.greatest >> _ID_BITS
    return has_multiple_texts or (
        bin_.least < bin_.greatest and bin_.size > max_doc_size
    )


def _refine_bins(
    keys: DataFrame, bins: list[_HistogramBin], unresolved_bins: set[_HistogramBin]
) -> list[_HistogramBin]:
    """Replace the unresolved bins with finer ones, skipping the common prefix of their keys."""
    suffix_bits = max(
        (bin_.least ^ bin_.greatest).bit_length() for bin_ in unresolved_bins
    )
    prefixes = sorted({bin_.least >> suffix_bits for bin_ in unresolved_bins})
    # Split on the text hash before the ID hash, so duplicates are separated only when necessary.
    next_suffix_bits = max(
        suffix_bits - _PROBE_BITS, _ID_BITS if suffix_bits > _ID_BITS else 0
    )
    keys_to_refine = keys.filter(
        f"shiftright(key, {suffix_bits}) IN ({', '.join(map(str, prefixes))})"
    )
    prefix_set = set(prefixes)
    unchanged_bins = [
        bin_ for bin_ in bins if bin_.least >> suffix_bits not in prefix_set
    ]
    return sorted(unchanged_bins + _build_histogram(keys_to_refine, next_suffix_bits))


def _build_histogram(keys: DataFrame, suffix_bits: int) -> list[_HistogramBin]:
    """Compute an exact histogram of the keys, with bin edges at multiples of 2^suffix_bits."""
    bin_stats = keys.groupBy(shiftright("key", suffix_bits)).agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*"), F.max("size")
    )
    return sorted(_HistogramBin(*row[1:]) for row in bin_stats.collect())


def _binary_search_floor(key: Column, bounds: Sequence[int]) -> Column:
    """Binary search the ascending `bounds` and return the index of the last one <= `key`."""
    bounds_array = _array_literal(bounds)
    steps = array(*(lit(1 << bit) for bit in reversed(range(len(bounds).bit_length()))))
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(bounds_array, index + step) <= key, index + step
        ).otherwise(index),
    )


def _array_literal(values: Sequence[int]) -> Column:
    """Build a constant array column, sent as a single string literal regardless of its length."""
    return split(lit(",".join(map(str, values))), ",").cast("ARRAY<BIGINT>")
