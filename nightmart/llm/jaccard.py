"""The exact n-gram Jaccard self-join, as a blocked product of a sparse matrix with its transpose.

The matrix has a row for each distinct text and a column for each shingle, so a cell of the product
is the overlap of two texts. At threshold t, sets of sizes a and b are similar if and only if their
overlap is at least t / (1 + t) * (a + b). Bounds derived from this prune work at three levels:

1. Rows. The matrix is partitioned into column blocks to count how many of each row's entries also
   occur in other rows. A row that shares less than t of its size has no match and is pruned.
2. Tiles. The remaining rows are grouped into strips (row blocks of bounded size), co-locating
   similar rows. A tile is the product of two strips. It is computed only if they share a column
   rare enough to be the first common one of a similar pair (prefix filtering). So a line or passage
   repeated in millions of otherwise different texts generates no candidate pairs.
3. Pairs. A task multiplies two strips, accumulates the overlaps, and keeps the pairs that meet the
   threshold. A large cluster of near-duplicates is distributed over many tiles.

Pruning causes no false negatives, and nothing is capped or sampled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from nightmart.llm import incidence
from nightmart.llm.shingles import SHINGLE_WORDS
from nightmart.llm.tables import select_key_and_text, exclude_doc_ids
from nightmart.operators.combine import stack
from nightmart.operators.components import find_component_roots
from nightmart.operators.joins import broadcast_if_small, join_on, add_group_aggregates
from nightmart.sources.scratch import materialize

# Maximum input text per column block; about three million matrix entries for prose.
_TEXT_BYTES_PER_BLOCK = 20_000_000
_TILE_KEY = ["left_strip", "right_strip"]


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity parameters and strip size limits. The strip limits do not affect results."""

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS
    strip_rows: int = 1_000
    strip_entries: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicate_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for each row of (doc_id, text).

    A-Z are lowercased and words are split on ASCII whitespace. A text shorter than the shingle
    width forms one shingle. `component_id` is the minimum doc_id in the row's connected component
    of similar documents, and `n_links` counts the other similar rows, including exact duplicates.

    Null texts and texts without words match nothing. Each doc_id must identify a single text: a
    repeated row counts as another duplicate, and rows with a null doc_id are dropped. Other columns
    are ignored.
    """
    matrix = _IncidenceMatrix(docs, settings)
    summaries = materialize(matrix.summaries(matrix.needed_tiles(matrix.strips)))
    link_counts = summaries.groupBy(col("doc_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    node_stats = link_counts.join(
        find_component_roots(_build_edges(summaries)), "node", "left"
    )
    return matrix.members_with(node_stats).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(parent, representative) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )


def find_similar_pairs(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> tuple[DataFrame, DataFrame]:
    """Run the similarity self-join without enumerating pairs of exact duplicates.

    Returns (left_id, right_id, overlap, jaccard) for every similar pair of distinct texts, each
    identified by its minimum doc_id, and (doc_id, representative) for every document.
    """
    matrix = _IncidenceMatrix(docs, settings)
    tiles = matrix.needed_tiles(matrix.strips)
    pairs = matrix.multiply(tiles, incidence.tile_pairs, incidence.PAIR_SCHEMA)
    return pairs, matrix.members.select("doc_id", "representative")


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep rows with their group's minimum doc_id or a null doc_id, preserving all columns.

    Groups match those of `find_near_duplicate_groups`. Link counts are not needed here, so the tile
    count for a large near-duplicate cluster is linear in its size rather than quadratic: a first
    pass compares only adjacent strips, and the rows it connects are not compared again.
    """
    matrix = _IncidenceMatrix(docs, settings)
    strips, known_roots = matrix.strips, []
    large_clusters = strips.filter("parts > 3")
    if large_clusters.count():
        known_roots.append(
            find_component_roots(
                _build_edges(matrix.summaries(_build_ring_tiles(large_clusters)))
            )
        )
        strips = materialize(
            _assign_strips(
                _reanchor_large_components(strips, *known_roots, settings), settings
            )
        )
    roots = find_component_roots(
        stack(
            [*known_roots, _build_edges(matrix.summaries(matrix.needed_tiles(strips)))]
        )
    )
    duplicates = matrix.members_with(roots).filter(
        "doc_id > coalesce(parent, representative)"
    )
    return exclude_doc_ids(docs, duplicates)


class _IncidenceMatrix:
    """Materialized candidate rows split into strips, and each document's representative row."""

    def __init__(self, docs: DataFrame, settings: JaccardSettings):
        texts = (
            select_key_and_text(docs)
            .filter("doc_id IS NOT NULL")
            .withColumns(
                {"text_id": xxhash64("text"), "digest": unhex(sha2("text", 256))}
            )
        )
        fingerprints = materialize(
            texts.select(
                "doc_id", "text_id", "digest", octet_length("text").alias("bytes")
            )
        )
        distinct_texts = fingerprints.groupBy("text_id", "digest").agg(
            F.min("doc_id").alias("representative"), count("*").alias("copies")
        )
        text_bytes = fingerprints.agg(F.sum("bytes")).first()[0] or 0
        text_stats = materialize(
            distinct_texts.join(
                _count_shared_shingles(texts, text_bytes, settings), "text_id"
            )
        )

        self._threshold = settings.ratio
        self._sets = _build_candidate_sets(texts, text_stats, settings)
        self._leading = materialize(_select_prefix_entries(self._sets, settings))
        self.strips = materialize(
            _assign_strips(_assign_anchors(self._leading), settings)
        )
        self.members = join_on(
            fingerprints.drop("text_id"), text_stats, ["digest"]
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size > 0, representative, doc_id) AS representative",
            "if(size > 0, copies, 1) AS copies",
        )

    def members_with(self, node_attrs: DataFrame) -> DataFrame:
        """Join every document to its representative's row in `node_attrs`, keyed by `node`."""
        representative_attrs = node_attrs.withColumnRenamed("node", "representative")
        return join_on(self.members, representative_attrs, ["representative"])

    def needed_tiles(self, strips: DataFrame) -> DataFrame:
        """Return the rows of each tile that may contain a similar pair not already connected."""
        strip_bounds = (
            self._leading.join(strips.select("doc_id", "strip", "family"), "doc_id")
            .groupBy("shingle", "family", "strip")
            .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
        )
        left, right = (
            strip_bounds.toDF(
                "shingle", *(f"{side}_{name}" for name in strip_bounds.columns[1:])
            )
            for side in ("left", "right")
        )
        # Join at the family level first to avoid generating strip pairs within the same family.
        join_keys = ["shingle", "left_family"]
        family_matches = join_on(
            left.select(join_keys).distinct(), right, ["shingle"], "inner"
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        off_diagonal = (
            join_on(
                family_matches.filter("left_family < right_family"),
                left,
                join_keys,
                "inner",
            )
            .withColumn("reach", least("left_reach", "right_reach"))
            .filter(
                f"{numerator + denominator} * reach >= {numerator} * (left_size + right_size)"
            )
        )
        diagonal = strips.filter("NOT connected").selectExpr(
            "strip left_strip", "strip right_strip"
        )
        return _expand_tiles_to_rows(stack([diagonal, off_diagonal]), strips)

    def multiply(
        self, tile_rows: DataFrame, tile_func: Callable, schema: str
    ) -> DataFrame:
        """Group the shingle sets by tile and apply `tile_func` to each tile."""
        threshold = self._threshold
        return (
            self._sets.join(broadcast_if_small(materialize(tile_rows)), "doc_id")
            .groupBy(*_TILE_KEY)
            .applyInArrow(lambda tile: tile_func(tile, threshold), schema)
        )

    def summaries(self, tile_rows: DataFrame) -> DataFrame:
        return self.multiply(
            tile_rows, incidence.tile_summary, incidence.SUMMARY_SCHEMA
        )


def _count_shared_shingles(
    texts: DataFrame, text_bytes: int, settings: JaccardSettings
) -> DataFrame:
    """Return each text_id's set size and an upper bound on the shingles it shares with others."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = num_partitions * max(
        -(-text_bytes // (_TEXT_BYTES_PER_BLOCK * num_partitions)), 1
    )
    split_into_blocks = partial(
        incidence.deal_to_column_blocks, width=settings.shingle_words, blocks=num_blocks
    )
    count_block = partial(incidence.tally_column_block, row_blocks=num_partitions)
    return (
        texts.select("text_id", "text")
        # Sort so that a retried task produces the same chunks regardless of input row order.
        .sortWithinPartitions("text_id")
        .mapInArrow(split_into_blocks, incidence.COLUMN_BLOCK_SCHEMA)
        .repartitionById(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(lambda block: count_block(block), incidence.ROW_BLOCK_SCHEMA)
        .repartitionById(num_partitions, "block")
        .mapInArrow(incidence.sum_row_block, incidence.SHINGLE_COUNTS_SCHEMA)
    )


def _build_candidate_sets(
    texts: DataFrame, text_stats: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Materialize the shingle sets of texts that share enough shingles to have a possible match."""
    numerator, denominator = settings.ratio.as_integer_ratio()
    candidates = text_stats.filter(
        f"size > 0 AND {denominator} * shared >= {numerator} * size"
    )
    candidates = materialize(
        candidates.selectExpr("representative AS doc_id", "copies")
    )
    candidate_texts = texts.select("doc_id", "text").join(
        broadcast_if_small(candidates), "doc_id"
    )
    to_sets = partial(incidence.shingle_sets, width=settings.shingle_words)
    sets = materialize(candidate_texts.mapInArrow(to_sets, incidence.SET_SCHEMA))
    # Duplicate rows are rare, so skip the deduplication shuffle unless there are any.
    return (
        materialize(sets.dropDuplicates(["doc_id"]))
        if sets.count() > candidates.count()
        else sets
    )


def _select_prefix_entries(sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Apply prefix filtering: keep entries that can be the rarest common shingle of a similar pair.

    `reach` counts a row's entries from this one to its most frequent, so it is an upper bound on
    the overlap of a pair that shares no rarer shingle.
    """
    entries = sets.select("doc_id", "size", explode("shingles").alias("shingle"))
    shared_shingles = (
        entries.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    numerator, denominator = settings.ratio.as_integer_ratio()
    return (
        join_on(entries, shared_shingles, ["shingle"], "inner")
        .withColumn("reach", row_number().over(frequency_window).cast("long"))
        .filter(f"{denominator} * reach >= {numerator} * size")
        .drop("holders")
    )


def _assign_anchors(prefix_entries: DataFrame) -> DataFrame:
    """Cluster rows by `anchor`: the minimum doc_id of each row's most frequent prefix shingle."""
    shingle_aggs = [count("*").alias("rows"), F.min("doc_id").alias("first")]
    return (
        add_group_aggregates(prefix_entries, ["shingle"], *shingle_aggs)
        .filter("rows > 1")
        .groupBy("doc_id", "size")
        .agg(
            expr("min(struct(-rows, first)).first AS anchor"),
            lit(False).alias("connected"),
        )
    )


def _reanchor_large_components(
    anchored_rows: DataFrame, roots: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Anchor components of at least `strip_rows` rows at their root and mark them `connected`."""
    roots_with_counts = add_group_aggregates(
        roots, ["parent"], count("*").alias("rows")
    )
    large_components = roots_with_counts.filter(
        col("rows") >= settings.strip_rows
    ).selectExpr("node doc_id", "parent")
    return anchored_rows.join(large_components, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "coalesce(parent, anchor) AS anchor",
        "parent IS NOT NULL AS connected",
    )


def _assign_strips(anchored_rows: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Hash each anchor's rows into bounded strips. Only connected strips share a `family`."""
    num_strips = greatest(
        count("*") / settings.strip_rows, F.sum("size") / settings.strip_entries
    )
    with_strip_counts = add_group_aggregates(
        anchored_rows, ["anchor", "connected"], ceil(num_strips).alias("parts")
    )
    return with_strip_counts.selectExpr(
        "*",
        "pmod(xxhash64(doc_id), parts) AS part",
        "xxhash64(anchor, connected, part) AS strip",
        "if(connected, xxhash64(anchor), strip) AS family",
    )


def _build_ring_tiles(strips: DataFrame) -> DataFrame:
    """Return the rows of the tiles that pair each strip with the next in its anchor's ring."""
    next_strip_expr = (
        "xxhash64(anchor, connected, pmod(part + 1, parts)) AS right_strip"
    )
    return _expand_tiles_to_rows(
        strips.selectExpr("strip AS left_strip", next_strip_expr), strips
    )


def _expand_tiles_to_rows(tiles: DataFrame, strips: DataFrame) -> DataFrame:
    strip_col = explode(array_distinct(array(*_TILE_KEY))).alias("strip")
    tile_strips = tiles.select(*_TILE_KEY).distinct().select("*", strip_col)
    return join_on(strips, tile_strips, ["strip"], "inner").selectExpr(
        "doc_id",
        *_TILE_KEY,
        "strip = left_strip AS in_left",
        "strip = right_strip AS in_right",
    )


def _build_edges(summaries: DataFrame) -> DataFrame:
    return summaries.selectExpr("doc_id AS node", "least_id AS parent").filter(
        "node > parent"
    )
