"""Connected components: transitively group members that share a link.

Each task first contracts its local edges, like a combiner, which resolves nearly all components.
The rest are resolved by alternating large-star and small-star passes (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014); the number of passes is polylogarithmic in component
size. No step collects a node's neighbours, so a high-degree node is just another skewed key.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from nightmart.operators.combine import stack
from nightmart.operators.joins import join_on, add_group_aggregates
from nightmart.operators.ordering import max_group_rows
from nightmart.session import register_pickle_by_value
from nightmart.sources.scratch import materialize

register_pickle_by_value(__name__)


def find_connected_components(
    pairs: DataFrame, scope_col: str, member_cols: Sequence[str], link_col: str
) -> DataFrame:
    """Add `component`, the minimum link in the row's component, or null if the link is null.

    `pairs` must have one row per member and link, and is read several times. Components never
    span scopes.
    """
    linked_pairs = pairs.filter(col(link_col).isNotNull())
    # Remove members from the graph up front by connecting each one's links to its minimum link.
    min_links = (
        linked_pairs.groupBy(scope_col, *member_cols)
        .agg(F.min(link_col).alias("parent"), count("*").alias("_links"))
        .filter("_links > 1")
    )
    edges = (
        join_on(linked_pairs, min_links, [scope_col, *member_cols], "inner")
        .selectExpr(f"{scope_col} AS scope", f"{link_col} AS node", "parent")
        .filter("node > parent")
    )
    roots = find_component_roots(edges, ["scope"]).toDF(
        scope_col, link_col, "component"
    )
    labelled_pairs = join_on(linked_pairs, roots, [scope_col, link_col]).withColumn(
        "component", coalesce("component", link_col)
    )
    return stack([labelled_pairs, pairs.filter(col(link_col).isNull())])


def find_component_roots(edges: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Rewrite edges so that each node's parent is the minimum node in its component.

    `edges` has the columns (*scope_cols, node, parent), with node > parent.
    """
    edges = materialize(_contract_within_partitions(edges, scope_cols))
    while not _is_star_forest(edges, scope_cols):
        rewired_edges = _small_star(_large_star(edges, scope_cols), scope_cols)
        edges = materialize(_contract_within_partitions(rewired_edges, scope_cols))
    return edges


def find_local_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable node for nodes 0 to `num_nodes - 1` of an in-memory graph."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _large_star(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = edges.groupBy(*scope_cols, col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return (
        join_on(edges, grandparents, [*scope_cols, "parent"])
        .selectExpr(*scope_cols, "node", "coalesce(least, parent) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    return (
        add_group_aggregates(
            edges, [*scope_cols, "node"], F.min("parent").alias("least")
        )
        .selectExpr(
            *scope_cols, "if(parent = least, node, parent) AS node", "least AS parent"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame, scope_cols: Sequence[str]) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    endpoints = edges.selectExpr(
        *scope_cols, "stack(2, node, 1, 0, parent, 0, 1) AS (id, up, down)"
    )
    degrees = endpoints.groupBy(*scope_cols, "id").agg(
        F.sum("up").alias("up"), F.max("down").alias("down")
    )
    return degrees.filter("up + down > 1").count() == 0


def _contract_within_partitions(
    edges: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    # The rebalance hint co-locates related edges while still splitting oversized partitions.
    partition_cols = list(scope_cols) or ["parent"]
    colocated_edges = (
        edges.select(*scope_cols, "node", "parent")
        .hint("rebalance", *partition_cols)
        .sortWithinPartitions(*partition_cols)
    )
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in colocated_edges.dtypes)
    return colocated_edges.mapInArrow(
        partial(_contract_edge_batches, capacity=max_group_rows(edges)), schema
    )


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same connectivity, `capacity` edges at a time."""
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows > capacity:
            yield from _build_star_edges(buffer.slice(0, capacity))
            buffer = buffer.slice(capacity)
    if buffer is not None and buffer.num_rows:
        yield from _build_star_edges(buffer)


def _build_star_edges(edges: pa.Table) -> list[pa.RecordBatch]:
    parents = edges.drop_columns("node").rename_columns({"parent": "node"})
    endpoints = pa.concat_tables(
        [edges.drop_columns("parent"), parents], promote_options="default"
    )
    # Assign IDs in sort order, so the minimum ID corresponds to the minimum node.
    node_ids = np.zeros(endpoints.num_rows, np.int64)
    for column in endpoints.columns:
        rank = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
        _, first_indices, node_ids = np.unique(
            node_ids * (endpoints.num_rows + 1) + rank,
            return_index=True,
            return_inverse=True,
        )
    roots = find_local_component_roots(len(first_indices), *np.split(node_ids, 2))
    is_child = roots != np.arange(len(roots))
    children = endpoints.take(first_indices[is_child])
    return children.append_column(
        "parent", endpoints["node"].take(first_indices[roots[is_child]])
    ).to_batches()
