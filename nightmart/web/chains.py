"""Exact solver for per-client Markov chains with any number of channels.

Channels are eliminated in rounds. Each round removes every channel with a lower elimination cost
(in-degree times out-degree) than all its neighbours and reroutes its flows. A long tail of rare
channels, such as click IDs leaking into the medium, is removed in a few rounds, regardless of how
many steps journeys spend in it. Once each reduced chain fits in a single task, its matrix is
inverted there and the rounds are back-substituted in reverse order (selected inversion: Takahashi,
Fagan and Chen, 1973).

The input `flows` is a weighted edge list: `moves` counts transitions from `channel` to
`next_channel` (null at the end of a journey), and `wins` counts those that convert. Self-loops only
delay a journey, so they are dropped. Let A be the diagonal matrix of each channel's outgoing moves
minus the matrix of moves between channels. The solution is stored as sparse (first, last, value)
entries of A's inverse, covering the diagonal and the transposed position of each flow. An entry
with a null `last` holds the conversion probability starting from `first`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from nightmart.marts.calendar import CLIENT_KEY
from nightmart.operators.combine import aggregate_on_spine, stack
from nightmart.operators.joins import join_on, anti_join
from nightmart.session import register_pickle_by_value
from nightmart.sources.scratch import materialize

register_pickle_by_value(__name__)

CHANNEL_KEYS = ["client_id", "channel"]

# Largest chain inverted in a single task; limits each dense matrix to 32 MB.
MAX_CHANNELS_PER_TASK = 2_000

_VIA_KEYS = ["client_id", "via"]
_MATRIX_ENTRY_KEYS = ["client_id", "first", "last"]
_MATRIX_ENTRY_SCHEMA = "client_id STRING, first STRING, last STRING, value DOUBLE"


def wins_through(
    flows: DataFrame, task_channels: int = MAX_CHANNELS_PER_TASK
) -> DataFrame:
    """Compute `wins_through`, the expected number of converting journeys that visit each channel."""
    flows = flows.filter("NOT channel <=> next_channel").selectExpr(
        *CHANNEL_KEYS, "next_channel", "double(moves) AS moves", "double(wins) AS wins"
    )
    rounds = []
    while not rounds or _max_channels_per_client(flows) > task_channels:
        outflows = materialize(_select_outflows_to_eliminate(flows, seed=len(rounds)))
        two_hop_flows = _build_two_hop_flows(flows, outflows)
        flows = materialize(_reroute_flows(flows, outflows, two_hop_flows))
        rounds.append((outflows, two_hop_flows))

    matrix_entries = flows.groupBy(CLIENT_KEY).applyInArrow(
        _invert_chain_matrix, _MATRIX_ENTRY_SCHEMA
    )
    for outflows, two_hop_flows in reversed(rounds):
        matrix_entries = _back_substitute(
            materialize(matrix_entries), outflows, two_hop_flows
        )
    channel_entries = matrix_entries.filter("last IS NULL OR last = first")
    return channel_entries.groupBy(*CLIENT_KEY, col("first").alias("channel")).agg(
        expr(
            """max(value) FILTER (WHERE last IS NULL) / max(value) FILTER (WHERE last = first)
               AS wins_through"""
        )
    )


def _max_channels_per_client(flows: DataFrame) -> int:
    channel_counts = flows.groupBy(CLIENT_KEY).agg(
        count_distinct("channel").alias("channels")
    )
    return channel_counts.agg(F.max("channels")).first()[0] or 0


def _select_outflows_to_eliminate(flows: DataFrame, seed: int) -> DataFrame:
    """Select non-adjacent channels to eliminate and return their outflows, keyed by `via`."""
    edges = flows.filter("next_channel IS NOT NULL")
    endpoints = [
        flows.selectExpr(
            *CHANNEL_KEYS, "moves AS leaving", "1L AS exits", "0L AS entries"
        ),
        edges.selectExpr(*CLIENT_KEY, "next_channel AS channel", "1L AS entries"),
    ]
    # Eliminating a channel joins each of its inflows to each of its outflows. Break ties by hash.
    channel_costs = aggregate_on_spine(endpoints, CHANNEL_KEYS).selectExpr(
        *CHANNEL_KEYS,
        "leaving",
        f"struct(entries * exits, xxhash64(channel, {seed}), channel) AS cost",
    )
    neighbours = edges.selectExpr(
        *CLIENT_KEY,
        "stack(2, channel, next_channel, next_channel, channel) AS (centre, channel)",
    )
    min_neighbour_costs = (
        join_on(neighbours, channel_costs, CHANNEL_KEYS, "inner")
        .groupBy(*CLIENT_KEY, col("centre").alias("channel"))
        .agg(F.min("cost").alias("rival"))
    )
    selected = join_on(channel_costs, min_neighbour_costs, CHANNEL_KEYS).filter(
        "rival IS NULL OR cost < rival"
    )
    return join_on(flows, selected, CHANNEL_KEYS, "inner").selectExpr(
        *CLIENT_KEY,
        "channel AS via",
        "next_channel",
        "leaving",
        "moves / leaving AS chance",
        "wins / leaving AS win",
    )


def _build_two_hop_flows(flows: DataFrame, outflows: DataFrame) -> DataFrame:
    inflows = flows.selectExpr(*CHANNEL_KEYS, "next_channel AS via", "moves").filter(
        "via IS NOT NULL"
    )
    return join_on(inflows, outflows, _VIA_KEYS, "inner")


def _reroute_flows(
    flows: DataFrame, outflows: DataFrame, two_hop_flows: DataFrame
) -> DataFrame:
    for endpoint in ("channel", "next_channel"):
        flows = anti_join(
            flows,
            outflows.select(_VIA_KEYS).toDF(*CLIENT_KEY, endpoint),
            [*CLIENT_KEY, endpoint],
        )
    rerouted_flows = two_hop_flows.filter("NOT channel <=> next_channel").selectExpr(
        *CHANNEL_KEYS, "next_channel", "moves * win AS wins", "moves * chance AS moves"
    )
    return aggregate_on_spine([flows, rerouted_flows], [*CHANNEL_KEYS, "next_channel"])


def _back_substitute(
    matrix_entries: DataFrame, outflows: DataFrame, two_hop_flows: DataFrame
) -> DataFrame:
    """Add matrix entries for one round's eliminated channels, derived from their neighbours' entries."""

    def join_entry_value(df: DataFrame, last_expr: str) -> DataFrame:
        keyed_df = df.selectExpr(
            "*", "next_channel AS first", f"string({last_expr}) AS last"
        )
        return (
            join_on(keyed_df, matrix_entries, _MATRIX_ENTRY_KEYS)
            .drop("first", "last")
            .fillna(0.0, ["value"])
        )

    outflow_terms = join_entry_value(outflows, "NULL").selectExpr(
        *CLIENT_KEY,
        """stack(2, via, via, chance / leaving,
                    via, NULL, win + chance * value) AS (first, last, value)""",
    )
    two_hop_terms = join_entry_value(
        two_hop_flows.filter("next_channel IS NOT NULL"), "channel"
    ).selectExpr(
        *CLIENT_KEY,
        """stack(3, via, channel, chance * value,
                    next_channel, via, value * moves / leaving,
                    via, via, chance * value * moves / leaving) AS (first, last, value)""",
    )
    return stack(
        [
            matrix_entries,
            aggregate_on_spine([outflow_terms, two_hop_terms], _MATRIX_ENTRY_KEYS),
        ]
    )


def _invert_chain_matrix(chain: pa.Table) -> pa.Table:
    channels = chain["channel"].unique().sort()
    num_channels = len(channels)
    source_idx = pc.index_in(chain["channel"], channels).to_numpy()
    target_idx = (
        pc.index_in(chain["next_channel"], channels).fill_null(num_channels).to_numpy()
    )
    transition_counts = np.zeros((num_channels, num_channels + 1))
    transition_counts[source_idx, target_idx] = chain["moves"].to_numpy()
    adjacency = transition_counts[:, :num_channels]
    conversions = np.bincount(source_idx, chain["wins"].to_numpy())
    inverse = np.linalg.inv(np.diag(transition_counts.sum(axis=1)) - adjacency)

    # Channels with no path to a conversion get an exact 0 instead of floating-point error.
    can_convert = frontier = conversions > 0
    while frontier.any():
        frontier = adjacency[:, frontier].any(axis=1) & ~can_convert
        can_convert = can_convert | frontier
    col_idx, row_idx = np.nonzero((adjacency > 0) | np.eye(num_channels, dtype=bool))
    return pa.table(
        {
            "client_id": pa.repeat(chain["client_id"][0], len(row_idx) + num_channels),
            "first": pa.concat_arrays([channels.take(row_idx), channels]),
            "last": pa.concat_arrays(
                [channels.take(col_idx), pa.nulls(num_channels, channels.type)]
            ),
            "value": np.append(
                inverse[row_idx, col_idx],
                np.where(can_convert, inverse @ conversions, 0.0),
            ),
        }
    )
