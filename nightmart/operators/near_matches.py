"""An exact edit-distance join that avoids comparing all pairs.

Each probe string is split into disjoint chunks. Since d edits can alter at most d chunks, at least
one of any d + 1 chunks appears unchanged in every string within distance d, shifted by at most d
positions. Each probe looks up only its d + 1 chunks that are rarest among the targets, which skips
common prefixes. The candidate pairs are then verified by Levenshtein distance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, dense_rank, first

from nightmart.operators.joins import join_on
from nightmart.sources.scratch import materialize

# Frequent chunks are salted into tiles of about this many targets, each with its own join key.
TILE_TARGETS = 250

_SIGNATURE_KEYS = ["scope", "width", "start", "chunk"]


def fuzzy_join(probes: DataFrame, targets: DataFrame, max_distance: int) -> DataFrame:
    """Return all (scope, probe, target, distance) matches within `max_distance` code point edits.

    `probes` must hold distinct (scope, probe) rows and `targets` distinct (scope, target) rows,
    without nulls. `targets` is read twice.
    """
    # The explode and join fan out heavily, so their partition counts must not follow input size.
    num_partitions = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ngrams = _explode_target_ngrams(
        targets.repartition(num_partitions, "scope", "target"), max_distance
    )
    frequencies = ngrams.groupBy(*_SIGNATURE_KEYS).agg(count("*").alias("targets"))
    probe_signatures = materialize(
        _select_rarest_chunks(
            _explode_probe_chunks(probes, max_distance), frequencies, max_distance
        ).selectExpr(
            *_SIGNATURE_KEYS,
            "probe",
            f"CAST(ceil(targets / {TILE_TARGETS}) AS INT) AS tiles",
        )
    )
    distinct_signatures = probe_signatures.select(*_SIGNATURE_KEYS, "tiles").distinct()
    salted_targets = join_on(
        ngrams, distinct_signatures, _SIGNATURE_KEYS, "inner"
    ).selectExpr(*_SIGNATURE_KEYS, "target", "pmod(hash(target), tiles) AS tile")
    replicated_probes = probe_signatures.selectExpr(
        *_SIGNATURE_KEYS, "probe", "explode(sequence(0, tiles - 1)) AS tile"
    )
    return (
        salted_targets.repartition(num_partitions, *_SIGNATURE_KEYS, "tile")
        .join(replicated_probes, [*_SIGNATURE_KEYS, "tile"])
        .filter(f"abs(length(probe) - length(target)) <= {max_distance}")
        .selectExpr(
            "scope",
            "probe",
            "target",
            f"levenshtein(probe, target, {max_distance}) AS distance",
        )
        .filter("distance >= 0")
        .distinct()
    )


def _chunk_widths_expr(length_sql: str, max_distance: int) -> str:
    """Build SQL for a probe's chunk widths: the two largest powers of two giving enough chunks.

    A probe that is too short gets width 0; its empty chunk matches all targets of similar length.
    """
    max_width_sql = (
        f"shiftleft(1, length(bin({length_sql} div {max_distance + 1})) - 1)"
    )
    return f"""if({length_sql} <= {max_distance}, array(0),
                  array_distinct(array({max_width_sql}, greatest(shiftright({max_width_sql}, 1), 1))))"""


def _explode_probe_chunks(probes: DataFrame, max_distance: int) -> DataFrame:
    """Explode each probe into one row per chunk and possible start offset in a target."""
    offsets_sql = "if(width = 0, array(0), sequence(0, length(probe) - width, width))"
    return (
        probes.selectExpr(
            "*",
            f"explode({_chunk_widths_expr('length(probe)', max_distance)}) AS width",
        )
        .selectExpr("*", f"explode({offsets_sql}) AS home")
        .selectExpr(
            "*",
            "substring(probe, home + 1, width) AS chunk",
            f"explode(sequence(greatest(home - {max_distance}, 0), home + {max_distance})) AS start",
        )
    )


def _explode_target_ngrams(targets: DataFrame, max_distance: int) -> DataFrame:
    """Explode each target into the n-grams that could match a probe chunk.

    The number of n-grams per target is bounded regardless of string length.
    """
    probe_lengths_sql = f"sequence(greatest(length(target) - {max_distance}, 0), length(target) + {max_distance})"
    widths_sql = f"array_distinct(flatten(transform({probe_lengths_sql}, n -> {_chunk_widths_expr('n', max_distance)})))"
    starts_sql = f"""if(width = 0, array(0),
        filter(sequence(0, greatest(length(target) - width, 0)),
               start -> (start + {max_distance}) % width <= {2 * max_distance}))"""
    return (
        targets.selectExpr("*", f"explode({widths_sql}) AS width")
        .selectExpr("*", f"explode({starts_sql}) AS start")
        .selectExpr("*", "substring(target, start + 1, width) AS chunk")
    )


def _select_rarest_chunks(
    chunks: DataFrame, frequencies: DataFrame, max_distance: int
) -> DataFrame:
    """Keep each probe's `max_distance + 1` rarest chunks, at the width with fewest candidates."""
    probe_window = Window.partitionBy("scope", "probe")
    width_window = Window.partitionBy("scope", "probe", "width")
    chunk_window = Window.partitionBy("scope", "probe", "width", "home")
    return (
        join_on(chunks, frequencies, _SIGNATURE_KEYS)
        .fillna(0, ["targets"])
        # A probe has a few hundred rows at most; one shuffle serves all four windows.
        .repartition("scope", "probe")
        .withColumn("chunk_cost", F.sum("targets").over(chunk_window))
        .withColumn(
            "rarity", dense_rank().over(width_window.orderBy("chunk_cost", "home"))
        )
        .filter(f"rarity <= {max_distance + 1}")
        .withColumn("width_cost", F.sum("targets").over(width_window))
        .withColumn(
            "best_width",
            first("width").over(probe_window.orderBy("width_cost", "width")),
        )
        .filter("width = best_width AND targets > 0")
    )
