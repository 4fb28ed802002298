"""Mix data sources to target weights using systematic sampling.

Each document's expected copy count is its source's target / source_size. A running sum of these
counts is computed per source and shifted by one random offset, and a document is emitted once for
each integer the sum crosses at that row. Unlike with independent sampling, the actual count is
always the expected count rounded down or up. Documents are sorted by size, so a source's sampled
word count differs from its target by at most the size of its largest document.

Only DataFrame functions are used. Running sums are computed over sorted ranges, so a source does
not have to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    xxhash64,
)

from nightmart.llm.tables import unique_column_name
from nightmart.operators.joins import join_on
from nightmart.operators.ordering import group_sum, row_number, running_sum, scan
from nightmart.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sum expected copy counts as decimals so that the sample does not depend on partitioning.
_COPIES_TYPE = "DECIMAL(20, 12)"


@dataclass(frozen=True)
class MixSettings:
    """Settings for the size of the mix and the maximum upsampling of each source."""

    volume: float = 1.5
    """Word count of the mix, as a multiple of the total input word count."""
    max_epochs: float = 2.0
    """Cap on each source's target, as a multiple of its own word count."""
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 0:
            raise ValueError("the volume and the epochs cannot be negative")


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Return (source, weight), assigning weights round-robin in code point order, nulls last."""
    sources = docs.select("source").distinct()
    sources = materialize(
        sources.selectExpr("*", "source IS NULL AS unnamed", "0 AS everything")
    )
    ranked = scan(sources, ["everything"], ["unnamed", "source"], place=row_number())
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return ranked.select("source", weights[weight_index].alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return size, source_size, target, copies and taken for each (doc_id, source).

    All but `copies` are word counts. `docs` needs doc_id, source and text; `weights` needs source
    and weight. A null source is treated like any other, and sources without a positive weight are
    not sampled. Null text has zero words. Rows with the same doc_id (including null) and source are
    sampled together as one document of their combined size. The plan is deterministic for a given
    input and seed. Other columns are ignored.
    """
    word_count = coalesce(
        regexp_count(col("text").cast("string"), lit(_WORD_PATTERN)), lit(0)
    )
    doc_sizes = materialize(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )
    sources = _compute_source_targets(doc_sizes, weights, settings).selectExpr(
        "*",
        f"CAST(coalesce(try_divide(target, source_size), 0) AS {_COPIES_TYPE}) AS expected",
        f"CAST(pmod(xxhash64(source, {settings.seed}), 1000000) / 1e6 AS {_COPIES_TYPE}) AS offset",
    )
    joined = join_on(doc_sizes, materialize(sources), ["source"]).withColumn(
        "draw", xxhash64("doc_id", lit(settings.seed))
    )
    sort_cols = ["size", "draw", "doc_id"]
    cumulative = scan(
        joined, ["source"], sort_cols, split=True, upto=running_sum(col("expected"))
    )
    return cumulative.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "CAST(floor(upto + offset) - floor(upto - expected + offset) AS BIGINT) AS copies",
        "copies * size AS taken",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Replicate each row by its `plan_mix` copy count, preserving doc_id and all other columns."""
    id_col, source_col, copies_col = (
        unique_column_name(docs, base_name) for base_name in ("id", "source", "copies")
    )
    sampled = plan_mix(docs, weights, settings).filter("copies > 0")
    sampled = sampled.select("doc_id", "source", "copies").toDF(
        id_col, source_col, copies_col
    )
    join_condition = col("doc_id").eqNullSafe(col(id_col)) & col("source").eqNullSafe(
        col(source_col)
    )
    copy_number = explode(sequence(lit(1), col(copies_col)))
    return (
        docs.join(sampled, join_condition)
        .withColumn(copies_col, copy_number)
        .drop(id_col, source_col, copies_col)
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap.

    This is water-filling: sources reach their caps in order of cap / weight. If the first k are
    capped, the rest get (budget - sum of those caps) / (remaining weight) words per unit of weight.
    The correct rate is the maximum over all k, so one pass of running sums replaces iterative
    redistribution.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        join_on(source_sizes, source_weights, ["source"]).selectExpr(
            "source",
            "source_size",
            "CAST(coalesce(weight, 0) AS DOUBLE) AS share",
            f"if(share > 0, {float(settings.max_epochs)}D * source_size, 0) AS cap",
            "try_divide(cap, share) AS runs_out",
            "0 AS everything",
        )
    )
    weight, cap = (col(name).cast("DECIMAL(28, 12)") for name in ("share", "cap"))
    cumulative = scan(
        sources,
        ["everything"],
        ["runs_out", "source"],
        caps=running_sum(cap),
        weights=running_sum(weight),
        all_weights=group_sum(weight),
        all_words=group_sum(col("source_size")),
    )
    remaining_budget = settings.volume * col("all_words") - (col("caps") - cap).cast(
        "double"
    )
    remaining_weight = (col("all_weights") - col("weights")).cast("double") + col(
        "share"
    )
    words_per_weight = (
        cumulative.filter("share > 0")
        .agg(F.max(remaining_budget / remaining_weight))
        .first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        least("cap", col("share") * words_per_weight).alias("target"),
    )
