"""Chat formatting by perspective rotation: one training example for each participant of a dialogue.

In a participant's example, its own turns get the assistant role, other participants appear as named
users, and the loss mask covers only its own content. Every non-system turn is therefore trained on
exactly once, regardless of the number of speakers. Examples are rendered in ChatML:

    <|im_start|>user name=ana
    Hello<|im_end|>
    <|im_start|>assistant
    Hi<|im_end|>

Dialogues can be of any length: long ones are split into parts using a running sum over sorted
slices, so no task or row has to hold a whole dialogue. That step shuffles turn lengths, not text.
"""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StructField,
    StructType,
)

from nightmart.llm.shingles import iter_chunks
from nightmart.llm.tables import sanitize_utf8
from nightmart.operators.joins import broadcast_if_small, join_on, semi_join
from nightmart.operators.ordering import running_sum, scan
from nightmart.session import register_pickle_by_value
from nightmart.sources.scratch import materialize

register_pickle_by_value(__name__)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "speaker", "digest"]

# Pre-tokenization pattern that byte-level BPE vocabularies expect.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# That pattern backtracks on whitespace, so longer runs than this are encoded in segments.
_LONG_WHITESPACE_PATTERN = re.compile(r"(\s{10000})")


@dataclass(frozen=True)
class ChatSettings:
    """The system role, which is not a participant, and the size at which dialogues are split."""

    system_role: str = "system"
    part_chars: int = 200_000
    """Each part holds the turns that start within a window of this many rendered characters."""


def rotate_perspectives(
    turns: DataFrame, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Build per-participant training examples from (conv_id, turn, role, text) rows.

    Returns (conv_id, perspective, part, n_turns, text, mask_spans), with one row per participant
    and dialogue part. Part numbers increase from 0, and `role` identifies the speaker. `mask_spans`
    are zero-based, end-exclusive (start, end) code point offsets of the participant's own content,
    including end tokens. Special tokens in a text or name are escaped with a backslash to prevent
    turn injection.

    A null role becomes 'unknown' and a null text becomes empty. Turns are ordered by number (nulls
    last), then by speaker and a hash of the text; duplicate rows are dropped. Rows with a null
    conv_id form one dialogue. Dialogues with only system turns produce no rows. Other columns are
    ignored.
    """
    speaker_name = regexp_replace(_escape_special_tokens(col("speaker")), r"\s", "_")
    is_system = col("speaker") == settings.system_role
    normalized_turns = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(sanitize_utf8("role"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        _escape_special_tokens(coalesce(sanitize_utf8("text"), lit(""))).alias("words"),
    ).withColumns(
        {
            "digest": xxhash64("unnumbered", "turn", "speaker", "words"),
            "header": when(is_system, "system").otherwise(
                concat(lit("user name="), speaker_name)
            ),
        }
    )
    part_assignments = materialize(
        _split_long_dialogues(normalized_turns, settings.part_chars)
    )
    part_lookup = broadcast_if_small(part_assignments.drop("speaker"))
    parts = (
        join_on(normalized_turns, part_lookup, ["conv_id", "digest"])
        .groupBy("conv_id", coalesce("part", lit(0)).alias("part"))
        .agg(
            sort_array(
                collect_set(struct(*_TURN_SORT_COLUMNS, "header", "words"))
            ).alias("turns")
        )
    )
    # A part of a long dialogue may not include every participant, so look them up separately.
    long_dialogue_speakers = materialize(
        part_assignments.filter(~is_system).select("conv_id", "speaker").distinct()
    )
    part_speakers = array_except("turns.speaker", array(lit(settings.system_role)))
    participants = when(col("speaker").isNull(), part_speakers).otherwise(
        array("speaker")
    )

    def render_for_perspective(turn: Column) -> Column:
        is_assistant = turn["speaker"] == col("perspective")
        text = _render_turn(
            when(is_assistant, "assistant").otherwise(turn["header"]), turn["words"]
        )
        target_length = when(is_assistant, length(turn["words"]) + len(TURN_END))
        return struct(text.alias("text"), target_length.alias("target"))

    return (
        join_on(parts, long_dialogue_speakers, ["conv_id"])
        .withColumn("perspective", explode(participants))
        .withColumn("seen", transform("turns", render_for_perspective))
        .select(
            "conv_id",
            "perspective",
            "part",
            size("seen").alias("n_turns"),
            array_join("seen.text", "").alias("text"),
            _compute_mask_spans(col("seen")).alias("mask_spans"),
        )
    )


def add_token_masks(examples: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Add input_ids and a per-token loss_mask to rows that have text and mask_spans.

    `vocab_path` is a local file of byte-level BPE ranks in tiktoken's format, by default
    $TOKENIZER_DIR/byte_bpe_50k.tiktoken. The two special tokens get the next available ids. No
    token crosses a span boundary, and the ids decode to exactly the original text.
    """
    path = Path(
        vocab_path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    broadcast_ranks = examples.sparkSession.sparkContext.broadcast(ranks)
    input_df = examples.drop("input_ids", "loss_mask")
    token_fields = [
        StructField("input_ids", ArrayType(IntegerType())),
        StructField("loss_mask", ArrayType(BooleanType())),
    ]
    schema = StructType([*input_df.schema, *token_fields])
    return input_df.mapInArrow(partial(_tokenize, shipped=broadcast_ranks), schema)


def _split_long_dialogues(turns: DataFrame, part_chars: int) -> DataFrame:
    """Return (conv_id, digest, speaker, part) for each turn of dialogues over `part_chars`."""
    chars = (
        length(_render_turn(col("header"), col("words"))).cast("long").alias("chars")
    )
    turn_lengths = materialize(
        turns.select("conv_id", *_TURN_SORT_COLUMNS, chars).distinct()
    )
    dialogue_flags = turn_lengths.groupBy("conv_id").agg(
        (F.sum("chars") > part_chars).alias("is_long")
    )
    long_dialogue_turns = semi_join(
        turn_lengths, dialogue_flags.filter("is_long"), ["conv_id"]
    )
    with_offsets = scan(
        long_dialogue_turns,
        ["conv_id"],
        _TURN_SORT_COLUMNS,
        split=True,
        upto=running_sum(col("chars")),
    )
    part_expr = f"(upto - chars) div {part_chars} AS part"
    return with_offsets.selectExpr("conv_id", "digest", "speaker", part_expr)


def _escape_special_tokens(text: Column) -> Column:
    """Insert an extra backslash between '<' and '|'. Removing one restores the original text."""
    escaped = regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")
    return when(text.contains("|"), escaped).otherwise(text)


def _render_turn(header: Column, content: Column) -> Column:
    return concat(lit(TURN_START), header, lit("\n"), content, lit(f"{TURN_END}\n"))


def _compute_mask_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + length(turn["text"])
        # Exclude the newline after the end token, which is part of the chat template.
        span = struct((end - 1 - turn["target"]).alias("start"), (end - 1).alias("end"))
        spans = when(turn["target"].isNull(), acc["spans"])
        spans = spans.otherwise(array_append(acc["spans"], span))
        return struct(end.alias("end"), spans.alias("spans"))

    initial_state = struct(lit(0), array()).cast(
        "STRUCT<end: INT, spans: ARRAY<STRUCT<start: INT, end: INT>>>"
    )
    return aggregate(rendered_turns, initial_state, accumulate_spans)["spans"]


def _tokenize(
    batches: Iterator[pa.RecordBatch], shipped: Broadcast
) -> Iterator[pa.RecordBatch]:
    next_token_id = max(shipped.value.values()) + 1
    encoding = tiktoken.Encoding(
        "chat",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=shipped.value,
        special_tokens={TURN_START: next_token_id, TURN_END: next_token_id + 1},
    )

    def encode(text: str, spans: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        boundaries = [
            0,
            *(span[key] for span in spans for key in ("start", "end")),
            len(text),
        ]
        encoded_segments = [
            (encoding.encode_to_numpy(segment, allowed_special="all"), index % 2 == 1)
            for index, (start, end) in enumerate(pairwise(boundaries))
            for segment in _LONG_WHITESPACE_PATTERN.split(text[start:end])
        ]
        ids, is_target = zip(*encoded_segments)
        return np.concatenate(ids).astype(np.int32), np.repeat(
            is_target, list(map(len, ids))
        )

    for chunk in iter_chunks(batches):
        rows = zip(chunk["text"].to_pylist(), chunk["mask_spans"].to_pylist())
        ids, masks = zip(*(encode(text or "", spans or []) for text, spans in rows))
        chunk = chunk.append_column("input_ids", pa.array(ids, pa.list_(pa.int32())))
        yield chunk.append_column("loss_mask", pa.array(masks, pa.list_(pa.bool_())))
