"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from nightmart.sources.schemas import struct_type

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two\tthree\nfour",
    "nul\x00 inside a word and a non-breaking\u00a0space between two more",
    "İstanbul K 😀 ÉTÉ été 漢字 and some more words\u2028here",
    "x" * 300_000,
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    *"size copies key _key _piece _id _copies _source digest text_id weight target".split(),
    *"draw words part host rule score kept a.b".split(),
]

_ASCII_LOWER_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from the rows, with at most three partitions."""
    arrow_schema = to_arrow_schema(struct_type(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source documents DataFrame with sequential IDs starting at 0."""
    rows = (
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    )
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.collect()
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def prose(random: Random, num_words: int) -> str:
    """Generate ten-word sentences from random words that rarely repeat."""
    words = (
        "".join(random.choices("abcdefghiklmnoprstué", k=6)) for _ in range(num_words)
    )
    return " ".join(
        f"{word}." if position % 10 == 0 or position == num_words else word
        for position, word in enumerate(words, 1)
    )


def edited(random: Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for index in random.sample(range(len(words)), num_edits):
        words[index] = prose(random, 1)
    return " ".join(words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingle_set(words: list[str], width: int = 5) -> set[tuple]:
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}
