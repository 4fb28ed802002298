"""Helpers for reading corpus tables and avoiding column name collisions in operators."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, inline, lit, make_valid_utf8
from pyspark.sql.types import ArrayType

from nightmart.operators.joins import broadcast_if_small
from nightmart.sources.schemas import struct_type
from nightmart.sources.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from any storage Spark supports."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_key_and_text(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the key as BIGINT and the text, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col(key).cast("long").alias(key), text.alias("text"))


def sanitize_utf8(column: str) -> Column:
    """Replace invalid UTF-8 bytes, which would fail a Python task, with U+FFFD."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literals embedded in the query plan, so it needs no Python worker."""
    row_schema = struct_type(schema)
    rows_json = json.dumps(
        [dict(zip(row_schema.names, row, strict=True)) for row in rows]
    )
    parsed_rows = from_json(lit(rows_json), ArrayType(row_schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed_rows))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose doc_id is null or not in `excluded`."""
    # Broadcast the IDs if they are small enough. Otherwise the documents are shuffled once.
    id_col = unique_column_name(docs, "id")
    excluded_ids = materialize(excluded.select(col("doc_id").alias(id_col)))
    return docs.join(
        broadcast_if_small(excluded_ids), col("doc_id") == col(id_col), "left_anti"
    )
