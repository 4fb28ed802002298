"""Read and write raw table extracts: CSV with a header, JSON Lines or Parquet, in any column order."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, json_object_keys
from pyspark.sql.types import StringType, StructField, StructType

from nightmart.operators.combine import stack
from nightmart.operators.joins import join_on
from nightmart.operators.ordering import add_global_row_number
from nightmart.session import run_in_parallel
from nightmart.sources.schemas import (
    get_category_schema,
    conform_to_schema,
    struct_type,
)
from nightmart.sources.scratch import materialize

TABLE_KEYS = ["client_id", "table_name"]

_CSV_OPTIONS = {"header": "true", "escape": '"'}
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}
_READ_OPTIONS = {
    # An unquoted empty field is null and a quoted one is an empty string. The reader distinguishes
    # them only if `nullValue` is non-empty, so use a sentinel made of Unicode noncharacters.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": chr(0xFFFF) + chr(0xFFFE),
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}
FORMATS = tuple(_READ_OPTIONS)


@dataclass(frozen=True)
class SourceExtract:
    """A file or directory of rows from one source category, in one format and column order."""

    path: str
    file_format: str
    category: str

    def __post_init__(self) -> None:
        get_category_schema(self.category)
        if self.file_format not in FORMATS:
            raise ValueError(
                f"unknown format {self.file_format!r}; expected one of {FORMATS}"
            )


def read_source(df: DataFrame, source_tables: DataFrame, category: str) -> DataFrame:
    """Filter a category's rows to the configured tables and add their `source_name`."""
    configured = source_tables.filter(col("source_category") == category)
    joined = join_on(
        df, configured.select(*TABLE_KEYS, "source_name"), TABLE_KEYS, "inner"
    )
    columns = struct_type(get_category_schema(category)).names
    return joined.select(columns[0], "source_name", *columns[1:])


def read_extract(spark: SparkSession, extract: SourceExtract) -> DataFrame:
    """Read an extract with its category's schema. Missing columns and type mismatches are errors."""
    schema = get_category_schema(extract.category)
    expected = struct_type(schema)
    file_columns = _get_extract_columns(spark, extract, expected.names)
    missing = [name for name in expected.names if name not in file_columns]
    if missing:
        raise ValueError(f"{extract.path} lacks the columns {', '.join(missing)}")
    read_schema = StructType(
        [
            expected[n] if n in expected.names else StructField(n, StringType())
            for n in file_columns
        ]
    )
    options = _READ_OPTIONS[extract.file_format]
    return conform_to_schema(
        spark.read.load(extract.path, extract.file_format, read_schema, **options),
        schema,
    )


def union_sources(spark: SparkSession, extracts: Sequence[SourceExtract]) -> DataFrame:
    """Union one category's extracts by column name, keeping duplicates."""
    if len({extract.category for extract in extracts}) != 1:
        raise ValueError("deliveries of exactly one category can be combined")
    return stack(read_extract(spark, extract) for extract in extracts)


def write_extract(df: DataFrame, extract: SourceExtract) -> None:
    """Write rows to a new directory so that they round-trip losslessly through `read_extract`."""
    df.write.save(
        extract.path, extract.file_format, **_WRITE_OPTIONS[extract.file_format]
    )


def export_in_all_formats(
    df: DataFrame, category: str, output_dir: str
) -> list[SourceExtract]:
    """Export a category's tables round-robin across the formats, each with its own column order."""
    df = materialize(df)
    numbered_tables = add_global_row_number(df.select(TABLE_KEYS).distinct())
    columns = struct_type(get_category_schema(category)).names
    extracts = [SourceExtract(f"{output_dir}/{fmt}", fmt, category) for fmt in FORMATS]

    def export_format(index: int) -> None:
        tables = numbered_tables.filter(col("position") % len(FORMATS) == index)
        subset = join_on(df, tables, TABLE_KEYS, "left_semi")
        write_extract(
            subset.select(columns[index + 1 :] + columns[: index + 1]), extracts[index]
        )

    run_in_parallel(
        df.sparkSession,
        *(partial(export_format, index) for index in range(len(FORMATS))),
    )
    return extracts


def _get_extract_columns(
    spark: SparkSession, extract: SourceExtract, expected: list[str]
) -> list[str]:
    if extract.file_format == "parquet":
        return spark.read.parquet(extract.path).columns
    if extract.file_format == "csv":
        return spark.read.csv(extract.path, **_CSV_OPTIONS).columns
    # JSON may omit null fields, so scan all records if the first one is missing a column.
    lines = spark.read.text(extract.path)
    first_line = lines.limit(1)
    if (
        len(_find_json_keys(first_line, expected)) == len(expected)
        or first_line.isEmpty()
    ):
        return expected
    return _find_json_keys(lines, expected)


def _find_json_keys(lines: DataFrame, expected: Iterable[str]) -> list[str]:
    keys = lines.select(explode(json_object_keys("value")).alias("key"))
    return [
        row.key for row in keys.filter(col("key").isin(*expected)).distinct().collect()
    ]
