"""Per-client namespaces, `<prefix>_raw` and `<prefix>_marts`, defined over the shared tables.

No data is copied. A catalog table maps each name to a subset of a shared table, so the same names
return the new rows after a rebuild.
"""

import re

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count

from nightmart.functions.labels import trim_whitespace
from nightmart.marts.calendar import CLIENT_KEY, SCORECARD
from nightmart.marts.store import MART_SCHEMAS, MartStore
from nightmart.operators.combine import stack
from nightmart.operators.joins import join_on, add_group_aggregates
from nightmart.sources.raw import raw_table
from nightmart.sources.schemas import CATEGORIES, INPUT_SCHEMAS, struct_type
from nightmart.sources.warehouse import Table, Warehouse

_CATALOG_SCHEMA = (
    "client_id STRING, namespace STRING, table_name STRING, shared_table STRING"
)
_VIEW_COMMENT = "Published by nightmart"
_SHARED_SCHEMAS = {
    category: INPUT_SCHEMAS[category] for category in CATEGORIES
} | MART_SCHEMAS


class NamespaceCatalog:
    """A warehouse's catalog of namespaces, and the entry point for client dashboards."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.directory = warehouse.table("catalog/namespaces", _CATALOG_SCHEMA)

    def publish(self, deployments: DataFrame, source_tables: DataFrame) -> None:
        """Publish each client's configured raw tables and built marts under its trimmed prefix.

        Clients with an empty or duplicate prefix get no namespace.
        """
        prefixes = deployments.select(
            *CLIENT_KEY, trim_whitespace("dataset_prefix").alias("prefix")
        )
        prefix_counts = add_group_aggregates(
            prefixes, ["prefix"], count("*").alias("users")
        )
        raw = source_tables.filter(f"source_category IN {CATEGORIES}").selectExpr(
            *CLIENT_KEY,
            "'_raw' AS layer",
            "table_name",
            "source_category AS shared_table",
        )
        marts = (
            MartStore(self._warehouse)
            .built()
            .selectExpr(
                *CLIENT_KEY,
                "'_marts' AS layer",
                "mart AS table_name",
                "mart AS shared_table",
            )
        )
        entries = stack([raw, marts]).join(
            prefix_counts.filter("users = 1 AND prefix != ''"), CLIENT_KEY
        )
        self.directory.replace(
            entries.withColumn("namespace", concat("prefix", "layer"))
        )

    def open(self, namespace: str, table_name: str) -> DataFrame:
        """Return one client's rows of a table. Raises KeyError if it is not in the catalog."""
        entry = self._entries(namespace).filter(col("table_name") == table_name).first()
        if entry is None:
            raise KeyError(f"{namespace}.{table_name}")
        return self._warehouse.spark.sql(self._definition(entry))

    def register(self, prefix: str) -> list[str]:
        """Register a client's two namespaces as databases of views in the Spark session catalog.

        Views created by an earlier call are dropped if their table is no longer published.
        """
        if not re.fullmatch(r"\w+", prefix, re.ASCII):
            raise ValueError(f"{prefix!r} cannot begin a database name")
        spark, registered = self._warehouse.spark, []
        for namespace in (f"{prefix}_raw", f"{prefix}_marts"):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
            views = spark.catalog.listTables(namespace)
            stale_views = {
                view.name for view in views if view.description == _VIEW_COMMENT
            }
            for entry in self._entries(namespace).toLocalIterator():
                view_clause = f"{_qualified_view_name(namespace, entry.table_name)} COMMENT '{_VIEW_COMMENT}'"
                spark.sql(
                    f"CREATE OR REPLACE VIEW {view_clause} AS {self._definition(entry)}"
                )
                registered.append(f"{namespace}.{entry.table_name}")
                stale_views.discard(entry.table_name.lower())
            for name in stale_views:
                spark.sql(f"DROP VIEW {_qualified_view_name(namespace, name)}")
        return sorted(registered)

    def describe(self) -> DataFrame:
        """Return each table's columns, row count and latest date, scanning each shared table once."""
        keys = [*CLIENT_KEY, "shared_table", "table_name"]
        table_stats = (
            stack(self._dates(name) for name in _SHARED_SCHEMAS)
            .groupBy(*keys)
            .agg(count("*").alias("rows"), F.max("day").alias("last_date"))
        )
        column_map_sql = ", ".join(
            f"'{name}', '{','.join(_get_view_columns(name))}'"
            for name in _SHARED_SCHEMAS
        )
        return join_on(self.directory.read(), table_stats, keys).selectExpr(
            "client_id",
            "namespace",
            "table_name",
            f"map({column_map_sql})[shared_table] AS column_names",
            "coalesce(rows, 0) AS row_count",
            "last_date",
        )

    def _entries(self, namespace: str) -> DataFrame:
        return self.directory.read().filter(col("namespace") == namespace)

    def _definition(self, entry: Row) -> str:
        table = self._shared(entry.shared_table)
        source = f"parquet.`{table.path}`"
        if not table.stored_partitions():
            source = f"(SELECT inline(CAST(array() AS ARRAY<STRUCT<{table.schema}>>)))"
        predicate = f"client_id = {_hex_string_literal(entry.client_id)}"
        if entry.shared_table in CATEGORIES:
            predicate += f" AND table_name = {_hex_string_literal(entry.table_name)}"
        return f"SELECT {', '.join(_get_view_columns(entry.shared_table))} FROM {source} WHERE {predicate}"

    def _dates(self, name: str) -> DataFrame:
        is_raw = name in CATEGORIES
        date_col = (
            "source_date" if is_raw else "window_end" if name == SCORECARD else "date"
        )
        table_name_sql = "table_name" if is_raw else f"'{name}' AS table_name"
        df = self._shared(name).read()
        return df.selectExpr(
            *CLIENT_KEY,
            f"'{name}' AS shared_table",
            table_name_sql,
            f"{date_col} AS day",
        )

    def _shared(self, name: str) -> Table:
        if name in CATEGORIES:
            return raw_table(self._warehouse, name)
        return MartStore(self._warehouse).table(name)


def _get_view_columns(shared_table: str) -> list[str]:
    names = struct_type(_SHARED_SCHEMAS[shared_table]).names
    return [name for name in names if name not in ("client_id", "table_name")]


def _qualified_view_name(namespace: str, name: str) -> str:
    return f"{namespace}.`{name.replace('`', '``')}`"


def _hex_string_literal(text: str) -> str:
    """Return `text` as a hex-encoded SQL string literal to prevent SQL injection."""
    return f"string(X'{text.encode().hex()}')"
