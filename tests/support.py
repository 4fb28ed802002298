"""Test helpers for building input tables, running reference SQL and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from nightmart.catalog import load_sql
from nightmart.sources.schemas import INPUT_SCHEMAS, struct_type
from nightmart.sources.warehouse import Warehouse


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build the named input table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(struct_type(INPUT_SCHEMAS[name]))
    )


def make_input_df(
    spark: SparkSession, name: str, *rows: Mapping, **shared
) -> DataFrame:
    """Build an input DataFrame for client 'c', using `shared` as default values for every row."""
    rows_with_defaults = (
        {"client_id": "c", "table_name": "t"} | shared | dict(row) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(name, rows_with_defaults))


def generate_large_events(count: int, payload_size: int) -> list[dict]:
    """Generate events over two months, each with `payload_size` random characters to resist compression."""
    rng = Random(0)
    start = datetime(2021, 1, 1, tzinfo=timezone.utc)
    timestamps = (start + timedelta(days=i % 59, seconds=i) for i in range(count))
    return [
        {
            "client_id": "c",
            "event_date": f"{timestamp:%Y%m%d}",
            "event_timestamp": timestamp,
            "exported_at": timestamp,
            "event_params": [
                {"value": {"string_value": rng.randbytes(payload_size // 2).hex()}}
            ],
        }
        for timestamp in timestamps
    ]


def write_inputs(folder: Path, tables: Mapping[str, list[dict]]) -> Path:
    """Write all input tables to `folder` as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def run_sql(query: str, folder: Path) -> pa.Table:
    """Run a DuckDB query against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a 1e-9 tolerance."""
    actual_rows = collect_sorted_rows(actual)
    if isinstance(expected, list):
        expected_rows = sorted(
            expected, key=lambda row: [_sort_key(value) for value in row]
        )
    else:
        expected_rows = collect_sorted_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame | pa.Table, name: str, folder: Path) -> None:
    """Assert that the result has the same columns and rows as the named reference SQL query."""
    expected = run_sql(load_sql(name), folder)
    assert result.schema.names == expected.schema.names
    assert_same_rows(result, expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_formatted_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without executing the query."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override config values on the shared Spark session."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def task_costs(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Measure the block's shuffle write bytes (`shuffled`) and sort and hash table memory (`buffered`).

    Metrics are read from an event log once the block exits. The log is written to `folder`, which must not exist yet.
    """
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "log").read_bytes().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["tasks"] += 1
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics["buffered"] += task_metrics["Peak Execution Memory"]


class SimulatedCrash(Exception):
    """Raised by `stop_after` to simulate a job crash."""


@contextmanager
def stop_after(owner: type, method: str) -> Iterator[None]:
    """Patch a method to raise `SimulatedCrash` after it completes."""
    original = getattr(owner, method)

    def call_then_crash(*args, **kwargs) -> None:
        original(*args, **kwargs)
        raise SimulatedCrash

    with patch.object(owner, method, call_then_crash):
        yield


@contextmanager
def failing_writes(table: str) -> Iterator[None]:
    """Simulate a full disk by failing every task that writes to `table`."""
    original = Warehouse.swap_in

    def failing_swap_in(
        warehouse: Warehouse, name: str, df: DataFrame, column: str
    ) -> None:
        if name == table:
            df = df.where(
                "assert_true(monotonically_increasing_id() < 0, 'disk full') IS NULL"
            )
        original(warehouse, name, df, column)

    with patch.object(Warehouse, "swap_in", failing_swap_in):
        yield


def list_parquet_files(*folder: str) -> set[Path]:
    """List the Parquet files under `folder` recursively. Every write produces new file names."""
    return set(Path(*folder).rglob("*.parquet"))


def _sort_key(value: object) -> tuple:
    return (value is not None, round(value, 7) if isinstance(value, float) else value)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float | int):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
