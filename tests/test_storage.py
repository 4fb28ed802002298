"""Tests for table recovery after interrupted writes and for file round trips."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import add_months, col, lit

from nightmart.functions.dates import truncate_to_month
from nightmart.session import written_unsorted
from nightmart.sources.deliveries import (
    FORMATS,
    SourceExtract,
    read_extract,
    write_extract,
)
from nightmart.sources.inputs import InputTables
from nightmart.sources.ledger import BatchLedger
from nightmart.sources.queries import sorted_extract
from nightmart.sources.schemas import ADS
from nightmart.sources.scratch import materialize, get_shared_dir
from nightmart.sources.shards import EventShards
from nightmart.sources.warehouse import Table
from tests.support import (
    failing_writes,
    list_parquet_files,
    make_input_df,
    collect_sorted_rows,
    session_settings,
)


def make_counts_df(spark, *rows: str):
    """Build a (day, n) DataFrame from SQL VALUES rows; the day may be NULL."""
    return spark.sql(
        f"SELECT date(day) AS day, n FROM VALUES ({'), ('.join(rows)}) AS t(day, n)"
    )


def read_table_rows(table: Table) -> list[tuple]:
    return collect_sorted_rows(table.read().selectExpr("string(day) AS day", "n"))


def add_one(stored):
    return stored.withColumn("n", col("n") + 1)


@pytest.fixture
def counters(spark, warehouse) -> Table:
    table = warehouse.table(
        "test/counters", "day DATE, n INT, month DATE", month=truncate_to_month("day")
    )
    table.replace(
        make_counts_df(
            spark, "NULL, 1", "'2021-01-01', 1", "'2021-01-02', 1", "'2021-02-01', 1"
        )
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, counters):
    february_dir = Path(counters.path, "month=2021-02-01")
    files_before = set(february_dir.iterdir())
    counters.upsert(
        make_counts_df(spark, "NULL, 5", "'2021-01-01', 6", "'2021-03-01', 7"), ["day"]
    )

    assert [n for _, n in read_table_rows(counters)] == [5, 6, 1, 1, 7]
    assert set(february_dir.iterdir()) == files_before


@pytest.mark.parametrize("partitioned", [True, False])
def test_failed_write_preserves_existing_rows(warehouse, counters, partitioned):
    table = (
        counters if partitioned else warehouse.table("test/whole", "day DATE, n INT")
    )
    table.replace(counters.read())
    rows_before = read_table_rows(table)

    with failing_writes(table.name), pytest.raises(Exception, match="disk full"):
        table.revise(add_one)
    assert read_table_rows(table) == rows_before and table.is_complete()
    table.revise(add_one)
    assert [n for _, n in read_table_rows(table)] == [2, 2, 2, 2]


def test_next_write_completes_interrupted_commit(warehouse, counters):
    # Simulate a writer killed mid-commit: all new files staged, one old partition already deleted.
    table = warehouse.table(
        "test/killed", counters.schema, month=truncate_to_month("day")
    )
    table.replace(counters.read().filter("NOT month <=> DATE '2021-01-01'"))
    staging_dir = f"{table.path}/.spark-staging-1"
    add_one(counters.read()).write.partitionBy("month").parquet(staging_dir)

    assert not table.is_complete()
    for expected in (3, 4):
        table.revise(add_one)
        assert [n for _, n in read_table_rows(table)] == [
            expected
        ] * 4 and table.is_complete()


def test_partition_is_cleared_when_all_rows_move_out(counters):
    def add_one_month(stored):
        return stored.withColumn("day", add_months("day", 1))

    counters.revise(add_one_month, {"month=2021-02-01"})
    days = [day for day, _ in read_table_rows(counters)]
    assert days == [None, "2021-01-01", "2021-01-02", "2021-03-01"]
    assert counters.replace(counters.read().limit(0)).isEmpty()


def test_mirror_rewrites_only_changed_partitions(spark, counters):
    files_before = list_parquet_files(counters.path, "month=2021-02-01")
    counters.mirror(
        make_counts_df(spark, "'2021-01-01', 1", "'2021-01-01', 1", "'2021-02-01', 1")
    )

    assert read_table_rows(counters) == [
        ("2021-01-01", 1),
        ("2021-01-01", 1),
        ("2021-02-01", 1),
    ]
    assert list_parquet_files(counters.path, "month=2021-02-01") == files_before


def test_ledger_is_idempotent_and_bounds_file_count(spark, warehouse):
    ledger = BatchLedger(
        warehouse, "test/ledger", "day DATE, n INT", day="day", slots=2
    )
    for batch_id in (0, 1, 2, 3, 3, 4):
        ledger.record(
            make_counts_df(spark, f"'2021-01-0{batch_id % 3 + 1}', {batch_id}"),
            batch_id,
        )

    assert collect_sorted_rows(ledger.read(), "n", "batch") == [
        (n, n) for n in range(5)
    ]
    assert collect_sorted_rows(ledger.affected_by(4, ["day"]), "n") == [(1,), (4,)]
    assert len(list_parquet_files(warehouse.path(ledger.name))) == 2


def test_table_is_complete_with_success_markers_disabled(spark, warehouse):
    written_table, missing_table = (
        warehouse.table(name, "id BIGINT") for name in ("numbers", "absent")
    )
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    ):
        written_table.replace(spark.range(1))
    assert written_table.is_complete() and not missing_table.is_complete()


def test_unsorted_write_inherits_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    # The session builder leaves startup configs like this in the session, bypassing `conf.set` validation.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "7g"
    )
    with written_unsorted(session.range(4).selectExpr("id", "id % 2 AS odd")) as df:
        df.write.parquet(str(tmp_path / "numbers"), partitionBy="odd")

    chunks = (
        pq.read_metadata(file).row_group(0).column(0)
        for file in list_parquet_files(str(tmp_path))
    )
    assert {chunk.compression for chunk in chunks} == {"GZIP"}
    assert collect_sorted_rows(pq.read_table(tmp_path / "numbers")) == [
        (n, n % 2) for n in range(4)
    ]


@pytest.mark.parametrize("name", ["", "..", "raw/../..", "/raw"])
def test_rejects_table_path_outside_warehouse(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.store(name, spark.range(1))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scan_prunes_shards_outside_date_range(spark, warehouse):
    days = ["20210101", "20210102", "20210103", "20210230", None]
    shards = EventShards(warehouse)
    shards.replace(
        make_input_df(spark, "web_events", *({"event_date": day} for day in days))
    )
    # This deliberately corrupt test file fails any scan that opens it.
    Path(
        warehouse.path("raw/event_shards/event_date=20210103/broken.parquet")
    ).write_text("broken")

    scanned_df = shards.scan(date(2021, 1, 1), date(2021, 1, 2))
    assert collect_sorted_rows(scanned_df, "event_date") == [
        ("20210101",),
        ("20210102",),
    ]
    assert collect_sorted_rows(shards.set_aside(), "unreadable_date") == [
        (None,),
        ("20210230",),
    ]


def test_export_is_globally_sorted_in_filename_order(spark, folders):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        files = sorted(sorted_extract(spark, str(folders["sample"])).inputFiles())
    positions = [
        value for file in files for value in pq.read_table(file)["position"].to_pylist()
    ]

    assert len(files) > 1
    assert positions == list(range(1, len(positions) + 1))


@pytest.mark.parametrize("file_format", FORMATS)
def test_extract_round_trips_in_any_column_order(spark, folders, tmp_path, file_format):
    ads_df = InputTables(spark, str(folders["awkward"]))[ADS]
    extract = SourceExtract(str(tmp_path / "ads"), file_format, ADS)
    write_extract(
        ads_df.select(lit(1).alias("extra"), *sorted(ads_df.columns)), extract
    )

    assert collect_sorted_rows(read_extract(spark, extract)) == collect_sorted_rows(
        ads_df
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_rejects_extract_with_missing_column(spark, tmp_path, file_format):
    extract = SourceExtract(str(tmp_path / "ads"), file_format, ADS)
    write_extract(make_input_df(spark, ADS, {}).drop("spend"), extract)

    with pytest.raises(ValueError, match="lacks the columns spend$"):
        read_extract(spark, extract)


@pytest.mark.parametrize(
    ("file_format", "category"), [("csv", "weather"), ("xlsx", ADS)]
)
def test_rejects_extract_with_unknown_format_or_category(file_format, category):
    with pytest.raises(ValueError, match="unknown"):
        SourceExtract("anywhere", file_format, category)
