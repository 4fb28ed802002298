"""Tests that streaming jobs match batch results with out-of-order input and after a crash."""

from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nightmart.cli import STREAMING_JOBS, main
from nightmart.operators.joins import MAX_BROADCAST_ROWS_SETTING
from nightmart.sources.inputs import InputTables
from nightmart.sources.schemas import ADS
from nightmart.streaming.backfill import INBOX_DIR, backfill
from nightmart.streaming.events import EventDedupStream, VisitSessionizationStream
from nightmart.streaming.feeds import AdUpsertStream, FeedIngestStream
from nightmart.streaming.incidents import IncidentStream
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    generate_large_events,
    list_parquet_files,
    collect_sorted_rows,
    session_settings,
    stop_after,
    task_costs,
    write_inputs,
)

REFERENCE_SQL_NAMES = {
    "daily_web": "stream_web_analytics",
    "event_dedup": "stream_event_dedup",
    "visits": "stream_visits",
    "feed_ingest": "stream_feed_ingest",
    "ad_upsert": "stream_ad_upsert",
    "reconciliation": "stream_reconciliation",
    "feed_progress": "stream_source_watermarks",
    "incidents": "stream_incidents",
}


def write_feed_batch(inbox: Path, feed: str, rows: pa.Table) -> None:
    feed_dir = inbox / feed
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_sql_with_out_of_order_input_and_batch_replay(
    spark, folders, warehouse, tmp_path, name
):
    input_dir = folders["awkward"]
    inbox = tmp_path / "inbox"
    job_args = (
        [InputTables(spark, str(input_dir))["deployments"]]
        if name == "reconciliation"
        else []
    )
    job = STREAMING_JOBS[name](warehouse, *job_args)
    pending_batches = []
    for feed in job.feeds:
        rows = pq.read_table(input_dir / f"{feed}.parquet")
        shuffled_indices = Random(0).sample(range(rows.num_rows), rows.num_rows)
        write_feed_batch(inbox, feed, rows.take(shuffled_indices[::2]))
        pending_batches.append((feed, rows.take(shuffled_indices[1::2])))
    job.catch_up(str(inbox))

    for feed, rows in pending_batches:
        write_feed_batch(inbox, feed, rows)
    with stop_after(type(job), "apply"), pytest.raises(StreamingQueryException):
        job.catch_up(str(inbox))
    job.catch_up(str(inbox))

    assert_matches_sql(job.result(), REFERENCE_SQL_NAMES[name], input_dir)


def test_late_event_merges_two_visits_across_midnight(spark, warehouse, tmp_path):
    start_time = datetime(2021, 1, 1, 23, 20, tzinfo=timezone.utc)

    def ingest_and_collect_visits(*minute_offsets: int) -> list[tuple]:
        visitor = {"client_id": "c", "user_pseudo_id": "a"}
        events = [
            visitor | {"event_timestamp": start_time + timedelta(minutes=m)}
            for m in minute_offsets
        ]
        write_feed_batch(tmp_path, "web_events", make_arrow_table("web_events", events))
        main(
            [
                "stream",
                "visits",
                "--inbox",
                str(tmp_path),
                "--warehouse",
                warehouse.root,
            ]
        )
        return collect_sorted_rows(
            VisitSessionizationStream(warehouse).result(),
            "started_at",
            "ended_at",
            "events",
        )

    assert len(ingest_and_collect_visits(0, 60)) == 2
    assert ingest_and_collect_visits(30) == [
        (start_time, start_time + timedelta(hours=1), 3)
    ]


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (VisitSessionizationStream, "visits"),
        (AdUpsertStream, "latest_ads"),
        (IncidentStream, "incidents"),
    ],
)
def test_late_row_rewrites_only_one_partition(
    spark, folders, warehouse, tmp_path, stream, table
):
    job, (feed,) = stream(warehouse), stream.feeds
    write_feed_batch(
        tmp_path, feed, pq.read_table(folders["awkward"] / f"{feed}.parquet")
    )
    job.catch_up(str(tmp_path))
    files_before = list_parquet_files(warehouse.path(f"live/{table}"))

    old_timestamp = datetime(2020, 10, 22, 23, tzinfo=timezone.utc)
    late_row = {
        "client_id": "chain",
        "user_pseudo_id": "a",
        "run_id": -1,
        "outcome": "failure",
    }
    late_row |= dict.fromkeys(
        ("event_timestamp", "pulled_at", "finished_at"), old_timestamp
    )
    write_feed_batch(tmp_path, feed, make_arrow_table(feed, [late_row]))
    job.catch_up(str(tmp_path))

    changed_files = files_before ^ list_parquet_files(warehouse.path(f"live/{table}"))
    assert len(files_before) > 3 and len({file.parent for file in changed_files}) == 1


def test_stream_processes_new_files_after_backfill(spark, folders, warehouse):
    job = AdUpsertStream(warehouse)
    backfill(job, InputTables(spark, str(folders["awkward"])), deliveries=1)
    restatements = pq.read_table(folders["awkward"] / "ad_restatements.parquet")
    inbox = warehouse.path(INBOX_DIR)
    for _ in range(2):
        write_feed_batch(Path(inbox), "ad_restatements", restatements)

    query = job.start(inbox, every="1 second", max_files=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        sum(count for (count,) in collect_sorted_rows(job.result(), "pulls"))
        == 3 * restatements.num_rows
    )


def test_quarantine_preserves_raw_payload(spark, warehouse, tmp_path):
    payloads = [(ADS, '{"spend": 1.5}'), (ADS, '{"spend": "1,50"}'), ("weather", "{}")]
    records = [
        {"source_category": category, "payload": payload}
        for category, payload in payloads
    ]
    write_feed_batch(
        tmp_path, "feed_records", make_arrow_table("feed_records", records)
    )
    job = FeedIngestStream(warehouse)
    job.catch_up(str(tmp_path))

    assert collect_sorted_rows(job.typed[ADS].read(), "spend") == [(1.5,)]
    assert collect_sorted_rows(job.quarantine.read(), "verdict", "payload") == [
        ("bad_money", '{"spend": "1,50"}'),
        ("unknown_category", "{}"),
    ]


def test_dedup_compares_all_fields_except_export_time(spark, warehouse, tmp_path):
    now = datetime(2021, 1, 1, tzinfo=timezone.utc)
    param_a = {"key": "a", "value": {"double_value": 0.0}}
    param_b = {"key": "b"}
    distinct_events = [
        {},
        {"event_name": ""},
        {"event_params": []},
        {"event_params": [param_a, param_b]},
        {"event_params": [param_b, param_a]},
        {"ecommerce": {}},
        {"ecommerce": {"purchase_revenue_in_usd": 0.0}},
        {"event_timestamp": now},
        {"event_timestamp": now + timedelta(microseconds=1)},
    ]
    duplicates = [
        {"exported_at": now},
        {"ecommerce": {"purchase_revenue_in_usd": -0.0}},
        {"event_params": [param_a | {"value": {"double_value": -0.0}}, param_b]},
    ]
    write_feed_batch(
        tmp_path,
        "web_events",
        make_arrow_table("web_events", distinct_events + duplicates),
    )
    job = EventDedupStream(warehouse)
    job.catch_up(str(tmp_path))

    assert job.result().count() == len(distinct_events)


def test_dedup_stores_unique_events_intact_without_shuffling_payloads(
    spark, warehouse, tmp_path
):
    num_events, event_size = 400, 8_000
    events = generate_large_events(num_events, event_size)
    job = EventDedupStream(warehouse)
    duplicates = [
        row | {"exported_at": row["exported_at"] + timedelta(days=9)}
        for row in events[::100]
    ]
    with task_costs(spark, tmp_path / "costs") as metrics:
        for rows in (duplicates[:1] + events[:200], duplicates + events[200:]):
            write_feed_batch(
                tmp_path, "web_events", make_arrow_table("web_events", rows)
            )
            job.catch_up(str(tmp_path))

    expected_df = spark.createDataFrame(make_arrow_table("web_events", events))
    stored_df = job.events.read().select(expected_df.columns)
    assert (
        stored_df.count() == num_events and expected_df.exceptAll(stored_df).isEmpty()
    )
    assert 0 < metrics["shuffled"] < num_events * event_size / 10


def test_dedup_handles_duplicates_exceeding_broadcast_limit(spark, folders, warehouse):
    settings = {
        MAX_BROADCAST_ROWS_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        result_df = backfill(
            EventDedupStream(warehouse), InputTables(spark, str(folders["awkward"]))
        )
    assert_matches_sql(
        result_df, REFERENCE_SQL_NAMES["event_dedup"], folders["awkward"]
    )


def test_backfill_splits_history_into_batches_without_sorting(
    spark, warehouse, tmp_path
):
    input_dir = write_inputs(
        tmp_path / "data", {"web_events": generate_large_events(90, 10)}
    )
    job = EventDedupStream(warehouse)
    conf_before = spark.conf.getAll
    with patch.object(job, "catch_up"), task_costs(
        spark, tmp_path / "costs"
    ) as metrics:
        backfill(job, InputTables(spark, str(input_dir)))

    row_counts = [
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(warehouse.path(INBOX_DIR))
    ]
    assert len(row_counts) == 3 and sum(row_counts) == 90
    assert metrics["tasks"] and not metrics["buffered"]
    assert spark.conf.getAll == conf_before
