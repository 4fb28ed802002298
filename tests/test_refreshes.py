"""Test that incremental loads and refreshes match a full rebuild, in any order and after crashes."""

from datetime import date
from pathlib import Path

import pytest

from nightmart.marts.reconciliation import compute_matched_counts, reconcile
from nightmart.plans.reconciliation_refresh import IncrementalReconciliation
from nightmart.plans.web_refresh import DailyWebTable
from nightmart.sources.inputs import InputTables
from nightmart.sources.restatements import (
    RestatedAdsTable,
    apply_restatements,
    add_restatement_columns,
)
from nightmart.sources.schemas import ADS, WEB
from nightmart.sources.warehouse import Warehouse
from nightmart.web.events import flatten
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    make_input_df,
    collect_sorted_rows,
    stop_after,
)


def test_restatement_rewrites_only_the_affected_partition(spark, warehouse):
    daily_rows = [{"source_date": date(2021, 1, day)} for day in (1, 2, 3)]
    ads_df = make_input_df(spark, ADS, *daily_rows, platform_reported_conversions=1)
    restatements_df = make_input_df(
        spark, "ad_restatements", daily_rows[1], platform_reported_conversions=9
    )
    source_dfs = ads_df, make_input_df(spark, WEB), make_input_df(spark, "deployments")
    table = RestatedAdsTable(warehouse)
    mart = IncrementalReconciliation(warehouse)
    table.replace(ads_df)
    mart.rebuild(*source_dfs)
    files_before = list_parquet_files(warehouse.root)

    table.merge(restatements_df)
    mart.refresh(*source_dfs, restatements_df)
    files_after = list_parquet_files(warehouse.root)
    assert collect_sorted_rows(mart.read(), "platform_conversions") == [
        (1,),
        (1,),
        (9,),
    ]
    assert len(files_after - files_before) == len(files_before - files_after) == 2
    assert all(
        file.parent.name.endswith("2021-01-02") for file in files_before ^ files_after
    )


def test_restatements_merge_out_of_order_and_after_crash(spark, folders, warehouse):
    inputs = InputTables(spark, str(folders["awkward"]))
    restatements_df = inputs["ad_restatements"]
    table = RestatedAdsTable(warehouse)
    table.replace(inputs[ADS])

    table.merge(restatements_df.filter("restatement_id >= 250"))
    with stop_after(Warehouse, "swap_in"), pytest.raises(SimulatedCrash):
        table.merge(restatements_df.filter("restatement_id < 300"))
    table.merge(restatements_df.filter("restatement_id < 300"))

    assert_matches_sql(table.read(), "merge_ad_restatements", folders["awkward"])


def test_incremental_reconciliation_matches_full_rebuild(spark, folders, warehouse):
    inputs = InputTables(spark, str(folders["awkward"]))
    ads_df = inputs[ADS]
    web_df = inputs[WEB]
    deployments_df = inputs["deployments"]
    restatements_df = inputs["ad_restatements"]
    mart = IncrementalReconciliation(warehouse)
    mart.rebuild(ads_df, web_df, deployments_df)

    assert not mart.refresh(ads_df, web_df, deployments_df, restatements_df).isEmpty()
    assert mart.refresh(ads_df, web_df, deployments_df, restatements_df).isEmpty()
    restated_df = apply_restatements(add_restatement_columns(ads_df), restatements_df)
    assert_same_rows(
        mart.read(),
        reconcile(compute_matched_counts(restated_df, web_df), deployments_df),
    )


def test_load_is_idempotent_and_recomputes_only_affected_partitions(spark, warehouse):
    def make_purchases_df(*days: str):
        session_params = [{"key": "ga_session_id", "value": {"int_value": 1}}]
        common_fields = {
            "user_pseudo_id": "a",
            "event_name": "purchase",
            "event_params": session_params,
        }
        return flatten(
            make_input_df(
                spark,
                "web_events",
                *({"event_date": day} for day in days),
                **common_fields
            )
        )

    table = DailyWebTable(warehouse)
    table.apply(make_purchases_df("20210101", "20210102"), load=0)
    first_partition = Path(warehouse.path("raw/daily_web/source_date=2021-01-01"))
    files_before = set(first_partition.iterdir())

    with stop_after(Warehouse, "swap_in"), pytest.raises(SimulatedCrash):
        table.apply(make_purchases_df("20210102"), load=1)
    for load_id, dates in [
        (1, ["20210102"]),
        (1, ["20210102"]),
        (0, ["20210101", "20210102"]),
    ]:
        table.apply(make_purchases_df(*dates), load_id)

    daily_df = table.read_with_loads()
    assert collect_sorted_rows(
        daily_df, "source_date", "sessions", "purchases", "last_load"
    ) == [
        (date(2021, 1, 1), 1, 1, 0),
        (date(2021, 1, 2), 1, 2, 1),
    ]
    assert set(first_partition.iterdir()) == files_before
