"""Incremental refresh of the reconciliation mart after ad restatements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nightmart.functions.dates import collect_distinct_dates, is_in_dates
from nightmart.marts.days import SOURCE_DAY_KEY
from nightmart.marts.reconciliation import (
    PLATFORM_DAY_KEYS,
    RECONCILIATION_SCHEMA,
    compute_matched_counts,
    reconcile,
)
from nightmart.operators.joins import join_on, semi_join
from nightmart.sources.restatements import apply_latest_pulls
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.scratch import materialize
from nightmart.sources.warehouse import Warehouse


class IncrementalReconciliation:
    """The reconciliation mart with unshifted dates, partitioned by date for incremental updates."""

    def __init__(
        self, warehouse: Warehouse, name: str = "marts/revisable_reconciliation"
    ):
        self._table = warehouse.table(name, RECONCILIATION_SCHEMA, date=col("date"))

    def rebuild(self, ads: DataFrame, web: DataFrame, deployments: DataFrame) -> None:
        self._table.replace(reconcile(compute_matched_counts(ads, web), deployments))

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert reconciled rows on `PLATFORM_DAY_KEYS`."""
        self._table.upsert(updates_df, PLATFORM_DAY_KEYS)

    def refresh(
        self,
        ads: DataFrame,
        web: DataFrame,
        deployments: DataFrame,
        restatements: DataFrame,
    ) -> DataFrame:
        """Recompute the restated client days and return the rows that are new or changed counts.

        `restatements` must include every restatement not yet reflected in `ads`. Only the restated
        dates are read.
        """
        restated_dates = collect_distinct_dates(restatements, "source_date")
        ads, web = (
            semi_join(
                df.filter(is_in_dates("source_date", restated_dates)),
                restatements,
                SOURCE_DAY_KEY,
            )
            for df in (ads, web)
        )
        counts_df = compute_matched_counts(apply_latest_pulls(ads, restatements), web)
        updates_df = materialize(reconcile(counts_df, deployments))
        changes_df = materialize(
            _find_changed_rows(
                self._table.read().filter(is_in_dates("date", restated_dates)),
                updates_df,
            )
        )
        self.upsert(updates_df)
        return changes_df

    def read(self) -> DataFrame:
        return conform_to_schema(self._table.read(), RECONCILIATION_SCHEMA)


def _find_changed_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    metric_cols = "ga4_purchases, platform_conversions, is_flagged"
    old_values_df = existing_df.selectExpr(
        *PLATFORM_DAY_KEYS, f"struct({metric_cols}) AS old"
    )
    return (
        join_on(updates_df, old_values_df, PLATFORM_DAY_KEYS)
        .filter(
            """old IS NULL OR NOT (ga4_purchases <=> old.ga4_purchases
                                   AND platform_conversions <=> old.platform_conversions)"""
        )
        .selectExpr(
            *PLATFORM_DAY_KEYS,
            "if(old IS NULL, 'added', 'changed') AS change_type",
            "old.ga4_purchases AS old_purchases",
            "ga4_purchases AS new_purchases",
            "old.platform_conversions AS old_conversions",
            "platform_conversions AS new_conversions",
            "old.is_flagged AS old_flag",
            "is_flagged AS new_flag",
        )
    )
