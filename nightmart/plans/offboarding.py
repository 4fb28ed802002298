"""Archive the data of clients that no longer have a deployment."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightmart.marts.calendar import CLIENT_KEY
from nightmart.marts.store import MART_SCHEMAS, MartStore
from nightmart.operators.combine import stack
from nightmart.operators.joins import broadcast_if_small, semi_join, anti_join
from nightmart.session import run_in_parallel
from nightmart.sources.namespaces import NamespaceCatalog
from nightmart.sources.raw import raw_table
from nightmart.sources.schemas import CATEGORIES
from nightmart.sources.scratch import materialize
from nightmart.sources.warehouse import Table, Warehouse

CLIENT_DATA_TABLES = (
    "web_events",
    *CATEGORIES,
    "ad_restatements",
    "feed_records",
    "run_reports",
    "alert_issues",
)


def offboard(warehouse: Warehouse, deployments: DataFrame) -> None:
    """Move all rows of clients without a deployment from the raw tables and marts to `archive/`.

    The job is idempotent and can be rerun after a failure at any point: rows are archived before
    they are deleted, and rows already in the archive are skipped. Only affected partitions are
    rewritten, and their remaining rows are not shuffled or re-sorted.
    """
    marts = MartStore(warehouse)
    tables = [raw_table(warehouse, name) for name in CLIENT_DATA_TABLES]
    tables += [
        *map(marts.table, MART_SCHEMAS),
        marts.roster,
        NamespaceCatalog(warehouse).directory,
    ]
    run_in_parallel(
        warehouse.spark,
        *(partial(_archive_former_clients, table, deployments) for table in tables),
    )


def get_archive_table(table: Table) -> Table:
    """Return the table with the same name, schema and partitioning under `archive/`."""
    return replace(table, name=f"archive/{table.name}")


def count_live_and_archived_rows(warehouse: Warehouse) -> DataFrame:
    """Count each client's live and archived rows per raw table."""
    tables = {name: raw_table(warehouse, name) for name in CLIENT_DATA_TABLES}
    combined_df = stack(
        source.read().selectExpr(
            f"'{name}' AS stored_table", *CLIENT_KEY, f"{source is live_table} AS kept"
        )
        for name, live_table in tables.items()
        for source in (live_table, get_archive_table(live_table))
    )
    return combined_df.groupBy("stored_table", *CLIENT_KEY).agg(
        expr("count_if(kept) AS rows_kept"), expr("count_if(NOT kept) AS rows_archived")
    )


def _archive_former_clients(table: Table, deployments: DataFrame) -> None:
    if not table.exists():
        return
    table.recover()
    clients = table.read().select(CLIENT_KEY).distinct()
    former_clients = materialize(anti_join(clients, deployments, CLIENT_KEY))
    if former_clients.isEmpty():
        return
    former_clients = broadcast_if_small(former_clients)
    partitions = table.partitions_of(
        semi_join(table.read(), former_clients, CLIENT_KEY)
    )
    to_archive_df = semi_join(table.read(partitions), former_clients, CLIENT_KEY)

    def append_missing_rows(archive_df: DataFrame) -> DataFrame:
        # exceptAll normalizes -0.0 to 0.0, so use it only when retrying an interrupted run.
        already_archived_df = semi_join(archive_df, former_clients, CLIENT_KEY).select(
            to_archive_df.columns
        )
        return archive_df.unionByName(
            to_archive_df
            if already_archived_df.isEmpty()
            else to_archive_df.exceptAll(already_archived_df)
        )

    get_archive_table(table).revise(append_missing_rows, partitions)
    table.unshuffled().revise(
        lambda df: anti_join(df, former_clients, CLIENT_KEY), partitions
    )
