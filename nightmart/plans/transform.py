"""The transform step: build the marts that each client's sources support."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from nightmart.marts.calendar import CLIENT_KEY, build_client_calendar
from nightmart.marts.derive import DerivedMarts
from nightmart.marts.store import MartStore
from nightmart.operators.joins import anti_join
from nightmart.run import Run
from nightmart.session import run_in_parallel
from nightmart.sources.inputs import DailyTables
from nightmart.sources.scratch import materialize
from nightmart.sources.warehouse import Warehouse


def transform(
    deployments: DataFrame,
    source_tables: DataFrame,
    daily: DailyTables,
    warehouse: Warehouse,
    run: Run,
    on_mart_published: Callable[[str], None] | None = None,
    preserve_other_clients: bool = False,
    up_to: str | None = None,
) -> DataFrame:
    """Rebuild the marts in dependency order and return the client calendar used for the build.

    Clients with a `fault` in the calendar are skipped and keep their existing marts. If
    `preserve_other_clients` is set, so do all clients not in `deployments`. `on_mart_published` is
    called with each mart's name after it is written and before the next one starts. If `up_to` is
    set, the build stops once that mart and its upstream dependencies are written.
    """
    calendar = materialize(
        build_client_calendar(deployments, source_tables, daily, run)
    )
    valid_clients = calendar.filter("fault IS NULL")
    invalid_clients = calendar.filter("fault IS NOT NULL")
    build, all_valid = run_in_parallel(
        warehouse.spark,
        lambda: MartStore(warehouse).begin(
            valid_clients, None if preserve_other_clients else invalid_clients
        ),
        invalid_clients.isEmpty,
    )
    if not all_valid:
        daily = daily.each(lambda df: anti_join(df, invalid_clients, CLIENT_KEY))

    def publish(mart: str, df: DataFrame) -> DataFrame:
        published_df = build.publish(mart, df)
        if on_mart_published:
            on_mart_published(mart)
        return published_df

    marts = DerivedMarts(daily, valid_clients, publish)
    if up_to:
        marts.derive(up_to)
    else:
        marts.derive_all(one_at_a_time=on_mart_published is not None)
    return calendar
