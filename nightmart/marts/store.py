"""Mart storage, and the manifest that tracks which marts were built for each client."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit

from nightmart.functions.dates import truncate_to_week
from nightmart.functions.measures import nullable_sums
from nightmart.functions.money import to_money_decimal
from nightmart.marts.calendar import (
    CLIENT_KEY,
    FUNNEL,
    PERFORMANCE,
    RECONCILIATION,
    SCORECARD,
)
from nightmart.marts.funnel import BOOKING_FUNNEL_SCHEMA
from nightmart.marts.performance import DAILY_PERFORMANCE_SCHEMA
from nightmart.marts.reconciliation import RECONCILIATION_SCHEMA
from nightmart.marts.scorecard import KPI_SUMMARY_SCHEMA
from nightmart.operators.combine import combine_summaries, stack
from nightmart.operators.joins import semi_join, anti_join
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.scratch import materialize
from nightmart.sources.warehouse import Table, Warehouse

MART_SCHEMAS = {
    PERFORMANCE: DAILY_PERFORMANCE_SCHEMA,
    RECONCILIATION: RECONCILIATION_SCHEMA,
    FUNNEL: BOOKING_FUNNEL_SCHEMA,
    SCORECARD: KPI_SUMMARY_SCHEMA,
}

MART_INVENTORY_SCHEMA = """client_id STRING, mart STRING, status STRING, row_count BIGINT,
    first_date DATE, last_date DATE, spend DOUBLE"""

_MANIFEST_SCHEMA = """client_id STRING, build STRING, expected_marts ARRAY<STRING>,
    earlier_marts ARRAY<STRING>"""
_MANIFEST_TABLE = "marts/_builds"


class MartStore:
    """The `marts` namespace of a warehouse. The three daily marts are partitioned by week.

    A built mart can be empty for a client, so build status cannot be inferred from its rows. A
    manifest (`roster`) records the latest build started for each client, and each build writes a
    success marker per mart. Together they show which marts a client has, and whether they all
    come from the same build.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.roster = warehouse.table("marts/roster", _MANIFEST_SCHEMA)

    def __getitem__(self, mart: str) -> DataFrame:
        return self.table(mart).read().drop("week")

    def table(self, mart: str) -> Table:
        name, schema = f"marts/{mart}", MART_SCHEMAS[mart]
        if mart == SCORECARD:
            return self._warehouse.table(name, schema)
        return self._warehouse.table(
            name, f"{schema}, week DATE", week=truncate_to_week("date")
        )

    def begin(self, calendar: DataFrame, retained_clients: DataFrame | None) -> "Build":
        """Start a build for the clients in `calendar`.

        Other clients keep their marts only if they are in `retained_clients`. If that is None,
        all of them keep their marts.
        """
        build_id, kept = uuid.uuid4().hex, None
        self._warehouse.mark(f"{_MANIFEST_TABLE}/{build_id}/begun")
        new_entries = calendar.select(
            *CLIENT_KEY, lit(build_id).alias("build"), "expected_marts"
        )
        if not self.roster.exists():
            self.roster.replace(new_entries.withColumn("earlier_marts", array()))
            return Build(self, build_id, kept)

        self.roster.recover()
        other_entries = anti_join(self.roster.read(), calendar, CLIENT_KEY)
        other_entries = (
            other_entries
            if retained_clients is None
            else semi_join(other_entries, retained_clients, CLIENT_KEY)
        )
        if not other_entries.isEmpty():
            kept = materialize(other_entries.select(CLIENT_KEY))
        previous_marts = self.standing().selectExpr(
            *CLIENT_KEY, "built_marts AS earlier_marts"
        )
        self.roster.replace(
            stack([other_entries, new_entries.join(previous_marts, CLIENT_KEY, "left")])
        )
        return Build(self, build_id, kept)

    def standing(self) -> DataFrame:
        """Return each client's stored `built_marts` and whether its latest build completed (`is_whole`)."""
        markers = set(self._warehouse.find(f"{_MANIFEST_TABLE}/*/*", depth=2))
        build_ids = {marker.split("/")[0] for marker in markers}

        def missing_marker_sql(*marts: str) -> str:
            quoted_ids = (
                f"'{b}'"
                for b in build_ids
                if not markers >= {f"{b}/{mart}" for mart in marts}
            )
            return f"build IN ({', '.join(sorted(quoted_ids)) or repr('')})"

        built_marts_sql = ", ".join(
            f"if(array_contains(if({missing_marker_sql(m)}, earlier_marts, expected_marts), '{m}'), '{m}', NULL)"
            for m in MART_SCHEMAS
        )
        return self.roster.read().selectExpr(
            *CLIENT_KEY,
            f"array_compact(array({built_marts_sql})) AS built_marts",
            f"NOT {missing_marker_sql(*MART_SCHEMAS)} AS is_whole",
        )

    def built(self) -> DataFrame:
        """Return one row per client and stored mart."""
        return self.standing().selectExpr(*CLIENT_KEY, "explode(built_marts) AS mart")

    def windows(self) -> DataFrame:
        """Return the reporting windows that the latest build saved in the scorecard."""
        return self[SCORECARD].select("client_id", "window_start", "window_end")

    def inventory(self, deployments: DataFrame) -> DataFrame:
        """Return build status, row count, date range and spend per deployed client and mart."""
        keys = ["client_id", "mart"]
        mart_stats = (
            stack(self._extent(mart) for mart in MART_SCHEMAS)
            .groupBy(*keys)
            .agg(
                count("*").alias("stored_rows"),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                *nullable_sums(spend=to_money_decimal("spend")),
            )
        )
        stored_marts = combine_summaries(
            [mart_stats, self.built().withColumn("built", lit(True))], keys
        )
        client_marts = deployments.select(
            "client_id", explode(lit(list(MART_SCHEMAS))).alias("mart")
        )
        inventory_df = client_marts.join(
            stored_marts.filter("built"), keys, "left"
        ).selectExpr(
            "*",
            "if(built, 'built', 'skipped') AS status",
            "if(built, coalesce(stored_rows, 0), NULL) AS row_count",
        )
        return conform_to_schema(inventory_df, MART_INVENTORY_SCHEMA)

    def _extent(self, mart: str) -> DataFrame:
        start_col, end_col = (
            ("window_start", "window_end") if mart == SCORECARD else ("date", "date")
        )
        return self[mart].selectExpr(
            "client_id",
            f"'{mart}' AS mart",
            f"{start_col} AS first_date",
            f"{end_col} AS last_date",
            "NULL AS spend" if mart == RECONCILIATION else "spend",
        )


class Build:
    """A build that overwrites one mart at a time, preserving only the rows of `kept` clients."""

    def __init__(self, store: MartStore, name: str, kept: DataFrame | None):
        self._marts = store
        self._name = name
        self._kept = kept

    def publish(self, mart: str, df: DataFrame) -> DataFrame:
        """Write this build's rows to a mart and return them as read back from storage."""
        table, kept = self._marts.table(mart), self._kept
        if kept is None:
            published = table.replace(df)
        else:
            table.revise(
                lambda existing_df: stack(
                    [semi_join(existing_df, kept, CLIENT_KEY), df]
                )
            )
            published = anti_join(table.read(), kept, CLIENT_KEY)
        table.warehouse.mark(f"{_MANIFEST_TABLE}/{self._name}/{mart}")
        return published
