"""Streaming job that opens, updates and resolves incidents as run reports arrive."""

from pyspark.sql import DataFrame

from nightmart.alerts.incidents import (
    INCIDENTS_SCHEMA,
    RUN_DECISIONS_SCHEMA,
    derive_incidents,
    run_verdicts,
)
from nightmart.marts.calendar import CLIENT_KEY
from nightmart.sources.ledger import BatchLedger, client_bucket
from nightmart.sources.warehouse import Warehouse
from nightmart.streaming.job import StreamJob


class IncidentStream(StreamJob):
    """Maintains the incident table.

    A late run can split, extend or renumber any of its client's incidents, so each report is
    parsed once into a ledger of run verdicts, from which the affected clients are recomputed.
    Both tables are partitioned by client bucket, so a micro-batch reads only its clients' buckets.
    """

    name = "incidents"
    feeds = ("run_reports",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = f"{INCIDENTS_SCHEMA}, bucket INT"
        self._incidents = warehouse.table(
            "live/incidents", schema, bucket=client_bucket()
        )
        self._verdicts = BatchLedger(
            warehouse, "live/run_verdicts", RUN_DECISIONS_SCHEMA
        )

    def prepare(self, runs: DataFrame) -> DataFrame:
        return run_verdicts(runs)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._verdicts.record(batch_df, batch_id)
        history = self._verdicts.affected_by(batch_id, CLIENT_KEY)
        self._incidents.upsert(derive_incidents(history), CLIENT_KEY)

    def result(self) -> DataFrame:
        return self._incidents.read().drop("bucket")
