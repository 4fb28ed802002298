"""Build the four marts from the raw layer in dependency order."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from nightmart.marts.calendar import (
    CLIENT_KEY,
    FUNNEL,
    PERFORMANCE,
    RECONCILIATION,
    SCORECARD,
    filter_clients_for_mart,
    compute_window_ranges,
)
from nightmart.marts.funnel import booking_funnel
from nightmart.marts.performance import daily_performance
from nightmart.marts.reconciliation import reconcile
from nightmart.marts.scorecard import kpi_summary
from nightmart.operators.combine import stack
from nightmart.session import run_in_parallel
from nightmart.sources.inputs import DailyTables

# A mart may depend only on marts from earlier stages.
STAGES = ((PERFORMANCE,), (RECONCILIATION, FUNNEL), (SCORECARD,))


class DerivedMarts:
    """Marts keyed by name, each built on first access for the clients with the required sources.

    Each mart is passed through `publish` before downstream marts read it. By default it remains a
    lazy plan, so Spark computes only what the caller uses.
    """

    def __init__(
        self,
        daily: DailyTables,
        calendar: DataFrame,
        publish: Callable[[str, DataFrame], DataFrame] = lambda mart, df: df,
    ):
        self._daily = daily
        self._calendar = calendar
        self._publish = publish
        self._derived: dict[str, DataFrame] = {}

    def __getitem__(self, mart: str) -> DataFrame:
        return self.derive(mart)

    def derive(self, mart: str) -> DataFrame:
        """Build and memoize a mart, building its upstream dependencies first."""
        if mart not in self._derived:
            self._derived[mart] = self._publish(mart, self._plan(mart))
        return self._derived[mart]

    def derive_all(self, one_at_a_time: bool = False) -> None:
        """Build all marts. By default, marts in the same stage are built in parallel."""
        stages = (
            [(mart,) for stage in STAGES for mart in stage] if one_at_a_time else STAGES
        )
        for stage in stages:
            run_in_parallel(
                self._calendar.sparkSession, *(partial(self.derive, m) for m in stage)
            )

    def _plan(self, mart: str) -> DataFrame:
        daily = self._daily
        clients = filter_clients_for_mart(self._calendar, mart)
        if mart == PERFORMANCE:
            return daily_performance(daily.ads, daily.web, clients)
        if mart == RECONCILIATION:
            return reconcile(self[PERFORMANCE], clients)
        if mart == FUNNEL:
            funnel = booking_funnel(
                self[PERFORMANCE], daily.web, daily.bookings, clients
            )
            return funnel.join(clients, CLIENT_KEY, "left_semi")
        if mart == SCORECARD:
            flagged = (
                self[RECONCILIATION].filter("is_flagged").drop("platform_conversions")
            )
            paid_media = stack([self[PERFORMANCE], flagged])
            return kpi_summary(
                paid_media,
                self[FUNNEL],
                daily.web,
                clients,
                compute_window_ranges(clients),
            )
        raise KeyError(mart)
