"""Run context. Jobs take the current date from a `Run`, never from the system clock."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

NIGHTLY_HOUR_UTC = 7


@dataclass(frozen=True)
class Run:
    """One attempt of the nightly pipeline, covering the `history_days` days before `run_date`."""

    run_date: date
    attempt: int = 1
    history_days: int = 92

    def __post_init__(self) -> None:
        if self.attempt < 1 or self.history_days < 1:
            raise ValueError("attempt and history_days must be at least 1")

    @property
    def yesterday(self) -> date:
        return self.run_date - timedelta(days=1)

    @property
    def first_day(self) -> date:
        return self.run_date - timedelta(days=self.history_days)

    @property
    def scheduled_at(self) -> datetime:
        return datetime.combine(self.run_date, time(NIGHTLY_HOUR_UTC), timezone.utc)


# Used by the named queries when no run is specified.
DEFAULT_RUN = Run(date(2021, 2, 1))
