"""Strict date parsing and UTC arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_ISO_MINUTE_PATTERN = _ISO_DATE_PATTERN + r"[T ]\d\d:\d\d"
_ISO_SECOND_PATTERN = r"(:\d\d(\.\d+)?)?"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_compact_date(column: str) -> Column:
    """Parse an eight-digit yyyyMMdd date, returning null for any other input.

    This runs on every event, and integer arithmetic is several times faster than a date parser.
    BETWEEN is avoided because it adds a projection that blocks nested column pruning.
    """
    date_int = f"try_cast({column} AS INT)"
    year = f"{date_int} div 10000"
    month = f"{date_int} div 100 % 100"
    day = f"{date_int} % 100"
    month_start = f"add_months(DATE '0001-01-01', int(({year} - 1) * 12 + {month} - 1))"
    return expr(f"""CASE WHEN octet_length({column}) = 8
                  AND ({date_int} >= 10000000 OR {column} RLIKE '^(?!0000)[0-9]{{8}}')
                  AND {month} >= 1 AND {month} <= 12 AND {day} >= 1
                  AND ({day} <= 28 OR {day} <= day(last_day({month_start})))
             THEN date_add({month_start}, {day} - 1) END""")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for any other input."""
    return when(text.rlike(_ISO_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_offset = when(
        text.rlike(
            _ISO_MINUTE_PATTERN + _ISO_SECOND_PATTERN + _ISO_ZONE_PATTERN + r"\z"
        ),
        text,
    ).when(
        text.rlike(_ISO_MINUTE_PATTERN + _ISO_SECOND_PATTERN + r"\z"),
        concat(text, lit("Z")),
    )
    # Add missing seconds, since the cast only accepts an offset after the seconds field.
    return regexp_replace(with_offset, _ISO_MINUTE_PATTERN + "(?!:)", "$0:00").try_cast(
        "timestamp"
    )


def to_utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def make_utc_timestamp(day: Column, hour: int) -> Column:
    """Build a timestamp from a date and a UTC hour."""
    return timestamp_seconds(
        unix_date(day).cast("long") * SECONDS_PER_DAY + hour * 3600
    )


def truncate_to_month(column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column, "month")


def truncate_to_week(column: str | Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(column, "week")


def collect_distinct_dates(df: DataFrame, column: str) -> set[date | None]:
    """Collect a column's distinct dates to the driver. Dates have low cardinality."""
    return {day for (day,) in df.select(column).distinct().collect()}


def is_in_dates(column: str, dates: set[date | None]) -> Column:
    """Build a null-safe IN predicate on `dates` that can be pushed down to the scan."""
    date_literals = (
        ", ".join(f"DATE '{day}'" for day in sorted(dates - {None})) or "NULL"
    )
    return expr(
        f"{column} IN ({date_literals}) OR ({column} IS NULL AND {None in dates})"
    )


def iso_weekday(column: str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(column) + 1
