"""Builders for lists of aggregate expressions.

Positional columns keep their name; keyword arguments map an alias to a column or expression.

Sums return null on overflow, so one client's extreme values cannot fail the job for all clients.
The nightly job detects such clients up front and fails them individually: see `marts.calendar`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import count, try_sum, when


def nullable_sums(*names: str, **named_exprs: str | Column) -> list[Column]:
    """Build sums that are null when there are no values, to distinguish missing from zero."""
    measures = {name: name for name in names} | named_exprs
    return [try_sum(expr).alias(name) for name, expr in measures.items()]


def sums_or_zero(*names: str, **named_exprs: str | Column) -> list[Column]:
    """Build sums that default to 0 when there are no non-null values."""
    measures = {name: name for name in names} | named_exprs
    return [
        when(count(expr) == 0, 0).otherwise(try_sum(expr)).alias(name)
        for name, expr in measures.items()
    ]
