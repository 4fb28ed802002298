"""Detection of consecutive failures in ordered observations (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightmart.operators.ordering import running_sum, scan


def find_failure_streaks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    failure_condition: str,
    split: bool | None = None,
) -> DataFrame:
    """Split each group's ordered rows after every success and return one row per streak.

    `earlier_successes` counts the successes before a streak and serves as its sort key. `failures`
    counts its failures and may be 0. `first_failure`, `last_failure` and `recovery` (the success
    that ends the streak) are structs of `order_cols`. Only a group's last streak can have a null
    `recovery`.
    """
    success_flag_sql = f"if({failure_condition}, 0, 1)"
    with_success_counts = scan(
        df,
        group_cols,
        order_cols,
        split=split,
        _successes=running_sum(expr(success_flag_sql)),
    )
    sort_key_sql = f"struct({', '.join(order_cols)})"
    return with_success_counts.groupBy(
        *group_cols, expr(f"_successes - {success_flag_sql} AS earlier_successes")
    ).agg(
        expr(f"count_if({failure_condition}) AS failures"),
        expr(
            f"min({sort_key_sql}) FILTER (WHERE {failure_condition}) AS first_failure"
        ),
        expr(f"max({sort_key_sql}) FILTER (WHERE {failure_condition}) AS last_failure"),
        expr(f"max({sort_key_sql}) FILTER (WHERE NOT {failure_condition}) AS recovery"),
    )
