"""Benchmark each client's services against all clients that offer the same service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightmart.functions.measures import sums_or_zero
from nightmart.functions.money import to_money_decimal
from nightmart.operators.combine import add_ratio_metrics, zero_fill
from nightmart.operators.joins import join_on
from nightmart.operators.ranking import value_at_rank, compute_value_distribution
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.scratch import materialize

NO_SHOW_BENCHMARK_SCHEMA = """client_id STRING, service_category STRING, appointments_booked BIGINT,
    appointments_completed BIGINT, no_shows BIGINT, booking_revenue DOUBLE, no_show_rate DOUBLE,
    lost_revenue DOUBLE, peers BIGINT, peer_median DOUBLE, peer_rank BIGINT"""


def build_no_show_benchmark(bookings: DataFrame) -> DataFrame:
    """Compute the no-show rate, lost revenue and peer rank per client and service."""
    service_key = ["service_category"]
    service_totals = bookings.groupBy("client_id", *service_key).agg(
        *sums_or_zero(
            "appointments_booked",
            "appointments_completed",
            "no_shows",
            booking_revenue=to_money_decimal("booking_revenue"),
        )
    )
    ratio_specs = {
        "no_show_rate": ("no_shows", "appointments_booked", 4),
        "lost_revenue": ("no_shows * booking_revenue", "appointments_completed", 2),
    }
    service_metrics = materialize(add_ratio_metrics(service_totals, ratio_specs))
    distribution = compute_value_distribution(
        service_metrics, service_key, "no_show_rate"
    )
    lower_median = value_at_rank("no_show_rate", "(population + 1) div 2")
    upper_median = value_at_rank("no_show_rate", "population div 2 + 1")
    peer_stats = distribution.groupBy(service_key).agg(
        F.max("population").alias("peers"),
        F.round((lower_median + upper_median) / 2, 5).alias("peer_median"),
    )
    ranks = distribution.selectExpr(
        *service_key, "no_show_rate", "below + 1 AS peer_rank"
    )
    benchmark = join_on(
        join_on(service_metrics, ranks, [*service_key, "no_show_rate"]),
        peer_stats,
        service_key,
    )
    return conform_to_schema(zero_fill(benchmark, ["peers"]), NO_SHOW_BENCHMARK_SCHEMA)
