"""Named queries over bookings."""

from pyspark.sql import DataFrame, SparkSession

from nightmart.bookings import channels, services
from nightmart.sources.inputs import InputTables
from nightmart.sources.schemas import BOOKINGS, WEB


def channel_booking_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions, bookings and revenue per channel, and bookings with no matching traffic."""
    inputs = InputTables(spark, data_dir)
    return channels.build_channel_funnel(inputs[WEB], inputs[BOOKINGS])


def apportion_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each day's bookings across traffic channels as integers, weighted by sessions."""
    inputs = InputTables(spark, data_dir)
    return channels.apportion_bookings(inputs[WEB], inputs[BOOKINGS])


def service_no_show_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's no-show rate and lost revenue per service, with peer benchmarks."""
    return services.build_no_show_benchmark(InputTables(spark, data_dir)[BOOKINGS])
