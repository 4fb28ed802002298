"""Spark session setup for the CLI, and helpers for running jobs concurrently or in isolation."""

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Results do not depend on these settings, so any other session works too.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A nightly run has far more stages than the default 100 entries, and they share generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Listing a year of daily partitions on the driver is faster than launching a job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Each open file holds buffers, so beyond this many partitions a task sorts its remaining rows.
MAX_OPEN_FILES = 32


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned session: local with `local_cores` cores, or on the spark-submit master."""
    conf = dict(DEFAULT_SPARK_CONF)
    if local_cores:
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
        # Every sort and hash table starts by zeroing a memory page, which is up to 64 MB by default.
        conf["spark.buffer.pageSize"] = "2m"
        # Parquet pages already have checksums, so skip the .crc sidecar files.
        conf["spark.hadoop.fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
    conf.update(settings or {})
    return SparkSession.builder.appName("nightmart").config(map=conf).getOrCreate()


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order.

    Waits for all jobs before raising the first error, so no job keeps writing in the background.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def written_unsorted(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield `rows` with concurrent output writers enabled, for a partitioned write without a sort.

    By default each task first sorts its rows by partition, which spills a whole input split. Spark
    exposes concurrent writers only as a session setting, so the DataFrame is moved to a cloned
    session where the setting cannot affect other jobs.
    """
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        # Static configs cannot be set at runtime, but all sessions share them anyway.
        with suppress(AnalysisException):
            write_session.conf.set(key, value)
    write_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)
    rows.createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's small task functions by value so that they ship with their tasks.

    Executors then do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
