"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    # Split skewed join and output partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Nested events and partitioned writes are expensive per byte, so split small inputs into more tasks than usual.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Listing three months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    # Unlike legacy INT96, this encoding has min/max statistics and is supported by every engine.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
STARTUP_SETTINGS = {
    # Above 2,000 partitions, Spark otherwise records only average shuffle block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Scheduled jobs do not need the Spark UI; use the event log to inspect them.
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_active_contexts: Counter[tuple[SparkSession, str]] = Counter()
_active_contexts_lock = threading.Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master, memory and shuffle partitions come from spark-submit or `overrides`."""
    builder = SparkSession.builder.appName("pagetempo").config(
        map={**STARTUP_SETTINGS, **(overrides or {})}
    )
    spark = builder.getOrCreate()
    for key, value in SPARK_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` for config keys that are not already set on the session.

    Jobs sharing a session may run concurrently, so each key is reference-counted and unset by the last context to exit.
    """
    with _active_contexts_lock:
        managed_keys = [
            key
            for key in settings
            if _active_contexts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _active_contexts[spark, key] += 1
    try:
        yield
    finally:
        with _active_contexts_lock:
            for key in managed_keys:
                _active_contexts[spark, key] -= 1
                if not _active_contexts[spark, key]:
                    spark.conf.unset(key)
