"""SparkSession creation and configuration.

Job results do not depend on session settings such as the time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Shuffled hash joins avoid a sort. AQE chooses them only when every partition is within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let iterative jobs and streaming micro-batches reuse compiled code across repeated stages.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("spinmart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or 0),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
