"""SparkSession setup and default configuration for the CLI. The library itself works with any session."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up intermediate checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Minute rows compress to a few bytes each, so even a small file is worth splitting over several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Likewise, a small shuffle can feed expensive work, such as writing a day's 96 quarter-hour partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing those partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording a Python call site for every column expression dominates the time to build a large plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache generated code across micro-batches and jobs. Per-session class loaders force each stream to recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_CONF_LOCK = threading.Lock()
# Reference counts of active `temporary_defaults` blocks per session and config key.
_CONF_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    app_name: str, master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to `spark-submit` is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULTS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply default settings for the duration of a `with` block, skipping any the user has already set.

    Blocks may overlap across threads. Each setting is reference-counted and unset when the last block using it exits.
    """
    with _CONF_LOCK:
        managed_keys = [
            (spark, key)
            for key in settings
            if _CONF_REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for _, key in managed_keys:
            spark.conf.set(key, settings[key])
        _CONF_REF_COUNTS.update(managed_keys)
    try:
        yield
    finally:
        with _CONF_LOCK:
            _CONF_REF_COUNTS.subtract(managed_keys)
            for _, key in managed_keys:
                if not _CONF_REF_COUNTS[spark, key]:
                    del _CONF_REF_COUNTS[spark, key]
                    spark.conf.unset(key)
