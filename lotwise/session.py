"""Spark session configuration tuned for these jobs. The jobs also run in any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Loops and related jobs repeat the same stages. The default of 100 entries causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Size estimates from compressed files can be far too low, so the static threshold is lower than the adaptive one.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # A megabyte of geometry takes about a second to process, so avoid coalescing small shuffles into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A row of ``raw_files`` holds a whole file, so the default batch of 4096 rows could take gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("lotwise").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, SQL_DEFAULTS)
    return spark


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply the ``defaults`` that are not already set in the session, and return their keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def settings_filled_in(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Call ``apply_default_settings`` on entering a ``with`` block, and unset the applied keys on exit."""
    applied_keys = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
