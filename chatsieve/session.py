"""Build the SparkSession used by the CLI and tests, and clone sessions with config overrides."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Processing 1 MB of messages takes about a second, so even small shuffles should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run many short queries. These settings let them reuse generated code and compile it
    # without lookups for session-specific classes, which never exist.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the same config plus ``settings``, isolating the overrides from other work."""
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if initial_conf.get(key) != value:
            # A reused session also lists static configs passed after startup, which Spark refuses to set.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The library's results do not depend on these settings."""
    builder = SparkSession.builder.appName("chatsieve")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
