"""Spark session configuration for migrations."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from rowferry.functions.tokens import SECRET_PATTERN

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This rule evaluates local relations during planning. Outputs are planned concurrently, so they would share the
    # mutable state of their common expressions.
    "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation",
    # Redact the token secret from printed query plans and event logs.
    "spark.sql.redaction.string.regex": SECRET_PATTERN,
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Spark estimates table size from compressed file sizes, but the broadcast hash table can be 40 times as large.
MAX_ESTIMATED_BROADCAST_BYTES = 256 * 1024

_BY_ESTIMATE = "spark.sql.autoBroadcastJoinThreshold"
_BY_MEASURE = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_THRESHOLD_LOCK = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_original_thresholds: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("rowferry").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the session's broadcast join threshold to AQE runtime sizes rather than size estimates.

    Only very small files are still broadcast based on estimates, which bounds the data collected on the driver
    regardless of compression. Contexts may overlap, even across threads; settings are restored when the last one exits.
    """
    with _THRESHOLD_LOCK:
        if not _active_context_counts[spark]:
            original_conf = _original_thresholds[spark] = {
                key: spark.conf.get(key, None) for key in (_BY_ESTIMATE, _BY_MEASURE)
            }
            session_threshold = spark._jconf.autoBroadcastJoinThreshold()
            static_threshold = min(session_threshold, MAX_ESTIMATED_BROADCAST_BYTES)
            _apply_conf(
                spark,
                {
                    _BY_MEASURE: original_conf[_BY_MEASURE] or str(session_threshold),
                    _BY_ESTIMATE: str(static_threshold),
                },
            )
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _THRESHOLD_LOCK:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _apply_conf(spark, _original_thresholds.pop(spark))


def _apply_conf(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
