"""The Spark session settings that the library depends on."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Required for correctness: timestamps use UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning only, so values set on the cluster take precedence.
PREFERRED_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle to a later stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let streaming queries share compiled code instead of each loading its own copy.
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM won't JIT-compile larger methods, which whole-stage codegen emits for wide decoders.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split mid-sized tables across more tasks, and pack small archive files into fewer tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Write to a small number of topics without first sorting the rows by topic.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Write timestamps with Parquet statistics, so predicate pushdown can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session. Every job calls this automatically."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    apply_default_settings(spark, PREFERRED_SETTINGS)
    register_pickle_by_value()
    return spark


def register_pickle_by_value() -> None:
    """Pickle the library's Python helpers by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Set each of ``settings`` unless the session already has a value for it."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override settings within a ``with`` block. Streams started inside it keep the overrides."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def build_session(
    name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return configure(builder.config(map={**defaults, **(settings or {})}).getOrCreate())
