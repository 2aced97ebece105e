"""SparkSession builders and default configuration tuned for the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Master tables grow over time, so lookup joins have no broadcast hint. AQE broadcasts a table
    # whose runtime size is below this threshold; otherwise it shuffles and splits skewed partitions.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# These only take effect at application startup, so on a cluster pass them to spark-submit.
START_UP_SETTINGS = {
    # One scorer batch generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, and per-session class loaders would stop streams from sharing compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}

LOCAL_DEFAULTS = {
    **START_UP_SETTINGS,
    "spark.driver.memory": "8g",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Small datasets run as thousands of tiny tasks, which are slowed down by large buffers and heap resizing.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -Xmn1g -XX:MetaspaceSize=512m",
    "spark.broadcast.blockSize": "256k",
    "spark.buffer.pageSize": "2m",
    # On a local disk, the default manager spawns several shell commands for each checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    app_name: str = "tillwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session with minimal logging, for development and tests."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session(
        settings={**LOCAL_DEFAULTS, **parallelism_settings, **(settings or {})}
    )


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
