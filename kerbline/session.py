"""SparkSession builders for the CLI and local development."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkContext
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A batch touches few date or hour partitions, so use concurrent writers to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.ui.enabled": "false",
    # A refresh reuses a few hundred generated classes, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With isolation enabled, each stream gets its own class loader and recompiles those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression costs more than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_cluster_session() -> SparkSession:
    """Return the session configured by ``spark-submit``, using package defaults for unset options."""
    fallback_conf = {
        name: value
        for name, value in _DEFAULT_SPARK_CONF.items()
        if SparkContext.getSystemProperty(name) is None
    }
    return SparkSession.builder.config(map=fallback_conf).getOrCreate()


def get_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned for tables of up to a few gigabytes."""
    local_conf = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": (
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
            "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -Xms2g"
        ),
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("kerbline").master(f"local[{cores}]")
    return builder.config(
        map={**_DEFAULT_SPARK_CONF, **local_conf, **(settings or {})}
    ).getOrCreate()
