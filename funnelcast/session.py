"""SparkSession factory and default Spark configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Size metrics arrive as listener events. A larger queue avoids dropping them when many tasks finish at once.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    # Jobs run many short plans that share generated code, so cache more of it and skip Python call site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # With per-session class loaders, compiling generated code makes a network request for every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every sort and aggregate first zeroes a memory page, up to 64 MiB by default. 4 MiB still allows 32 GiB per task.
    "spark.buffer.pageSize": "4m",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with ``DEFAULT_SPARK_CONF``, or reuse the active session without applying those defaults.

    ``extra_conf`` applies in both cases. If ``master`` is omitted, it comes from ``spark-submit`` or Spark's defaults.
    """
    defaults = (
        {}
        if SparkSession.getActiveSession()
        else {"spark.app.name": "funnelcast", **DEFAULT_SPARK_CONF}
    )
    builder = SparkSession.builder.config(map={**defaults, **(extra_conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()
