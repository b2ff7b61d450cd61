"""Build a Spark session tuned for these jobs. They also work with any other session."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Size metrics observed during table writes arrive as listener events, which must not be dropped.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # The jobs run many short queries with the same plan structure; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, and Spark's fallback is faster than interpreted bytecode.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Unix domain sockets avoid a delay on every Python task, which iterative fits incur hundreds of times. They are
# opt-in on clusters, where the temp directory path may exceed the socket path length limit.
LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    name: str = "bidyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    local_settings = (
        LOCAL_SETTINGS
        if master and master.startswith("local") and os.name == "posix"
        else {}
    )
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
