"""Build a SparkSession with the recommended configuration for riskloom jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming state that cannot be evicted is kept on disk in RocksDB, with changelog checkpointing.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# None of these settings affect results, so jobs can also run in an externally created session.
RECOMMENDED_CONF = {
    **STATE_STORE_CONF,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run hundreds of short stages; caching their generated classes avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Let boosting tasks return histograms directly instead of through the block manager.
    "spark.task.maxDirectResultSize": "8m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Reduces Python task overhead. Local only: a cluster container's temp directory may exceed the socket path limit.
LOCAL_CONF = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    app_name: str = "riskloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is unset, use the one provided by spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_CONF if master.startswith("local") else {}
        )
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()
