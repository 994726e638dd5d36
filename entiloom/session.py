"""SparkSession builder with settings tuned for these jobs.

The settings do not affect results: every job also runs on an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A streaming view's state is as large as its table, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A single feed run generates more classes than the default cache size of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the master set by ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("entiloom").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
