"""Build a SparkSession tuned for these jobs.

Results never depend on these settings, so the library also works with an externally created session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups in written tables.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Reports can be revised years later, so streaming state never expires and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A single spatial join overflows the default codegen cache, and evicted classes lose their JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("tremorgrid").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
