"""Spark session setup tuned for these jobs. The settings do not affect results."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even 1 MB of compressed postings is expensive to process, so avoid coalescing that would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Checkpoints are written row by row with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # No session adds its own classes, so all sessions, including streaming ones, can share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Clean up unreferenced checkpoints; streaming queries create several per micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs repeatedly use the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "wordkin", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster configuration."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
