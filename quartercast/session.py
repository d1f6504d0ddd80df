"""Spark session configuration for the CLI. Library functions use the session passed by the caller."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid recompiling the same generated code in multi-step jobs and in every streaming micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the plan description after each stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the library's settings; master, memory and partition counts are left to the caller."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
