"""A SparkSession configured the way the jobs are meant to run."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on; a cluster deployment supplies master, memory,
# spark.checkpoint.dir and farebox.store.dir (shared storage) itself.
RECOMMENDED = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # join partitions (one pickup zone can hold a large share of trips).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Wall-clock timestamps stay wall-clock; the jobs never convert zones.
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Arrow batches for the one pandas UDF (rich-text flattening).
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Building the plans of many-measure aggregates makes thousands of
    # JVM calls; call-site capture for error messages costs on each.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "farebox", conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
