"""SparkSession creation and recommended tuning defaults for any session."""

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression takes longer than many of the queries do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The daily pipeline generates more classes than the default cache size of 100, and its marts share most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Performance settings only; none of them affects query results.
_TUNING_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Join keys are long hashes and slow to sort. Use a shuffled hash join when runtime partition sizes fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Join tables bucketed by UID without a shuffle, even if there are additional join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Use hash aggregation for a whole mart's median sketches. By default, Spark falls back to sorting after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
}


def build_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Cluster settings, such as ``spark.checkpoint.dir``, are preserved."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def build_rest_catalog_settings(
    name: str, uri: str, warehouse: str | None = None, s3_endpoint: str | None = None
) -> dict[str, str]:
    """Build the Spark settings for an Iceberg REST catalog. Its client uses the default AWS credential chain."""
    options = {"type": "rest", "uri": uri}
    if warehouse:
        options["warehouse"] = warehouse
    if s3_endpoint:
        options |= {"s3.endpoint": s3_endpoint, "s3.path-style-access": "true"}
    prefix = f"spark.sql.catalog.{name}"
    return {prefix: "org.apache.iceberg.spark.SparkCatalog"} | {
        f"{prefix}.{key}": options[key] for key in options
    }


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's tuning defaults to any settings that are unset, and return the session.

    ``build_session`` calls this automatically. Nothing else in the library changes session configuration, so call it
    explicitly on sessions you create yourself.
    """
    # By default, partition discovery runs one task per partition directory.
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    for key, value in (_TUNING_DEFAULTS | discovery_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
