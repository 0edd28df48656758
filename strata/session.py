"""Spark session settings the warehouse is designed for.

Adaptive execution re-plans joins from runtime sizes (broadcasting a
dimension only when it is measurably small) and splits skewed shuffle
partitions; the session time zone is pinned so dates never shift.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per task, for scans and for shuffle partitions after adaptive coalescing.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(largest_shuffle_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Shuffle partitions so the largest shuffle (the order lines) splits into tasks of about
    ``target_bytes``; adaptive execution coalesces smaller shuffles from there."""
    return max(1, -(-largest_shuffle_bytes // target_bytes))


def build_session(app_name: str = "strata", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them.

    ``shuffle_partitions`` should follow the data: about one partition per
    128-256 MB of the largest shuffle (the order lines), so tasks fit in
    executor memory without spilling.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
