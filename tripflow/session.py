"""Session settings the engine is built for.

Times are zoneless and read under UTC. Adaptive execution sizes shuffle
partitions from measured data (``advisory_partition_mb`` each), broadcasts a
join side only when its measured size is under the threshold, and splits skewed
join partitions. Parquet aggregate pushdown lets ``max(event_id)`` (the next
staging or archive id) be answered from file footers instead of a column scan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def engine_settings(advisory_partition_mb: int = 256, max_partition_mb: int = 256, broadcast_mb: int = 64) -> dict[str, str]:
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": f"{max_partition_mb}m",
        "spark.sql.autoBroadcastJoinThreshold": f"{broadcast_mb}m",
        "spark.sql.parquet.aggregatePushdown": "true",
    }


def build_session(app_name: str = "tripflow", master: str | None = None, overrides: dict[str, str] | None = None) -> SparkSession:
    """A session with ``engine_settings`` applied, then ``overrides`` (full configuration keys)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**engine_settings(), **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
