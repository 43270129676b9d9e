"""Session settings for running the jobs on a cluster.

The jobs set nothing on the session themselves; these helpers give the
settings they are designed for, sized from the input, for a job launcher to
apply.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


MAX_SPLIT_BYTES = 4 * TARGET_PARTITION_BYTES


def recommended_conf(shuffled_bytes: int, total_cores: int, input_bytes: int = 0) -> dict[str, str]:
    """Settings for a run that shuffles `shuffled_bytes` on `total_cores` cores.

    Column pruning and map-side combining leave much less to shuffle than the
    input has, so the input's size doesn't count here. Shuffle partitions start at about
    one per 256 MB (at least two per core); adaptive execution coalesces small
    ones and splits skewed ones at run time. Above 25 TB of `input_bytes`, scans take
    larger splits, up to 1 GB, to keep the number of tasks near 100,000. Day
    boundaries are UTC.
    """
    partitions = max(2 * total_cores, shuffled_bytes // TARGET_PARTITION_BYTES)
    split = min(max(TARGET_PARTITION_BYTES, input_bytes // 100_000), MAX_SPLIT_BYTES)
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(split),
    }


def apply_conf(builder: SparkSession.Builder, conf: dict[str, str]) -> SparkSession.Builder:
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder
