"""Session settings for large runs.

The reports shuffle by household (profile, sales per household, exposed
households) and by segment.  At large scale the shuffle partition count must
follow the data volume, adaptive execution should merge small partitions and
split skewed ones (a placeholder household such as ``N/A`` can hold a large
share of all sales rows), and scans should cut files into partitions that fit
an executor's memory.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1024 * 1024
# Target bytes per scan split and per shuffle partition after adaptive merging.
PARTITION_BYTES = 256 * MIB


def scale_settings(input_bytes: int, partition_bytes: int = PARTITION_BYTES,
                   min_partitions: int = 200) -> dict[str, str]:
    """SQL settings for a run reading about ``input_bytes`` of Parquet.

    The shuffle partition count is an upper bound that adaptive execution
    coalesces down to ``partition_bytes`` partitions at run time, so it is
    sized for the whole input rather than for the reduced data of a stage.
    """
    if input_bytes < 0 or partition_bytes <= 0:
        raise ValueError("input_bytes must be non-negative and partition_bytes positive")
    partitions = max(min_partitions, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int,
                         partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Set :func:`scale_settings` on the session and return them."""
    settings = scale_settings(input_bytes, partition_bytes)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
