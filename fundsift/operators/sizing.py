"""Bound the task size of memory-intensive stages regardless of input size."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from fundsift.session import changed_settings

TASK_ROWS_SETTING = "spark.fundsift.rowsPerTask"
ROWS_PER_TASK = 500_000

# Compressed rows expand about 20x in memory when sorted or grouped.
_BYTES_PER_TASK = 16 << 20
_BYTE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def limit_task_size(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that caps scan and shuffle partition sizes for ``row_count`` rows.

    Session settings that already produce smaller tasks are left unchanged.
    """
    min_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(ROWS_PER_TASK)))
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings_to_raise = (
        name
        for name in _PARTITION_SETTINGS
        if int(spark.conf.get(name) or min_partitions) < min_partitions
    )
    settings_to_lower = (
        name
        for name in _BYTE_SETTINGS
        if parse_bytes(spark.conf.get(name)) > _BYTES_PER_TASK
    )
    overrides = dict.fromkeys(settings_to_raise, min_partitions) | dict.fromkeys(
        settings_to_lower, _BYTES_PER_TASK
    )
    return changed_settings(spark, overrides)
