"""Partition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, used for range partitioning."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
