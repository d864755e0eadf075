"""Relational tables over JDBC: parallel reads and batched loads.

Both need a database every executor can reach; the URL and credentials come
from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_load(df: DataFrame, url: str, table: str, mode: str = "errorifexists",
              batch_size: int = 10_000, properties: dict[str, str] | None = None) -> None:
    """Write rows into a relational table in batches, one connection per task."""
    (df.write.mode(mode).option("batchsize", str(batch_size))
       .jdbc(url, table, properties=properties or {}))


def jdbc_scan(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table in parallel, split on a numeric column's range.

    Every row is read exactly once whatever the partition count: the bounds
    only decide the split points, rows outside them go to the edge partitions.
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
