"""Relational database tables as sources and sinks.

Reads are split into ``num_partitions`` ranges of a numeric column so that
many executors read in parallel; writes bound the number of simultaneous
connections by coalescing to ``max_connections`` tasks. Credentials come
from the caller's ``properties``; nothing is stored here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str], column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
              fetch_size: int = 10000) -> DataFrame:
    """A table or ``(SELECT ...) alias`` query, read in ``num_partitions`` ranges of ``column``."""
    props = dict(properties, fetchsize=str(fetch_size))
    if column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
               max_connections: int = 8, batch_size: int = 5000) -> None:
    """Append to or overwrite a table with at most ``max_connections`` concurrent connections."""
    props = dict(properties, batchsize=str(batch_size))
    df.coalesce(max_connections).write.jdbc(url, table, mode=mode, properties=props)
