"""Database tables over JDBC.

Connection details always come from the caller.  Reads can be split on a
numeric column so that a large table is read by many tasks instead of one.
Vector columns cannot be stored in a database table; drop them first (see
``cohortlab.operators.models.drop_vector_columns``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole table; with ``partition_column`` and bounds, in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", lower_bound)
                        .option("upperBound", upper_bound)
                        .option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               mode: str = "overwrite", batch_size: int = 10_000,
               num_partitions: int | None = None) -> None:
    """Replace (or append to) a database table.

    ``num_partitions`` caps the number of concurrent connections; without it
    every partition opens its own connection.
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    if num_partitions is not None:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
