"""Stored tables: overwrite, read back, and upsert current rows.

Each stored table is a Parquet folder under ``<spark.sql.warehouse.dir>/cohortlab_tables``
(shared storage on a cluster), registered in the session catalog as an
external table in the ``cohortlab`` database.  Reads go to the folder itself,
so a table written by an earlier application is found again whether the
catalog is a persistent metastore or the in-memory default.  Predictions are
overwritten and read back, bad input rows are set aside in a quarantine
table, and the current version of each listing row is kept in a table that
later fetches are merged into.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.columns import is_any_of
from cohortlab.operators.combine import sort_by_key
from cohortlab.operators.current import current_rows
from cohortlab.session import reliable_checkpoint

DEFAULT_DATABASE = "cohortlab"
TABLES_FOLDER = "cohortlab_tables"


def qualified(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> str:
    """``database.name``, creating the database on first use."""
    if "." in name:
        return name
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return f"`{database}`.`{name}`"


def source_suffix(source: str) -> str:
    """A short, stable tag naming the input a stored table was built from."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]


def table_name_for(base: str, source: str) -> str:
    """A catalog-safe table name for ``base`` built from input ``source``."""
    clean = re.sub(r"[^0-9A-Za-z_]", "_", base)
    return f"{clean}_{source_suffix(source)}"


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds stored table ``name``."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{TABLES_FOLDER}/{name}"


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The stored table ``name`` as it is now on storage."""
    return spark.read.parquet(table_location(spark, name))


def table_exists(spark: SparkSession, name: str) -> bool:
    try:
        read_table(spark, name).schema
    except AnalysisException:
        return False
    return True


def _register(spark: SparkSession, name: str, partitioned: bool) -> None:
    """Make the stored folder visible in the catalog as an external table."""
    full = qualified(spark, name)
    location = table_location(spark, name).replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} USING parquet LOCATION '{location}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {full}")


def overwrite_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace stored table ``name`` with ``df`` and return the table as read back."""
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(table_location(spark, name))
    _register(spark, name, bool(partition_by))
    return read_table(spark, name).select(*df.columns)


def upsert_current(batch: DataFrame, name: str, keys: Sequence[str],
                   order_col: str = "fetched_at", partition_col: str = "season") -> DataFrame:
    """Merge ``batch`` into stored current table ``name`` and return the stored table.

    After the merge the table holds, per key, the version with the greatest
    ``order_col`` among the stored row and the batch's rows; exact repeats are
    kept once.  The table is partitioned by ``partition_col`` and only the
    partitions that the batch touches are read and rewritten (dynamic partition
    overwrite), so a batch of re-fetches for one season does not rewrite the
    others.  The merged partitions are checkpointed before the overwrite, so
    the write never reads the files it replaces.
    """
    spark = batch.sparkSession
    keys = list(keys)
    columns = list(batch.columns)
    if table_exists(spark, name):
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]  # as few as there are partitions
        stored = read_table(spark, name).select(*columns).where(is_any_of(partition_col, touched))
        merged = reliable_checkpoint(current_rows(stored.unionByName(batch), keys, order_col))
    else:
        merged = current_rows(batch, keys, order_col)
    replace_partitions(merged, name, partition_col)
    return read_table(spark, name).select(*columns)


def replace_partitions(df: DataFrame, name: str, partition_col: str) -> None:
    """Replace those partitions of stored table ``name`` that ``df`` has rows for; create the table on first use.

    ``df`` must not read the files it replaces.
    """
    spark = df.sparkSession
    (df.hint("rebalance", partition_col).write.mode("overwrite").format("parquet").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).save(table_location(spark, name)))
    _register(spark, name, partitioned=True)


def write_sorted(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Replace stored table ``name`` with ``df``, sorted by ``keys`` over all its files, and return the table.

    Rows are dealt to files by ranges of the keys, which don't overlap.  So a
    reader that looks for one key skips nearly all files by their statistics.
    A null key comes first.
    """
    spark = df.sparkSession
    ordered = sort_by_key(df, keys)
    ordered.write.mode("overwrite").format("parquet").save(table_location(spark, name))
    _register(spark, name, partitioned=False)
    return read_table(spark, name).select(*df.columns)
