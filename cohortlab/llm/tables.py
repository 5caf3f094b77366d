"""Shared steps of the training-data operators: reading tables, running positions."""

from __future__ import annotations

import ctypes
import gc
import time
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.session import reliable_checkpoint


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder, through Spark's own readers only."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def task_count(df: DataFrame) -> int:
    """Partitions for a shuffle of small rows, following the session's setting."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def tidy(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The function for ``mapInArrow``, with freed memory given back to the system at its end.

    A Python worker lives on for later tasks, and would keep what this one needed at its peak.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)
    return run


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps that nothing refers to any more.

    Spark does so only after a garbage collection on the driver, which may not
    come before the next large shuffle is written beside them.  What one
    collection frees may hold the last reference to the next, so there are a few.
    """
    for _ in range(4):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.1)  # Spark's cleaner and the Python gateway let go in threads of their own


def running_positions(df: DataFrame, order: Sequence[str], weights: dict[str, str]) -> DataFrame:
    """Add, per entry of ``weights`` (new column -> weight column), the weight of all earlier rows.

    The order is global over ``order``, which must be unique per row for a
    repeatable result.  Rows are dealt by range; each task sums its own rows,
    and the per-partition totals, one row per partition, give the offsets.  The
    partition number is stored with the rows, so both uses see the same one.
    """
    order = list(order)
    placed = reliable_checkpoint(df.repartitionByRange(task_count(df), *order)
                                   .withColumn("_part", F.spark_partition_id()))
    totals = placed.groupBy("_part").agg(*[F.sum(w).alias(f"_t_{c}") for c, w in weights.items()])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                       for c in weights])
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumns({f"_s_{c}": F.coalesce(F.sum(w).over(inside), F.lit(0)) for c, w in weights.items()})
    return (summed.join(F.broadcast(offsets), "_part")
                  .withColumns({c: F.col(f"_s_{c}") + F.col(f"_o_{c}") for c in weights})
                  .drop("_part", *[f"_{k}_{c}" for k in "so" for c in weights]))
