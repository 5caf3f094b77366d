"""Contiguous shards of nearly equal byte size.

Documents are put in one global order, byte sizes are summed along it from
per-partition totals, and the order is cut at equal byte targets.  Only a few
numbers per document are shuffled; texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import read_table, running_positions
from cohortlab.session import reliable_checkpoint


def shard_documents(docs: DataFrame, shards: int = 16, whole_group: float = 0.01,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, size, text_crc32, shard, slot): every input row once.

    size is the UTF-8 length of the text plus one; a null text counts as empty.
    Documents with equal texts are neighbours in the global order (by the
    group's smallest id, then by id) and share a shard, unless the group
    exceeds ``whole_group`` of a shard's target size: such a group is cut like
    any other run of documents, so that shards stay equal.  slot numbers the
    documents of a shard from 0 without gaps.  Repeated ids keep all their
    rows; a null id sorts first.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = reliable_checkpoint(docs.select(
        F.col(id_col).alias("_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_content"),
        F.monotonically_increasing_id().alias("_row")))
    groups = sized.groupBy("_content", "size", "text_crc32").agg(
        F.min("_id").alias("_first"), F.min("_row").alias("_first_row"), F.sum("size").alias("_group_size"))
    ordered = running_positions(
        sized.join(groups, ["_content", "size", "text_crc32"]).withColumn("_one", F.lit(1).cast("long")),
        ["_first", "_first_row", "_id", "_row"], {"_start": "size", "_number": "_one"})
    ordered = reliable_checkpoint(ordered)
    total = ordered.agg(F.sum("size")).head()[0] or 1
    large = F.col("_group_size") > whole_group * total / shards
    heads = (ordered.where(~large).groupBy("_first_row").agg(F.min("_start").alias("_group_start")))
    placed = (ordered.join(heads, "_first_row", "left")
                     .withColumn("shard", F.least(F.lit(shards - 1), F.floor(
                         F.coalesce("_group_start", "_start").cast("decimal(28,0)") * shards / F.lit(total)))
                         .cast("int")))
    starts = placed.groupBy("shard").agg(F.min("_number").alias("_shard_start"))
    return (placed.join(F.broadcast(starts), "shard")
                  .select(F.col("_id").alias(id_col), "size", "text_crc32", "shard",
                          (F.col("_number") - F.col("_shard_start")).alias("slot")))


def documents_in_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
