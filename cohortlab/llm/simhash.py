"""Near-duplicates by SimHash fingerprints.

A document's fingerprint has a bit set where most of its word shingles have it
set.  Fingerprints that differ in few bits are found by the pigeonhole
principle: 64 bits are cut into blocks, and two fingerprints that differ in at
most d bits agree on all but d of the blocks.  Fingerprints are joined on the
blocks they agree on, and every pair's distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.tables import read_table, tidy
from cohortlab.session import reliable_checkpoint

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words."""
    import xxhash
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65_536):
        block = hashes[at:at + 65_536]
        ones += np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp) per document, fp as a signed 64-bit number."""
    schema = pa.schema([("id", pa.int64()), ("fp", pa.int64())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], schema=schema)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        tidy(hashed), "id long, fp long")


def block_masks(distance: int, blocks: int) -> list[int]:
    """A mask for each choice of ``blocks - distance`` blocks out of ``blocks``."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [sum(kept) for kept in combinations(parts, blocks - distance)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_fingerprints(prints: DataFrame, distance: int = 2, blocks: int = 5, pair_limit: int = 16) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most ``distance`` bits.

    ``prints`` holds (node, fp) with distinct fp.  Up to ``pair_limit``
    fingerprints that agree on their blocks are compared pair by pair.  Larger
    groups are linked without forming all pairs: every member is listed under
    each value that one flipped bit outside the agreed blocks, or none, turns it
    into, and members that meet at a value are linked to its least one.  Both
    ways find the same components.  Members that meet are up to 2 bits apart,
    so for another ``distance`` all groups are compared pair by pair.
    """
    pair_limit = pair_limit if distance == 2 else 1 << 62
    masks = block_masks(distance, blocks)
    keyed = prints.select("node", "fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(masks)])).alias("k")).select("node", "fp", "k.*")
    sizes = keyed.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = reliable_checkpoint(keyed.join(sizes, ["choice", "key"]))
    few = shared.where(F.col("size") <= pair_limit)
    other = few.select("choice", "key", F.col("node").alias("b"), F.col("fp").alias("fp_b"))
    near = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= distance
    pairs = few.join(other, ["choice", "key"]).where(F.col("node") < F.col("b")).where(near("fp", "fp_b"))
    free = [[F.lit(0).cast("long"), *[F.lit(_signed(1 << b)) for b in range(64) if not m >> b & 1]] for m in masks]
    flips = F.element_at(F.array(*[F.array(*f) for f in free]), F.col("choice") + 1)
    met = (shared.where(F.col("size") > pair_limit).select("node", "fp", F.explode(flips).alias("flip"))
                 .select("node", "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value")).distinct())
    least = met.groupBy("value").agg(F.min(F.struct("node", "fp")).alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = (met.join(least, "value").select("node", "fp", F.col("least.node").alias("b"), F.col("least.fp").alias("fp_b"))
                .where("node <> b").where(near("fp", "fp_b")))
    return pairs.select(F.col("node").alias("a"), "b").union(stars.select(F.col("node").alias("a"), "b")).distinct()


def simhash_groups(docs: DataFrame, distance: int = 2, shingle: int = 3,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, fingerprint, component_id) per row: documents linked by close fingerprints share a component.

    component_id is the component's smallest id.  Null and empty texts, and
    texts of white space, have fingerprint 0 and are linked like any other.
    Equal fingerprints are compared once, so many copies cost no more than one
    document.  Repeated rows stay; an empty table gives an empty result.
    """
    prints = reliable_checkpoint(fingerprints(docs, shingle, id_col, text_col))
    nodes = reliable_checkpoint(prints.groupBy("fp").agg(F.min("id").alias("node")))
    members = connected_components(close_fingerprints(nodes.where("node IS NOT NULL"), distance))
    classes = nodes.join(members, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their fingerprint of 3-word shingles and their group within 2 differing bits."""
    return simhash_groups(read_table(spark, base_dir, "documents"))
